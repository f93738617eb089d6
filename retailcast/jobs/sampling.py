"""Class counts, balancing and splits of training samples and datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailcast.jobs import ingest, propensity
from retailcast.jobs.common import lines
from retailcast.plans import sampling as S

#: Seed of every random choice in these jobs.
SEED = 2018

SAMPLE_KEYS = ("customer_id", "department_name", "ref_date")
RECORD_KEYS = ("shard", "line_no")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives and base rate of the training samples, per department and overall."""
    return S.class_balance(propensity.training_samples(spark, data_dir))


def downsample_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training samples with the majority class thinned to about the minority's size."""
    return S.downsample_majority(propensity.training_samples(spark, data_dir), SAMPLE_KEYS, SEED)


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed sample records with both classes cut to the smaller one's size."""
    return S.balance_classes(ingest.read_sample_records(spark, data_dir), RECORD_KEYS, SEED)


def split_by_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed sample records split 70/30 at a customer boundary."""
    split = S.split_by_customer_rows(ingest.read_sample_records(spark, data_dir), "ilink", 0.7)
    return split.select("shard", "line_no", "ilink", "side")


def split_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 80% of customers (by id) train, the rest are held out."""
    return S.split_by_customer(lines(spark, data_dir, ["customer_id"]), "customer_id", 8)


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 20% of parsed sample records held out at random."""
    split = S.split_random(ingest.read_sample_records(spark, data_dir), RECORD_KEYS, SEED, 0.2)
    return split.select("shard", "line_no", "side")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB).
# --------------------------------------------------------------------------

SPLIT_BY_CUSTOMER_ROWS_SQL = ingest.SAMPLES_CTE + """
, o AS (SELECT ilink, row_number() OVER (ORDER BY ilink) - 1 AS i FROM samples),
cut AS (SELECT ilink AS c FROM o WHERE i = (SELECT floor(0.7 * count(*)) FROM samples))
SELECT shard, line_no, ilink, CASE WHEN ilink < (SELECT c FROM cut) THEN 'train' ELSE 'test' END AS side
FROM samples"""

SPLIT_BY_CUSTOMER_SQL = """WITH lines AS (
  SELECT CAST(d.ilink AS BIGINT) AS customer_id FROM (SELECT DISTINCT * FROM order_lines) d
  WHERE regexp_full_match(d.ilink, '[0-9]+')
), c AS (SELECT DISTINCT customer_id FROM lines),
r AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS pos, count(*) OVER () AS n FROM c)
SELECT customer_id, CASE WHEN pos <= floor(0.8 * n + 0.5) THEN 'train' ELSE 'holdout' END AS side FROM r"""
