"""Rolling baseline and monthly panel jobs.

The rolling baseline covers order dates 2018-01-01 to 2018-05-31 with a
30-day window; the monthly panel covers 2017-05-01 to 2018-04-30, and
April 2018 is its holdout month. The yearly target pairs 2017 Pants buyers
with their Pants lines in January to April 2018.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.jobs.common import bucketed_lines, lines, order_dates
from retailcast.jobs.customers import LINES_CTE
from retailcast.plans import panels as P
from retailcast.plans import sampling as S
from retailcast.session import run_dir

log = logging.getLogger(__name__)

ROLLING = P.RollingConfig(start=dt.date(2018, 1, 1), end=dt.date(2018, 5, 31), days=30)
MONTHLY = (dt.date(2017, 5, 1), dt.date(2018, 4, 30))
HOLDOUT_MONTH = (2018, 4)
YEAR_BASE = (dt.date(2017, 1, 1), dt.date(2017, 12, 31))
YEAR_NEXT = (dt.date(2018, 1, 1), dt.date(2018, 4, 30))
#: Share of customers (in tenths) on the training side of the baseline split.
TRAIN_TENTHS = 8

IMPUTED = ("sd_sold", "var_sold", "sd_discount", "var_discount")


def _windows(spark: SparkSession, data_dir: str) -> DataFrame:
    refs = order_dates(spark, data_dir, ROLLING.start, ROLLING.end)
    return P.windowed(lines(spark, data_dir, P.LINE_COLUMNS), refs, ROLLING)


def rolling_spend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.rolling_spend_stats(_windows(spark, data_dir))


def rolling_department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.rolling_department_stats(_windows(spark, data_dir), ROLLING)


def bought_before_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    used = P.used_lines(lines(spark, data_dir, P.LINE_COLUMNS), ROLLING)
    return P.bought_before_flags(_windows(spark, data_dir), used, ROLLING)


def rolling_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.rolling_category_mix(_windows(spark, data_dir))


def baseline_rows(spark: SparkSession, data_dir: str, ls: DataFrame | None = None) -> DataFrame:
    """The rows of the baseline dataset, from the clean lines ``ls`` if they are at hand."""
    refs = order_dates(spark, data_dir, ROLLING.start, ROLLING.end)
    return P.baseline_dataset(lines(spark, data_dir, P.LINE_COLUMNS) if ls is None else ls, refs, ROLLING)


def _saved_baseline(spark: SparkSession, data_dir: str, ls: DataFrame | None = None) -> DataFrame:
    path = run_dir(spark, "baseline_dataset")
    baseline_rows(spark, data_dir, ls).sortWithinPartitions("customer_id", "ref_date").write.parquet(path)
    return spark.read.parquet(path)


def baseline_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the baseline dataset, saves it as a Parquet table clustered by
    customer in a new run folder, and returns the saved table."""
    return _saved_baseline(spark, data_dir)


def impute_training_means(spark: SparkSession, data_dir: str, ls: DataFrame | None = None) -> DataFrame:
    """Baseline rows with their customer split side, and missing deviations
    and variances filled with the training side's means. ``ls``: the clean lines, if they are at hand."""
    ls = bucketed_lines(spark, data_dir, P.LINE_COLUMNS) if ls is None else ls
    sides = S.split_by_customer(ls, "customer_id", TRAIN_TENTHS)
    rows = _saved_baseline(spark, data_dir, ls).join(sides, "customer_id", "left")
    train = rows.filter(F.col("side") == "train")
    # Four means reach the driver and are inlined.
    means = train.agg(*[F.avg(c).alias(c) for c in IMPUTED]).first().asDict()
    filled = rows.select(
        "customer_id",
        "ref_date",
        "side",
        *[F.coalesce(F.col(c), F.lit(means[c]).cast("double")).alias(c) for c in IMPUTED],
        *[c for c in rows.columns if c not in ("customer_id", "ref_date", "side", *IMPUTED)],
    )
    return filled


def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.monthly_groups(lines(spark, data_dir, P.LINE_COLUMNS), *MONTHLY)


def monthly_spend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.monthly_spend_stats(_monthly(spark, data_dir))


def monthly_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.monthly_category_mix(_monthly(spark, data_dir))


def monthly_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows of the monthly modelling table; the number of rows
    dropped for a missing value is logged."""
    path = run_dir(spark, "monthly_dataset")
    everything = P.monthly_dataset_all(_monthly(spark, data_dir))
    everything.write.parquet(path)
    saved = spark.read.parquet(path)
    complete = P.complete_rows(saved)
    log.info("monthly_dataset: %d rows dropped for a missing value", saved.count() - complete.count())
    return complete


def monthly_dataset_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in the monthly table and rows dropped for a missing value."""
    everything = P.monthly_dataset_all(_monthly(spark, data_dir))
    incomplete = F.lit(False)
    for c in everything.columns:
        incomplete = incomplete | F.col(c).isNull()
    return everything.agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(incomplete).alias("n_dropped"))


def split_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = monthly_spend_stats(spark, data_dir)
    return S.split_by_period(stats, *HOLDOUT_MONTH).select(*P.MONTH_KEY, "side")


def next_period_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.next_period_target(lines(spark, data_dir, P.LINE_COLUMNS), "Pants", YEAR_BASE, YEAR_NEXT)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB), in the naive range-join form.
# --------------------------------------------------------------------------

_TARGETS = "('Knit Tops', 'Woven Shirts', 'Dresses', 'Pants')"


def _stats_sql() -> str:
    parts = ["count(*) AS n_lines"]
    for name, col in P.MEASURES:
        x = f"coalesce({col}, 0)"
        parts += [
            f"CAST(sum({x}) AS DOUBLE) AS sum_{name}",
            f"avg(CAST({x} AS DOUBLE)) AS mean_{name}",
            f"stddev_samp(CAST({x} AS DOUBLE)) AS sd_{name}",
            f"var_samp(CAST({x} AS DOUBLE)) AS var_{name}",
        ]
    return ", ".join(parts)


def _mix_sql(rounded: bool) -> str:
    names = P.category_columns()

    def cond(col: str, values: tuple[str, ...]) -> str:
        return f"{col} IN (" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"

    has = [f"CAST(max(CASE WHEN {cond(c, v)} THEN 1 ELSE 0 END) AS INTEGER) AS has_{n}" for n, c, v in names]
    if rounded:
        pct = [
            f"floor((2000 * count(*) FILTER (WHERE {cond(c, v)}) + count(*)) // (2 * count(*))) / 1000.0 AS pct_{n}"
            for n, c, v in names
        ]
    else:
        pct = [f"CAST(count(*) FILTER (WHERE {cond(c, v)}) AS DOUBLE) / count(*) AS pct_{n}" for n, c, v in names]
    return ", ".join(has + pct)


_BUCKET = f"CASE WHEN department_name IN {_TARGETS} THEN department_name WHEN department_name IS NOT NULL THEN 'other' END"

ROLLING_CTE = LINES_CTE + f"""
, used AS (SELECT * FROM lines WHERE order_date BETWEEN DATE '2018-01-01' AND DATE '2018-05-31'),
refs AS (SELECT DISTINCT order_date AS ref_date FROM used),
win AS (
  SELECT r.ref_date, u.*, {_BUCKET} AS bucket
  FROM refs r JOIN used u ON u.order_date > r.ref_date - 30 AND u.order_date < r.ref_date
)"""

ROLLING_SPEND_STATS_SQL = ROLLING_CTE + f"""
SELECT customer_id, ref_date, max(order_date) AS last_order_date, {_stats_sql()}
FROM win GROUP BY customer_id, ref_date"""

ROLLING_DEPARTMENT_STATS_SQL = ROLLING_CTE + f"""
SELECT customer_id, ref_date, bucket, {_stats_sql()}
FROM win WHERE bucket IS NOT NULL GROUP BY customer_id, ref_date, bucket"""

_FLAG_BUCKETS = (("knit_tops", "Knit Tops"), ("woven_shirts", "Woven Shirts"), ("dresses", "Dresses"),
                 ("pants", "Pants"), ("other", "other"))

_FLAGS_SELECT = ", ".join(
    f"""CAST(EXISTS (SELECT 1 FROM used u WHERE u.customer_id = k.customer_id AND ({_BUCKET.replace('department_name', 'u.department_name')}) = '{b}'
        AND u.order_date >= DATE '2018-01-01' AND u.order_date < k.ref_date) AS INTEGER) AS bought_before_{s}"""
    for s, b in _FLAG_BUCKETS
)

BOUGHT_BEFORE_FLAGS_SQL = ROLLING_CTE + f"""
, k AS (SELECT DISTINCT customer_id, ref_date FROM win)
SELECT k.customer_id, k.ref_date, {_FLAGS_SELECT} FROM k"""

ROLLING_CATEGORY_MIX_SQL = ROLLING_CTE + f"""
SELECT customer_id, ref_date, {_mix_sql(False)}
FROM win WHERE department_name IN {_TARGETS} GROUP BY customer_id, ref_date"""

_MIX_NAMES = [n for n, _, _ in P.category_columns()]

BASELINE_DATASET_SQL = ROLLING_CTE + f"""
, s AS (SELECT customer_id, ref_date, max(order_date) AS last_order_date, {_stats_sql()}
        FROM win GROUP BY customer_id, ref_date),
m AS (SELECT customer_id, ref_date, {_mix_sql(False)} FROM win WHERE department_name IN {_TARGETS}
      GROUP BY customer_id, ref_date),
k AS (SELECT customer_id, ref_date FROM s),
f AS (SELECT k.customer_id, k.ref_date, {_FLAGS_SELECT} FROM k)
SELECT s.customer_id, s.ref_date, CAST(year(s.ref_date) AS INTEGER) AS year, CAST(month(s.ref_date) AS INTEGER) AS month,
  CAST(day(s.ref_date) AS INTEGER) AS day, s.* EXCLUDE (customer_id, ref_date),
  f.* EXCLUDE (customer_id, ref_date), m.* EXCLUDE (customer_id, ref_date),
  CAST(EXISTS (SELECT 1 FROM lines l WHERE l.customer_id = s.customer_id AND l.department_name = 'Pants'
       AND l.order_date >= s.ref_date AND l.order_date < s.ref_date + 30) AS INTEGER) AS outcome_pants
FROM s JOIN f USING (customer_id, ref_date) JOIN m USING (customer_id, ref_date)"""

MONTHLY_CTE = LINES_CTE + """
, mo AS (
  SELECT *, CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month FROM lines
  WHERE order_date BETWEEN DATE '2017-05-01' AND DATE '2018-04-30' AND department_name IS NOT NULL
)"""

MONTHLY_SPEND_STATS_SQL = MONTHLY_CTE + f"""
SELECT customer_id, department_name, year, month, {_stats_sql()}
FROM mo GROUP BY customer_id, department_name, year, month"""

MONTHLY_CATEGORY_MIX_SQL = MONTHLY_CTE + f"""
SELECT customer_id, department_name, year, month, {_mix_sql(True)}
FROM mo GROUP BY customer_id, department_name, year, month"""

_MONTHLY_JOINED = MONTHLY_CTE + f"""
, s AS (SELECT customer_id, department_name, year, month, {_stats_sql()} FROM mo GROUP BY ALL),
m AS (SELECT customer_id, department_name, year, month, {_mix_sql(True)} FROM mo GROUP BY ALL),
j AS (
  SELECT * FROM s FULL OUTER JOIN m USING (customer_id, department_name, year, month)
)"""

MONTHLY_DATASET_SQL = _MONTHLY_JOINED + """
SELECT *, CAST(coalesce(department_name = 'Knit Tops', false) AS INTEGER) AS is_knit_tops,
  CAST(coalesce(department_name = 'Woven Shirts', false) AS INTEGER) AS is_woven_shirts,
  CAST(coalesce(department_name = 'Dresses', false) AS INTEGER) AS is_dresses,
  CAST(coalesce(department_name = 'Pants', false) AS INTEGER) AS is_pants
FROM j WHERE COLUMNS(*) IS NOT NULL"""

SPLIT_BY_PERIOD_SQL = MONTHLY_CTE + """
SELECT DISTINCT customer_id, department_name, year, month,
  CASE WHEN year = 2018 AND month = 4 THEN 'test' ELSE 'train' END AS side
FROM mo"""

NEXT_PERIOD_TARGET_SQL = LINES_CTE + """
, b AS (SELECT * FROM lines WHERE department_name = 'Pants' AND order_date BETWEEN DATE '2017-01-01' AND DATE '2017-12-31'),
nx AS (SELECT customer_id, count(*) AS c FROM lines WHERE department_name = 'Pants'
       AND order_date BETWEEN DATE '2018-01-01' AND DATE '2018-04-30' GROUP BY 1)
SELECT b.customer_id, count(*) AS n_lines, CAST(sum(coalesce(shipped_sold_amt, 0)) AS DOUBLE) AS sum_sold,
  avg(CAST(coalesce(shipped_sold_amt, 0) AS DOUBLE)) AS mean_sold,
  stddev_samp(CAST(coalesce(shipped_sold_amt, 0) AS DOUBLE)) AS sd_sold,
  CAST(sum(coalesce(discount, 0)) AS DOUBLE) AS sum_discount, CAST(coalesce(any_value(nx.c), 0) AS BIGINT) AS next_count
FROM b LEFT JOIN nx USING (customer_id) GROUP BY b.customer_id"""

MONTHLY_DATASET_DROPPED_SQL = _MONTHLY_JOINED + """
SELECT (SELECT count(*) FROM j) AS n_rows,
  (SELECT count(*) FROM j) - (SELECT count(*) FROM j WHERE COLUMNS(*) IS NOT NULL) AS n_dropped"""
