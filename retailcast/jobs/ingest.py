"""Loading jobs: delimited extracts, JSON samples, daily line loads and the
per-department cohort export.

Jobs that produce tables write them into a new run folder under the
session's ``spark.checkpoint.dir`` and return the written rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retailcast.jobs.common import lines, raw_lines
from retailcast.plans import customers as C
from retailcast.session import run_dir, table_path
from retailcast.sources import extracts as X
from retailcast.sources import samples as S
from retailcast.streaming import load_days as L

log = logging.getLogger(__name__)


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "line_feed"))


def _extract_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parses every extract once, writes the classified lines and logs the
    kept and rejected counts; returns the written table."""
    root = run_dir(spark, "order_extracts")
    X.write_extract_run(X.classify_lines(_feed(spark, data_dir)), root)
    written = spark.read.parquet(f"{root}/extract")
    for r in X.extract_report(written).collect():
        log.info("extract lines: status=%s reason=%s n=%d", r.status, r.reason, r.n_lines)
    return written


def parse_order_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order lines from the extract files; rejected lines go to the
    quarantine partition of the same run."""
    return X.kept_lines(_extract_run(spark, data_dir))


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract lines that cannot be loaded, with the reason."""
    return X.rejected_lines(_extract_run(spark, data_dir))


def order_extract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept and rejected extract line counts, per rejection reason."""
    return X.extract_report(X.classify_lines(_feed(spark, data_dir)))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "sample_records"))


def read_sample_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed training samples from JSON records that parse and have their
    keys; ``sample_record_problems`` lists the others."""
    return S.read_samples(_records(spark, data_dir))


def sample_record_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON sample records that fail to parse or lack a key, with the problem."""
    return S.sample_problems(_records(spark, data_dir))


APPEND_COLUMNS = ("customer_id", "order_key", "order_date", "loaded_at", "department_name", "shipped_sold_amt")


def append_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends every load day of the order lines to a new line table, then
    returns the table's main columns."""
    root = run_dir(spark, "append_order_lines")
    load_log = L.LoadLog(spark, root)
    L.run_load_days(raw_lines(spark, data_dir), load_log)
    return load_log.table().select(*APPEND_COLUMNS)


COHORT_SCHEMA = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("n_lines", T.LongType()),
        T.StructField("sold", T.DecimalType(18, 2)),
        T.StructField("department_name", T.StringType()),
    ]
)


def export_department_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes each department's buyers per month into its own folder
    (``department_name=<name>/``) and returns the rows read back."""
    path = run_dir(spark, "department_cohorts")
    buyers = C.department_month_buyers(lines(spark, data_dir, ["customer_id", "order_date", "department_name", "shipped_sold_amt"]))
    buyers.write.partitionBy("department_name").parquet(path)
    back = spark.read.schema(COHORT_SCHEMA).parquet(path)
    return back.select("department_name", "month", "customer_id", "n_lines", "sold")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.
# --------------------------------------------------------------------------

_EXTRACT_CTE = r"""WITH f AS (SELECT DISTINCT ON (file_name, line_no) * FROM line_feed),
h AS (
  SELECT file_name, contains(raw_line, '|') AS pipe,
         list_transform(string_split(raw_line, CASE WHEN contains(raw_line, '|') THEN '|' ELSE ',' END),
                        lambda x: lower(trim(x))) AS names
  FROM f WHERE line_no = 0
),
d AS (
  SELECT f.file_name, f.line_no, f.raw_line, h.names,
    CASE WHEN h.pipe THEN string_split(f.raw_line, '|')
         ELSE regexp_extract_all(',' || f.raw_line, ',("(?:[^"]|"")*"|[^,"]*)', 1) END AS fields
  FROM f JOIN h USING (file_name) WHERE f.line_no > 0
),
u AS (
  SELECT *, len(fields) AS n_fields, len(names) AS expected,
    list_transform(fields, lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND suffix(x, '"')
                                     THEN replace(x[2:length(x) - 1], '""', '"') ELSE x END) AS v
  FROM d
),
c AS (
  SELECT *, v[list_position(names, 'ilink')] AS ilink,
    CASE WHEN n_fields <> expected THEN 'field_count'
         WHEN coalesce(v[list_position(names, 'ilink')], '') = '' THEN 'blank_customer' END AS reason
  FROM u
)"""

_DEC = "CASE WHEN trim({x}) = '' THEN 0 ELSE TRY_CAST(trim({x}) AS {t}) END"

PARSE_ORDER_EXTRACTS_SQL = _EXTRACT_CTE + """
SELECT file_name, line_no, ilink, TRY_CAST(trim(v[list_position(names, 'order_key')]) AS BIGINT) AS order_key,
  CASE WHEN regexp_full_match(v[list_position(names, 'order_date')], '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2}')
       THEN TRY_CAST(strptime(v[list_position(names, 'order_date')], '%Y-%m-%d') AS DATE) END AS order_date,
  v[list_position(names, 'department_name')] AS department_name,
  v[list_position(names, 'is_emailable_ind')] AS is_emailable_ind,
  """ + _DEC.format(x="v[list_position(names, 'shipped_sold_amt')]", t="DECIMAL(18,2)") + """ AS shipped_sold_amt,
  """ + _DEC.format(x="v[list_position(names, 'shipped_cost_amt')]", t="DECIMAL(18,2)") + """ AS shipped_cost_amt,
  """ + _DEC.format(x="v[list_position(names, 'shipped_qty')]", t="BIGINT") + """ AS shipped_qty,
  v[list_position(names, 'pay_type_cd')] AS pay_type_cd, v[list_position(names, 'master_channel')] AS master_channel,
  v[list_position(names, 'class_name')] AS class_name, v[list_position(names, 'comment_txt')] AS comment_txt
FROM c WHERE reason IS NULL"""

QUARANTINE_MALFORMED_LINES_SQL = _EXTRACT_CTE + """
SELECT file_name, line_no, reason, CAST(n_fields AS INTEGER) AS n_fields, CAST(expected AS INTEGER) AS expected,
  raw_line
FROM c WHERE reason IS NOT NULL"""

EXPORT_DEPARTMENT_COHORTS_SQL = """WITH lines AS (
  SELECT CAST(d.ilink AS BIGINT) AS customer_id, d.* EXCLUDE (ilink)
  FROM (SELECT DISTINCT * FROM order_lines) d WHERE regexp_full_match(d.ilink, '[0-9]+')
)
SELECT department_name, CAST(date_trunc('month', order_date) AS DATE) AS month, customer_id,
  count(*) AS n_lines, CAST(sum(coalesce(shipped_sold_amt, 0)) AS DECIMAL(18,2)) AS sold
FROM lines WHERE department_name IS NOT NULL GROUP BY ALL"""

APPEND_ORDER_LINES_SQL = """WITH lines AS (
  SELECT CAST(d.ilink AS BIGINT) AS customer_id, d.* EXCLUDE (ilink)
  FROM (SELECT DISTINCT * FROM order_lines) d WHERE regexp_full_match(d.ilink, '[0-9]+')
)
SELECT customer_id, order_key, order_date, loaded_at, department_name, shipped_sold_amt FROM lines"""

_FEATURE_SQL = ",\n  ".join(
    f"coalesce(TRY_CAST(trim(record->>'{f}') AS DOUBLE), 0.0) AS {f}" for f in S.SAMPLE_FEATURES
)

SAMPLES_CTE = """WITH d AS (SELECT DISTINCT ON (shard, line_no) * FROM sample_records),
p AS (
  SELECT shard, line_no, TRY_CAST(trim(record->>'ilink') AS BIGINT) AS ilink,
    record->>'department_name' AS department_name,
    CASE WHEN regexp_full_match(trim(record->>'ref_date'), '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2}')
         THEN TRY_CAST(strptime(trim(record->>'ref_date'), '%Y-%m-%d') AS DATE) END AS ref_date,
    CAST(TRY_CAST(trim(record->>'outcome') AS DOUBLE) AS INTEGER) AS outcome,
  """ + _FEATURE_SQL + """
  FROM d WHERE json_valid(record) AND json_type(record) = 'OBJECT'
),
samples AS (
  SELECT * FROM p
  WHERE ilink IS NOT NULL AND department_name IS NOT NULL AND ref_date IS NOT NULL AND outcome IS NOT NULL
)"""

READ_SAMPLE_RECORDS_SQL = SAMPLES_CTE + "\nSELECT * FROM samples"
