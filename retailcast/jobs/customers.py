"""Customer summary jobs over the whole clean line table."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from retailcast.jobs.common import lines, raw_lines
from retailcast.plans import customers as C
from retailcast.sources.order_lines import clean_lines, clean_report, write_clean_table
from retailcast.session import run_dir

log = logging.getLogger(__name__)

#: Date the demographic ages and card tenures are measured at: the data's end.
AS_OF = dt.date(2018, 6, 30)

#: Customers kept by ``first_customers``.
FIRST_CUSTOMERS = 3000


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the full clean line table, clustered by customer and sorted by
    date, into a new run folder, and returns the written table's main
    columns. The row counts of the run are logged as ``clean_report``."""
    from retailcast.sources.order_lines import HEAD_COLUMNS

    raw = raw_lines(spark, data_dir)
    path = run_dir(spark, "clean_order_lines")
    write_clean_table(clean_lines(raw), path)
    clean = spark.read.parquet(path)
    log.info("clean order lines: %s", clean_report(raw, clean).first().asDict())
    return clean.select(*HEAD_COLUMNS)


#: Customers drawn by ``sample_customers``, and the seed of the draw.
SAMPLE_SIZE = 3000
SAMPLE_SEED = 2017


def sample_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean line (main columns) of 3,000 customers drawn at random
    with a fixed seed: a study sample that keeps whole histories."""
    from retailcast.plans.sampling import sample_customers as draw
    from retailcast.sources.order_lines import HEAD_COLUMNS

    return draw(lines(spark, data_dir), SAMPLE_SIZE, SAMPLE_SEED).select(*HEAD_COLUMNS)


def clean_order_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, rows dropped for an invalid customer, repeats dropped, rows kept."""
    return clean_report(raw_lines(spark, data_dir))


def department_purchase_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["customer_id", "order_key", "department_name", "shipped_sold_amt", "discount"]
    return C.department_purchase_stats(lines(spark, data_dir, columns))


def end_use_purchase_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.end_use_purchase_stats(lines(spark, data_dir, ["customer_id", "order_key", "end_use_desc", *C.ITEM_MEASURES]))


def item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.item_means(lines(spark, data_dir, ["customer_id", "department_name", *C.ITEM_MEASURES]))


def category_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.category_extremes(lines(spark, data_dir, ["customer_id", *C.EXTREME_COLUMNS]))


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["customer_id", "order_key", "order_date", "shipped_sold_amt", "shipped_cost_amt"]
    return C.customer_value_summary(lines(spark, data_dir, columns))


def customer_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["customer_id", "birth_date", "card_open_date", "card_close_date"]
    return C.customer_demographics(lines(spark, data_dir, columns), AS_OF)


def distinct_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.distinct_domains(lines(spark, data_dir, ["customer_id", "order_date", "department_name"]))


def first_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["customer_id", "order_date", "department_name", "is_emailable"]
    return C.first_customers(lines(spark, data_dir, columns), FIRST_CUSTOMERS)


def active_in_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.active_in_all_years(lines(spark, data_dir, ["customer_id", "order_date"]))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.
# --------------------------------------------------------------------------

LINES_CTE = """WITH lines AS (
  SELECT CAST(d.ilink AS BIGINT) AS customer_id, d.* EXCLUDE (ilink),
         coalesce(d.is_emailable_ind = 'Y', false) AS is_emailable
  FROM (SELECT DISTINCT * FROM order_lines) d
  WHERE regexp_full_match(d.ilink, '[0-9]+')
)"""

CLEAN_ORDER_LINES_SQL = LINES_CTE + """
SELECT customer_id, order_key, order_date, loaded_at, department_name, is_emailable, original_retail_price_amt,
  shipped_cost_amt, shipped_sold_amt, shipped_qty, returned_sold_amt, returned_qty, pay_type_cd, master_channel,
  price_cd, end_use_desc, fabric_category_desc
FROM lines"""

_DEPTS = "(VALUES ('Knit Tops'), ('Woven Shirts'), ('Dresses'), ('Pants')) v(department_name)"

DEPARTMENT_PURCHASE_STATS_SQL = LINES_CTE + f"""
, o AS (SELECT customer_id, count(DISTINCT order_key) AS o FROM lines GROUP BY 1),
g AS (
  SELECT customer_id, department_name, count(*) AS n, sum(coalesce(shipped_sold_amt, 0)) AS s,
         sum(coalesce(discount, 0)) AS d
  FROM lines GROUP BY 1, 2
)
SELECT o.customer_id, v.department_name, CAST(coalesce(g.n, 0) AS BIGINT) AS n_lines,
  CAST(round_even(coalesce(g.n, 0) / o.o, 0) AS BIGINT) AS items_per_order,
  CAST(coalesce(g.s, 0) AS DECIMAL(18,2)) AS sold, CAST(coalesce(g.d, 0) AS DECIMAL(18,2)) AS discount,
  CAST(coalesce(g.s, 0) AS DOUBLE) / o.o AS sold_per_order, CAST(coalesce(g.d, 0) AS DOUBLE) / o.o AS discount_per_order
FROM o CROSS JOIN {_DEPTS}
LEFT JOIN g ON g.customer_id = o.customer_id AND g.department_name = v.department_name"""

END_USE_PURCHASE_STATS_SQL = LINES_CTE + """
, o AS (SELECT customer_id, count(DISTINCT order_key) AS o FROM lines GROUP BY 1),
g AS (
  SELECT customer_id, end_use_desc AS end_use, count(*) AS n,
    sum(coalesce(original_retail_price_amt, 0)) AS r, sum(coalesce(shipped_cost_amt, 0)) AS c,
    sum(coalesce(shipped_gross_amt, 0)) AS g, sum(coalesce(shipped_sold_amt, 0)) AS s
  FROM lines GROUP BY 1, 2
)
SELECT o.customer_id, v.end_use, CAST(coalesce(g.n, 0) AS BIGINT) AS n_lines,
  CAST(round_even(coalesce(g.n, 0) / o.o, 0) AS BIGINT) AS items_per_order,
  CAST(coalesce(g.r, 0) AS DECIMAL(18,2)) AS retail, CAST(coalesce(g.c, 0) AS DECIMAL(18,2)) AS cost,
  CAST(coalesce(g.g, 0) AS DECIMAL(18,2)) AS gross, CAST(coalesce(g.s, 0) AS DECIMAL(18,2)) AS sold,
  CAST(coalesce(g.r, 0) AS DOUBLE) / o.o AS retail_per_order, CAST(coalesce(g.c, 0) AS DOUBLE) / o.o AS cost_per_order,
  CAST(coalesce(g.g, 0) AS DOUBLE) / o.o AS gross_per_order, CAST(coalesce(g.s, 0) AS DOUBLE) / o.o AS sold_per_order
FROM o CROSS JOIN (VALUES ('Core'), ('Everyday'), ('Travel')) v(end_use)
LEFT JOIN g ON g.customer_id = o.customer_id AND g.end_use = v.end_use"""

def _cents_mean_half_even(col: str) -> str:
    """Exact half-to-even rounding of a decimal mean to cents, in integers."""
    s = f"CAST(sum({col}) * 100 AS HUGEINT)"
    n = f"count({col})"
    q = f"CAST(floor({s} / {n}) AS HUGEINT)"
    r = f"({s} - {q} * {n})"
    up = f"CASE WHEN 2 * {r} > {n} THEN 1 WHEN 2 * {r} = {n} AND {q} % 2 <> 0 THEN 1 ELSE 0 END"
    return f"CASE WHEN {n} > 0 THEN CAST({q} + {up} AS DOUBLE) / 100 END"


ITEM_MEANS_SQL = LINES_CTE + """
SELECT customer_id, department_name,
  """ + ",\n  ".join(f"{_cents_mean_half_even(m)} AS mean_{m}" for m in C.ITEM_MEASURES) + """
FROM lines WHERE department_name IN ('Knit Tops', 'Woven Shirts', 'Dresses', 'Pants')
GROUP BY 1, 2"""

CATEGORY_EXTREMES_SQL = LINES_CTE + """
, s AS (
  SELECT customer_id, 'color_family_desc' AS column_name, color_family_desc AS value FROM lines
  UNION ALL SELECT customer_id, 'extended_size_desc', extended_size_desc FROM lines
  UNION ALL SELECT customer_id, 'styletypedesc', styletypedesc FROM lines
  UNION ALL SELECT customer_id, 'class_name', class_name FROM lines
), c AS (
  SELECT customer_id, column_name, value, count(*) AS cnt FROM s WHERE value IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, sum(cnt) OVER (PARTITION BY customer_id, column_name) AS total,
    row_number() OVER (PARTITION BY customer_id, column_name ORDER BY cnt DESC, value) AS top_rank,
    row_number() OVER (PARTITION BY customer_id, column_name ORDER BY cnt ASC, value) AS bottom_rank
  FROM c
)
SELECT t.customer_id, t.column_name, t.value AS top_value, CAST(t.cnt AS BIGINT) AS top_count,
  t.cnt / t.total AS top_share, b.value AS bottom_value, CAST(b.cnt AS BIGINT) AS bottom_count,
  b.cnt / b.total AS bottom_share
FROM r t JOIN r b ON t.customer_id = b.customer_id AND t.column_name = b.column_name
WHERE t.top_rank = 1 AND b.bottom_rank = 1"""

CUSTOMER_VALUE_SUMMARY_SQL = LINES_CTE + """
, m AS (SELECT customer_id, date_trunc('month', order_date) AS mo, sum(coalesce(shipped_sold_amt, 0)) AS s
        FROM lines GROUP BY 1, 2),
o AS (SELECT customer_id, order_key, sum(coalesce(shipped_sold_amt, 0)) AS s FROM lines GROUP BY 1, 2),
g AS (SELECT customer_id,
        avg(CASE WHEN shipped_sold_amt <> 0 THEN CAST(shipped_sold_amt - coalesce(shipped_cost_amt, 0) AS DOUBLE)
                 / CAST(shipped_sold_amt AS DOUBLE) END) AS avg_gross_margin
      FROM lines GROUP BY 1)
SELECT g.customer_id,
  (SELECT avg(CAST(s AS DOUBLE)) FROM m WHERE m.customer_id = g.customer_id) AS avg_monthly_spend,
  (SELECT avg(CAST(s AS DOUBLE)) FROM o WHERE o.customer_id = g.customer_id) AS avg_order_value,
  g.avg_gross_margin
FROM g"""

CUSTOMER_DEMOGRAPHICS_SQL = LINES_CTE + """
, p AS (SELECT customer_id, max(birth_date) AS b, max(card_open_date) AS op, max(card_close_date) AS cl
        FROM lines GROUP BY 1)
SELECT customer_id, CAST(floor((DATE '2018-06-30' - b) / 365) AS INTEGER) AS age,
  CASE WHEN op IS NULL THEN 'No' WHEN cl IS NOT NULL THEN 'Closed' ELSE 'Current' END AS card_status,
  CAST(floor((DATE '2018-06-30' - op) / 365) AS INTEGER) AS card_years
FROM p"""

DISTINCT_DOMAINS_SQL = LINES_CTE + """
SELECT 'customer' AS domain, CAST(customer_id AS VARCHAR) AS value, count(*) AS n_lines FROM lines GROUP BY 1, 2
UNION ALL SELECT 'department', department_name, count(*) FROM lines GROUP BY 1, 2
UNION ALL SELECT 'order_date', strftime(order_date, '%Y-%m-%d'), count(*) FROM lines GROUP BY 1, 2"""

FIRST_CUSTOMERS_SQL = LINES_CTE + """
, e AS (SELECT DISTINCT customer_id FROM lines
        WHERE is_emailable AND department_name IN ('Knit Tops', 'Woven Shirts', 'Dresses', 'Pants')
        ORDER BY customer_id LIMIT 3000)
SELECT customer_id, count(*) AS n_lines, min(order_date) AS first_date, max(order_date) AS last_date
FROM lines WHERE customer_id IN (SELECT customer_id FROM e) GROUP BY 1"""

ACTIVE_IN_ALL_YEARS_SQL = LINES_CTE + """
, y AS (SELECT min(year(order_date)) AS y0, max(year(order_date)) AS y1 FROM lines),
c AS (SELECT customer_id, count(DISTINCT year(order_date)) AS n_years, count(*) AS n_lines FROM lines GROUP BY 1)
SELECT customer_id, CAST(n_years AS INTEGER) AS n_years, n_lines FROM c, y WHERE n_years = y1 - y0 + 1"""

CLEAN_ORDER_LINES_REPORT_SQL = """WITH v AS (SELECT * FROM order_lines WHERE regexp_full_match(ilink, '[0-9]+'))
SELECT (SELECT count(*) FROM order_lines) AS raw_rows,
  (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM v) AS invalid_customer,
  (SELECT count(*) FROM v) - (SELECT count(*) FROM (SELECT DISTINCT * FROM v)) AS duplicates,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM v)) AS clean_rows"""
