"""Exploration jobs: category profiles and cross-tabs over the clean line
table, and correlations and a density grid of the yearly Pants buyers'
features against their next-period Pants lines."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from retailcast.jobs import panels
from retailcast.jobs.common import lines
from retailcast.jobs.customers import LINES_CTE
from retailcast.plans import profiling as P

#: Yearly buyer features correlated with each other and the target.
CORRELATED = ("n_lines", "sum_sold", "mean_sold", "sd_sold", "sum_discount", "next_count")
#: Bins per axis of the density grid.
GRID_BINS = 10


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.category_profile(lines(spark, data_dir, P.LINE_COLUMNS))


def category_pair_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.category_pair_profile(lines(spark, data_dir, P.LINE_COLUMNS))


def category_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers by payment code (rows) and channel D and R."""
    return P.crosstab(lines(spark, data_dir, P.LINE_COLUMNS), "pay_type_cd", "master_channel", ("D", "R"))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.correlation_matrix(panels.next_period_target(spark, data_dir), CORRELATED)


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pair_density(panels.next_period_target(spark, data_dir), "sum_sold", "next_count", GRID_BINS)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB).
# --------------------------------------------------------------------------


def _profile_part(col: str) -> str:
    blank = " AND end_use_desc <> ''" if col == "end_use_desc" else ""
    return (f"SELECT '{col}' AS column_name, {col} AS value, count(*) AS n_lines, "
            f"count(DISTINCT customer_id) AS n_customers FROM lines WHERE {col} IS NOT NULL{blank} GROUP BY {col}")


CATEGORY_PROFILE_SQL = LINES_CTE + f"""
, p AS ({" UNION ALL ".join(_profile_part(c) for c in P.PROFILE_COLUMNS)})
SELECT *, CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_lines DESC, value ASC) AS INTEGER) AS rank
FROM p"""


def _pair_part(a: str, b: str) -> str:
    return (f"SELECT '{a}' AS column_a, '{b}' AS column_b, {a} AS value_a, {b} AS value_b, count(*) AS n_lines, "
            f"count(DISTINCT customer_id) AS n_customers FROM lines WHERE {a} IS NOT NULL AND {b} IS NOT NULL "
            f"GROUP BY {a}, {b}")


CATEGORY_PAIR_PROFILE_SQL = LINES_CTE + f"""
, p AS ({" UNION ALL ".join(_pair_part(a, b) for a, b in combinations(P.PROFILE_COLUMNS, 2))})
SELECT *, CAST(round_even(n_lines / n_customers, 0) AS BIGINT) AS lines_per_customer FROM p"""

CATEGORY_CROSSTAB_SQL = LINES_CTE + """
, c AS (
  SELECT pay_type_cd, count(DISTINCT customer_id) FILTER (WHERE master_channel = 'D') AS d,
         count(DISTINCT customer_id) FILTER (WHERE master_channel = 'R') AS r
  FROM lines WHERE pay_type_cd IS NOT NULL GROUP BY 1
)
SELECT pay_type_cd, CASE WHEN d > 0 THEN d END AS d_customers, CASE WHEN r > 0 THEN r END AS r_customers
FROM c ORDER BY d_customers DESC NULLS LAST, pay_type_cd"""


def _corr_part(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) FILTER (WHERE {both}) AS n_pairs, "
            f"CASE WHEN count(*) FILTER (WHERE {both}) < 2 OR stddev_samp({a}) FILTER (WHERE {both}) = 0 "
            f"OR stddev_samp({b}) FILTER (WHERE {both}) = 0 THEN NULL "
            f"ELSE corr({a}::DOUBLE, {b}::DOUBLE) FILTER (WHERE {both}) END AS r FROM t")


FEATURE_CORRELATIONS_SQL = (
    panels.NEXT_PERIOD_TARGET_SQL.replace("\nSELECT b.customer_id", ", t AS (\nSELECT b.customer_id", 1)
    + ")\n" + " UNION ALL ".join(_corr_part(a, b) for a, b in combinations(CORRELATED, 2))
)

PAIR_DENSITY_SQL = (
    panels.NEXT_PERIOD_TARGET_SQL.replace("\nSELECT b.customer_id", ", t AS (\nSELECT b.customer_id", 1)
    + """),
m AS (SELECT min(sum_sold) AS x0, max(sum_sold) AS x1, min(next_count)::DOUBLE AS y0, max(next_count)::DOUBLE AS y1 FROM t),
g AS (
  SELECT CASE WHEN x1 = x0 THEN 0 ELSE least(9, floor(10.0 * (sum_sold - x0) / (x1 - x0))) END AS bx,
         CASE WHEN y1 = y0 THEN 0 ELSE least(9, floor(10.0 * (next_count::DOUBLE - y0) / (y1 - y0))) END AS by_
  FROM t, m
)
SELECT CAST(bx AS INTEGER) AS bin_x, CAST(by_ AS INTEGER) AS bin_y, count(*) AS n FROM g GROUP BY ALL"""
)
