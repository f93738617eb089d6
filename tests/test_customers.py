"""Customer summaries against DuckDB SQL over the raw tables."""

from __future__ import annotations

from decimal import Decimal

import pytest

from retailcast.jobs import customers as J
from retailcast.sources.order_lines import clean_lines
from tests.oracle import assert_same, duckdb_frame

CASES = [
    ("department_purchase_stats", J.DEPARTMENT_PURCHASE_STATS_SQL),
    ("end_use_purchase_stats", J.END_USE_PURCHASE_STATS_SQL),
    ("item_means", J.ITEM_MEANS_SQL),
    ("category_extremes", J.CATEGORY_EXTREMES_SQL),
    ("customer_value_summary", J.CUSTOMER_VALUE_SUMMARY_SQL),
    ("customer_demographics", J.CUSTOMER_DEMOGRAPHICS_SQL),
    ("distinct_domains", J.DISTINCT_DOMAINS_SQL),
    ("first_customers", J.FIRST_CUSTOMERS_SQL),
    ("active_in_all_years", J.ACTIVE_IN_ALL_YEARS_SQL),
    ("clean_order_lines", J.CLEAN_ORDER_LINES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(J, name)(spark, sf001), duckdb_frame(sf001, sql), rel=1e-9, abs_=1e-9)


def test_clean_report_counts(spark, sf001):
    rep = J.clean_order_lines_report(spark, sf001).first()
    assert rep.raw_rows == rep.invalid_customer + rep.duplicates + rep.clean_rows
    assert rep.duplicates > 0


def test_clean_report(spark, sf001):
    assert_same(J.clean_order_lines_report(spark, sf001), duckdb_frame(sf001, J.CLEAN_ORDER_LINES_REPORT_SQL))


def test_chosen_columns_keep_every_distinct_line(spark, sf0001):
    """Made-up lines that differ only outside the chosen columns, or in where a NULL stands."""
    schema = J.raw_lines(spark, sf0001).schema
    base = dict.fromkeys(schema.names) | {"ilink": "42", "order_key": 1}
    one = Decimal("1.00")
    changed = [{}, {}, {"ilink": "042"}, {"class_name": "a"}, {"styletypedesc": "a"}, {"discount": one}, {"markdown": one}, {"ilink": ""}]
    raw = spark.createDataFrame([tuple((base | c).values()) for c in changed], schema)
    got = clean_lines(raw, ["customer_id", "order_key"])
    assert got.collect() == [(42, 1)] * 6 and clean_lines(raw).count() == 6
