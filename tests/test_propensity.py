"""Point-in-time features against naive range-join SQL in DuckDB."""

from __future__ import annotations

import pytest

from retailcast.jobs import propensity as J
from tests.oracle import assert_same, duckdb_frame

CASES = [
    ("reference_dates", J.REFERENCE_DATES_SQL),
    ("date_extent", J.DATE_EXTENT_SQL),
    ("eligible_spine", J.ELIGIBLE_SPINE_SQL),
    ("lookback_amounts", J.LOOKBACK_AMOUNTS_SQL),
    ("recency_features", J.RECENCY_FEATURES_SQL),
    ("frequency_features", J.FREQUENCY_FEATURES_SQL),
    ("age_at_reference", J.AGE_AT_REFERENCE_SQL),
    ("history_flags", J.HISTORY_FLAGS_SQL),
    ("purchase_cadence", J.PURCHASE_CADENCE_SQL),
    ("purchase_labels", J.PURCHASE_LABELS_SQL),
    ("order_date_lists", J.ORDER_DATE_LISTS_SQL),
    ("department_daily_mix", J.DEPARTMENT_DAILY_MIX_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(J, name)(spark, sf001), duckdb_frame(sf001, sql), rel=1e-9, abs_=1e-9)
