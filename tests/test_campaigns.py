"""The production run and the comparison of department picks."""

from __future__ import annotations

import pytest
from retailcast.jobs import propensity as J
from tests.oracle import assert_same, duckdb_frame


def test_late_line_effect_matches_sql(spark, sf0001):
    got = J.late_line_effect(spark, sf0001)
    assert_same(got, duckdb_frame(sf0001, J.LATE_LINE_EFFECT_SQL), rel=1e-8, abs_=1e-8)
    orders = got.filter("feature = 'num_past_orders'").first()
    assert orders.n_changed > 0 and orders.mean_seen < orders.mean_final
