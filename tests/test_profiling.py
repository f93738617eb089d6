"""Profiles, cross-tab, correlations and density grid against DuckDB and by hand."""

from __future__ import annotations

import numpy as np
import pytest

from retailcast.jobs import profiling as J
from retailcast.plans import profiling as P
from tests.oracle import assert_same, duckdb_frame

CASES = [
    ("category_profile", J.CATEGORY_PROFILE_SQL, False),
    ("category_pair_profile", J.CATEGORY_PAIR_PROFILE_SQL, False),
    ("category_crosstab", J.CATEGORY_CROSSTAB_SQL, True),
    ("feature_correlations", J.FEATURE_CORRELATIONS_SQL, False),
    ("pair_density", J.PAIR_DENSITY_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql, ordered):
    assert_same(getattr(J, name)(spark, sf001), duckdb_frame(sf001, sql), rel=1e-9, abs_=1e-9, ordered=ordered)


def test_correlation_pairwise_complete(spark):
    rows = [(1.0, 2.0, 5.0, None), (2.0, 4.1, 5.0, 1.0), (3.0, None, 5.0, 2.0), (4.0, 7.9, 5.0, None),
            (5.0, 10.2, 5.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = {(r.column_a, r.column_b): r for r in P.correlation_matrix(df, ["a", "b", "c", "d"]).collect()}
    ab = got[("a", "b")]
    assert ab.n_pairs == 4
    assert ab.r == pytest.approx(np.corrcoef([1, 2, 4, 5], [2.0, 4.1, 7.9, 10.2])[0, 1])
    # A constant column has no correlation; two complete rows give +-1.
    assert got[("a", "c")].r is None and got[("a", "c")].n_pairs == 5
    assert got[("a", "d")].n_pairs == 2 and got[("a", "d")].r == pytest.approx(1.0)
    assert got[("b", "d")].n_pairs == 1 and got[("b", "d")].r is None


def test_density_edges(spark):
    df = spark.createDataFrame([(0.0, 1), (10.0, 1), (9.99, 1), (5.0, 1)], "x double, y long")
    got = sorted(tuple(r) for r in P.pair_density(df, "x", "y", 10).collect())
    # The maximum falls in the last bin; a constant axis is all bin 0.
    assert got == [(0, 0, 1), (5, 0, 1), (9, 0, 2)]
