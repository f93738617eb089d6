"""Declared features: against SQL, and one more entry at a time."""

from __future__ import annotations

from dataclasses import replace

import pytest

from retailcast.jobs import propensity as J
from retailcast.jobs.common import lines
from retailcast.plans import features
from retailcast.plans import propensity as P
from tests.oracle import assert_same, duckdb_frame


def test_declared_features_match_sql(spark, sf0001):
    assert_same(J.declared_features(spark, sf0001), duckdb_frame(sf0001, J.DECLARED_FEATURES_SQL), rel=1e-8, abs_=1e-8)


def test_one_more_entry_adds_its_column_and_changes_no_other(spark, sf0001):
    few = features.declare(["margin"], ["avg"], ["customer", "department"])
    more = [
        *few,
        features.Feature("discount_plus", "sum", "customer_department", default=-1.0),
        features.Feature("cash", "share", "customer", of=("pay_type_cd", ("CASH",))),
    ]
    ls = lines(spark, sf0001, features.line_columns(more))
    before, after = (features.feature_table(ls, J.TRAIN_RUN, x) for x in (few, more))
    assert set(after.columns) - set(before.columns) == {"sum_past_discount_plus_in_department", "pct_past_cash"}
    a, b = (df.select(before.columns).toPandas().sort_values(list(P.KEYS), ignore_index=True) for df in (before, after))
    assert a.equals(b)
    bounds = after.selectExpr("min(sum_past_discount_plus_in_department)", "min(pct_past_cash)", "max(pct_past_cash)").first()
    assert bounds[0] == -1.0 and bounds[1] == 0.0 and 0.0 < bounds[2] <= 1.0


def test_a_run_with_one_more_measure_has_four_more_columns(spark, sf0001):
    run = replace(J.TRAIN_RUN, measures=(*J.TRAIN_RUN.measures, "margin"))
    ls = lines(spark, sf0001, [*P.LINE_COLUMNS, "margin"])
    before, after = P.training_samples(ls, J.TRAIN_RUN), P.training_samples(ls, run)
    assert len(before.columns) == 3 + 1 + 61
    assert set(after.columns) - set(before.columns) == {f"{f}_past_margin{s}" for f in ("sum", "avg") for s in ("", "_in_department")}


@pytest.mark.parametrize("wrong", [("margin", "median", "customer"), ("margin", "sum", "shop"), ("margin", "share", "customer")])
def test_unknown_declarations_are_refused(wrong):
    with pytest.raises(ValueError):
        features.Feature(*wrong)


def test_features_declared_twice_are_refused(spark, sf0001):
    with pytest.raises(ValueError, match="declared twice"):
        features.feature_table(lines(spark, sf0001), J.TRAIN_RUN, features.declare(["margin", "margin"], ["sum"], ["customer"]))
