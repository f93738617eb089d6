"""Rolling and monthly panels against naive range-join SQL in DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retailcast.jobs import panels as J
from retailcast.plans import panels as P
from tests.oracle import assert_same, duckdb_frame

CASES = [
    ("rolling_spend_stats", J.ROLLING_SPEND_STATS_SQL),
    ("rolling_department_stats", J.ROLLING_DEPARTMENT_STATS_SQL),
    ("bought_before_flags", J.BOUGHT_BEFORE_FLAGS_SQL),
    ("rolling_category_mix", J.ROLLING_CATEGORY_MIX_SQL),
    ("baseline_dataset", J.BASELINE_DATASET_SQL),
    ("monthly_spend_stats", J.MONTHLY_SPEND_STATS_SQL),
    ("monthly_category_mix", J.MONTHLY_CATEGORY_MIX_SQL),
    ("monthly_dataset", J.MONTHLY_DATASET_SQL),
    ("split_by_period", J.SPLIT_BY_PERIOD_SQL),
    ("next_period_target", J.NEXT_PERIOD_TARGET_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(J, name)(spark, sf001), duckdb_frame(sf001, sql), rel=1e-8, abs_=1e-8)


def test_impute_uses_training_means_only(spark, sf001):
    got = J.impute_training_means(spark, sf001)
    raw = J.baseline_rows(spark, sf001).select("customer_id", "ref_date", *J.IMPUTED)
    pdf = got.select("customer_id", "ref_date", "side", *J.IMPUTED).toPandas().merge(
        raw.toPandas(), on=["customer_id", "ref_date"], suffixes=("", "_raw")
    )
    assert len(pdf) == raw.count() == got.count()
    train = pdf[pdf.side == "train"]
    for c in J.IMPUTED:
        mean = train[c + "_raw"].dropna().mean()
        missing = pdf[pdf[c + "_raw"].isna()]
        assert missing[c].sub(mean).abs().max() < 1e-9 if len(missing) else True
        present = pdf[pdf[c + "_raw"].notna()]
        assert (present[c] - present[c + "_raw"]).abs().max() < 1e-12
    assert got.filter(F.col("side").isNull()).count() == 0


def test_monthly_dropped_count(spark, sf001):
    assert_same(J.monthly_dataset_dropped(spark, sf001), duckdb_frame(sf001, J.MONTHLY_DATASET_DROPPED_SQL))


@pytest.mark.parametrize("name,sql", [CASES[1], CASES[4]], ids=[CASES[1][0], CASES[4][0]])
def test_more_lines_are_dealt_into_more_tasks(spark, sf0001, monkeypatch, name, sql):
    monkeypatch.setattr(P, "LINES_PER_TASK", 20)
    job = {"baseline_dataset": J.baseline_rows}.get(name, getattr(J, name))
    got = job(spark, sf0001)
    refs = J.order_dates(spark, sf0001, J.ROLLING.start, J.ROLLING.end)
    n_lines = refs.agg(F.sum("n_lines")).first()[0]
    assert n_lines > 8 * 20
    assert got.rdd.getNumPartitions() == -(-n_lines // 20)
    assert_same(got, duckdb_frame(sf0001, sql), rel=1e-8, abs_=1e-8)
