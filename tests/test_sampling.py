"""Class balance, balancing and splits: SQL where exact, laws otherwise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from retailcast.jobs import ingest, propensity
from retailcast.jobs import sampling as J
from retailcast.plans import sampling as S
from tests.oracle import assert_same, duckdb_frame

CASES = [
    ("split_by_customer_rows", J.SPLIT_BY_CUSTOMER_ROWS_SQL),
    ("split_by_customer", J.SPLIT_BY_CUSTOMER_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, sql):
    assert_same(getattr(J, name)(spark, sf001), duckdb_frame(sf001, sql))


def test_class_balance_brute_force(spark, sf0001):
    got = {r.department_name: (r.n_rows, r.n_positive) for r in J.class_balance(spark, sf0001).collect()}
    pdf = propensity.training_samples(spark, sf0001).select("department_name", "outcome").toPandas()
    want = {d: (len(g), int(g.outcome.sum())) for d, g in pdf.groupby("department_name")}
    want[None] = (len(pdf), int(pdf.outcome.sum()))
    assert got == want


def test_downsample_majority_laws(spark, sf0001):
    samples = propensity.training_samples(spark, sf0001).select("customer_id", "department_name", "ref_date", "outcome")
    n1 = samples.filter("outcome = 1").count()
    n0 = samples.filter("outcome = 0").count()
    minority = 1 if n1 <= n0 else 0
    a = S.downsample_majority(samples, J.SAMPLE_KEYS, 5)
    b = S.downsample_majority(samples.repartition(7), J.SAMPLE_KEYS, 5)
    assert sorted(a.collect()) == sorted(b.collect())
    kept_min = a.filter(F.col("outcome") == minority).count()
    kept_maj = a.filter(F.col("outcome") != minority).count()
    assert kept_min == min(n0, n1)
    assert abs(kept_maj - kept_min) <= 0.05 * kept_min + 50


def test_balance_classes_exact(spark, sf001):
    samples = ingest.read_sample_records(spark, sf001)
    n = min(samples.filter("outcome = 0").count(), samples.filter("outcome = 1").count())
    got = S.balance_classes(samples, J.RECORD_KEYS, 11)
    rows = got.select("shard", "line_no", "outcome").collect()
    assert len(rows) == 2 * n == len({(r.shard, r.line_no) for r in rows})
    assert sum(r.outcome for r in rows) == n
    again = S.balance_classes(samples.repartition(3), J.RECORD_KEYS, 11).select("shard", "line_no", "outcome")
    assert sorted(rows) == sorted(again.collect())


def test_split_random_share_and_repeat(spark, sf01):
    a = J.split_random(spark, sf01)
    rows = a.collect()
    share = sum(r.side == "test" for r in rows) / len(rows)
    assert len(rows) >= 5000 and abs(share - 0.2) <= 0.02
    assert sorted(rows) == sorted(J.split_random(spark, sf01).collect())


def test_splits_share_no_customer(spark, sf001):
    got = J.split_by_customer_rows(spark, sf001)
    sides = got.groupBy("ilink").agg(F.count_distinct("side").alias("n")).filter("n > 1").count()
    assert sides == 0
