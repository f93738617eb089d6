"""Sources, sinks, column helpers and sampling operators on small made-up
rows, checked by round trips and by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailcast.functions.columns import date_slice, normalized_name, pair_key, split_pair_key
from retailcast.plans import profiling, sampling


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="retailcast-blocks-")


def test_date_slices(spark):
    days = spark.createDataFrame([(dt.date(2018, 1, d),) for d in (1, 2, 3)], "d date")
    a, b = dt.date(2018, 1, 1), dt.date(2018, 1, 3)

    def pick(closed):
        return sorted(r.d.day for r in days.filter(date_slice("d", a, b, closed)).collect())

    assert pick("left") == [1, 2] and pick("both") == [1, 2, 3] and pick("neither") == [2]
    with pytest.raises(ValueError):
        date_slice("d", a, b, "right")


def test_pair_keys_and_names(spark):
    df = spark.createDataFrame([(42, "Knit Tops")], "c bigint, d string")
    row = df.select(pair_key("c", "d").alias("k")).select("k", split_pair_key("k").alias("parts")).first()
    assert row.k == "42:Knit Tops" and row.parts == ["42", "Knit Tops"]
    assert normalized_name("End Use_DESC", "_2017") == "end_use_2017"
    assert normalized_name("PAY_TYPE_CD") == "pay_type"
    clash = spark.createDataFrame([(1, 2)], "price_cd int, PRICE int")
    with pytest.raises(ValueError):
        profiling.normalize_names(clash)


def test_sample_customers(spark):
    rows = [(c, d) for c in range(1, 41) for d in range(c % 3 + 1)] + [(None, 0)]
    lines = spark.createDataFrame(rows, "customer_id bigint, k int")
    a = sampling.sample_customers(lines, 10, 5)
    b = sampling.sample_customers(lines.repartition(7), 10, 5)
    ids = sorted({r.customer_id for r in a.collect()})
    assert len(ids) == 10 and ids == sorted({r.customer_id for r in b.collect()})
    # Whole histories: every line of a drawn customer is kept.
    per = {c: sum(1 for x, _ in rows if x == c) for c in ids}
    assert a.count() == sum(per.values())
    assert sampling.sample_customers(lines, 100, 5).count() == len(rows) - 1


def test_holdout_and_shuffle(spark):
    everyone = spark.createDataFrame([(i,) for i in range(10)] + [(3,)], "customer_id bigint")
    train = spark.createDataFrame([(i,) for i in range(0, 10, 2)], "customer_id bigint")
    assert sorted(r.customer_id for r in sampling.holdout_customers(everyone, train).collect()) == [1, 3, 5, 7, 9]
    df = spark.createDataFrame([(i, i * 2) for i in range(50)], "k int, v int")
    one = [r.k for r in sampling.shuffle_rows(df, ["k"], 9).collect()]
    two = [r.k for r in sampling.shuffle_rows(df.repartition(5), ["k"], 9).collect()]
    assert one == two and sorted(one) == list(range(50)) and one != list(range(50))


def test_zscores_and_all_zero(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0, 0), (2, 2.0, 5.0, 0), (3, 6.0, 5.0, 2), (4, None, 5.0, 0)],
                               "id int, x double, c double, z int")
    got = {r.id: r for r in profiling.zscores(df, ["x", "c"]).collect()}
    xs = np.array([1.0, 2.0, 6.0])
    expected = (xs - xs.mean()) / xs.std()
    assert [got[i].x for i in (1, 2, 3)] == pytest.approx(list(expected))
    assert got[4].x is None and {got[i].c for i in (1, 2, 3, 4)} == {0.0}
    kept = profiling.drop_all_zero(df.select("id", "z", F.lit(0).alias("w")), ["z", "w"])
    assert [r.id for r in kept.collect()] == [3]
