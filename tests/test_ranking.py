"""Exact global positions and running sums against pandas, on random rows
with NULL groups, NULL values, repeated sort keys and varying partitions."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from retailcast.operators.ranking import global_positions

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 5), st.one_of(st.none(), st.integers(-3, 9))),
    min_size=1, max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, partitions=st.integers(1, 6))
def test_positions_match_pandas(spark, rows, partitions):
    data = [(g, k, v, i) for i, (g, k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, k int, v bigint, id int")
    out = global_positions(df, [F.col("k").desc(), F.col("id").asc()], groups=["g"], sums=["v"],
                           partitions=partitions).toPandas()
    ref = pd.DataFrame(data, columns=["g", "k", "v", "id"])
    ref["gk"] = ref["g"].fillna("\u0000")
    ref["v0"] = pd.to_numeric(ref["v"]).fillna(0)
    ref = ref.sort_values(["gk", "k", "id"], ascending=[True, False, True])
    ref["pos"] = ref.groupby("gk").cumcount() + 1
    ref["cum_v"] = ref["v0"].groupby(ref["gk"]).cumsum()
    ref["group_rows"] = ref.groupby("gk")["id"].transform("count")
    ref["group_v"] = ref["v0"].groupby(ref["gk"]).transform("sum")
    got = out.set_index("id").sort_index()
    want = ref.set_index("id").sort_index()
    assert len(got) == len(want)
    assert (got["pos"].to_numpy() == want["pos"].to_numpy()).all()
    assert (got["group_rows"].to_numpy() == want["group_rows"].to_numpy()).all()
    assert (got["cum_v"].to_numpy() == want["cum_v"].to_numpy()).all()
    assert (got["group_v"].to_numpy() == want["group_v"].to_numpy()).all()
