"""Exact global positions and running sums without a single-task window.

``Window.partitionBy(department).orderBy(score)`` puts a whole department in
one task, and an unpartitioned window puts the whole table there. When there
are few groups (departments, a scope) but many rows, this helper instead:

1. range-partitions the rows on (groups, order keys), so a large group is
   spread over many tasks with balanced sizes;
2. numbers the rows and accumulates the sums inside each task (Arrow
   batches through pandas, in sorted order);
3. checkpoints that result, so the numbering cannot change between passes;
4. adds per-(task, group) offsets: a table with at most one row per task
   and group, broadcast when it is small (its size is counted first) and
   joined normally otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailcast.session import checkpoint_root

#: Largest offset table that is broadcast; above this a shuffle join is used.
BROADCAST_ROWS = 200_000


def _local_numbering(groups: list[str], sums: list[str]):
    # Everything the task needs is defined in here, so the function ships to
    # the Python workers by value and does not need this package installed.
    def _same_key(a: tuple, b: tuple) -> bool:
        import pandas as pd

        return all((pd.isna(x) and pd.isna(y)) or x == y for x, y in zip(a, b))

    def _eq(series, value):
        import pandas as pd

        if pd.isna(value):
            return series.isna().to_numpy()
        return (series == value).fillna(False).to_numpy()

    def run(batches):
        import numpy as np
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        prev_key = None
        carry_pos = 0
        carry = {c: 0 for c in sums}
        for pdf in batches:
            if pdf.empty:
                continue
            if groups:
                g = pdf.groupby(groups, sort=False, dropna=False)
                pos = g.cumcount().to_numpy().astype("int64")
                filled = pdf[sums].fillna(0)
                cums = {
                    c: filled[c].groupby([pdf[k] for k in groups], sort=False, dropna=False).cumsum().to_numpy()
                    for c in sums
                }
                first_key = tuple(pdf.iloc[0][groups].tolist())
                last_key = tuple(pdf.iloc[-1][groups].tolist())
                if prev_key is not None and _same_key(first_key, prev_key):
                    mask = np.ones(len(pdf), dtype=bool)
                    for col, val in zip(groups, first_key):
                        mask &= _eq(pdf[col], val)
                    pos = pos + np.where(mask, carry_pos, 0)
                    for c in sums:
                        cums[c] = cums[c] + np.where(mask, carry[c], 0)
                mask_last = np.ones(len(pdf), dtype=bool)
                for col, val in zip(groups, last_key):
                    mask_last &= _eq(pdf[col], val)
                idx_last = len(pdf) - 1
                carry_pos = int(pos[idx_last]) + 1
                carry = {c: cums[c][idx_last] for c in sums}
                prev_key = last_key
            else:
                pos = np.arange(len(pdf), dtype="int64") + carry_pos
                cums = {c: pdf[c].fillna(0).cumsum().to_numpy() + carry[c] for c in sums}
                carry_pos = int(pos[-1]) + 1
                carry = {c: cums[c][-1] for c in sums}
            out = pdf.copy()
            out["_pid"] = np.int32(pid)
            out["_lpos"] = pos
            for c in sums:
                out[f"_lcum_{c}"] = cums[c]
            yield out

    return run


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    groups: Sequence[str] = (),
    sums: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``pos`` (1-based position within its group in ``order``),
    ``group_rows`` (rows in the group) and, for each column ``c`` of ``sums``,
    ``cum_c`` (running sum up to and including the row) and ``group_c``.

    ``order`` must be a total order (end it with unique keys) for the result
    to be deterministic. Sum columns are summed as numbers, NULL as 0.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    groups, sums = list(groups), list(sums)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_order = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    prepared = df
    for c in sums:
        if not isinstance(df.schema[c].dataType, (T.LongType, T.IntegerType, T.DoubleType)):
            prepared = prepared.withColumn(c, F.col(c).cast("double"))
    ordered = prepared.repartitionByRange(n, *key_order).sortWithinPartitions(*key_order)
    schema = T.StructType(
        list(ordered.schema.fields)
        + [T.StructField("_pid", T.IntegerType()), T.StructField("_lpos", T.LongType())]
        + [
            T.StructField(
                f"_lcum_{c}",
                T.LongType() if isinstance(ordered.schema[c].dataType, (T.LongType, T.IntegerType)) else T.DoubleType(),
            )
            for c in sums
        ]
    )
    local = ordered.mapInPandas(_local_numbering(groups, sums), schema).checkpoint(eager=True)

    stats = local.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_cnt"), *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(f"_tot_{c}") for c in sums]
    )
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = stats.select(
        F.col("_pid").alias("_opid"),
        *[F.col(g).alias(f"_g_{g}") for g in groups],
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(whole).alias("group_rows"),
        *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums],
        *[F.sum(f"_tot_{c}").over(whole).alias(f"group_{c}") for c in sums],
    )
    small = offsets.count() <= BROADCAST_ROWS
    cond = local["_pid"] == offsets["_opid"]
    for g in groups:
        cond = cond & local[g].eqNullSafe(offsets[f"_g_{g}"])
    joined = local.join(F.broadcast(offsets) if small else offsets, cond, "inner")
    return joined.select(
        *[local[c] for c in df.columns],
        (offsets["_off"] + local["_lpos"] + 1).alias("pos"),
        offsets["group_rows"],
        *[(offsets[f"_off_{c}"] + local[f"_lcum_{c}"]).alias(f"cum_{c}") for c in sums],
        *[offsets[f"group_{c}"] for c in sums],
    )
