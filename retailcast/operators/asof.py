"""As-of join: attach to each left row the latest earlier right row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_on: str,
    right_on: str,
    strict: bool = True,
    how: str = "inner",
) -> DataFrame:
    """For each left row, the right row with the same ``by`` keys and the
    latest ``right_on`` before ``left_on`` (``<`` when strict, else ``<=``).

    No tolerance. With ``how="inner"`` left rows without a match are dropped;
    with ``"left"`` they keep NULL right columns.

    The two sides are stacked and scanned once per key in ``right_on`` order
    with a running ``last`` that ignores NULLs, so the cost is linear in the
    rows of a key rather than quadratic as with a range join. Each key is one
    window partition, so ``right`` should hold one row per key and date (the
    caller pre-aggregates it); a key then holds at most one row per date plus
    its left rows.
    """
    by = list(by)
    payload_cols = [c for c in right.columns if c not in by]
    payload = F.struct(*[F.col(c) for c in payload_cols]).alias("_payload")
    # At equal dates a strict join must not see the right row: order left first.
    left_rank, right_rank = (0, 1) if strict else (1, 0)
    lcols = [c for c in left.columns if c not in by]
    left_struct = F.struct(*[F.col(c) for c in lcols])
    payload_type = right.select(payload).schema[0].dataType
    left_type = left.select(left_struct).schema[0].dataType
    stacked = left.select(
        *by,
        F.col(left_on).alias("_on"),
        F.lit(left_rank).alias("_side"),
        left_struct.alias("_left"),
        F.lit(None).cast(payload_type).alias("_payload"),
    ).unionByName(
        right.select(
            *by,
            F.col(right_on).alias("_on"),
            F.lit(right_rank).alias("_side"),
            F.lit(None).cast(left_type).alias("_left"),
            payload,
        )
    )
    w = Window.partitionBy(*by).orderBy("_on", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = stacked.withColumn("_match", F.last("_payload", ignorenulls=True).over(w)).filter(
        F.col("_side") == left_rank
    )
    if how == "inner":
        matched = matched.filter(F.col("_match").isNotNull())
    elif how != "left":
        raise ValueError(f"unsupported join type {how!r}")
    return matched.select(
        *by,
        *[F.col(f"_left.{c}").alias(c) for c in lcols],
        *[F.col(f"_match.{c}").alias(c) for c in payload_cols],
    )
