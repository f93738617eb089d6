"""Shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash inside each source and ranked there, from 0. The
fractional rank ``(rank + offset) / rows of the source`` spreads every source
evenly over 0..1, so after sorting all rows by it, any stretch has the
corpus's proportions; equal cuts make the shards. Each source has
its own offset, from 0 to 1: with a fixed one, all sources of a single row would meet in one shard.

Neither ranking puts a source, or the table, into one task: rows are dealt
into narrow ranges of the value that orders them, ranked inside their range,
and shifted by the number of rows in earlier ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailcast.llm.tables import fraction

#: Offsets of the sources go up by this and start again at 1, which spreads any number of them evenly.
GOLDEN = 0.6180339887498949
#: Mean number of rows in one range of the order, which one task sorts at a time.
RANGE_ROWS = 5_000


def ranked(df: DataFrame, unit: Column, order: Sequence[Column], ranges: int, group: str | None = None) -> DataFrame:
    """Adds ``_rank`` (from 0) of each row in its group, by ``order``.

    ``unit`` is the leading order value, in [0, 1); ``ranges`` is the number
    of ranges it is cut into. Rows that tie in all of ``order`` are ranked in
    any order.
    """
    keys = ([group] if group else []) + ["_range"]
    cut = df.withColumn("_range", F.least(F.floor(unit * ranges), F.lit(ranges - 1)))
    earlier = Window.partitionBy(*([group] if group else [])).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    starts = starts.select(*keys, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    inside = cut.withColumn("_inside", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)
    return inside.join(starts, keys).withColumn("_rank", F.col("_start") + F.col("_inside")).drop("_range", "_start", "_inside")


def interleave(df: DataFrame, shards: int, source: str = "source", key: Sequence[str] = ("doc_id",), seed: int = 0) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0).

    Shards differ by at most one row, and each holds every source in
    proportion. The result depends only on the rows, ``key`` and ``seed``, not
    on partitioning. A null source is a source of its own; rows with equal
    keys (repeated rows) may swap places with each other. Columns of ``df``
    travel with the rows, so drop those that are not needed. ``df`` is read
    several times: pass a saved or cheap one. An empty table gives an empty
    result.
    """
    total = df.count()
    ranges = max(1, -(-total // RANGE_ROWS))
    names = df.columns
    order = [F.col(f"`{k}`") for k in key]
    keyed = df.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("_row"),
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("_source"),
        fraction(F.lit(seed), *order).alias("_unit"),
        F.struct(*order).alias("_key"),
    )
    sizes = keyed.groupBy("_source").agg(F.count(F.lit(1)).alias("_of"))
    by_hash = fraction(F.lit(seed), F.col("_source"))
    sizes = ranked(sizes, by_hash, [by_hash, F.col("_source")], ranges).select("_source", "_of", (F.col("_rank") * GOLDEN % 1).alias("_offset"))
    shuffled = ranked(keyed, F.col("_unit"), [F.col("_unit"), F.col("_key")], ranges, "_source").join(sizes, "_source")
    spread = shuffled.withColumn("_place", (F.col("_rank") + F.col("_offset")) / F.col("_of")).drop("_rank", "_of", "_offset")
    tie = F.xxhash64(F.lit(seed), F.col("_source"))
    placed = ranked(spread, F.col("_place"), [F.col("_place"), tie, F.col("_source"), F.col("_unit"), F.col("_key")], ranges)
    shard = F.floor(F.col("_rank") * shards / F.lit(max(1, total)))
    return placed.withColumn("shard", shard.cast("int")).select(
        *[F.col(f"_row.`{c}`") for c in names],
        "shard",
        (F.col("_rank") - F.ceil(F.col("shard") * F.lit(float(total)) / shards)).cast("long").alias("slot"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes one folder per shard under ``path``, its rows in slot order.

    Rows are dealt by shard and slot range, so a shard is written by several
    tasks when it is large.
    """
    (
        sharded.repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
