"""Incremental loading of order lines by load day.

Lines arrive in daily loads (the calendar day of ``loaded_at``); a line
that reaches the warehouse weeks late belongs to its late load day. Each
load is cleaned with the rules of ``clean_lines`` and appended to a line
table partitioned by load day, and a small log records which days are done.

Why reruns never duplicate or lose a line: identical lines share their
``loaded_at`` and so their load day, so a day's new rows are its cleaned
lines minus the rows already in that day's partition (all columns compared,
NULL equal to NULL). Re-running a day therefore adds nothing, and a crash
before the log is written only makes the next run repeat a harmless day.
Spark commits a write job as a whole, so a lost executor never leaves a
half-written day behind. Only the pending days' partitions are read back,
so the work per day does not grow with the table.

The log also holds the number and a hash of the raw lines that a day had when it
was loaded. A day with other lines by now is loaded again, so the rest of a
load that arrived in parts is never lost, even if it replaces as many lines.

All pending days are committed in one Spark job, so a backlog costs one pass
over the lines: days are independent, and the result is the same as running
them one by one. ``stream_load_days`` applies the same step to files landing
in a folder with Structured Streaming.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailcast.functions.columns import customer_number
from retailcast.sources.order_lines import RAW_COLUMNS, clean_columns, fingerprint

LOG_SCHEMA = T.StructType(
    [
        T.StructField("load_day", T.DateType()),
        T.StructField("rows_seen", T.LongType()),
        T.StructField("rows_hash", T.LongType()),
        T.StructField("rows_added", T.LongType()),
        T.StructField("committed_at", T.TimestampNTZType()),
    ]
)


def table_columns() -> list[str]:
    """Columns of the incremental line table: the clean columns, the raw
    customer text (so lines differing only in its padding stay distinct, as
    in ``clean_lines``), and the load day partition."""
    return clean_columns() + ["ilink", "load_day"]


def load_day() -> Column:
    """Calendar day of ``loaded_at``."""
    return F.to_date(F.col("loaded_at")).alias("load_day")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class LoadLog:
    """A line table and the log of the load days it holds, under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table_path = f"{root}/lines"
        self.log_path = f"{root}/load_log"

    def done_days(self) -> dict[dt.date, tuple[int, int]]:
        """Loaded days with the number and hash of the raw lines that their latest run saw."""
        if not _exists(self.spark, self.log_path):
            return {}
        runs = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        latest = runs.groupBy("load_day").agg(F.max_by(F.struct("rows_seen", "rows_hash"), "committed_at").alias("seen"))
        return {r.load_day: tuple(r.seen) for r in latest.collect()}

    def record(self, days: Sequence[dt.date], seen: dict[dt.date, tuple[int, int]], added: dict[dt.date, int]) -> None:
        rows = [(d, *seen.get(d, (0, 0)), int(added.get(d, 0)), dt.datetime.now()) for d in days]
        self.spark.createDataFrame(rows, LOG_SCHEMA).write.mode("append").parquet(self.log_path)

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path)


def table_rows(raw: DataFrame) -> DataFrame:
    """Rows of the line table for raw lines: the rules of ``clean_lines``
    (distinct raw lines with an all-digit customer), plus the raw customer
    text and the load day."""
    deduped = raw.select(*RAW_COLUMNS).filter(customer_number("ilink").isNotNull()).dropDuplicates()
    return deduped.select(
        customer_number("ilink").alias("customer_id"),
        *[c for c in RAW_COLUMNS if c not in ("ilink", "is_emailable_ind")],
        F.coalesce(F.col("is_emailable_ind") == "Y", F.lit(False)).alias("is_emailable"),
        "ilink",
        load_day(),
    ).select(*table_columns())


def day_contents(raw: DataFrame) -> dict[dt.date, tuple[int, int]]:
    """Number and hash of the raw lines per load day: a calendar, a few hundred values per year.

    The hash doesn't depend on the order of the lines. It sums 31 bits of each line's fingerprint, which can't
    overflow, and combines all bits.
    """
    one, other = fingerprint()
    rows = raw.select(load_day(), one.alias("_one"), other.alias("_other")).filter(F.col("load_day").isNotNull())
    total = F.sum(F.pmod("_one", F.lit(1 << 31)))
    found = rows.groupBy("load_day").agg(F.count(F.lit(1)).alias("n"), F.xxhash64(total, F.bit_xor("_other")).alias("hash"))
    return {r.load_day: (r.n, r.hash) for r in found.collect()}


def pending_days(raw: DataFrame, log: LoadLog) -> list[dt.date]:
    """Load days of ``raw`` that were never loaded, or had other
    lines when they were, in calendar order."""
    done = log.done_days()
    return sorted(d for d, lines in day_contents(raw).items() if done.get(d) != lines)


def _of_days(raw: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Lines of ``days``; the range on ``loaded_at`` itself reaches the scan."""
    first, end = min(days), max(days) + dt.timedelta(days=1)
    near = F.col("loaded_at").between(F.lit(first).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))
    return raw.filter(near & load_day().isin(list(days)))


def new_rows(raw: DataFrame, log: LoadLog, days: Sequence[dt.date]) -> DataFrame:
    """Cleaned lines of ``days`` that the table does not hold yet."""
    fresh = table_rows(_of_days(raw, days))
    if _exists(raw.sparkSession, log.table_path):
        held = log.table().filter(F.col("load_day").isin(list(days))).select(*table_columns())
        fresh = fresh.subtract(held)
    return fresh


def append_days(raw: DataFrame, log: LoadLog, days: Sequence[dt.date]) -> int:
    """Appends the new lines of ``days`` in one job, then logs the days.

    The new rows are checkpointed first, so the rows written and the rows
    counted are the same even though the table changes in between. Rows are
    dealt by day and customer, so a day gets few files and a large one several.
    Returns the number of rows added.
    """
    if not days:
        return 0
    seen = day_contents(_of_days(raw, days))
    fresh = new_rows(raw, log, days).repartitionByRange("load_day", "customer_id").checkpoint(eager=True)
    fresh.write.mode("append").partitionBy("load_day").parquet(log.table_path)
    counts = fresh.groupBy("load_day").agg(F.count(F.lit(1)).alias("n")).collect()
    added = {r.load_day: r.n for r in counts}
    log.record(days, seen, added)
    return int(sum(added.values()))


def run_load_days(raw: DataFrame, log: LoadLog) -> int:
    """Loads every pending day; returns the number of rows added.

    Safe to call again after a stop: days that are done are skipped, and a day
    that was written but not logged adds no rows the second time.
    """
    return append_days(raw, log, pending_days(raw, log))


def stream_load_days(spark: SparkSession, source_dir: str, schema: T.StructType, root: str, checkpoint: str):
    """Starts a Structured Streaming query that appends order-line files
    landing in ``source_dir`` to the line table under ``root``.

    Each micro-batch goes through the same per-day step as ``append_days``,
    so a batch replayed after a failure adds no rows. The stream's own
    checkpoint tracks which files were read.
    """
    log = LoadLog(spark, root)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        days = sorted(
            r.load_day for r in batch.select(load_day()).distinct().collect() if r.load_day is not None
        )
        append_days(batch, log, days)

    return (
        spark.readStream.schema(schema)
        .parquet(source_dir)
        .writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
