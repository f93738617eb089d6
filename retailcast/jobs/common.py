"""Inputs shared by the jobs."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.functions.columns import customer_number
from retailcast.session import run_dir, table_path
from retailcast.sources.files import materialize
from retailcast.sources.order_lines import clean_columns, clean_lines, read_order_lines


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw order-line table of a data folder."""
    return read_order_lines(spark, table_path(data_dir, "order_lines"))


def _stored_view(data_dir: str) -> str:
    return f"retailcast_lines_{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def lines(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Clean order lines of a data folder, all or only some ``columns`` (see ``clean_lines``).

    They come from the table that ``store_lines`` made in this session, if it did, and else from the raw lines.
    """
    stored = _stored_view(data_dir)
    if spark.catalog.tableExists(stored):
        return spark.table(stored).select(*(columns or clean_columns()))
    return clean_lines(raw_lines(spark, data_dir), columns)


def bucketed_lines(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """As ``lines``, but cleaned once and written, for jobs that read them several times.

    The table is bucketed by customer and order date, so daily sums need no shuffle, and a customer
    with a large share of all lines is spread over all buckets. It lies in a new run folder.
    """
    if spark.catalog.tableExists(_stored_view(data_dir)):
        return lines(spark, data_dir, columns)
    path = run_dir(spark, "lines")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    clean = clean_lines(raw_lines(spark, data_dir), columns, buckets)
    return materialize(clean, f"retailcast_lines_{os.path.basename(path)}", path, buckets)


def store_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans and writes all lines of ``data_dir`` once; from now on, every job of this session reads that table.

    Call it again after the raw lines have changed.
    """
    spark.catalog.dropTempView(_stored_view(data_dir))
    stored = bucketed_lines(spark, data_dir)
    stored.createOrReplaceTempView(_stored_view(data_dir))
    return stored


def order_dates(spark: SparkSession, data_dir: str, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct order dates from ``start`` to ``end``, as ``ref_date``, and the raw lines of each, as ``n_lines``.

    Repeated lines don't change the dates, so only two columns of the raw lines are read."""
    valid = raw_lines(spark, data_dir).filter(customer_number("ilink").isNotNull())
    used = valid.filter(F.col("order_date").between(F.lit(start), F.lit(end)))
    return used.groupBy(F.col("order_date").alias("ref_date")).agg(F.count(F.lit(1)).alias("n_lines"))
