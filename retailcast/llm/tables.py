"""Small helpers the corpus operators share: tables, saved steps, row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retailcast.session import run_dir

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of ``data_dir``, which may lie in any store Spark reads."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, step: str) -> DataFrame:
    """Writes ``df`` into the shared work folder and reads it back.

    Later steps start from the files, so a lost executor costs no more than
    its own tasks, and expensive columns are computed once.
    """
    path = run_dir(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fraction(*keys: Column | str) -> Column:
    """A value in [0, 1) that is uniform over distinct keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def packed_row(columns: list[str]) -> Column:
    """The named columns as one struct ``row``, in which no name can clash; it may hold none."""
    return F.struct(F.lit(None).cast("int").alias("_"), *[F.col(f"`{c}`") for c in columns]).alias("row")


def unpacked_row(columns: list[str]) -> list[Column]:
    """The columns that ``packed_row`` packed."""
    return [F.col(f"row.`{c}`") for c in columns]


def row_schema(rows: DataFrame, more: str) -> StructType:
    """The column ``row`` of ``rows``, and then ``more`` columns."""
    return StructType([rows.schema["row"], *StructType.fromDDL(more)])
