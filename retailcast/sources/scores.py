"""Score exports written by a model run.

An export has one row per (customer, department, reference date) and model
run, but rows may repeat exactly, a key may carry several scores, and a
score may be missing. ``load_scores`` resolves that into one score per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Columns of a score file as written by ``write_scores``: headerless CSV.
SCORE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("p_buy", T.DoubleType()),
    ]
)

KEY = ("customer_id", "department_name", "reference_date")


def read_score_export(spark: SparkSession, path: str) -> DataFrame:
    """Reads a Parquet score export."""
    return spark.read.parquet(path)


def load_scores(export: DataFrame) -> DataFrame:
    """One score per (customer, department, reference date).

    Rows without a score are dropped. Among a key's rows the greatest
    ``model_run`` wins, then the highest score, then the highest true class;
    exact repeats cannot change that choice, so no separate de-duplication
    is needed. The choice is a ``max`` of a struct, which Spark computes
    partially before the shuffle, so a key with many rows costs nothing extra.
    """
    best = (
        export.filter(F.col("p_buy").isNotNull())
        .select(
            F.col("ilink").try_cast("bigint").alias("customer_id"),
            "department_name",
            "reference_date",
            F.struct("model_run", "p_buy", F.col("true_class").cast("int").alias("true_class")).alias("s"),
        )
        .groupBy(*KEY)
        .agg(F.max("s").alias("s"))
    )
    return best.select(*KEY, "s.p_buy", "s.true_class", "s.model_run")


def latest_scores(scores: DataFrame) -> DataFrame:
    """The rows of ``scores`` at each customer's latest reference date.

    A window per customer finds the latest date in one shuffle; a customer
    holds at most one row per department and date, so no window is large.
    """
    w = Window.partitionBy("customer_id")
    return (
        scores.withColumn("_last", F.max("reference_date").over(w))
        .filter(F.col("reference_date") == F.col("_last"))
        .drop("_last")
    )


def write_scores(scores: DataFrame, path: str) -> None:
    """Writes ``customer_id, department_name, p_buy`` as headerless CSV."""
    scores.select(
        F.col("customer_id").cast("string"), "department_name", "p_buy"
    ).write.mode("errorifexists").csv(path, header=False)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Reads a score file written by ``write_scores``."""
    return spark.read.schema(SCORE_FILE_SCHEMA).csv(path, header=False)
