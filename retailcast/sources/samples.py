"""Training samples stored as JSON text, one object per line.

Records are parsed with Spark's JSON reader in strict mode (no single
quotes, no comments, no unquoted names). Every feature is read as text and
then converted, so a feature written as ``""`` or a quoted number does not
spoil the whole record; a missing, NULL or blank feature becomes the
default 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailcast.functions.columns import parse_iso_date

#: The numeric lookback features a sample record carries, in stored order.
SAMPLE_FEATURES = (
    "sum_past_shipped_sold_amt", "avg_past_shipped_sold_amt", "sum_past_shipped_qty",
    "sum_past_returned_sold_amt", "sum_past_shipped_sold_amt_in_department",
    "avg_past_shipped_sold_amt_in_department", "most_recent_past_order_days_ago",
    "most_recent_past_order_days_ago_in_department", "num_past_orders", "num_past_orders_in_department",
    "user_age", "avg_days_between_orders", "has_first_order_date", "has_prior_order_date",
    "dept_is_knit_tops", "dept_is_woven_shirts", "dept_is_dresses", "dept_is_pants",
)

SAMPLE_KEYS = ("ilink", "department_name", "ref_date", "outcome")

_RECORD_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in SAMPLE_KEYS]
    + [T.StructField(f, T.StringType()) for f in SAMPLE_FEATURES]
    + [T.StructField("_corrupt", T.StringType())]
)

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
}


def _feature(text: Column) -> Column:
    return F.coalesce(F.trim(text).try_cast("double"), F.lit(0.0))


def parse_records(records: DataFrame) -> DataFrame:
    """All records with their parse outcome.

    Columns: ``shard, line_no``, ``problem`` (``'unparseable'``,
    ``'missing_key'`` or NULL), the typed keys, the 18 features and the
    raw ``record``.
    """
    parsed = records.select(
        "shard", "line_no", "record", F.from_json(F.concat(F.lit("["), "record", F.lit("]")), T.ArrayType(_RECORD_SCHEMA), _JSON_OPTIONS).alias("all")
    )
    # inside brackets, a record is valid only as exactly one object: text after it breaks the array
    j = F.when(F.size("all") == 1, F.get("all", F.lit(0)))
    ilink = F.trim(j["ilink"]).try_cast("bigint")
    ref_date = parse_iso_date(F.trim(j["ref_date"]))
    outcome = F.trim(j["outcome"]).try_cast("double").cast("int")
    keys_ok = ilink.isNotNull() & j["department_name"].isNotNull() & ref_date.isNotNull() & outcome.isNotNull()
    problem = (
        F.when(j.isNull() | j["_corrupt"].isNotNull(), F.lit("unparseable"))
        .when(~keys_ok, F.lit("missing_key"))
    )
    return parsed.select(
        "shard",
        "line_no",
        problem.alias("problem"),
        ilink.alias("ilink"),
        j["department_name"].alias("department_name"),
        ref_date.alias("ref_date"),
        outcome.alias("outcome"),
        *[_feature(j[f]).alias(f) for f in SAMPLE_FEATURES],
        "record",
    )


def read_samples(records: DataFrame) -> DataFrame:
    """Records that parse and carry all four keys, one row per (shard, line).

    Exact repeats of a (shard, line) count once.
    """
    return (
        parse_records(records.dropDuplicates(["shard", "line_no"]))
        .filter(F.col("problem").isNull())
        .drop("problem", "record")
    )


def sample_problems(records: DataFrame) -> DataFrame:
    """Records that fail: shard, line, the problem and the raw text."""
    parsed = parse_records(records.dropDuplicates(["shard", "line_no"]))
    return parsed.filter(F.col("problem").isNotNull()).select("shard", "line_no", "problem", "record")


def write_samples(samples: DataFrame, path: str) -> None:
    """Writes samples (the four keys and the features) as JSON lines, one object per sample."""
    samples.select(*SAMPLE_KEYS, *SAMPLE_FEATURES).write.mode("errorifexists").json(path)


def read_sample_files(spark: SparkSession, path: str) -> DataFrame:
    """JSON-lines files as the records that ``read_samples`` takes.

    ``shard`` is the file's name; ``line_no`` grows with the position in the file but has gaps, as
    files are read in parallel pieces.
    """
    name = F.element_at(F.split(F.input_file_name(), "/"), -1)
    return spark.read.text(path).select(name.alias("shard"), F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("record"))
