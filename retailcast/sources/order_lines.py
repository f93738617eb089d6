"""The order-line fact table: reading, cleaning and writing.

Raw lines arrive with exact repeats, customer numbers that are blank, NULL
or zero-padded, and a text emailability flag. ``clean_lines`` turns them
into the line table every other job reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailcast.functions.columns import customer_number

#: Columns of the raw order-line table, in their stored order.
RAW_COLUMNS = (
    "order_key", "ilink", "order_date", "loaded_at", "department_name", "is_emailable_ind",
    "original_retail_price_amt", "shipped_gross_amt", "shipped_cost_amt", "shipped_sold_amt",
    "shipped_qty", "returned_cost_amt", "returned_sold_amt", "returned_qty", "ordered_cost_amt",
    "ordered_sold_amt", "ordered_qty", "margin", "discount", "markdown", "discount_plus",
    "birth_date", "first_order_date", "first_catalog_order_date", "first_retail_order_date",
    "first_web_order_date", "prior_order_date", "card_open_date", "card_close_date",
    "pay_type_cd", "master_channel", "price_cd", "end_use_desc", "fabric_category_desc",
    "color_family_desc", "extended_size_desc", "styletypedesc", "class_name",
)

#: The columns the clean table shows first; the rest follow in raw order.
HEAD_COLUMNS = (
    "customer_id", "order_key", "order_date", "loaded_at", "department_name", "is_emailable",
    "original_retail_price_amt", "shipped_cost_amt", "shipped_sold_amt", "shipped_qty",
    "returned_sold_amt", "returned_qty", "pay_type_cd", "master_channel", "price_cd",
    "end_use_desc", "fabric_category_desc",
)


def read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Reads raw order lines from Parquet."""
    return spark.read.parquet(path)


def clean_columns() -> list[str]:
    """All columns of the clean table: the head columns, then the rest."""
    rest = [c for c in RAW_COLUMNS if c not in ("ilink", "is_emailable_ind") and c not in HEAD_COLUMNS]
    return list(HEAD_COLUMNS) + rest


def fingerprint() -> list[Column]:
    """128 bits that tell raw rows apart. Spark's hashes skip NULLs, so where they stand is hashed too."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in RAW_COLUMNS])
    return [F.xxhash64(F.lit(seed), nulls, *RAW_COLUMNS).alias(f"_row{seed}") for seed in (0, 1)]


#: What stored lines are bucketed by: a customer's lines of one day stay together, those of a large customer spread.
BUCKETED_BY = ("customer_id", "order_date")


def clean_lines(raw: DataFrame, columns: Sequence[str] | None = None, buckets: int | None = None) -> DataFrame:
    """Clean order lines, one row per distinct raw line with a valid customer.

    Rows identical in every raw column count once. Rows whose ``ilink`` is
    NULL, blank or not all digits are dropped. ``customer_id`` is the number
    in ``ilink``; ``is_emailable`` is true only for ``'Y'``. Text is kept as
    given. The de-duplication hashes on every column, so a customer with a
    large share of the lines does not concentrate in one task.

    With ``columns``, only these are returned. The shuffle then carries them
    and a fingerprint of the raw row instead of the whole row. With ``buckets``, lines
    are dealt into so many partitions by ``BUCKETED_BY``; repeats meet there, so this costs no second shuffle.
    """
    if buckets is not None and columns is None:
        columns = clean_columns()
    valid = raw.filter(customer_number("ilink").isNotNull())
    derived = {
        "customer_id": customer_number("ilink"),
        "is_emailable": F.coalesce(F.col("is_emailable_ind") == "Y", F.lit(False)),
    }
    if columns is None:
        valid = valid.dropDuplicates()
    chosen = [derived.get(c, F.col(c)).alias(c) for c in columns or clean_columns()]
    if columns is None:
        return valid.select(*chosen)
    marked = valid.select(*chosen, *fingerprint())
    if buckets is not None:
        marked = marked.repartition(buckets, *BUCKETED_BY)
    return marked.distinct().select(*columns)


def clean_report(raw: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """One row: raw rows, rows dropped for the customer number, repeats dropped, rows kept.

    With ``clean``, the stored result of ``clean_lines``, its rows are counted instead of removing repeats again.
    """
    valid = customer_number("ilink").isNotNull()
    totals = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~valid | valid.isNull()).alias("invalid_customer"),
    )
    kept = raw.filter(valid).dropDuplicates() if clean is None else clean
    distinct_valid = kept.agg(F.count(F.lit(1)).alias("clean_rows"))
    return totals.crossJoin(distinct_valid).select(
        "raw_rows",
        "invalid_customer",
        (F.col("raw_rows") - F.col("invalid_customer") - F.col("clean_rows")).alias("duplicates"),
        "clean_rows",
    )


def write_clean_table(clean: DataFrame, path: str) -> None:
    """Writes the clean table clustered by customer and sorted by order date.

    Range partitioning on (customer, order date) keeps a customer's lines
    together while splitting a very large customer over several files, so
    no single task holds a house account's whole history. The number of files
    follows the size of the data.
    """
    (
        clean.repartitionByRange("customer_id", "order_date")
        .sortWithinPartitions("customer_id", "order_date")
        .write.mode("errorifexists")
        .parquet(path)
    )
