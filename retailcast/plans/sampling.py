"""Class counts, class balancing and train/test splits.

Randomness is a hash of a seed and the row's key (``seeded_uniform``), so a
choice depends only on the values: the same seed gives the same rows on any
partitioning, after a lost executor is recomputed, and in a rerun. Exact
cuts ("exactly n rows", "the first 80% of customers") use
``global_positions``, which numbers rows without a single-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailcast.functions.columns import seeded_uniform
from retailcast.operators.ranking import global_positions


def class_balance(samples: DataFrame, label: str = "outcome", by: str = "department_name") -> DataFrame:
    """Rows, positives and base rate per ``by`` value, plus a NULL row for all."""
    return samples.rollup(by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(label) == 1).alias("n_positive"),
    ).withColumn("base_rate", F.col("n_positive") / F.col("n_rows"))


def _class_counts(samples: DataFrame, label: str) -> tuple[int, int]:
    row = samples.agg(F.count_if(F.col(label) == 0), F.count_if(F.col(label) == 1)).first()
    return int(row[0]), int(row[1])


def downsample_majority(samples: DataFrame, keys: Sequence[str], seed: int, label: str = "outcome") -> DataFrame:
    """Keeps every minority row and each majority row with probability
    minority / majority (ties: class 1 is the minority).

    Only the two class counts reach the driver. Each majority row's fate is
    decided by a seeded hash of its key, so it is the same in every run.
    """
    n0, n1 = _class_counts(samples, label)
    minority, n_min, n_maj = (1, n1, n0) if n1 <= n0 else (0, n0, n1)
    ratio = (n_min / n_maj) if n_maj else 1.0
    keep = (F.col(label) == minority) | (seeded_uniform(seed, *keys) < F.lit(ratio))
    return samples.filter(keep)


def balance_classes(samples: DataFrame, keys: Sequence[str], seed: int, label: str = "outcome") -> DataFrame:
    """All rows of the smaller class and exactly as many rows of the larger,
    the ones with the smallest seeded hash of their key."""
    n0, n1 = _class_counts(samples, label)
    minority, n = (1, n1) if n1 <= n0 else (0, n0)
    majority = samples.filter(F.col(label) != minority).withColumn("_u", seeded_uniform(seed, *keys))
    ranked = global_positions(majority, [F.col("_u").asc(), *[F.col(k).asc_nulls_first() for k in keys]])
    chosen = ranked.filter(F.col("pos") <= n).drop("_u", "pos", "group_rows")
    return samples.filter(F.col(label) == minority).unionByName(chosen)


def split_random(samples: DataFrame, keys: Sequence[str], seed: int, test_share: float = 0.2) -> DataFrame:
    """Adds ``side``: ``'test'`` with probability ``test_share``, else ``'train'``."""
    u = seeded_uniform(seed, *keys)
    return samples.withColumn("side", F.when(u < F.lit(test_share), "test").otherwise("train"))


def split_by_customer_rows(samples: DataFrame, customer: str = "ilink", train_share: float = 0.7) -> DataFrame:
    """Adds ``side`` by a customer cut so no customer is on both sides.

    With rows ordered by customer, ``cut`` is the customer at 0-based
    position ``floor(train_share * rows)``; customers below it train. The
    cut is found from per-customer row counts, ranked with running sums,
    so the row table is never ordered as a whole.
    """
    per_customer = samples.groupBy(customer).agg(F.count(F.lit(1)).alias("n"))
    ranked = global_positions(per_customer, [F.col(customer).asc_nulls_first()], sums=["n"])
    position = F.floor(F.lit(train_share) * F.col("group_n"))
    cut_row = ranked.filter(
        (F.col("cum_n") - F.col("n") <= position) & (position < F.col("cum_n"))
    ).select(F.col(customer).alias("_cut"))
    # The cut is one value; it is read once and inlined.
    first = cut_row.first()
    cut = first[0] if first is not None else None
    side = F.when(F.col(customer) < F.lit(cut), "train").otherwise("test") if cut is not None else F.lit("test")
    return samples.withColumn("side", side)


def split_by_customer(customers: DataFrame, customer: str = "customer_id", train_share_tenths: int = 8) -> DataFrame:
    """One row per distinct customer with ``side``: the first
    ``round(share * count)`` customers in ascending order train (half up).

    The share is given in tenths so the rounding is exact integer arithmetic.
    """
    distinct = customers.select(customer).distinct()
    ranked = global_positions(distinct, [F.col(customer).asc_nulls_first()])
    k = F.floor((F.lit(train_share_tenths) * F.col("group_rows") + 5) / 10)
    return ranked.select(customer, F.when(F.col("pos") <= k, "train").otherwise("holdout").alias("side"))


def split_by_period(panel: DataFrame, year: int, month: int) -> DataFrame:
    """Adds ``side``: ``'test'`` for the holdout year and month, else ``'train'``."""
    test = (F.col("year") == year) & (F.col("month") == month)
    return panel.withColumn("side", F.when(test, "test").otherwise("train"))


def sample_customers(lines: DataFrame, n: int, seed: int, customer: str = "customer_id") -> DataFrame:
    """Every line of up to ``n`` customers drawn at random with ``seed``.

    Customers are ordered by a seeded hash of their id (then the id), so the
    same seed draws the same customers on any partitioning. The ``limit`` is
    the sample size, kept as a bounded top-n per task; the lines follow by a
    semi join, so each drawn customer keeps its whole history.
    """
    ids = lines.select(customer).distinct().filter(F.col(customer).isNotNull())
    drawn = ids.orderBy(seeded_uniform(seed, customer), F.col(customer)).limit(n)
    return lines.join(drawn, customer, "left_semi")


def holdout_customers(customers: DataFrame, train: DataFrame, customer: str = "customer_id") -> DataFrame:
    """Customers not on the training side (an anti join)."""
    return customers.select(customer).distinct().join(train.select(customer), customer, "left_anti")


def shuffle_rows(df: DataFrame, keys: Sequence[str], seed: int) -> DataFrame:
    """Rows in a repeatable random order (seeded hash of the key, then the
    key), for exports that must not follow any data order."""
    return df.orderBy(seeded_uniform(seed, *keys), *[F.col(k).asc_nulls_first() for k in keys])
