"""Category profiles, cross-tabs, correlations and density grids.

Every profile is one scan and one aggregate. Several category columns are
profiled together by turning each line into one (column, value) row per
column inside the scan stage, so the aggregate runs once for all of them.
Exact distinct customer counts use Spark's two-level distinct aggregation:
rows are first combined per (column, value, customer), so a value held by
most customers is never gathered into one task as raw lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailcast.operators.ranking import global_positions

#: The main category columns, in profiling order.
PROFILE_COLUMNS = ("pay_type_cd", "end_use_desc", "master_channel", "fabric_category_desc")

#: Columns of the order lines that this module reads.
LINE_COLUMNS = ("customer_id", *PROFILE_COLUMNS)

#: Columns whose blank value is not a category of its own.
BLANK_IS_MISSING = ("end_use_desc",)


def _present(col: str) -> Column:
    c = F.col(col)
    return c.isNotNull() & (c != "") if col in BLANK_IS_MISSING else c.isNotNull()


def category_profile(lines: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Per (column, value): lines, exact distinct customers and the value's
    rank by lines (descending, ties by value)."""
    cells = F.array(*[
        F.when(_present(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))) for c in columns
    ])
    long = lines.select("customer_id", F.explode(F.filter(cells, lambda x: x.isNotNull())).alias("_c")).select(
        "_c.column_name", "_c.value", "customer_id"
    )
    agg = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("customer_id").alias("n_customers")
    )
    # The aggregate has one row per category value: a window over it is small.
    w = Window.partitionBy("column_name").orderBy(F.col("n_lines").desc(), F.col("value").asc())
    return agg.withColumn("rank", F.row_number().over(w))


def category_pair_profile(lines: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Per pair of columns (in the given order) and pair of values: lines,
    exact distinct customers and lines per customer rounded half to even."""
    cells = F.array(*[
        F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.struct(
            F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
            F.col(a).alias("value_a"), F.col(b).alias("value_b")))
        for a, b in combinations(columns, 2)
    ])
    long = lines.select("customer_id", F.explode(F.filter(cells, lambda x: x.isNotNull())).alias("_c")).select(
        "_c.*", "customer_id"
    )
    agg = long.groupBy("column_a", "column_b", "value_a", "value_b").agg(
        F.count(F.lit(1)).alias("n_lines"), F.countDistinct("customer_id").alias("n_customers")
    )
    per = F.bround(F.col("n_lines").cast("double") / F.col("n_customers").cast("double"), 0).cast("bigint")
    return agg.withColumn("lines_per_customer", per)


def crosstab(lines: DataFrame, row: str, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct customers per ``row`` value (NULL left out) and ``col`` value
    in ``values``, as one column per value named ``<value>_customers``
    (lower case); NULL where there are none. Sorted by the first value's
    column descending (NULL last), then by ``row``.

    Lines are first reduced to distinct (row, col, customer) triples, so the
    final aggregate counts plain rows.
    """
    kept = F.when(F.col(col).isin(list(values)), F.col(col))
    triples = lines.filter(F.col(row).isNotNull()).select(row, kept.alias("_v"), "customer_id").distinct()
    names = [f"{v.lower()}_customers" for v in values]
    counts = triples.groupBy(row).agg(*[F.count_if(F.col("_v") == v).alias(n) for v, n in zip(values, names)])
    out = counts.select(row, *[F.when(F.col(n) > 0, F.col(n)).alias(n) for n in names])
    return out.orderBy(F.col(names[0]).desc_nulls_last(), F.col(row).asc())


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every pair (a before b) over the rows where
    both are present, with that row count. NULL with fewer than two rows or
    a zero deviation.

    One global aggregate computes every pair's co-moments with Spark's
    numerically stable ``covar_samp`` and ``stddev_samp``; only the partial
    moments of each task are combined, so no task sees all rows.
    """
    pairs = list(combinations(columns, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
        aggs += [
            F.count_if(both).alias(f"n{i}"),
            F.covar_samp(x, y).alias(f"c{i}"),
            F.stddev_samp(x).alias(f"sx{i}"),
            F.stddev_samp(y).alias(f"sy{i}"),
        ]
    moments = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(f"n{i}").alias("n_pairs"),
            F.when((F.col(f"sx{i}") > 0) & (F.col(f"sy{i}") > 0),
                   F.try_divide(F.col(f"c{i}"), F.col(f"sx{i}") * F.col(f"sy{i}"))).alias("r"),
        )
        for i, (a, b) in enumerate(pairs)
    ]
    return moments.select(F.explode(F.array(*rows)).alias("_p")).select("_p.*")


def equal_width_bin(v: Column, lo: float | None, hi: float | None, bins: int) -> Column:
    """``min(bins - 1, floor(bins * (v - lo) / (hi - lo)))``; 0 when the
    range is empty."""
    if lo is None or hi is None or hi == lo:
        return F.lit(0)
    width = F.lit(float(hi)) - F.lit(float(lo))
    raw = F.floor(F.lit(float(bins)) * (v.cast("double") - F.lit(float(lo))) / width)
    return F.least(F.lit(bins - 1).cast("bigint"), raw).cast("int")


def pair_density(df: DataFrame, x: str, y: str, bins: int = 10) -> DataFrame:
    """Row counts in a ``bins`` x ``bins`` grid of equal-width bins between
    each axis's minimum and maximum; one row per non-empty cell.

    The four bounds are one global aggregate; they are read once and
    inlined, then the rows are binned and counted in one more aggregate.
    """
    b = df.agg(F.min(x).alias("x0"), F.max(x).alias("x1"), F.min(y).alias("y0"), F.max(y).alias("y1")).first()
    binned = df.select(
        equal_width_bin(F.col(x), b["x0"], b["x1"], bins).alias("bin_x"),
        equal_width_bin(F.col(y), b["y0"], b["y1"], bins).alias("bin_y"),
    )
    return binned.groupBy("bin_x", "bin_y").agg(F.count(F.lit(1)).alias("n"))


def density_by_group(df: DataFrame, group: str, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Row counts per ``group`` and bin of each column, and per cell of each
    pair of columns (named in the given order).

    Bins are those of ``pair_density``, between the minimum and maximum over all rows.
    Rows of a single column have NULL in ``column_b`` and ``bin_b``.
    """
    b = df.agg(*[f(c).alias(f"{n}_{c}") for c in columns for n, f in (("lo", F.min), ("hi", F.max))]).first()
    binned = df.select(group, *[equal_width_bin(F.col(c), b[f"lo_{c}"], b[f"hi_{c}"], bins).alias(c) for c in columns])
    cells = [
        F.struct(
            F.lit(a).alias("column_a"), F.lit(c).cast("string").alias("column_b"), F.col(a).alias("bin_a"),
            (F.col(c) if c else F.lit(None).cast("int")).alias("bin_b"),
        )
        for i, a in enumerate(columns)
        for c in (None, *columns[i + 1:])
    ]
    cell = binned.select(group, F.explode(F.array(*cells)).alias("_c")).select(group, "_c.*")
    return cell.groupBy(group, "column_a", "column_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("n"))


def feature_drift(train: DataFrame, production: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: rows, mean and population deviation on both sides, the
    shift of the mean in training deviations, and ``max_gap``, the largest
    distance between the two cumulative distributions.

    Rows are counted per distinct value before they are ordered, so the
    running sums work on the values, not on the rows. A side without rows gives
    NULLs.
    """
    def long(df: DataFrame, is_train: int) -> DataFrame:
        pairs = [F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features]
        rows = df.select(F.explode(F.array(*pairs)).alias("_p"))
        return rows.select("_p.*", F.lit(is_train).alias("is_train"))

    train_side = F.col("is_train") == 1
    values = long(train, 1).unionByName(long(production, 0)).groupBy("feature", "value").agg(
        F.count_if(train_side).alias("n_train"), F.count_if(~train_side).alias("n_production")
    )
    ranked = global_positions(values, [F.col("value").asc()], groups=["feature"], sums=["n_train", "n_production"])
    share = {s: F.try_divide(F.col(f"cum_n_{s}").cast("double"), F.col(f"group_n_{s}")) for s in ("train", "production")}
    gaps = ranked.groupBy("feature").agg(F.max(F.abs(share["train"] - share["production"])).alias("max_gap"))

    def moments(df: DataFrame, side: str) -> DataFrame:
        one = df.agg(F.count(F.lit(1)).alias("n"), *[s(f).alias(f"{k}_{f}") for f in features for k, s in (("m", F.avg), ("s", F.stddev_pop))])
        rows = [F.struct(F.lit(f).alias("feature"), F.col("n").alias(f"n_{side}"), F.col(f"m_{f}").alias(f"mean_{side}"),
                         F.col(f"s_{f}").alias(f"sd_{side}")) for f in features]
        return one.select(F.explode(F.array(*rows)).alias("_f")).select("_f.*")

    both = moments(train, "train").join(moments(production, "production"), "feature").join(gaps, "feature", "left")
    return both.select(
        "feature", "n_train", "n_production", "mean_train", "sd_train", "mean_production", "sd_production",
        F.try_divide(F.col("mean_production") - F.col("mean_train"), F.col("sd_train")).alias("mean_shift"), "max_gap",
    )


def zscores(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each column as ``(x - mean) / population deviation``, 0 for a
    constant column. The means and deviations are one aggregate, read once
    and inlined."""
    row = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                 *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    out = []
    for c in columns:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        z = F.lit(0.0) if not s else (F.col(c).cast("double") - F.lit(float(m))) / F.lit(float(s))
        out.append(F.when(F.col(c).isNull(), F.lit(None).cast("double")).otherwise(z).alias(c))
    return df.select(*[c for c in df.columns if c not in columns], *out)


def drop_all_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where at least one of ``columns`` is non-zero."""
    keep = F.lit(False)
    for c in columns:
        keep = keep | F.coalesce(F.col(c) != 0, F.lit(False))
    return df.filter(keep)


def normalize_names(df: DataFrame, suffix: str = "") -> DataFrame:
    """Columns renamed by ``normalized_name``; two columns mapping to the same
    name is an error."""
    from retailcast.functions.columns import normalized_name

    mapping = {c: normalized_name(c, suffix) for c in df.columns}
    if len(set(mapping.values())) != len(mapping):
        raise ValueError(f"normalised names collide: {mapping}")
    return df.withColumnsRenamed(mapping)
