"""Rolling (30-day) and calendar-month customer panels.

Rolling panel: the reference dates are the distinct order dates of the
lines in a period (anyone's), and a (customer, ref) window holds the
customer's lines with ``ref - days < order_date < ref``.

Plan at scale
-------------
A range join of lines against reference dates multiplies every line by the
number of dates. Instead:

1. lines are reduced to one row per (customer, order date) carrying partial
   counts, exact decimal sums and sums of squares, per-bucket partials and
   category counts, so a heavy buyer contributes one row per day;
2. each day row is exploded into the at most ``days - 1`` reference dates
   whose window it falls in, kept only where the date is a reference date
   (a semi-join to the set of reference dates, which is bounded by the
   calendar days of the period and broadcast);
3. one aggregate by (customer, ref) adds the partials up. The day rows are dealt
   by customer before step 2, so their many copies are not shuffled, and into more
   tasks the more lines there are, so the windows of one task fit in memory.

Spend statistics and the category mix come out of the same aggregate, so
joining them "on (customer, ref)" needs no join. Variances are computed
from exact decimal sums, so a constant window gives exactly 0.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailcast.functions.columns import var_samp_exact
from retailcast.schema import CATEGORY_MIX, TARGET_DEPARTMENTS, department_slug

#: Largest set of reference dates broadcast to the window explode.
MAX_REFERENCE_DATES = 100_000
#: Lines whose windows one task adds up. Each line can be in a window per reference date.
LINES_PER_TASK = 20_000


@dataclass(frozen=True)
class RollingConfig:
    """Period and window of a rolling panel."""

    start: dt.date
    end: dt.date
    days: int = 30
    departments: tuple[str, ...] = field(default=TARGET_DEPARTMENTS)
    label_department: str = "Pants"


MEASURES = (("sold", "shipped_sold_amt"), ("discount", "discount"))

#: Columns of the order lines that this module reads.
LINE_COLUMNS = ("customer_id", "order_date", "department_name", *[c for _, c in MEASURES], *[c for _, c, _ in CATEGORY_MIX])


def buckets(cfg: RollingConfig) -> list[str]:
    return [department_slug(d) for d in cfg.departments] + ["other"]


def bucket(cfg: RollingConfig) -> Column:
    """Slug of the department if it is exactly one of the targets, else
    ``'other'``; NULL stays NULL."""
    c = F.col("department_name")
    out = F.when(c.isNull(), F.lit(None).cast("string"))
    for d in cfg.departments:
        out = out.when(c == d, F.lit(department_slug(d)))
    return out.otherwise(F.lit("other"))


def category_columns() -> list[tuple[str, str, tuple[str, ...]]]:
    """(name, source column, values) of every category feature."""
    return [
        (f"{prefix}_{suffix}", col, values)
        for prefix, col, groups in CATEGORY_MIX
        for suffix, values in groups
    ]


def _money(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(0)).cast("decimal(18,2)")


def _partials(prefix: str, cond: Column | None) -> list[Column]:
    """Count, sums and sums of squares of the measures over lines meeting ``cond``."""
    def pick(c: Column) -> Column:
        return c if cond is None else F.when(cond, c)

    out = [F.count(pick(F.lit(1))).alias(f"{prefix}n")]
    for name, col in MEASURES:
        out.append(F.sum(pick(_money(col))).alias(f"{prefix}s_{name}"))
        out.append(F.sum(pick(_money(col) * _money(col))).alias(f"{prefix}q_{name}"))
    return out


def used_lines(lines: DataFrame, cfg: RollingConfig) -> DataFrame:
    return lines.filter(F.col("order_date").between(F.lit(cfg.start), F.lit(cfg.end)))


def window_sums() -> list[str]:
    """The daily partials over all lines and over those of target departments."""
    return ["n", *[f"{k}_{m}" for m, _ in MEASURES for k in "sq"], "t_n", *[f"c_{name}" for name, _, _ in category_columns()]]


def daily_partials(used: DataFrame, cfg: RollingConfig, *more: Column) -> DataFrame:
    """One row per (customer, order date) with every partial the panels need, and ``more`` aggregates."""
    b = bucket(cfg)
    target = F.col("department_name").isin(list(cfg.departments))
    cats = []
    for name, col, values in category_columns():
        cats.append(F.count_if(target & F.col(col).isin(list(values))).alias(f"c_{name}"))
    return used.groupBy("customer_id", "order_date").agg(
        *_partials("", None),
        *[p for s in buckets(cfg) for p in _partials(f"b_{s}_", b == s)],
        F.count_if(target).alias("t_n"),
        *cats,
        *more,
    )


def _deal_by_customer(days: DataFrame, refs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``days`` with each customer in one task, in as many tasks as the lines of ``refs`` need,
    and the reference dates alone, to be broadcast if they are few."""
    size = refs.agg(F.count(F.lit(1)).alias("dates"), F.sum("n_lines").alias("lines")).first()
    tasks = max(int(days.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-(size["lines"] or 0) // LINES_PER_TASK))
    dates = refs.select("ref_date")
    return days.repartition(tasks, "customer_id"), F.broadcast(dates) if size["dates"] <= MAX_REFERENCE_DATES else dates


def _explode_to_refs(days: DataFrame, dates: DataFrame, offsets: tuple[int | Column, int]) -> DataFrame:
    """Each row once per reference date ``order_date + k``, k in ``offsets``
    (inclusive), kept only where that date is a reference date."""
    lo, hi = offsets
    ref = F.explode(F.sequence(F.date_add("order_date", lo), F.date_add("order_date", hi))).alias("ref_date")
    return days.select("*", ref).join(dates, "ref_date", "left_semi")


def windowed(lines: DataFrame, refs: DataFrame, cfg: RollingConfig) -> DataFrame:
    """Partials summed over each (customer, ref) window that holds a line.

    ``refs``: the reference dates, with the number of lines of each (``n_lines``).
    """
    days, dates = _deal_by_customer(daily_partials(used_lines(lines, cfg), cfg), refs)
    rows = _explode_to_refs(days, dates, (1, cfg.days - 1))
    sums = [c for c in days.columns if c not in ("customer_id", "order_date")]
    return rows.groupBy("customer_id", "ref_date").agg(
        F.max("order_date").alias("last_order_date"), *[F.sum(c).alias(c) for c in sums]
    )


def _stats(prefix: str) -> list[Column]:
    n = F.col(f"{prefix}n")
    out = [n.alias("n_lines")]
    for name, _ in MEASURES:
        s, q = F.col(f"{prefix}s_{name}"), F.col(f"{prefix}q_{name}")
        var = var_samp_exact(n, s, q)
        out += [
            s.cast("double").alias(f"sum_{name}"),
            (s.cast("double") / n).alias(f"mean_{name}"),
            F.sqrt(var).alias(f"sd_{name}"),
            var.alias(f"var_{name}"),
        ]
    return out


def spend_stat_columns() -> list[str]:
    return ["n_lines"] + [f"{k}_{m}" for m, _ in MEASURES for k in ("sum", "mean", "sd", "var")]


def rolling_spend_stats(win: DataFrame) -> DataFrame:
    """Per (customer, ref) with window lines: latest order date, lines, and
    sum, mean, sample deviation and variance of sold and discount."""
    return win.filter(F.col("n") > 0).select("customer_id", "ref_date", "last_order_date", *_stats(""))


def rolling_department_stats(win: DataFrame, cfg: RollingConfig) -> DataFrame:
    """``rolling_spend_stats`` per department bucket, for buckets with lines.

    The wide per-bucket partials of each window row are turned into one row
    per bucket by an explode of an array of structs, in the same stage.
    """
    names = {department_slug(d): d for d in cfg.departments}
    per_bucket = [
        F.struct(F.lit(names.get(s, "other")).alias("bucket"), *_stats(f"b_{s}_")) for s in buckets(cfg)
    ]
    rows = win.select("customer_id", "ref_date", F.explode(F.array(*per_bucket)).alias("b"))
    return rows.filter(F.col("b.n_lines") > 0).select("customer_id", "ref_date", "b.*")


def category_mix(prefix_total: str, rounded: bool) -> list[Column]:
    """``has_*`` and ``pct_*`` columns from category counts and a total."""
    total = F.col(prefix_total)
    names = [name for name, _, _ in category_columns()]
    has = [(F.col(f"c_{n}") > 0).cast("int").alias(f"has_{n}") for n in names]
    if rounded:
        # Half away from zero at 3 places, in exact integer arithmetic.
        pct = [
            (F.floor((F.col(f"c_{n}") * 2000 + total) / (total * 2)) / 1000.0).alias(f"pct_{n}") for n in names
        ]
    else:
        pct = [(F.col(f"c_{n}") / total).alias(f"pct_{n}") for n in names]
    return has + pct


def rolling_category_mix(win: DataFrame) -> DataFrame:
    """Per (customer, ref) with target-department window lines: presence
    flags and unrounded shares of each category value."""
    return win.filter(F.col("t_n") > 0).select("customer_id", "ref_date", *category_mix("t_n", False))


def first_bucket_dates(used: DataFrame, cfg: RollingConfig) -> DataFrame:
    """Per customer, the first order date in each bucket within the period."""
    b = bucket(cfg)
    return used.groupBy("customer_id").agg(
        *[F.min(F.when(b == s, F.col("order_date"))).alias(f"first_{s}") for s in buckets(cfg)]
    )


def bought_before_flags(win: DataFrame, used: DataFrame, cfg: RollingConfig) -> DataFrame:
    """Per (customer, ref) of the spend panel, whether the customer bought in
    each bucket in the period before the reference date."""
    firsts = first_bucket_dates(used, cfg)
    rows = win.filter(F.col("n") > 0).select("customer_id", "ref_date")
    joined = rows.join(firsts, "customer_id", "left")
    return joined.select(
        "customer_id",
        "ref_date",
        *[
            F.coalesce(F.col(f"first_{s}") < F.col("ref_date"), F.lit(False)).cast("int").alias(f"bought_before_{s}")
            for s in buckets(cfg)
        ],
    )


def baseline_dataset(lines: DataFrame, refs: DataFrame, cfg: RollingConfig) -> DataFrame:
    """Spend statistics, prior-purchase flags and category mix per
    (customer, ref) that has both window lines and target-department window
    lines, with date parts and whether the customer buys in
    ``label_department`` in ``[ref, ref + days)``.

    Everything comes from one pass over the lines. Customer days are exploded into the
    reference dates they are in the window of and, where something was bought in the
    label department, into those whose label they decide. First purchases are
    attached to the days beforehand. The days are dealt by customer, so neither that nor
    the last aggregate needs a further shuffle. ``refs`` is as in ``windowed``.
    """
    used = lines.filter(F.col("order_date").between(F.lit(cfg.start), F.lit(cfg.end + dt.timedelta(days=cfg.days - 1))))
    days = daily_partials(used, cfg, F.count_if(F.col("department_name") == cfg.label_department).alias("label_n"))
    days, dates = _deal_by_customer(days, refs)
    sums = window_sums()
    customer = Window.partitionBy("customer_id")
    observed = F.col("order_date") <= F.lit(cfg.end)
    firsts = {f"first_{s}": F.min(F.when(observed & (F.col(f"b_{s}_n") > 0), F.col("order_date"))).over(customer) for s in buckets(cfg)}
    days = days.select("customer_id", "order_date", "label_n", *sums, *[c.alias(k) for k, c in firsts.items()])
    earliest = F.when(F.col("label_n") > 0, 1 - cfg.days).otherwise(1)
    rows = _explode_to_refs(days, dates, (earliest, cfg.days - 1))
    back = F.col("order_date") < F.col("ref_date")
    win = rows.groupBy("customer_id", "ref_date").agg(
        F.max(F.when(back, F.col("order_date"))).alias("last_order_date"),
        F.max(F.when(~back, 1).otherwise(0)).alias("label"),
        *[F.sum(F.when(back, F.col(c))).alias(c) for c in sums],
        *[F.min(c).alias(c) for c in firsts],
    )
    before = [F.coalesce(F.col(f"first_{s}") < F.col("ref_date"), F.lit(False)).cast("int").alias(f"bought_before_{s}") for s in buckets(cfg)]
    return win.filter((F.col("n") > 0) & (F.col("t_n") > 0)).select(
        "customer_id",
        "ref_date",
        F.year("ref_date").alias("year"),
        F.month("ref_date").alias("month"),
        F.dayofmonth("ref_date").alias("day"),
        "last_order_date",
        *_stats(""),
        *before,
        *category_mix("t_n", False),
        F.col("label").alias(f"outcome_{department_slug(cfg.label_department)}"),
    )


# --------------------------------------------------------------------------
# Calendar-month panel
# --------------------------------------------------------------------------


def monthly_groups(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per (customer, department, year, month): exact partials and category
    counts, in one aggregate."""
    used = lines.filter(
        F.col("order_date").between(F.lit(start), F.lit(end)) & F.col("department_name").isNotNull()
    )
    cats = [F.count_if(F.col(col).isin(list(values))).alias(f"c_{name}") for name, col, values in category_columns()]
    return used.groupBy(
        "customer_id", "department_name", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(*_partials("", None), *cats)


MONTH_KEY = ("customer_id", "department_name", "year", "month")


def monthly_spend_stats(groups: DataFrame) -> DataFrame:
    return groups.select(*MONTH_KEY, *_stats(""))


def monthly_category_mix(groups: DataFrame) -> DataFrame:
    return groups.select(*MONTH_KEY, *category_mix("n", True))


def monthly_dataset_all(groups: DataFrame, departments: tuple[str, ...] = TARGET_DEPARTMENTS) -> DataFrame:
    """Spend statistics and category mix of every group, with one
    ``is_<department>`` label per target.

    Both inputs are computed from the same groups, so their full outer join
    on the group key is the single row of each group.
    """
    labels = [
        F.coalesce(F.col("department_name") == d, F.lit(False)).cast("int").alias(f"is_{department_slug(d)}")
        for d in departments
    ]
    return groups.select(*MONTH_KEY, *_stats(""), *category_mix("n", True), *labels)


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows without any NULL column."""
    return df.na.drop("any")


def next_period_target(lines: DataFrame, department: str, base: tuple[dt.date, dt.date],
                       following: tuple[dt.date, dt.date]) -> DataFrame:
    """Per customer with ``department`` lines in the base period: yearly
    spend features, and their ``department`` line count in the following
    period (0 if none). One aggregate over both periods."""
    dep = lines.filter(F.col("department_name") == department)
    in_base = F.col("order_date").between(F.lit(base[0]), F.lit(base[1]))
    in_next = F.col("order_date").between(F.lit(following[0]), F.lit(following[1]))
    scoped = dep.filter(in_base | in_next)
    sold = F.when(in_base, _money("shipped_sold_amt"))
    g = scoped.groupBy("customer_id").agg(
        F.count_if(in_base).alias("n_lines"),
        F.sum(sold).alias("s"),
        F.sum(sold * sold).alias("q"),
        F.sum(F.when(in_base, _money("discount"))).alias("d"),
        F.count_if(in_next).alias("next_count"),
    )
    n = F.col("n_lines")
    return g.filter(n > 0).select(
        "customer_id",
        "n_lines",
        F.col("s").cast("double").alias("sum_sold"),
        (F.col("s").cast("double") / n).alias("mean_sold"),
        F.sqrt(var_samp_exact(n, F.col("s"), F.col("q"))).alias("sd_sold"),
        F.col("d").cast("double").alias("sum_discount"),
        "next_count",
    )
