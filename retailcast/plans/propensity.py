"""Point-in-time purchase features and labels for the propensity model.

Grain: (customer, target department, reference date). For each row the
lookback window is the customer's lines with ``ref - lookback < order_date
< ref`` (open at both ends) and the label window is ``ref <= order_date <
ref + lookahead``.

Plan at scale
-------------
A spine of a million customers x 4 departments x 40 days is 160 million
rows, and a range join of lines against it multiplies further. Instead:

1. Lines are reduced to one row per (customer, order date) with partial
   counts and sums overall and per target department. A heavy buyer is
   capped at one row per day, so this grain has no skewed key.
2. The daily rows are shuffled once, by customer.
3. Inside each task every daily row is exploded into the reference dates
   whose windows it falls in (at most ``lookback + lookahead - 1`` of
   them), the spine rows of eligible customers are added, and the result
   is aggregated by (customer, reference date). Both steps keep the
   customer partitioning, so no further shuffle happens.
4. Departments are expanded last, from columns of the same row.

Only the date bounds (two dates) reach the driver.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailcast.functions.columns import nz
from retailcast.operators.asof import asof_join
from retailcast.schema import HISTORY_DATES, LOOKBACK_MEASURES, TARGET_DEPARTMENTS, department_slug

log = logging.getLogger(__name__)

MODES = ("train", "eval", "production")


@dataclass(frozen=True)
class SampleConfig:
    """Parameters of one sample run.

    ``ref_date`` fixes the reference date that the mode would otherwise take
    from the data. Customers count if they bought since the range began or,
    with ``active_days``, in that many days up to the reference date, both
    ends included. ``missing_days`` stands for recency and cadence where the
    window has none; by default it is the range's length. ``measures`` are the
    amounts whose sums and means are features, and ``history_dates`` the dates
    whose presence is one: one more entry adds its four (two) columns. With ``as_seen``,
    features use only lines that had been loaded by the end of the reference date.
    """

    start: dt.date
    end: dt.date
    lookback: int = 60
    lookahead: int = 30
    departments: tuple[str, ...] = field(default=TARGET_DEPARTMENTS)
    mode: str = "train"
    ref_date: dt.date | None = None
    active_days: int | None = None
    missing_days: int | None = None
    measures: tuple[str, ...] = LOOKBACK_MEASURES
    history_dates: tuple[str, ...] = HISTORY_DATES
    as_seen: bool = False

    @property
    def default_days(self) -> int:
        """Recency and cadence where the window has none."""
        return (self.end - self.start).days if self.missing_days is None else self.missing_days


#: Columns of the order lines that every run reads, and those of a run with the default measures and dates.
KEY_COLUMNS = ("customer_id", "order_date", "department_name", "is_emailable", "birth_date")
LINE_COLUMNS = (*KEY_COLUMNS, *LOOKBACK_MEASURES, *HISTORY_DATES)


class NoReferenceDates(ValueError):
    """The order lines leave no reference date to build samples for."""


def range_lines(lines: DataFrame, cfg: SampleConfig) -> DataFrame:
    """Lines with ``order_date`` in the closed configured range."""
    return lines.filter(F.col("order_date").between(F.lit(cfg.start), F.lit(cfg.end)))


def date_extent(lines: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """First and last order date, lines and distinct customers in ``[start, end]``."""
    rng = lines.filter(F.col("order_date").between(F.lit(start), F.lit(end)))
    return rng.agg(
        F.min("order_date").alias("min_date"),
        F.max("order_date").alias("max_date"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("customer_id").alias("n_customers"),
    )


def observed_extent(lines: DataFrame, cfg: SampleConfig) -> tuple[dt.date, dt.date] | None:
    """(m, M): first and last order date in the range; None without lines."""
    row = range_lines(lines, cfg).agg(F.min("order_date"), F.max("order_date")).first()
    if row is None or row[0] is None:
        return None
    return row[0], row[1]


def reference_bounds(lines: DataFrame, cfg: SampleConfig, mode: str | None = None,
                     extent: tuple[dt.date, dt.date] | None = None) -> tuple[dt.date, dt.date]:
    """First and last reference date of a mode; ``extent`` is the observed
    extent, if it is known already.

    train: ``[m + lookback, M - lookahead]``; eval: ``M - lookahead`` only;
    production: ``M`` only. An empty range is an error, never a countdown.
    """
    if cfg.ref_date is not None:
        return cfg.ref_date, cfg.ref_date
    mode = mode or cfg.mode
    ext = extent or observed_extent(lines, cfg)
    if ext is None:
        raise NoReferenceDates("no order lines in the configured range")
    m, big_m = ext
    if mode == "train":
        lo, hi = m + dt.timedelta(days=cfg.lookback), big_m - dt.timedelta(days=cfg.lookahead)
    elif mode == "eval":
        lo = hi = big_m - dt.timedelta(days=cfg.lookahead)
    elif mode == "production":
        lo = hi = big_m
    else:
        raise ValueError(f"unknown mode {mode!r}")
    if lo > hi:
        raise NoReferenceDates(f"empty reference range for {mode}: {lo} > {hi}")
    return lo, hi


def reference_dates(lines: DataFrame, cfg: SampleConfig) -> DataFrame:
    """(mode, ref_date) for all three modes, computed from the observed extent.

    The train range is empty (and an error is logged) when the data span is
    shorter than lookback plus lookahead.
    """
    ext = range_lines(lines, cfg).agg(F.min("order_date").alias("m"), F.max("order_date").alias("big_m"))
    lo = F.date_add("m", cfg.lookback)
    hi = F.date_sub("big_m", cfg.lookahead)
    empty = F.array().cast("array<date>")
    train = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(empty)
    rows = ext.filter(F.col("m").isNotNull()).select(
        F.explode(
            F.concat(
                F.transform(train, lambda d: F.struct(F.lit("train").alias("mode"), d.alias("ref_date"))),
                F.array(
                    F.struct(F.lit("eval").alias("mode"), hi.alias("ref_date")),
                    F.struct(F.lit("production").alias("mode"), F.col("big_m").alias("ref_date")),
                ),
            )
        ).alias("r")
    ).select("r.mode", "r.ref_date")
    ext_row = ext.first()
    if ext_row is not None and ext_row["m"] is not None:
        if ext_row["m"] + dt.timedelta(days=cfg.lookback) > ext_row["big_m"] - dt.timedelta(days=cfg.lookahead):
            log.error("train mode has no reference dates: the data span is too short")
    return rows


# --------------------------------------------------------------------------
# Daily grain and window aggregation
# --------------------------------------------------------------------------


def _slug(d: str) -> str:
    return department_slug(d)


def customer_days(lines: DataFrame, cfg: SampleConfig, lo: dt.date, hi: dt.date, first_date: dt.date) -> DataFrame:
    """One row per (customer, order date) with partial aggregates.

    Only lines that can matter are read: those that fall in some lookback or
    label window (``in_span``), and those that decide eligibility (an
    emailable target-department line from ``first_date`` to ``hi``). In train
    mode everything stays inside the configured range.

    With ``as_seen``, a day has one more row per later load: ``load_day`` is the first reference date
    that could see the lines, and most are loaded before the first one whose window holds them.
    """
    span_lo = lo - dt.timedelta(days=cfg.lookback - 1)
    span_hi = hi + dt.timedelta(days=cfg.lookahead - 1)
    if cfg.mode == "train":
        span_lo = max(span_lo, cfg.start)
    span_hi = min(span_hi, cfg.end)
    read_lo, read_hi = min(span_lo, first_date), max(span_hi, hi)
    src = lines.filter(F.col("order_date").between(F.lit(read_lo), F.lit(read_hi)))
    dept = F.col("department_name")
    aggs: list[Column] = [
        F.count(F.lit(1)).alias("n"),
        *[F.sum(nz(m)).alias(f"s_{m}") for m in cfg.measures],
        F.min("birth_date").alias("min_birth"),
        *[F.max(F.col(c).isNotNull().cast("int")).alias(f"h_{c}") for c in cfg.history_dates],
        F.max(
            (
                F.col("is_emailable")
                & dept.isin(list(cfg.departments))
                & F.col("order_date").between(F.lit(first_date), F.lit(hi))
            ).cast("int")
        ).alias("eligible"),
        F.max(F.col("order_date").between(F.lit(span_lo), F.lit(span_hi)).cast("int")).alias("in_span"),
    ]
    for d in cfg.departments:
        k = _slug(d)
        is_d = dept == d
        aggs.append(F.count_if(is_d).alias(f"n__{k}"))
        aggs.extend(F.sum(F.when(is_d, nz(m))).alias(f"s_{m}__{k}") for m in cfg.measures)
        aggs.extend(F.max(F.when(is_d, F.col(c).isNotNull().cast("int"))).alias(f"h_{c}__{k}") for c in cfg.history_dates)
    loaded = [F.greatest(F.to_date("loaded_at"), F.date_add("order_date", 1)).alias("load_day")] if cfg.as_seen else []
    return src.groupBy("customer_id", "order_date", *loaded).agg(*aggs)


def _scope_aggregates(cfg: SampleConfig, back: Column, ahead: Column, with_dates: bool) -> list[Column]:
    """Window aggregates of one scope row: lookback sums, latest, first and
    number of active days, history flags, optionally the sorted dates, and
    the label (bought in the scope on or after the reference date)."""
    n = F.col("n")
    has = n > 0
    # a day that was loaded in parts counts once, with the first of them
    new = has & F.col("_first_load") if cfg.as_seen else has
    out = [
        F.sum(F.when(back, n)).alias("n"),
        *[F.sum(F.when(back, F.col(f"s_{m}"))).alias(f"s_{m}") for m in cfg.measures],
        F.max(F.when(back & has, F.col("order_date"))).alias("last"),
        F.min(F.when(back & has, F.col("order_date"))).alias("first"),
        F.count(F.when(back & new, F.lit(1))).alias("days"),
        *[F.max(F.when(back, F.col(f"h_{c}"))).alias(f"h_{c}") for c in cfg.history_dates],
    ]
    if with_dates:
        out.append(F.array_sort(F.collect_list(F.when(back & has, F.col("order_date")))).alias("dates"))
    out.append(F.max(F.when(ahead & has, F.lit(1))).alias("label"))
    return out


#: Scope of a window row: ``ALL`` for all of the customer's lines, else a
#: target department.
ALL = ""


def _partial_names(cfg: SampleConfig) -> list[str]:
    return ["n", *[f"s_{m}" for m in cfg.measures], *[f"h_{c}" for c in cfg.history_dates]]


def window_aggregates(lines: DataFrame, cfg: SampleConfig, with_dates: bool = False, spine: DataFrame | None = None) -> DataFrame:
    """Per (customer, reference date, scope) of eligible customers, where the
    scope is ``ALL`` or a target department: the window aggregates.

    Daily rows are split into one row per scope (a department scope only
    on days with lines of that department), so one narrow aggregate of about
    twenty functions serves every scope. Each scope row is exploded into the
    reference dates whose lookback or label window holds its day. The days
    are partitioned by customer first, so the explode and the aggregate run
    in one stage without another shuffle.

    A ``spine`` of (customer_id, ref_date) takes the place of the eligible customers
    and the reference dates; its dates lie in the configured range.
    """
    if spine is not None:
        lo = first_date = cfg.start
        hi = cfg.end
    else:
        fixed = cfg.ref_date is not None and cfg.active_days is not None
        ext = None if fixed else observed_extent(lines, cfg)
        lo, hi = reference_bounds(lines, cfg, extent=ext)
        first_date = ext[0] if cfg.active_days is None else lo - dt.timedelta(days=cfg.active_days)
    days = customer_days(lines, cfg, lo, hi, first_date).repartition("customer_id")

    partials = _partial_names(cfg)
    scopes = [F.struct(F.lit(ALL).alias("scope"), *[F.col(p).alias(p) for p in partials])]
    for dep in cfg.departments:
        k = _slug(dep)
        scopes.append(F.when(F.col(f"n__{k}") > 0, F.struct(
            F.lit(dep).alias("scope"), *[F.col(f"{p}__{k}").alias(p) for p in partials])))
    row = ["customer_id", "order_date", "min_birth", *(["load_day"] if cfg.as_seen else [])]
    scoped = days.filter(F.col("in_span") == 1).select(
        *row,
        F.explode(F.filter(F.array(*scopes), lambda x: x.isNotNull())).alias("_s"),
    ).select(*row, "_s.*")
    if cfg.as_seen:
        loads = Window.partitionBy("customer_id", "order_date", "scope").orderBy("load_day")
        scoped = scoped.withColumn("_first_load", F.row_number().over(loads) == 1)

    # Every scope row feeds the reference dates whose windows contain it:
    # lookback for d < ref <= d + lookback - 1, label for d - lookahead + 1 <= ref <= d.
    d = F.col("order_date")
    c_lo = F.greatest(F.date_sub(d, cfg.lookahead - 1), F.lit(lo))
    c_hi = F.least(F.date_add(d, cfg.lookback - 1), F.lit(hi))
    empty = F.array().cast("array<date>")
    contrib = scoped.withColumn(
        "ref_date", F.explode(F.when(c_lo <= c_hi, F.sequence(c_lo, c_hi)).otherwise(empty))
    ).withColumn("_spine", F.lit(0))
    if cfg.as_seen:
        contrib = contrib.filter((F.col("order_date") >= F.col("ref_date")) | (F.col("load_day") <= F.col("ref_date")))
    all_scopes = F.array(F.lit(ALL), *[F.lit(dep) for dep in cfg.departments])
    if spine is None:
        eligible = days.groupBy("customer_id").agg(F.max("eligible").alias("eligible")).filter(F.col("eligible") == 1)
        spine = eligible.select("customer_id", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("ref_date"))
    else:
        spine = spine.repartition("customer_id")
    wanted = spine.select("customer_id", "ref_date", F.explode(all_scopes).alias("scope")).withColumn("_spine", F.lit(1))
    stacked = contrib.unionByName(wanted, allowMissingColumns=True)
    back = F.col("order_date") < F.col("ref_date")
    ahead = F.col("order_date") >= F.col("ref_date")
    aggs = [F.max("_spine").alias("_spine"), F.min(F.when(back, F.col("min_birth"))).alias("min_birth")]
    aggs += _scope_aggregates(cfg, back, ahead, with_dates)
    grouped = stacked.groupBy("customer_id", "ref_date", "scope").agg(*aggs)
    return grouped.filter(F.col("_spine") == 1).drop("_spine")


def _dept_fields(cfg: SampleConfig, with_dates: bool) -> list[str]:
    return (
        ["n"]
        + [f"s_{m}" for m in cfg.measures]
        + ["last", "first", "days"]
        + [f"h_{c}" for c in cfg.history_dates]
        + (["dates"] if with_dates else [])
        + ["label"]
    )


def spine_window_rows(lines: DataFrame, cfg: SampleConfig, with_dates: bool = False, spine: DataFrame | None = None) -> DataFrame:
    """One row per spine row (customer, department, ref_date) with the raw
    window aggregates: overall columns as ``all_*``, department ones as ``dep_*``.

    The all-lines scope row is attached to the department rows of the same
    (customer, reference date) by a window. The rows are already partitioned
    by customer, so the window only sorts within tasks. The date lists (a
    ``collect_list``, which needs an object-based aggregate) are computed
    only when ``with_dates`` asks for them.
    """
    agg = window_aggregates(lines, cfg, with_dates, spine)
    fields = _dept_fields(cfg, with_dates)
    overall = [f for f in fields if f != "label"]
    w = Window.partitionBy("customer_id", "ref_date")
    whole = F.first(
        F.when(F.col("scope") == ALL, F.struct(*[F.col(f) for f in overall], F.col("min_birth"))), ignorenulls=True
    ).over(w)
    rows = agg.withColumn("_all", whole).filter(F.col("scope") != ALL)
    return rows.select(
        "customer_id", "ref_date",
        *[F.col(f"_all.{f}").alias(f"all_{f}") for f in overall],
        F.col("_all.min_birth").alias("all_min_birth"),
        F.col("scope").alias("department_name"),
        *[F.col(f).alias(f"dep_{f}") for f in fields],
    )


# --------------------------------------------------------------------------
# Feature definitions
# --------------------------------------------------------------------------

KEYS = ("customer_id", "department_name", "ref_date")


def _dbl(c: Column) -> Column:
    return c.cast("double")


def lookback_amount_columns(cfg: SampleConfig) -> list[Column]:
    """Sum and mean of each measure, overall and in the department; 0 without lines."""
    n_all = F.coalesce(F.col("all_n"), F.lit(0)).cast("double")
    out = []
    for m in cfg.measures:
        s_all = F.coalesce(_dbl(F.col(f"all_s_{m}")), F.lit(0.0))
        s_dep = F.coalesce(_dbl(F.col(f"dep_s_{m}")), F.lit(0.0))
        out += [
            s_all.alias(f"sum_past_{m}"),
            s_dep.alias(f"sum_past_{m}_in_department"),
            F.when(n_all > 0, s_all / n_all).otherwise(0.0).alias(f"avg_past_{m}"),
            # The in-department mean divides by all window lines, so lines of
            # other departments count as 0.
            F.when(n_all > 0, s_dep / n_all).otherwise(0.0).alias(f"avg_past_{m}_in_department"),
        ]
    return out


def recency_columns(cfg: SampleConfig) -> list[Column]:
    """Days since the latest window order, overall and in the department."""
    dflt = F.lit(float(cfg.default_days))
    return [
        F.coalesce(_dbl(F.datediff("ref_date", "all_last")), dflt).alias("most_recent_past_order_days_ago"),
        F.coalesce(_dbl(F.datediff("ref_date", "dep_last")), dflt).alias(
            "most_recent_past_order_days_ago_in_department"
        ),
    ]


def frequency_columns() -> list[Column]:
    """Window line counts (lines, not orders), overall and in the department."""
    return [
        F.coalesce(_dbl(F.col("all_n")), F.lit(0.0)).alias("num_past_orders"),
        F.coalesce(_dbl(F.col("dep_n")), F.lit(0.0)).alias("num_past_orders_in_department"),
    ]


def age_columns() -> list[Column]:
    """Age in years at the reference date from the earliest window birth date."""
    return [F.coalesce(F.datediff("ref_date", "all_min_birth") / 365.0, F.lit(0.0)).alias("user_age")]


def history_flag_columns(cfg: SampleConfig) -> list[Column]:
    """Whether any window line carries each history date, both scopes."""
    out = []
    for c in cfg.history_dates:
        out += [
            F.coalesce(F.col(f"all_h_{c}"), F.lit(0)).cast("int").alias(f"has_{c}"),
            F.coalesce(F.col(f"dep_h_{c}"), F.lit(0)).cast("int").alias(f"has_{c}_in_department"),
        ]
    return out


def cadence_columns(cfg: SampleConfig) -> list[Column]:
    """Mean gap between distinct window order dates; the gaps telescope to
    ``(last - first) / (days - 1)``. The default with fewer than two dates."""
    dflt = F.lit(float(cfg.default_days))

    def gap(p: str) -> Column:
        return F.when(
            F.col(f"{p}_days") >= 2,
            _dbl(F.datediff(f"{p}_last", f"{p}_first")) / (F.col(f"{p}_days") - 1),
        ).otherwise(dflt)

    return [gap("all").alias("avg_days_between_orders"), gap("dep").alias("avg_days_between_orders_in_department")]


def label_columns(cfg: SampleConfig) -> list[Column]:
    """``outcome``: bought in the department in ``[ref, ref + lookahead)``.
    NULL in production mode, whose label window is not yet observed."""
    if cfg.mode == "production":
        return [F.lit(None).cast("int").alias("outcome")]
    return [F.coalesce(F.col("dep_label"), F.lit(0)).cast("int").alias("outcome")]


def date_list_columns() -> list[Column]:
    """Sorted distinct window order dates, overall and in the department."""
    empty = F.array().cast("array<date>")
    return [
        F.coalesce(F.col("all_dates"), empty).alias("past_dates"),
        F.coalesce(F.col("dep_dates"), empty).alias("past_dates_in_department"),
    ]


def feature_rows(lines: DataFrame, cfg: SampleConfig, columns: list[Column], with_dates: bool = False) -> DataFrame:
    """Spine rows with the given feature columns; ``with_dates`` when they
    read the window date lists."""
    return spine_window_rows(lines, cfg, with_dates).select(*KEYS, *columns)


def eligible_spine(lines: DataFrame, cfg: SampleConfig) -> DataFrame:
    """Customer x target department x reference date rows of a run."""
    return feature_rows(lines, cfg, [])


# --------------------------------------------------------------------------
# Department daily mix (as-of join)
# --------------------------------------------------------------------------


def department_daily_mix(lines: DataFrame, cfg: SampleConfig) -> DataFrame:
    """Department share features for each (department, reference date),
    taken from the department's latest sale day strictly before the date.

    The shares are grouped by the department itself, so they form a one-hot
    of the row's department; that is how the model sees the department.
    The table has one row per department and sale day, and the reference
    side one per department and date, so it is small and bounded by the
    calendar, whatever the number of customers.
    """
    lo, hi = reference_bounds(lines, cfg)
    deps = list(cfg.departments)
    sales = (
        range_lines(lines, cfg)
        .filter(F.col("department_name").isin(deps) & (F.col("order_date") < F.lit(hi)))
        .groupBy("department_name", "order_date")
        .agg(
            *[
                (F.count_if(F.col("department_name") == d) / F.count(F.lit(1))).alias(f"dept_share_{_slug(d)}")
                for d in deps
            ]
        )
        .withColumnRenamed("order_date", "asof_date")
    )
    refs = (
        sales.sparkSession.range(1)
        .select(F.explode(F.array(*[F.lit(d) for d in deps])).alias("department_name"))
        .select("department_name", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("ref_date"))
    )
    joined = asof_join(refs, sales.withColumn("_on", F.col("asof_date")), ["department_name"], "ref_date", "_on")
    return joined.select(
        "department_name", "ref_date", "asof_date", *[F.col(f"dept_share_{_slug(d)}").cast("double") for d in deps]
    )


# --------------------------------------------------------------------------
# Training samples
# --------------------------------------------------------------------------


def feature_columns(cfg: SampleConfig) -> list[Column]:
    """The window features of a sample, without the department mix."""
    return (
        lookback_amount_columns(cfg)
        + recency_columns(cfg)
        + frequency_columns()
        + age_columns()
        + history_flag_columns(cfg)
        + cadence_columns(cfg)
    )


def features_at(lines: DataFrame, rows: DataFrame, cfg: SampleConfig) -> DataFrame:
    """Keys and window features of the (customer_id, ref_date) of ``rows``, for each department of ``cfg``.

    Windows reach back over lines of any date; the configured range only has to hold the
    reference dates. Rows that repeat give one row, and a customer without lines gets the defaults.
    """
    cfg = replace(cfg, mode="eval", lookahead=1)  # no labels, so no lines after the reference date
    return spine_window_rows(lines, cfg, spine=rows.select("customer_id", "ref_date")).select(*KEYS, *feature_columns(cfg))


def training_samples(lines: DataFrame, cfg: SampleConfig) -> DataFrame:
    """Keys, ``outcome`` and the 61 point-in-time features.

    The department mix is attached by an inner as-of join, so a department
    with no sale before a reference date drops that date's rows. The mix is
    at most departments x reference dates rows, a bound set by the calendar,
    so it is broadcast.
    """
    base = feature_rows(lines, cfg, label_columns(cfg) + feature_columns(cfg))
    mix = department_daily_mix(lines, cfg).drop("asof_date")
    return base.join(F.broadcast(mix), ["department_name", "ref_date"], "inner").select(
        *KEYS, "outcome", *[c for c in base.columns if c not in KEYS and c != "outcome"],
        *[c for c in mix.columns if c not in ("department_name", "ref_date")],
    )


def sample_run_report(samples: DataFrame) -> DataFrame:
    """Rows, customers, positives, rows without history and window lines per date."""
    return samples.groupBy("ref_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.count_if(F.col("outcome") == 1).alias("n_positive"),
        F.count_if(F.col("num_past_orders") == 0).alias("n_no_history"),
        F.sum("num_past_orders").cast("bigint").alias("sum_lines"),
    )


def model_samples(lines: DataFrame, cfg: SampleConfig, features: Sequence[str] | None = None) -> DataFrame:
    """Keys, ``outcome`` and window features as a model reads them: doubles,
    with a 0/1 flag ``dept_is_<slug>`` per target department.

    ``features`` picks the features and their order; None takes all. Every
    eligible customer has a row per department, whether or not the department
    has sold before. Without any reference date there are no rows.
    """
    flags = [(F.col("department_name") == d).cast("double").alias(f"dept_is_{_slug(d)}") for d in cfg.departments]
    columns = feature_columns(cfg)
    try:
        rows = feature_rows(lines, cfg, label_columns(cfg) + columns)
    except NoReferenceDates:
        none = replace(cfg, ref_date=cfg.end, active_days=0)
        rows = feature_rows(lines.limit(0), none, label_columns(cfg) + columns)
    rows = rows.select("*", *flags)
    names = features or [c for c in rows.columns if c not in KEYS and c != "outcome"]
    return rows.select(*KEYS, "outcome", *[F.col(f).cast("double").alias(f) for f in names])


def late_line_effect(lines: DataFrame, cfg: SampleConfig, features: Sequence[str]) -> DataFrame:
    """How far each feature, as the lines of the day gave it, is from its final value.

    One row per feature, also without samples. Values that differ by rounding alone count as equal.
    """
    final = model_samples(lines, cfg, features).select(*KEYS, *[F.col(f).alias(f"final_{f}") for f in features])
    both = model_samples(lines, replace(cfg, as_seen=True), features).join(final, list(KEYS))
    off = {f: F.abs(F.col(f) - F.col(f"final_{f}")) for f in features}
    sums = [
        F.struct(F.count_if(d > 1e-6).alias("changed"), F.avg(f).alias("seen"), F.avg(f"final_{f}").alias("final"), F.avg(d).alias("off")).alias(f)
        for f, d in off.items()
    ]
    rows = [
        F.struct(
            F.lit(f).alias("feature"), F.col("n").alias("n_samples"), F.col(f"{f}.changed").alias("n_changed"),
            F.try_divide(F.col(f"{f}.changed").cast("double"), F.col("n")).alias("share_changed"),
            F.col(f"{f}.seen").alias("mean_seen"), F.col(f"{f}.final").alias("mean_final"), F.col(f"{f}.off").alias("mean_abs_change"),
        )
        for f in features
    ]
    return both.agg(F.count(F.lit(1)).alias("n"), *sums).select(F.inline(F.array(*rows)))
