"""Declared features: each names a measure, a function, a scope and a default.

A list of declarations expands into the aggregates and columns of every sample
row, so a new feature is a new entry and changes no other column. Measures are
amounts of the order lines or, for shares, the lines with certain values of a
category. All scopes look at the window ``ref_date - lookback < order_date <
ref_date``:

- ``customer``: the customer's lines;
- ``customer_department``: the customer's lines in the row's department;
- ``department``: everybody's lines in that department.

The first two come from the sample run's window aggregates. The third is summed
per department and day first, so however many lines a department has, the windows
add up a table bounded by the calendar, which is then broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.functions.columns import nz
from retailcast.plans import propensity as P

#: Scope -> (prefix of its window sums, suffix of its feature names).
_SCOPES = {"customer": ("all", ""), "customer_department": ("dep", "_in_department"), "department": ("of", "_of_department")}
SCOPES = tuple(_SCOPES)
FUNCTIONS = ("sum", "avg", "share")


@dataclass(frozen=True)
class Feature:
    """One feature. ``sum`` and ``avg`` (per line of the scope) take an amount column as ``measure`` and count
    NULL as 0. ``share`` takes any name and ``of``, a column and values: the share of lines with one
    of them. ``default`` stands where the scope has no lines."""

    measure: str
    function: str
    scope: str
    default: float = 0.0
    of: tuple[str, tuple[str, ...]] | None = None

    def __post_init__(self):
        if self.function not in FUNCTIONS or self.scope not in _SCOPES:
            raise ValueError(f"unknown function or scope: {self}")
        if (self.function == "share") != (self.of is not None):
            raise ValueError(f"a share, and nothing else, needs a column and values: {self}")

    @property
    def name(self) -> str:
        if self.function == "share" and self.scope == "department":
            return f"department_pct_{self.measure}"
        return f"{'pct' if self.of else self.function}_past_{self.measure}{_SCOPES[self.scope][1]}"

    @property
    def summed(self) -> str:
        """Name of the line column that is summed for this feature."""
        return f"is_{self.measure}" if self.of else self.measure

    def value(self) -> Column:
        """The feature, from the number of lines and the sum of its scope."""
        prefix = _SCOPES[self.scope][0]
        n, total = F.col(f"{prefix}_n"), F.col(f"{prefix}_s_{self.summed}").cast("double")
        return F.when(n > 0, total if self.function == "sum" else total / n).otherwise(float(self.default)).alias(self.name)


def declare(measures: Iterable[str], functions: Sequence[str], scopes: Sequence[str]) -> list[Feature]:
    """Every function of every measure over every scope."""
    return [Feature(m, f, s) for m in measures for f in functions for s in scopes]


def line_columns(features: Sequence[Feature]) -> list[str]:
    """The order-line columns that ``feature_table`` reads."""
    return list(dict.fromkeys([*P.KEY_COLUMNS, *[f.of[0] if f.of else f.measure for f in features]]))


def _department_sums(lines: DataFrame, cfg: P.SampleConfig, summed: Sequence[str], lo: dt.date, hi: dt.date) -> DataFrame:
    """Lines and sums per (department, reference date)."""
    used = P.range_lines(lines, cfg).filter(F.col("department_name").isin(list(cfg.departments)))
    days = used.groupBy("department_name", "order_date").agg(F.count(F.lit(1)).alias("of_n"), *[F.sum(nz(m)).alias(f"of_s_{m}") for m in summed])
    first, last = F.greatest(F.date_add("order_date", 1), F.lit(lo)), F.least(F.date_add("order_date", cfg.lookback - 1), F.lit(hi))
    windows = days.filter(first <= last).withColumn("ref_date", F.explode(F.sequence(first, last)))
    return windows.groupBy("department_name", "ref_date").agg(*[F.sum(c).alias(c) for c in ("of_n", *[f"of_s_{m}" for m in summed])])


def feature_table(lines: DataFrame, cfg: P.SampleConfig, features: Sequence[Feature]) -> DataFrame:
    """One row per sample of the run ``cfg`` with the declared features, in their order."""
    names = [f.name for f in features]
    if len(set(names)) < len(names):
        raise ValueError(f"declared twice: {sorted({n for n in names if names.count(n) > 1})}")
    shares = {f.summed: F.col(f.of[0]).isin(list(f.of[1])).cast("int") for f in features if f.of}
    lines = lines.withColumns(shares) if shares else lines
    mine = tuple(dict.fromkeys(f.summed for f in features if f.scope != "department"))
    rows = P.spine_window_rows(lines, replace(cfg, measures=mine, history_dates=()))
    everybodys = list(dict.fromkeys(f.summed for f in features if f.scope == "department"))
    if everybodys:
        sums = _department_sums(lines, cfg, everybodys, *P.reference_bounds(lines, cfg))
        rows = rows.join(F.broadcast(sums), ["department_name", "ref_date"], "left")
    return rows.select(*P.KEYS, *[f.value() for f in features])
