"""Scalar column expressions.

All of these return ``Column`` objects made of built-in functions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def customer_number(col: str | Column) -> Column:
    """Customer number text as a bigint; NULL unless it is all digits.

    ``'42'`` and ``'0000000042'`` give the same number.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("bigint"))


def pad_id(col: str | Column, width: int = 10) -> Column:
    """Left-pads an id with zeros to ``width``; longer ids are not cut."""
    s = (F.col(col) if isinstance(col, str) else col).cast("string")
    return F.lpad(s, F.greatest(F.length(s), F.lit(width)), "0")


def parse_iso_date(col: str | Column) -> Column:
    """``y-M-d`` dates, with or without zero padding; NULL otherwise."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(c, "y-M-d"))


def blank_to_zero(col: str | Column, dtype: str) -> Column:
    """``''`` becomes 0, other text is cast to ``dtype``; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.trim(c) == "", F.lit(0).cast(dtype)).otherwise(F.trim(c).try_cast(dtype))


def nz(col: str | Column) -> Column:
    """NULL counts as 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(0))


def safe_name(value: str) -> str:
    """Lower case, every run of non-alphanumerics as one ``_``."""
    return re.sub(r"[^0-9a-z]+", "_", value.lower()).strip("_")


def seeded_uniform(seed: int, *cols: str | Column) -> Column:
    """A repeatable number in [0, 1) from a seed and key columns.

    It depends only on the values, never on partitioning or row order.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53)


def var_samp_exact(n: Column, total: Column, total_sq: Column) -> Column:
    """Sample variance from a count, a sum and a sum of squares.

    The sums are exact decimals, so the numerator ``n * sum(x^2) - sum(x)^2``
    is exact and a constant group gives exactly 0. NULL when ``n < 2``.
    """
    num = (n.cast("decimal(20,0)") * total_sq - total * total).cast("double")
    den = n.cast("double") * (n.cast("double") - 1.0)
    return F.when(n >= 2, F.greatest(num, F.lit(0.0)) / den)


def date_slice(col: str | Column, start, end, closed: str = "left") -> Column:
    """``start`` to ``end`` with the bounds given by ``closed``: ``'left'``
    is [start, end), ``'both'`` [start, end], ``'neither'`` (start, end)."""
    c = F.col(col) if isinstance(col, str) else col
    lo, hi = F.lit(start), F.lit(end)
    if closed == "left":
        return (c >= lo) & (c < hi)
    if closed == "both":
        return (c >= lo) & (c <= hi)
    if closed == "neither":
        return (c > lo) & (c < hi)
    raise ValueError(f"unknown bound convention {closed!r}")


def pair_key(*cols: str | Column, sep: str = ":") -> Column:
    """Key columns joined into one text key, for files that carry one."""
    return F.concat_ws(sep, *[(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols])


def split_pair_key(col: str | Column, sep: str = ":") -> Column:
    """The parts of a ``pair_key`` as an array of text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, re.escape(sep))


def normalized_name(name: str, suffix: str = "") -> str:
    """Lower case, spaces as ``_``, a trailing ``_desc`` or ``_cd`` dropped,
    then ``suffix`` appended."""
    out = re.sub(r"\s+", "_", name.strip().lower())
    out = re.sub(r"_(desc|cd)$", "", out)
    return out + suffix
