"""Joins whose strategy is chosen from a checked size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_small(big: DataFrame, small: DataFrame, on: Sequence[str], how: str, max_rows: int) -> DataFrame:
    """Joins ``big`` to ``small``, broadcasting ``small`` only when it holds
    at most ``max_rows`` rows.

    The count is one small job over the small side; above the bound the join
    is left to a shuffle, where adaptive execution splits skewed keys. A
    broadcast avoids that shuffle altogether, so a key that holds a large
    share of ``big`` never lands in one task.
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), list(on), how)
    return big.join(small, list(on), how)
