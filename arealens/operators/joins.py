"""Equi-joins between sale-grain facts and suburb-grain dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest suburb-grain table that is broadcast. The dimension is bounded by the number
# of places in the boundary set (about 15,000 for a whole country); beyond this the
# join is left to the planner, which shuffles both sides and splits skewed keys.
MAX_BROADCAST_ROWS = 2_000_000


def checked_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark `small` for broadcast only after counting it; larger inputs are left as is."""
    if small.count() <= max_rows:
        return F.broadcast(small)
    return small


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a large input to a suburb-grain table, broadcasting it when its size allows.

    Broadcasting keeps the large side where it is, so a suburb holding a large share of
    the rows creates no hot shuffle partition."""
    return big.join(checked_broadcast(small, max_rows), on, how)
