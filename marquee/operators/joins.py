"""Join helpers: size-checked broadcast, semi-joins and exists tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(side: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``side`` for broadcast when a count proves it holds at most ``max_rows`` rows.

    Beyond the bound the side is returned unchanged and the planner picks a shuffle join
    (adaptive execution may still broadcast it at run time if it turns out small).
    """
    n = side.limit(max_rows + 1).count()
    return F.broadcast(side) if n <= max_rows else side


# Largest row bound for which a side is broadcast on the strength of its construction alone.
MAX_BOUNDED_BROADCAST_ROWS = 100_000


def bounded_broadcast(side: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast a side whose row count cannot exceed ``max_rows``, such as a top-k result.

    The bound comes from how the side is built (a ``limit(k)``), so no count is needed. Above
    ``MAX_BOUNDED_BROADCAST_ROWS`` the side is left to the planner.
    """
    return F.broadcast(side) if max_rows <= MAX_BOUNDED_BROADCAST_ROWS else side


def semi_join(table: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``table`` whose ``on`` value occurs in ``keys`` (EXISTS)."""
    return table.join(keys.select(on), on, "left_semi")
