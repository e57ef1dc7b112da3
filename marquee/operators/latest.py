"""Keep one row per key: the greatest by an ordering, independent of row order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple (nulls are oldest).

    ``max`` over a struct compares field by field with null below any value, so a null
    timestamp loses to any timestamp and the remaining fields break ties. Exact repeats collapse.
    """
    payload = payload if payload is not None else [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + payload])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + payload])
