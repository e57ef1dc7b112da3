"""Per-key counts, sums and means, always aggregated before any join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_per_key(df: DataFrame, key: str, out: str = "n_ratings") -> DataFrame:
    """Rows per ``key``; every row counts, repeats included. Partial counts are combined map-side."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def rating_totals(df: DataFrame, key: str | list[str], value: str = "rating") -> DataFrame:
    """(key, total, n_ratings, avg_rating) per key; the mean is total / n_ratings."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(
        F.sum(value).alias("total"),
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg(value).alias("avg_rating"),
    )


def having_at_least(counts: DataFrame, col: str, n: int) -> DataFrame:
    """Groups whose final count reaches ``n``."""
    return counts.where(F.col(col) >= F.lit(n))


def having_between(df: DataFrame, col: str, lo: float | None, hi: float | None) -> DataFrame:
    """Rows whose unrounded ``col`` lies in [lo, hi]; a None bound is open."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(col) <= F.lit(hi))
    return df.where(cond)


def median_from_counts(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Per ``key``: its row count and the value at the middle rank, the lower one of two.

    For values from a small range, such as stars: rows shrink to counts per value before any of them
    is ordered, so a hot key costs no more than others.
    """
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    of_key = Window.partitionBy(key)
    ranked = counts.select(
        key,
        F.col(value).alias(out),
        "_n",
        F.sum("_n").over(of_key.orderBy(value)).alias("_up_to"),
        F.sum("_n").over(of_key).alias("n_ratings"),
    )
    middle = F.ceil(F.col("n_ratings") / 2)
    return ranked.where((F.col("_up_to") >= middle) & (F.col("_up_to") - F.col("_n") < middle)).select(key, "n_ratings", out)
