"""Mean deviations per key, drawn toward zero where a key has too few rows to trust its own mean."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shrunk_means(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Per ``keys``: the sum of ``value`` over its row count plus a constant.

    The constant is the variance within keys over that between them, both estimated from all rows: where keys
    don't differ beyond chance, every mean is 0. Rows shrink to one per key before anything else.
    """
    sums = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"), F.sum(F.col(value) * F.col(value)).alias("_q"))
    n, groups, total, squares, explained, sizes = sums.agg(
        F.sum("_n"), F.count(F.lit(1)), F.sum("_s"), F.sum("_q"), F.sum(F.col("_s") * F.col("_s") / F.col("_n")), F.sum(F.col("_n").cast("double") ** 2)
    ).first()
    # Nothing tells the spread within keys from that between them if each has one row, or there is one key.
    constant = None
    if groups and 1 < groups < n:
        within = (squares - explained) / (n - groups)
        between = (explained - total * total / n - (groups - 1) * within) / (n - sizes / n)
        constant = within / between if between > 0 else None
    mean = F.lit(0.0) if constant is None else F.col("_s") / (F.col("_n") + F.lit(constant))
    return sums.select(*keys, mean.alias(out))
