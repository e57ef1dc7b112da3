"""Approximate aggregates with bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, key: str, value: str, out: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct ``value`` count per ``key`` with a DataSketches HLL sketch.

    Sketches start as an exact coupon list and grow to at most 2**lg_k registers, so small groups
    stay small on the map side and a hot group never exceeds the fixed sketch size. With lg_k=14 the
    relative standard error is about 0.8%.
    """
    return df.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)).cast("bigint").alias(out)
    )
