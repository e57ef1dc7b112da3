"""Key/value side tables, such as the occupation names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import trim_control
from marquee.operators.joins import broadcast_if_small


def clean_lookup(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Trim keys and values; one row per key, the greatest value by code point winning."""
    return (
        pairs.select(trim_control(key).alias("key"), trim_control(value).alias("value"))
        .groupBy("key")
        .agg(F.max("value").alias("value"))
    )


def fetch_keys(lookup: DataFrame, keys: DataFrame, key_col: str) -> DataFrame:
    """Rows of ``lookup`` whose key equals some trimmed, non-null ``key_col`` of ``keys``.

    The probe keys are reduced to their distinct values first, so a low-cardinality key column
    never funnels a large table into a few shuffle partitions.
    """
    used = keys.select(trim_control(key_col).alias("key")).where(F.col("key").isNotNull()).distinct()
    return lookup.join(used, "key", "left_semi")


def lookup_value(
    table: DataFrame,
    lookup: DataFrame,
    key_expr,
    out_col: str,
    default: str = "NOT-FOUND",
    max_broadcast_rows: int | None = 1_000_000,
) -> DataFrame:
    """Left join ``table`` to a (key, value) lookup; missing keys and empty values get ``default``.

    The lookup is broadcast only when a count shows it holds at most ``max_broadcast_rows`` rows;
    beyond that, or with no bound given, the join strategy is left to the planner.
    """
    side = lookup.select(F.col("key").alias("_lk"), F.col("value").alias("_lv"))
    if max_broadcast_rows is not None:
        side = broadcast_if_small(side, max_broadcast_rows)
    joined = table.join(side, key_expr(table) == F.col("_lk"), "left")
    return joined.withColumn(
        out_col, F.coalesce(F.nullif(F.col("_lv"), F.lit("")), F.lit(default))
    ).drop("_lk", "_lv")
