"""Sorted list aggregation that never sorts a large group in one task.

A plain ``collect_list`` + sort gathers every value of a group into one task. Here values are
first grouped by (group, chunk), where the chunk is a range of the sort key; each chunk is sorted
and joined on its own, and the group's text is the chunks joined in chunk order. Because chunks are
ranges of the sort order, the result equals one global sort. Only the final text of a group, which
is the output itself, is assembled in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def numeric_chunk(col: str, bits: int = 16) -> Column:
    """Chunk of a whole-number sort key: ranges of 2**bits values, monotone in the key."""
    return F.shiftright(F.col(col), bits)


def text_chunk(col: str, prefix: int = 3) -> Column:
    """Chunk of a text sort key: its first characters; code-point order is kept across chunks."""
    return F.substring(F.col(col), 1, prefix)


def sorted_join(
    df: DataFrame,
    group: list[str],
    value: str,
    sep: str,
    chunk: Column,
    out: str,
    count_as: str | None = None,
) -> DataFrame:
    """Per ``group``: all ``value``s (duplicates kept) sorted ascending, as text joined by ``sep``."""
    parts = df.withColumn("_chunk", chunk).groupBy(*group, "_chunk").agg(
        F.array_join(F.sort_array(F.collect_list(value)).cast("array<string>"), sep).alias("_text"),
        F.count(F.lit(1)).alias("_n"),
    )
    aggs = [
        F.array_join(F.sort_array(F.collect_list(F.struct("_chunk", "_text"))).getField("_text"), sep).alias(out)
    ]
    if count_as:
        aggs.insert(0, F.sum("_n").alias(count_as))
    return parts.groupBy(*group).agg(*aggs)
