"""Bring the rows of each key together in partitions whose size doesn't grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

# A task that groups so many narrow rows needs a few hundred megabytes at most.
ROWS_PER_TASK = 1 << 21


def deal_out(rows: DataFrame, *keys: str, n_rows: int | None = None, per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``rows`` partitioned by ``keys``, with about ``per_task`` rows at most in each partition.

    The session's number of shuffle partitions is kept, or multiplied for very large tables, so rows that would
    share a partition of a bucketed table never meet those of another. The number is fixed unless one task could take
    all rows: adaptive execution would join partitions by their compressed size, which says little about the memory
    that grouping them takes. ``n_rows`` saves counting rows that are costly to make; a stored table is counted
    from its files' footers.
    """
    n = rows.count() if n_rows is None else n_rows
    if n <= per_task:
        return rows.repartition(*keys)
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(partitions * -(-n // (partitions * per_task)), *keys)
