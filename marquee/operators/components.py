"""Connected components of an edge table, by rounds of joins and minimum aggregates.

Each round hangs every node's larger neighbours on the smallest node it knows, then does the same with
its smaller neighbours. The number of edges never grows, a node with very many edges is reduced by partial
minima before the shuffle, and the rounds needed grow with the logarithm of the longest path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """``edges`` hold the larger node in ``a``."""
    least = edges.groupBy("a").agg(F.min("b").alias("root"))
    moved = edges.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(least.withColumnRenamed("root", "b")).distinct()


def connected_components(edges: DataFrame, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``edges`` (``a``, ``b``).

    Nodes may have any ordered type. Loops, repeated edges and edges with a null end add nothing; without
    edges the result is empty. ``store`` writes a table under a name and reads it back; each round goes on from there.
    """
    real = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, before, rounds = store(real.distinct(), "components_0"), None, 0
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        rounds += 1
        current, before = store(_hang_smaller(_hang_larger(current)), f"components_{rounds}"), state
