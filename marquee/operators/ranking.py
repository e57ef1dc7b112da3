"""Top-k cuts and numbering that stay distributed.

* ``top_k`` - exactly k rows by an ordering: ``TakeOrderedAndProject`` keeps k rows per partition
  before the final merge, so no task sees more than k times the partition count rows.
* ``rank_at_most`` - every row whose ``rank`` (1 + rows strictly better) is at most k. A global
  ``rank()`` window would move all rows into one task; instead the k-th best value is found with
  a top-k and used as a scalar subquery cut-off, which is exact: a row has rank <= k exactly when
  its value is at least as good as the k-th best value counted with multiplicity.
* ``dense_rank_at_most`` - rows whose value is among the k best *distinct* values, by the same
  cut-off over the distinct values.
* ``number_rows`` - 1, 2, 3, ... in key order without a window over the rows: they are sorted in
  ranges of like size, and each range is shifted by the sizes of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import new_run_folder

# What monotonically_increasing_id leaves for the place inside a partition.
PLACE_BITS = 33


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows by ``order`` (fewer when fewer exist)."""
    return df.orderBy(*order).limit(k)


def rank_at_most(df: DataFrame, measure: str, k: int, descending: bool = True) -> DataFrame:
    """Rows whose rank by ``measure`` is at most ``k``; ties at the cut all stay."""
    order = F.col(measure).desc() if descending else F.col(measure).asc()
    kth = df.select(measure).where(F.col(measure).isNotNull()).orderBy(order).limit(k)
    cut = (kth.agg(F.min(measure)) if descending else kth.agg(F.max(measure))).scalar()
    cond = F.col(measure) >= cut if descending else F.col(measure) <= cut
    return df.where(cond)


def dense_rank_at_most(df: DataFrame, measure: str, k: int, descending: bool = False) -> DataFrame:
    """Rows whose ``measure`` is among the ``k`` best distinct values."""
    order = F.col(measure).desc() if descending else F.col(measure).asc()
    kth = df.select(measure).where(F.col(measure).isNotNull()).distinct().orderBy(order).limit(k)
    cut = (kth.agg(F.min(measure)) if descending else kth.agg(F.max(measure))).scalar()
    cond = F.col(measure) >= cut if descending else F.col(measure) <= cut
    return df.where(cond)


def number_rows(df: DataFrame, *order: str | Column, out: str = "seq") -> DataFrame:
    """All rows of ``df``, numbered 1, 2, ... by ``order``, ascending with nulls first.

    Rows are dealt into ranges whose bounds Spark samples from the data, so no task holds more than its
    share however the keys are spread, and each range is sorted and stored in the shared work folder. The
    stored sizes (one row per range) then tell each range how many rows come before it. Rows that are equal
    in ``order`` share a range; name enough columns to tell rows apart.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Range number in the upper bits, place inside the range in the lower 33.
    path = f"{new_run_folder(df.sparkSession, 'numbered')}/table"
    ranged.withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    placed = df.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_place", PLACE_BITS))
    sizes = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    numbered = placed.join(F.broadcast(starts), "_range").withColumn(out, F.col("_start") + place + 1)
    return numbered.drop("_range", "_place", "_start")
