"""Which lines of which delivered files a job has taken, so that redelivered copies are left out for good.

The index holds one row for 64 neighbouring lines of a file: their bits in one number. A batch looks up
only its own files, writes what is new, and enters its lines last: a batch that stopped halfway finds none
of its own lines in the index and is written again as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.feed import FEED_KEY
from marquee.sources.versioned import ChangeLogTable

SCHEMA = "file string, word bigint, bits bigint"
WORD_BITS = 6


def line_bits(entries: DataFrame) -> DataFrame:
    """One row per file and word, with all bits that any entry holds."""
    return entries.groupBy("file", "word").agg(F.bit_or("bits").alias("bits"))


def own_bit() -> Column:
    """The bit that stands for a line among the 64 of its word."""
    return F.expr(f"shiftleft(1L, cast(line_no & {(1 << WORD_BITS) - 1} as int))")


class DeliveredLines:
    def __init__(self, spark: SparkSession, path: str):
        self.index = ChangeLogTable(spark, path, line_bits)
        if not self.index.seeded():
            self.index.seed(spark.createDataFrame([], SCHEMA))

    def holds(self, batch_id: int) -> bool:
        """Whether the batch was taken in full."""
        return self.index.covers(batch_id)

    def new_lines(self, lines: DataFrame) -> DataFrame:
        """``lines`` once each, without those taken by an earlier batch."""
        keyed = lines.dropDuplicates(FEED_KEY).withColumn("word", F.shiftright("line_no", WORD_BITS))
        taken = self.index.read().join(lines.select("file").distinct(), "file", "left_semi")
        fresh = F.coalesce(F.col("bits").bitwiseAND(own_bit()), F.lit(0)) == 0
        return keyed.join(taken, ["file", "word"], "left").where(fresh).select(*lines.columns)

    def take(self, lines: DataFrame, batch_id: int, compact_every: int = 100) -> None:
        """Enter the lines of a batch, once everything made of them is written."""
        entries = line_bits(lines.select("file", F.shiftright("line_no", WORD_BITS).alias("word"), own_bit().alias("bits")))
        self.index.append(entries, batch_id)
        if (batch_id + 1) % compact_every == 0:
            self.index.compact()
