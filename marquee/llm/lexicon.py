"""Corpus-wide term counts, and the split of a lexicon into a bounded head and the rest.

Few terms make up most of any text. A job that needs a fact about every term of every document keeps
the facts of the frequent terms in memory (the head, whose size is bounded by a parameter) and joins
the remaining terms by a shuffle. Both ways give the same facts, so the head's size changes no result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.corpus import text_slices

# Terms counted in a task before their counts are passed on.
HELD_TERMS = 400_000
# A head term has at most so many characters, which bounds the head's bytes.
HEAD_TERM_CHARS = 48


def count_terms(docs: DataFrame, split: Callable[[str], list[str]]) -> DataFrame:
    """Occurrences of every term in all texts: ``term``, ``freq``. Counted in tasks before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for _, texts in text_slices(batches):
            for text in texts:
                held.update(split(text))
            if len(held) > HELD_TERMS:
                yield from _rows(held)
                held.clear()
        yield from _rows(held)

    counted = docs.select("text").mapInArrow(count, "term string, freq long")
    return counted.groupBy("term").agg(F.sum("freq").alias("freq"))


def _rows(held: Counter[str], size: int = 100_000) -> Iterator[pa.RecordBatch]:
    terms, counts = list(held), list(held.values())
    for at in range(0, len(terms), size):
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms[at : at + size], pa.string()), pa.array(counts[at : at + size], pa.int64())],
            names=["term", "freq"],
        )


def most_frequent(counted: DataFrame, limit: int) -> int:
    """The least ``freq`` with which rows of a stored table belong to its most frequent ones, at most ``limit`` rows.

    It is found from a histogram with eight bins per doubling, so nothing is sorted.
    """
    bins = counted.groupBy(F.floor(F.log2(F.col("freq").cast("double")) * 8).alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.min("freq").alias("least"))
    held, least = 0, (1 << 63) - 1
    for row in sorted(bins.collect(), key=lambda r: -r["bin"]):
        held += row["n"]
        if held > limit:
            break
        least = row["least"]
    return least


def head_terms(lexicon: DataFrame, limit: int) -> DataFrame:
    """The most frequent terms of a stored lexicon, at most ``limit`` rows."""
    short = lexicon.where(F.length("term") <= HEAD_TERM_CHARS)
    return short.where(F.col("freq") >= most_frequent(short, limit))
