"""Remove passages of 35 words or more that also stand elsewhere, in the same document or another.

Each window of 35 words is stood for by its anchor, the least hash among its runs of 16 words; neighbouring
windows mostly share one, so there is one anchor to about ten words. Equal windows have equal anchors, at
the same distance, so a window can only be repeated if its anchor is.

A first pass counts anchors in a count-min sketch: every task counts its own into a few cells each, and the
cells' sums never fall short of an anchor's true count. What is sent to all tasks is one bit per cell, 32 MB
whatever the input. A second pass keeps the stretches of windows whose anchors seem to be repeated, and these are
counted exactly: first whole stretches, which settles most of a copied passage at once, then the single windows
of what was found once, at the edges of passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.corpus import read_documents, text_slices, written

WINDOW_WORDS, ANCHOR_WORDS = 35, 16
ANCHORS_PER_WINDOW = WINDOW_WORDS - ANCHOR_WORDS + 1
SKETCH_ROWS, ROW_BITS = 2, 27
ROW_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
BITMAP_BITS = 32_768
REMEMBERED_WORDS = 300_000
COUNTED_AT_ONCE = 1 << 20


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of what ``a`` stands for with what ``b`` stands for behind it."""
    values = (a * np.uint64(0xFF51AFD7ED558CCD)) ^ (b + (a >> np.uint64(29)))
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(32))


class Stretches:
    """The windows of one text, in stretches that share an anchor: at most 20 neighbouring windows each."""

    def __init__(self, words: np.ndarray):
        hashes, width = words, 1
        while width < ANCHOR_WORDS:
            hashes, width = joined(hashes[:-width], hashes[width:]), 2 * width
        double = joined(hashes[:-width], hashes[width:])
        overlap = WINDOW_WORDS - 2 * width
        self.windows = joined(double[: len(double) - overlap], double[overlap:])
        places = np.lib.stride_tricks.sliding_window_view(hashes, ANCHORS_PER_WINDOW).argmin(axis=1)
        places += np.arange(len(places))
        self.starts = np.flatnonzero(np.append(True, places[1:] != places[:-1]))
        self.lengths = np.diff(np.append(self.starts, len(places)))
        self.anchors = hashes[places[self.starts]]
        ends = self.starts + self.lengths - 1
        self.contents = joined(self.windows[self.starts], self.windows[ends]) + self.lengths.astype(np.uint64)


class WordHasher:
    """Hashes of a text's words; remembers those of frequent words."""

    def __init__(self):
        self.known: dict[bytes, int] = {}

    def stretches(self, text: str) -> Stretches | None:
        from xxhash import xxh64_intdigest

        words = text.encode().split()
        if len(words) < WINDOW_WORDS:
            return None
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = xxh64_intdigest(word)
        return Stretches(np.fromiter(map(self.known.__getitem__, words), np.uint64, len(words)))


def cells(anchors: np.ndarray) -> np.ndarray:
    """The cell of each anchor in every row of the sketch, rows one after another."""
    places = (anchors[None, :] * ROW_FACTORS[:, None]) >> np.uint64(64 - ROW_BITS)
    return places.astype(np.int64) + (np.arange(SKETCH_ROWS)[:, None] << ROW_BITS)


def partition_sketches(docs: DataFrame) -> DataFrame:
    """``cell`` and ``n``: how many anchors of a partition fall into each cell that is not empty."""

    def count(anchors: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(cells(np.concatenate(anchors)), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["cell", "n"])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, anchors, held = WordHasher(), [], 0
        for _, texts in text_slices(batches):
            for stretches in filter(None, map(hasher.stretches, texts)):
                anchors.append(stretches.anchors)
                held += len(stretches.anchors)
            if held >= COUNTED_AT_ONCE:
                yield count(anchors)
                anchors, held = [], 0
        if anchors:
            yield count(anchors)

    return docs.select("text").mapInArrow(sketch, "cell long, n long")


def repeated_cells(docs: DataFrame) -> np.ndarray:
    """One bit per cell of the merged sketch: whether more than one anchor fell into it."""
    full = partition_sketches(docs).groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1")
    part = F.floor(F.col("cell") / BITMAP_BITS).alias("part")
    bitmaps = full.groupBy(part).agg(F.bitmap_construct_agg(F.col("cell") % BITMAP_BITS).alias("bits"))
    merged = np.zeros((SKETCH_ROWS << ROW_BITS) // 8, np.uint8)
    for row in bitmaps.toLocalIterator():
        start = row.part * BITMAP_BITS // 8
        merged[start : start + BITMAP_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return merged


def likely_repeated(docs: DataFrame, merged: np.ndarray) -> DataFrame:
    """Stretches whose anchors the sketch takes for repeated.

    ``text_key`` stands for the text, ``start`` for the first window; ``anchor`` and ``content`` tell different
    stretches apart, and ``windows`` holds the hashes of the single windows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(merged)
    names = ["text_key", "start", "anchor", "content", "windows"]

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, bits = WordHasher(), shared.value
        for rows, texts in text_slices(batches):
            keys, found = [], []
            for at, text in enumerate(texts):
                s = hasher.stretches(text)
                if s is None:
                    continue
                places = cells(s.anchors)
                picked = np.flatnonzero(((bits[places >> 3] >> (places & 7).astype(np.uint8)) & 1).all(axis=0))
                if len(picked):
                    keys.append(np.full(len(picked), at))
                    inside = np.repeat(np.arange(len(s.starts)), s.lengths)
                    chosen = s.windows[np.isin(inside, picked)]
                    found.append((s.starts[picked], s.anchors[picked], s.contents[picked], s.lengths[picked], chosen))
            if not found:
                continue
            starts, anchors, contents, lengths, windows = map(np.concatenate, zip(*found))
            offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("text_key").take(pa.array(np.concatenate(keys))),
                    pa.array(starts.astype(np.int32)),
                    pa.array(anchors.view(np.int64)),
                    pa.array(contents.view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(windows.view(np.int64))),
                ],
                names=names,
            )

    return docs.select("text_key", "text").mapInArrow(select, "text_key string, start int, anchor long, content long, windows array<long>")


def repeated_windows(found: DataFrame) -> DataFrame:
    """``text_key`` and ``repeated``: the windows that also start elsewhere, as ``start`` of a stretch and one
    bit for each window from there."""
    kind = ["anchor", "content"]
    kinds = written(found.groupBy(*kind).agg(F.count(F.lit(1)).alias("n"), F.any_value("windows").alias("windows")), "passage-kinds")
    bit = F.expr("shiftleft(1L, place)")
    whole = kinds.where("n > 1").select(*kind, F.expr("shiftleft(1L, size(windows)) - 1").alias("bits"))

    # Only anchors with several kinds of stretches can share single windows.
    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least")).where("kinds > 1 and least = 1")
    windows = written(
        kinds.join(several, "anchor", "left_semi").select(*kind, "n", F.posexplode("windows").alias("place", "window")), "passage-windows"
    )
    counted = windows.groupBy("anchor", "window").agg(F.sum("n").alias("times")).where("times > 1")
    edges = windows.where("n = 1").join(counted, ["anchor", "window"]).groupBy(*kind).agg(F.bit_or(bit).alias("bits"))
    # Copies of a text have the same stretches, which count once here.
    places = found.select("text_key", "start", *kind).distinct()
    return places.join(whole.unionByName(edges), kind).groupBy("text_key").agg(F.collect_list(F.struct("start", "bits")).alias("repeated"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words that are left, with one blank between them.

    A word goes if any window of 35 words over it also starts elsewhere, all copies included; what repeats is
    judged on the texts as given. Words are told apart by case and marks. Shorter texts stay whole; null,
    empty and blank ones have no words and an empty text. Repeated rows are copies of each other, whatever their
    ids, and an empty table gives none.
    """
    keyed = docs.select("doc_id", "text", F.md5("text").alias("text_key"))
    found = written(likely_repeated(keyed, repeated_cells(keyed)), "passage-stretches")
    marked = keyed.join(repeated_windows(found), "text_key", "left").select("doc_id", "text", "repeated.start", "repeated.bits")

    def covered(n: int, starts: np.ndarray, bits: np.ndarray) -> np.ndarray:
        inside = (bits[:, None] >> np.arange(ANCHORS_PER_WINDOW)) & 1
        stretch, place = np.nonzero(inside)
        windows = starts[stretch] + place
        edges = np.bincount(windows, minlength=n + 1) - np.bincount(windows + WINDOW_WORDS, minlength=n + 1)
        return np.cumsum(edges)[:n] > 0

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            n_words, n_removed, left = [], [], []
            for text, starts, bits in zip(texts, rows.column("start"), rows.column("bits")):
                words = text.encode().split()
                n_words.append(len(words))
                if starts.is_valid:
                    gone = covered(len(words), starts.values.to_numpy(), bits.values.to_numpy())
                    words = [words[i] for i in np.flatnonzero(~gone)]
                n_removed.append(n_words[-1] - len(words))
                left.append(b" ".join(words).decode())
            counts = [pa.array(x, pa.int64()) for x in (n_words, n_removed)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *counts, pa.array(left, pa.string())], names=names)

    names = ["doc_id", "n_words", "n_removed", "text"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return marked.mapInArrow(remove, f"doc_id {kind}, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without passages that repeat; a digest stands for what is left of each."""
    left = remove_repeated_passages(read_documents(spark, tables_dir))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
