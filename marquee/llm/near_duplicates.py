"""Near-duplicate documents by one-permutation MinHash, confirmed on full shingle sets.

Every distinct shingle set is hashed once into bins; the smallest hash of each bin is its value, and an
empty bin borrows the value of the first filled bin in a random order of its own. Sets that agree in all
bins of a band share a bucket. In each bucket all members are compared with one hub, the member that most
others share buckets with, so a group of copies costs one pair per member. Only pairs that the hubs leave
in different components are compared directly, behind bounds on the size of their difference. Where many
such members share a bucket, as texts of one form with different contents do, pairs are found by rare
shingles instead, which such texts don't share.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.corpus import lower_words, read_documents, spare_name, text_slices, written
from marquee.operators.components import connected_components

SHINGLE_WORDS = 5
BANDS, BAND_BINS = 32, 8
BINS = BANDS * BAND_BINS
REMEMBERED_WORDS = 300_000
# Up to so many document numbers (16 MB) are sent to every task; more are joined by a shuffle.
SENT_NODES = 1_000_000
# Members that the hubs left in a bucket are paired with each other up to this number, beyond it by their rare shingles.
PAIRED_MEMBERS = 16
# Shingles are counted in so many cells; shared cells only make the order by rarity less sharp.
CELLS = 1 << 20
MIX = np.uint64(0xFF51AFD7ED558CCD)
SIGNATURE = T.StructType(
    [T.StructField("set_key", T.BinaryType()), T.StructField("n_shingles", T.LongType())]
    + [T.StructField(name, T.ArrayType(T.LongType())) for name in ("bands", "set_bits", "bin_bits")]
)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(33))) * MIX
    return values ^ (values >> np.uint64(29))


class ShingleHasher:
    """Distinct 64-bit hashes of a text's shingles in rising order; remembers the hashes of words."""

    def __init__(self, width: int = SHINGLE_WORDS):
        self.width = width
        self.known: dict[bytes, int] = {}

    def hashes(self, text: str) -> np.ndarray:
        from xxhash import xxh64_intdigest

        words = lower_words(text)
        if not words:
            return np.empty(0, np.uint64)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        known = self.known
        for word in set(words).difference(known):
            known[word] = xxh64_intdigest(word)
        hashed = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        width = min(self.width, len(words))
        # Shorter texts are one shingle; its width keeps it apart from full ones.
        rolled = np.full(len(words) - width + 1, width, np.uint64)
        for k in range(width):
            rolled = mixed(rolled + hashed[k : len(words) - width + 1 + k])
        return np.unique(rolled)


@functools.lru_cache(maxsize=2)
def shingle_hasher(width: int) -> ShingleHasher:
    return ShingleHasher(width)


@functools.lru_cache(maxsize=1)
def borrowing_order() -> np.ndarray:
    """For each bin (row), the rank of every bin in the order in which it looks for a value."""
    random = np.random.default_rng(7)
    return np.argsort(random.random((BINS, BINS)), axis=1).astype(np.uint16)


def bin_values(hashes: np.ndarray) -> np.ndarray:
    """The least hash of each bin, empty bins densified. ``hashes`` are sorted and not empty."""
    edges = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - (BINS - 1).bit_length())
    starts = np.searchsorted(hashes, edges)
    filled = np.flatnonzero(starts < np.append(starts[1:], len(hashes)))
    values = hashes[np.minimum(starts, len(hashes) - 1)]
    empty = np.setdiff1d(np.arange(BINS), filled, assume_unique=True)
    if len(empty):
        lender = filled[borrowing_order()[np.ix_(empty, filled)].argmin(axis=1)]
        values[empty] = values[lender]
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in values.reshape(BANDS, BAND_BINS).T:
        keys = mixed(keys + column)
    return keys


def parity(places: np.ndarray) -> np.ndarray:
    """256 bits, each telling whether an odd number of ``places`` fell on it, as four integers."""
    odd = (np.bincount(places.astype(np.int64), minlength=256) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(np.int64)


@F.pandas_udf(SIGNATURE)
def signature(texts: pd.Series) -> pd.DataFrame:
    """Identity, size, band keys and two comparison sketches of a text's shingle set."""
    from xxhash import xxh3_128_digest

    hasher, rows = shingle_hasher(SHINGLE_WORDS), []
    for text in texts:
        hashes = hasher.hashes(text or "")
        if not len(hashes):
            rows.append((None, 0, None, None, None))
            continue
        values = bin_values(hashes)
        in_bins = np.packbits((mixed(values) & np.uint64(1)).astype(np.uint8), bitorder="little").view(np.int64)
        rows.append(
            (
                xxh3_128_digest(hashes.tobytes()),
                len(hashes),
                band_keys(values).view(np.int64),
                parity(hashes & np.uint64(255)),
                in_bins,
            )
        )
    return pd.DataFrame(rows, columns=SIGNATURE.names)


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """False only for pairs below the threshold: by their sizes, or by how far their sketches differ.

    Two sets differ in at least as many shingles as their parity bits do, which is exact. The bins' bits
    of a similar pair differ in half of the unlike bins; six standard deviations more are let through.
    """
    n, m = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")

    def differing(bits: str) -> Column:
        pairs = [F.bit_count(F.col(f"{a}.{bits}")[i].bitwiseXOR(F.col(f"{b}.{bits}")[i])) for i in range(4)]
        return pairs[0] + pairs[1] + pairs[2] + pairs[3]

    unlike = (100 - percent) / 200
    spread = 6 * F.sqrt(F.lit(unlike * (1 - unlike)) / F.least(n, m, F.lit(BINS)))
    return (
        (F.least(n, m) * 100 >= F.greatest(n, m) * percent)
        & (differing("set_bits") * (100 + percent) <= (n + m) * (100 - percent))
        & (differing("bin_bits") <= (unlike + spread) * BINS)
    )


def shingle_sets(texts: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``node`` and ``shingles``, the distinct hashes of its ``text``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = shingle_hasher(width)
        for rows, slice_texts in text_slices(batches):
            sets = [hasher.hashes(text).view(np.int64) for text in slice_texts]
            yield pa.RecordBatch.from_arrays([rows["node"], pa.array(sets, pa.list_(pa.int64()))], names=["node", "shingles"])

    return texts.mapInArrow(compute, "node long, shingles array<long>")


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose full shingle sets reach the threshold."""
    pairs = written(pairs.distinct(), "near-duplicate-pairs")
    needed = written(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "near-duplicate-nodes")
    if needed.count() <= SENT_NODES:
        # So few numbers reach every task more cheaply than all texts could be dealt out.
        needed = F.broadcast(needed)
    sets = written(shingle_sets(texts.join(needed, "node", "left_semi")), "near-duplicate-sets")
    first = sets.select(F.col("node").alias("a"), F.col("shingles").alias("in_a"))
    second = sets.select(F.col("node").alias("b"), F.col("shingles").alias("in_b"))
    both = pairs.join(first, "a").join(second, "b")
    both = both.select("a", "b", F.size("in_a").alias("n"), F.size("in_b").alias("m"), F.size(F.array_intersect("in_a", "in_b")).alias("common"))
    return both.where((F.col("common") * 100 >= (F.col("n") + F.col("m") - F.col("common")) * percent)).select("a", "b")


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``shingle`` for the rarest shingles of each of the stored ``sets``, as many as the threshold asks for.

    Sets of n and m shingles with ``percent`` of their union in common share at least that part of either. Sorted alike,
    they therefore have a shingle in common among the first of each, once those outnumber the ones that may be missing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(CELLS, np.int64)
        for batch in batches:
            held += np.bincount(batch.column("shingles").flatten().to_numpy() & (CELLS - 1), minlength=CELLS)
        filled = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(held[filled])], names=["cell", "freq"])

    counted = sets.mapInArrow(count, "cell long, freq long").groupBy("cell").agg(F.sum("freq").alias("freq")).toArrow()
    frequency = np.zeros(CELLS, np.int64)
    frequency[counted["cell"].to_numpy()] = counted["freq"].to_numpy()
    shared = sets.sparkSession.sparkContext.broadcast(frequency)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = shared.value
        for batch in batches:
            chosen = []
            for one in batch.column("shingles"):
                shingles = one.values.to_numpy()
                missing = len(shingles) * (100 - percent) // 100
                chosen.append(shingles[np.lexsort((shingles, frequency[shingles & (CELLS - 1)]))[: missing + 1]])
            yield pa.RecordBatch.from_arrays([batch["node"], pa.array(chosen, pa.list_(pa.int64()))], names=["node", "shingles"])

    return sets.mapInArrow(select, "node long, shingles array<long>").select("node", F.explode("shingles").alias("shingle"))


def pairs_by_rare_shingles(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of ``members`` (``x``, ``component``) of different components that may be similar."""
    members = written(members.withColumn("node", F.col("x.node")).dropDuplicates(["node"]), "near-duplicate-forms")
    sets = written(shingle_sets(texts.join(members.select("node"), "node", "left_semi")), "near-duplicate-form-sets")
    entries = rare_shingles(sets, percent).join(members.select("node", "component", "x.n_shingles"), "node")
    left, right = (entries.select("shingle", *(F.col(c).alias(f"{c}_{s}") for c in ("node", "component", "n_shingles"))) for s in "ab")
    n, m = F.col("n_shingles_a"), F.col("n_shingles_b")
    fits = (F.col("component_a") < F.col("component_b")) & (F.least(n, m) * 100 >= F.greatest(n, m) * percent)
    pairs = left.join(right, "shingle").where(fits).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()
    x, y = (members.select(F.col("node").alias(name), F.col("x").alias(sketch)) for name, sketch in (("a", "x"), ("b", "y")))
    return pairs.join(x, "a").join(y, "b").where(may_be_similar("x", "y", percent)).select("a", "b")


def similar_pairs(signed: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between distinct shingle sets (``a``, ``b``) that connect all that are similar.

    ``signed`` has ``node`` and a signature, one row per distinct set. ``texts`` is a stored table with ``node``
    and ``text``, from which only the texts to compare are taken; other rows may stand in it.
    """
    sketch = F.struct("node", "n_shingles", "set_bits", "bin_bits")
    sketches = signed.select("node", sketch.alias("x"))
    entries = signed.select("node", F.explode("bands").alias("key"))
    size = F.count(F.lit(1)).over(Window.partitionBy("key"))
    shared = written(entries.withColumn("size", size).where("size > 1"), "near-duplicate-buckets")

    # The hub of a bucket is the member whose buckets are the fullest.
    weights = shared.groupBy("node").agg(F.sum("size").alias("weight"))
    members = written(
        shared.join(weights, "node").join(sketches, "node").select("key", "node", "weight", "x"), "near-duplicate-members"
    )
    hubs = members.groupBy("key").agg(F.max(F.struct("weight", "node")).alias("top")).select("key", F.col("top.node").alias("node"))
    hubs = hubs.join(sketches, "node").select("key", F.col("x").alias("hub"))
    stars = members.join(hubs, "key").where((F.col("x.node") != F.col("hub.node")) & may_be_similar("x", "hub", percent))
    spokes = confirmed(stars.select(F.col("x.node").alias("a"), F.col("hub.node").alias("b")), texts, percent)
    spokes = written(spokes, "near-duplicate-spokes")

    # What the hubs left apart, although it shares a bucket.
    labels = connected_components(spokes, written)
    labelled = members.join(labels, "node", "left").select("key", "x", F.coalesce("component", "node").alias("component"))
    apart = labelled.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count(F.lit(1)).alias("size")
    )
    rest = written(labelled.join(apart.where("low < high").select("key", "size"), "key"), "near-duplicate-rest")
    labelled, crowded = rest.where(F.col("size") <= PAIRED_MEMBERS), rest.where(F.col("size") > PAIRED_MEMBERS)
    left = labelled.select("key", "x", F.col("component").alias("of_x"))
    right = labelled.select("key", F.col("x").alias("y"), F.col("component").alias("of_y"))
    across = (F.col("of_x") < F.col("of_y")) & may_be_similar("x", "y", percent)
    rest = left.join(right, "key").where(across).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    if not crowded.isEmpty():
        rest = rest.unionByName(pairs_by_rare_shingles(crowded.select("x", "component"), texts, percent))
    return spokes.unionByName(confirmed(rest, texts, percent))


def near_duplicate_groups(docs: DataFrame, percent: int = 80, row: str | None = None) -> DataFrame:
    """``row``, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every row of ``docs``.

    Documents are linked where their shingle sets overlap by ``percent`` of their union; ``component_id`` is
    the smallest ``doc_id`` that links reach, and one row of each group is kept. A text with fewer than five
    words is one shingle. Null, empty and blank texts have no shingle and are linked with nothing. Repeated
    rows are copies of each other. A null ``doc_id`` is never a component's id where another is there.
    ``row`` numbers the rows; the column of that name is used if ``docs`` is a stored table with one.
    """
    number = F.col(row) if row else F.monotonically_increasing_id()
    rows = docs.select(number.alias("row"), "doc_id", "text")
    # Numbers given here are stored with their texts; a stored table keeps its own.
    kept = ["row", "doc_id"] if row else ["row", "doc_id", "text"]
    signed = written(rows.withColumn("s", signature("text")).select(*kept, "s.*"), "signatures")
    texts = (rows if row else signed).select(F.col("row").alias("node"), "text")
    known = signed.drop("text").where("n_shingles > 0")
    classes = known.groupBy("set_key").agg(F.min("row").alias("node"))
    distinct = known.join(classes.select(F.col("node").alias("row")), "row", "left_semi").withColumnRenamed("row", "node")
    components = connected_components(similar_pairs(distinct, texts, percent), written)
    groups = classes.join(components, "node", "left").select("set_key", F.coalesce("component", "node").alias("group"))
    placed = signed.select("row", "doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
    placed = written(placed.select("row", "doc_id", "n_shingles", F.coalesce("group", "row").alias("group")), "near-duplicate-groups")
    first = placed.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return placed.join(first, "group").select(
        "row",
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"),
    )


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Rows of ``docs``, all columns, without those that repeat or nearly repeat another."""
    row = spare_name(docs, "row")
    stored = written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    dropped = near_duplicate_groups(stored, percent, row).where("not kept").select(F.col("row").alias(row))
    return stored.join(dropped, row, "left_anti").drop(row)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 85 percent or more."""
    return near_duplicate_groups(read_documents(spark, tables_dir), percent=85).drop("row")
