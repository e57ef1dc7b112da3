"""Byte-level BPE encoding by a table of ranks, and decoding.

A long text is cut into overlapping chunks that are pre-tokenised in parallel. Two neighbouring chunks
may split their overlap differently at first, but once both put a split after the same non-blank they
agree from there on, so the text is stitched at the first such place and the pieces between stitches are
encoded in parallel. Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator
from itertools import takewhile

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.corpus import BLANKS, read_documents, tokenizer_file, written

# How texts are split before byte pairs are merged; belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 15
CHUNK_NAMES = ["row", "chunk", "start", "shared_until", "next_start", "chunk_text"]
NON_BLANK = re.compile(f"[^{BLANKS}]")
WORD_END = re.compile(f"[^{BLANKS}](?=[{BLANKS}])")
# The library's pattern matcher notes every blank of a run and stops at a million notes.
LONG_RUN = 1 << 18


@functools.lru_cache(maxsize=2)
def ranked_pieces(rank_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, rank_file.splitlines()) if piece}


@functools.lru_cache(maxsize=4)
def load_encoding(rank_file: bytes, pattern: str, special: tuple[tuple[str, int], ...] = ()):
    """The encoding of a rank table, built once per Python process; ``special`` strings have ids of their own."""
    import tiktoken

    ranks = ranked_pieces(rank_file)
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens=dict(special))


@functools.lru_cache(maxsize=4)
def long_blanks(run: int, special: tuple[str, ...]) -> re.Pattern:
    """A pre-token of at least ``run`` blanks: the last blank before other text belongs to what follows."""
    ends = "|".join([f"[{BLANKS}]", r"\Z", *map(re.escape, special)])
    return re.compile(f"(?<![{BLANKS}])[{BLANKS}]{{{run},}}(?={ends})")


def text_ids(
    text: str, rank_file: bytes, pattern: str, special: tuple[tuple[str, int], ...] = (), long_run: int = LONG_RUN
) -> np.ndarray:
    """Ids of ``text`` as little-endian unsigned 32-bit numbers; very long runs of blanks are encoded apart."""
    encoding = load_encoding(rank_file, pattern, special)
    if len(text) < long_run:
        return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4")
    parts, start = [], 0
    for run in long_blanks(long_run, tuple(name for name, _ in special)).finditer(text):
        parts.append(encoding.encode_to_numpy(text[start : run.start()], allowed_special="all"))
        parts.append(load_encoding(rank_file, r"\s+").encode_to_numpy(run.group()))
        start = run.end()
    parts.append(encoding.encode_to_numpy(text[start:], allowed_special="all"))
    return np.concatenate(parts).astype("<u4")


@functools.lru_cache(maxsize=2)
def bytes_by_id(rank_file: bytes) -> dict[int, bytes]:
    return {rank: piece for piece, rank in ranked_pieces(rank_file).items()}


def encoder(spark: SparkSession, rank_file: bytes, pattern: str):
    """A column function from texts to their ids."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([text_ids(t or "", shared.value, pattern).tobytes() for t in batch], dtype=object)

    return encode


def chunk_starts(text: str, size: int = CHUNK_CHARS) -> list[tuple[int, int]]:
    """Start and overlap end of each chunk of ``text``.

    A chunk's overlap reaches past the next chunk's start to the first end of a word, where any two
    splits agree. Overlaps never nest, so their total length stays below twice that of the text.
    """
    chunks, start = [], 0
    while True:
        seam = start + size
        end = WORD_END.search(text, seam + 1) if seam < len(text) else None
        if end is None:
            return [*chunks, (start, len(text))]
        chunks.append((start, end.end()))
        # Where one word fills the next chunk, that chunk starts at the word's end instead.
        start = seam if end.end() <= seam + size else end.end()


def split_ends(text: str, pattern: str, low: int, high: int) -> list[int]:
    """Ends of pre-tokens of ``text`` from ``low`` to ``high`` that follow a non-blank."""
    import regex

    ends = (match.end() for match in regex.compile(pattern).finditer(text))
    return [end for end in takewhile(lambda end: end <= high, ends) if end >= low and NON_BLANK.match(text, end - 1)]


def cut_chunks(texts: DataFrame, size: int) -> DataFrame:
    """One row per overlapping chunk of ``row``, ``text``: its place, text and the bounds of its overlaps."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist()):
                places = chunk_starts(text, size)
                starts = [start for start, _ in places]
                shared = [0, *(end for _, end in places[:-1])]
                for k, (start, end) in enumerate(places):
                    following = starts[k + 1] if k + 1 < len(starts) else end
                    one = [[row], [k], [start], [shared[k]], [following], [text[start:end]]]
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.array(x, pa.int64()) for x in one[:5]), pa.array(one[5], pa.string())], names=CHUNK_NAMES
                    )

    return texts.mapInArrow(cut, ", ".join(f"{name} long" for name in CHUNK_NAMES[:5]) + ", chunk_text string")


def stitched_pieces(texts: DataFrame, pattern: str, size: int) -> DataFrame:
    """Pieces of long texts that start and end at true pre-token boundaries: ``row``, ``chunk``, ``piece``."""

    @F.pandas_udf("heads array<long>, tails array<long>")
    def ends(text: pd.Series, start: pd.Series, shared: pd.Series, following: pd.Series) -> pd.DataFrame:
        heads, tails = [], []
        for t, s, until, nxt in zip(text, start, shared, following):
            heads.append([s, *(s + e for e in split_ends(t, pattern, 1, until - s))])
            tails.append([s + e for e in split_ends(t, pattern, nxt - s, len(t))])
        return pd.DataFrame({"heads": heads, "tails": tails})

    chunks = cut_chunks(texts, size).repartition("row", "chunk")
    chunks = written(
        chunks.withColumn("ends", ends("chunk_text", "start", "shared_until", "next_start")), "text-chunks"
    )
    in_text = Window.partitionBy("row").orderBy("chunk")
    stitch = F.array_min(F.array_intersect("ends.tails", F.lead("ends.heads").over(in_text)))
    seams = chunks.select("row", "chunk", stitch.alias("until"))
    seams = seams.select("row", "chunk", "until", F.lag("until", 1, 0).over(in_text).alias("since"))
    begin = F.col("since") - F.col("start")
    length = F.coalesce(F.col("until") - F.col("since"), F.length("chunk_text").cast("long"))
    piece = F.substring(F.col("chunk_text"), (begin + 1).cast("int"), length.cast("int"))
    return chunks.join(seams, ["row", "chunk"]).select("row", "chunk", piece.alias("piece"))


def encode(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit) of every text, special strings as plain text.

    A text of one chunk is encoded where it lies. A null or empty text has no ids; repeated rows stay
    repeated; a null ``doc_id`` stays null.
    """
    to_ids = encoder(docs.sparkSession, rank_file, pattern)
    is_long = F.coalesce(F.length("text"), F.lit(0)) > chunk_chars
    short = docs.where(~is_long).select("doc_id", to_ids("text").alias("ids"))
    # Stored, so that a row keeps its number in both uses below.
    rows = docs.where(is_long).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    rows = written(rows, "long-texts")
    pieces = stitched_pieces(rows.select("row", "text"), pattern, chunk_chars)

    @F.pandas_udf("binary")
    def concatenate(parts: pd.Series) -> pd.Series:
        return pd.Series([b"".join(one) for one in parts], dtype=object)

    parts = F.sort_array(F.collect_list(F.struct("chunk", to_ids("piece").alias("ids"))))
    whole = pieces.groupBy("row").agg(parts.alias("parts")).select("row", concatenate("parts.ids").alias("ids"))
    return short.unionByName(rows.select("row", "doc_id").join(whole, "row").drop("row"))


def decode(spark: SparkSession, rank_file: bytes):
    """A column function from ``ids`` to the bytes they stand for."""
    shared = spark.sparkContext.broadcast(rank_file)

    @F.pandas_udf("binary")
    def to_bytes(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = bytes_by_id(shared.value)
        for batch in ids:
            yield pd.Series(
                [None if one is None else b"".join(map(pieces.__getitem__, np.frombuffer(one, "<u4").tolist())) for one in batch],
                dtype=object,
            )

    return to_bytes


def encoded_and_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode its ids again, and return digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = encode(read_documents(spark, tables_dir), ranks)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode(spark, ranks)("ids"), 256).alias("decoded_sha256"),
    )
