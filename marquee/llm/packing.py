"""Pack documents into token sequences by concatenating them and cutting at fixed windows.

The first pass encodes every document once and stores its ids with its place inside its partition. A
prefix sum over the partitions' token totals (one row per partition) then gives every document its
offset in the whole stream of tokens. The second pass cuts documents where the stream crosses a
window's edge. No task sees more than its own partition, and only the very last window is not full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.byte_codec import SPLIT_PATTERN, text_ids
from marquee.llm.corpus import read_documents, text_slices, tokenizer_file, written

WINDOW_TOKENS = 1024
END_ID = 0
# Strings that the vocabulary gives an id of their own wherever they stand in a text.
SPECIAL = (("<|endoftext|>", 50256),)


def encoded_documents(docs: DataFrame, rank_file: bytes, end_id: int = END_ID) -> DataFrame:
    """Ids of every document, ``end_id`` appended, with its first token's place in its partition."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("part", T.IntegerType()),
            T.StructField("part_start", T.LongType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("ids", T.BinaryType()),
        ]
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for rows, texts in text_slices(batches):
            ids = [np.append(text_ids(text, shared.value, SPLIT_PATTERN, SPECIAL), end_id).astype("<u4") for text in texts]
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            starts = start + np.cumsum(counts) - counts
            start += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(np.full(len(ids), part, dtype=np.int32)),
                    pa.array(starts),
                    pa.array(counts),
                    pa.array([one.tobytes() for one in ids], pa.binary()),
                ],
                names=schema.names,
            )

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def pack(docs: DataFrame, rank_file: bytes, window: int = WINDOW_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents in gapless sequences of ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with the end id), ``sequence_id`` and
    ``offset`` inside the sequence. A null or empty text is a document of the end id alone; repeated
    rows are packed as often as they occur; a null ``doc_id`` stays null; an empty table has no pieces.
    """
    encoded = written(encoded_documents(docs, rank_file, end_id), "pack-documents")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("part_tokens"))
    offsets = parts.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("part_offset"))
    # One row per partition of the scan: small by construction.
    placed = encoded.join(F.broadcast(offsets), "part").withColumn("first", F.col("part_offset") + F.col("part_start"))
    size, first, tokens = F.lit(window).cast("long"), F.col("first"), F.col("doc_tokens")
    last = first + tokens - 1

    def piece(sequence_id):
        start = F.greatest(sequence_id * size - first, F.lit(0).cast("long"))
        end = F.least((sequence_id + 1) * size - first, tokens)
        return F.struct(
            start.alias("start"),
            (end - start).alias("length"),
            F.substring(F.col("ids"), (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")).alias("ids"),
            tokens.alias("doc_tokens"),
            sequence_id.alias("sequence_id"),
            (first + start - sequence_id * size).alias("offset"),
        )

    windows = F.sequence(F.floor(first / size), F.floor(last / size))
    return placed.select("doc_id", F.inline(F.transform(windows, piece)))


def sequences(pieces: DataFrame, window: int = WINDOW_TOKENS) -> DataFrame:
    """Whole sequences: ``sequence_id``, ``ids`` as one array of pieces in order, ``n_tokens``.

    A piece that fills a window is a sequence by itself. Only the boundary records, pieces that share
    their window with others, are brought together; a group holds at most ``window`` tokens.
    """
    full = pieces.where(F.col("length") == window).select(
        "sequence_id", F.array("ids").alias("ids"), F.col("length").alias("n_tokens")
    )
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    shared = (
        pieces.where(F.col("length") < window)
        .groupBy("sequence_id")
        .agg(ordered.alias("parts"), F.sum("length").alias("n_tokens"))
        .select("sequence_id", F.col("parts.ids").alias("ids"), "n_tokens")
    )
    return full.unionByName(shared)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; a checksum stands for each piece's ids."""
    pieces = pack(read_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
