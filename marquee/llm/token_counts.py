"""Token counts per document without keeping any token ids.

Texts are cut into pre-tokens. Each distinct pre-token of the corpus is encoded once, only to count its
pieces; the counts are joined to the documents' pre-token frequencies and summed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.corpus import read_documents, text_slices, tokenizer_file, written
from marquee.llm.lexicon import count_terms, head_terms
from marquee.llm.segments import SEGMENT, encode_segments

HEAD_SIZE = 1 << 18
CONTEXT_TOKENS = 1024


def piece_counts(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """Every distinct pre-token of the corpus: ``term``, ``freq``, ``n_tokens``."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, terms in text_slices(batches, "term", 1 << 16):
            pieces = [len(ids) for ids in encode_segments(shared.value, terms)]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(pieces, pa.int32())], names=["term", "freq", "n_tokens"]
            )

    return count_terms(docs, SEGMENT.findall).mapInArrow(count, "term string, freq long, n_tokens int")


def count_tokens(docs: DataFrame, tokenizer: bytes, head_size: int = HEAD_SIZE) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    Counts equal the lengths of the tokenizer's own encodings. A null or empty text has no tokens;
    repeated rows stay repeated; a null ``doc_id`` stays null.
    """
    pieces = written(piece_counts(docs, tokenizer), "pre-token-pieces")
    head = head_terms(pieces, head_size).select("term", "n_tokens").toArrow()
    known = dict(zip(head["term"].to_pylist(), head["n_tokens"].to_pylist()))
    shared = docs.sparkSession.sparkContext.broadcast(known)
    schema = T.StructType(
        [
            T.StructField("row", T.LongType()),
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("n_bytes", T.LongType()),
            T.StructField("head_tokens", T.LongType()),
            T.StructField("term", T.StringType()),
            T.StructField("freq", T.LongType()),
        ]
    )

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the tokens of the document's head pre-tokens, then one per other pre-token."""
        known = shared.value
        for rows, texts in text_slices(batches):
            at: list[int] = []
            sums: list[int] = []
            terms: list[str] = []
            freqs: list[int] = []
            for i, text in enumerate(texts):
                cut = SEGMENT.findall(text)
                rest = Counter([s for s in cut if s not in known])
                at += repeat(i, 1 + len(rest))
                sums += [sum(map(known.get, cut, repeat(0))), *repeat(0, len(rest))]
                # A document's own row needs no match: its frequency is 0. Its term spreads such rows.
                terms += [f"row {i}", *rest]
                freqs += [0, *rest.values()]
            taken = rows.select(["row", "doc_id", "n_bytes"]).take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*taken.columns, pa.array(sums, pa.int64()), pa.array(terms, pa.string()), pa.array(freqs, pa.int64())],
                names=schema.names,
            )

    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "text",
    )
    joined = rows.mapInArrow(frequencies, schema).join(pieces.select("term", "n_tokens"), "term", "left")
    tokens = F.sum(F.col("head_tokens") + F.coalesce(F.col("freq") * F.col("n_tokens"), F.lit(0)))
    return (
        joined.groupBy("row")
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_bytes").alias("n_bytes"), tokens.alias("n_tokens"))
        .drop("row")
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    counts = count_tokens(read_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
