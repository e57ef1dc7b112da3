"""Turn a table of documents into packed token sequences for training, one stage after another.

Each stage takes the documents that the one before it kept, and stores its own: documents in no known
language go, then poor ones, then repeats; secrets are masked; what is left is packed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import decision_list, language_id, near_duplicates, packing, secret_scan
from marquee.llm.corpus import read_documents, tokenizer_file, written


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return language_id.keep_known_languages(docs, language_id.fit(docs))


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decision_list.keep_good(docs, decision_list.read_labels(spark, tables_dir))


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_duplicates.keep_one_of_each(docs)


def masked_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return secret_scan.mask_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near duplicates", one_of_each),
    ("secrets", masked_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``tables_dir``, each stored and read again by the next."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
