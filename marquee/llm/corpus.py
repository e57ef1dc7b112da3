"""What the corpus jobs share: table loading, written intermediates, spare column names, text slices.

A documents table has ``doc_id``, ``text`` and any other columns. Operators read only the columns they
name, so extra columns never clash with their own.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import new_run_folder

# Inside a character class, the characters that Unicode counts as white space: what \s means in the tokenizers' split patterns.
BLANKS = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def lower_words(text: str) -> list[bytes]:
    """UTF-8 words of ``text`` between blanks and tabs to carriage returns, only A to Z lower-cased."""
    return text.encode().lower().split()


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Contents of a vocabulary file, read where the job starts and shipped to the tasks from there."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` stored in the shared work folder and read back: computed once, safe from lost executors."""
    path = f"{new_run_folder(df.sparkSession, job)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (case ignored, as Spark does)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def all_columns(df: DataFrame) -> list[Column]:
    """Every column of ``df``, whatever characters its name has."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def lowest_hashes(docs: DataFrame, n: int, *columns: str) -> DataFrame:
    """Up to ``n`` rows of ``docs``, those with the lowest hashes of ``columns``: a sample that rests on them alone.

    The hashes are compared first, so that no task receives more of the documents than it reads itself.
    """
    key = F.xxhash64(*columns)
    cut = docs.select(key.alias("key")).orderBy("key").limit(n).agg(F.max("key")).first()[0]
    return docs.where(F.lit(False) if cut is None else key <= cut)


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 20
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut Arrow batches into runs of rows with about ``size`` bytes of text, one row at least.

    Yields each run with its texts, null read as empty, so a task never holds more than one run of
    derived data however long the texts are.
    """
    for batch in batches:
        texts = batch.column(column)
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
        start = held = 0
        for row, n in enumerate(sizes):
            if held and held + n > size:
                yield batch.slice(start, row - start), pc.fill_null(texts.slice(start, row - start), "").to_pylist()
                start, held = row, 0
            held += n + 1
        if start < len(sizes):
            yield batch.slice(start), pc.fill_null(texts.slice(start), "").to_pylist()
