"""Sinks: headerless tab-separated text, and Parquet tables written as single commits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tsv_lines(df: DataFrame, sep: str = "\t") -> DataFrame:
    """One text column ``line``: every field as text, nulls as '', joined by ``sep``.

    Each field is coalesced to '' first, because ``concat_ws`` would skip a null and shift the
    later fields. No header, quoting or escaping is added.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    return df.select(F.concat_ws(sep, *fields).alias("line"))


def write_tsv(df: DataFrame, path: str, sep: str = "\t") -> str:
    """Write ``df`` as tab-separated lines into a new folder; fails if ``path`` exists."""
    tsv_lines(df, sep).write.mode("errorifexists").text(path)
    return path


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a Parquet table; the job commit makes the folder visible all at once."""
    df.write.mode(mode).parquet(path)
    return path
