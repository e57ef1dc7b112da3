"""Scans of delimited text without header, quoting or escaping.

``spark.read.text`` is used rather than the CSV reader: a title that starts with a quote would make
the CSV reader swallow the next field, and its malformed-row modes drop rows silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import empty_to_null, field, is_blank, split_fields


def _typed(fields, schema: T.StructType, strict: bool, required: list[str] | None, trim: bool):
    """Typed columns by position. Strict mode raises on a missing or unparseable field itself,
    so it stops the job whether or not the session runs casts in ANSI mode."""
    cols = []
    needed = set(required or [s.name for s in schema.fields])
    for i, f in enumerate(schema.fields):
        is_text = isinstance(f.dataType, T.StringType)
        raw = field(fields, i) if trim or not is_text else F.get(fields, i)
        if not is_text and f.name not in needed:
            raw = empty_to_null(raw)
        if not strict:
            cols.append(raw.try_cast(f.dataType).alias(f.name))
            continue
        line = F.array_join(fields, "|")
        missing = raw.isNull() & F.lit(f.name in needed)
        bad = raw.isNotNull() & raw.try_cast(f.dataType).isNull()
        cols.append(
            F.when(missing, F.raise_error(F.concat(F.lit(f"line has no field {i + 1} ({f.name}): "), line)))
            .when(bad, F.raise_error(F.concat(F.lit(f"field {i + 1} ({f.name}) is not a {f.dataType.simpleString()}: "), line)))
            .otherwise(raw.try_cast(f.dataType))
            .alias(f.name)
        )
    return cols


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = "::",
    strict: bool = True,
    required: list[str] | None = None,
    trim: bool = True,
) -> DataFrame:
    """Read ``sep``-delimited lines into typed columns by position.

    Blank lines are skipped and fields are trimmed, text fields only with ``trim``; extra fields are
    ignored. In strict mode an unparseable value or a line without a ``required`` field (all, if none
    are named) stops the job with an error; other empty numbers are null. In lenient mode such values
    become null and rows missing any ``required`` field are dropped.
    """
    lines = spark.read.text(path).where(~is_blank("value"))
    # A projection of its own, so that each line is split once however many fields are read.
    split = lines.select(split_fields("value", sep).alias("fields"))
    out = split.select(*_typed(F.col("fields"), schema, strict, required, trim))
    if not strict:
        out = out.dropna(subset=required or [f.name for f in schema.fields])
    return out


def read_tsv(spark: SparkSession, path: str, schema: T.StructType, strict: bool = True) -> DataFrame:
    """Read tab-separated lines, such as an earlier result, back with a declared schema."""
    return read_delimited(spark, path, schema, sep="\t", strict=strict)


def read_files_named(spark: SparkSession, path: str, fragment: str, fmt: str = "parquet") -> DataFrame:
    """Open only the files under ``path`` whose name contains ``fragment``."""
    glob = f"*{fragment}*" if fragment else "*"
    return spark.read.format(fmt).option("pathGlobFilter", glob).load(path)
