"""Union of differently shaped tables under one key, each row tagged with its origin."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tagged_union(tables: dict[str, DataFrame], key: str) -> DataFrame:
    """UNION ALL of (key, source, payload); payload is the row's other fields as JSON text."""
    parts = []
    for tag, df in tables.items():
        others = [c for c in df.columns if c != key]
        parts.append(
            df.select(
                F.col(key),
                F.lit(tag).alias("source"),
                F.to_json(F.struct(*others), {"ignoreNullFields": "false"}).alias("payload"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
