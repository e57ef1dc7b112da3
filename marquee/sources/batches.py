"""Micro-batch outputs written exactly once, without ever deleting a folder.

Each attempt at a batch writes into a fresh folder ``batch-<id>/<token>``. A batch whose output
has already committed (its folder holds ``_SUCCESS``) is not written again, so a replay after a
restart adds nothing. Readers take one committed folder per batch id, which also ignores the
leftovers of an attempt that failed before its commit. Writing a batch looks only into that batch's own
folder, so its cost doesn't grow with the number of batches before it.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_BATCH = re.compile(r"^batch-(\d+)$")


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return jvm, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """The size of all files in ``folder``."""
    _, fs, path = _fs(spark, folder)
    return fs.getContentSummary(path).getLength()


def _committed(spark: SparkSession, folder: str) -> str | None:
    """The committed attempt in one batch's folder, the first by name if there are several."""
    jvm, fs, path = _fs(spark, folder)
    if not fs.exists(path):
        return None
    attempts = sorted(status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory())
    done = (a for a in attempts if fs.exists(jvm.org.apache.hadoop.fs.Path(path, f"{a}/_SUCCESS")))
    name = next(done, None)
    return name and f"{folder}/{name}"


def committed_batches(spark: SparkSession, root: str, after: int = -1) -> dict[int, str]:
    """Batch id to the one committed folder that represents it, for ids above ``after``."""
    _, fs, path = _fs(spark, root)
    if not fs.exists(path):
        return {}
    names = [m for m in (_BATCH.match(status.getPath().getName()) for status in fs.listStatus(path)) if m]
    found = {int(m[1]): _committed(spark, f"{root.rstrip('/')}/{m[0]}") for m in names if int(m[1]) > after}
    return {batch_id: folder for batch_id, folder in found.items() if folder}


def batch_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    return _committed(spark, f"{root.rstrip('/')}/batch-{batch_id:09d}") is not None


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one batch's rows unless that batch has already committed; returns its folder."""
    folder = f"{root.rstrip('/')}/batch-{batch_id:09d}"
    done = _committed(df.sparkSession, folder)
    if done:
        return done
    path = f"{folder}/{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_batches(spark: SparkSession, root: str, schema: T.StructType, after: int = -1) -> DataFrame:
    """All committed batches with an id above ``after``, read with ``schema``."""
    paths = [p for _, p in sorted(committed_batches(spark, root, after).items())]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
