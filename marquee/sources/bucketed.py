"""Versions of a table whose files hold rows by the hash of their keys, so that joins on the keys need not shuffle it.

Spark keeps the number of buckets in a catalog entry, not in the files. A version's folder therefore carries a
mark with that number, and a session that doesn't know the version yet enters it into its own catalog.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.versioned import VersionedTable


class BucketedTable(VersionedTable):
    """A versioned table, dealt by ``keys`` into as many buckets as the session has shuffle partitions."""

    _BUCKETS = "_buckets-"

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        super().__init__(spark, path)
        self.keys = keys

    def _entry(self, path: str) -> str:
        return f"marquee_{hashlib.sha256(path.encode()).hexdigest()[:24]}"

    def _write(self, df: DataFrame, path: str) -> None:
        buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        df.write.format("parquet").bucketBy(buckets, *self.keys).option("path", path).saveAsTable(self._entry(path))
        self._mark(path, f"{self._BUCKETS}{buckets}")

    def read(self, version: int | None = None) -> DataFrame:
        plain = super().read(version)
        path = self.version_path(version if version is not None else self.current())
        buckets = self._marked(path, self._BUCKETS)
        if buckets is None:
            return plain
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._entry(path)} ({columns}) USING parquet"
            f" CLUSTERED BY ({', '.join(self.keys)}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return self.spark.table(self._entry(path))
