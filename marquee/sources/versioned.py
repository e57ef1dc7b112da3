"""A Parquet table kept as numbered versions, each complete and committed in one step.

``<path>/version=000001``, ``version=000002``, ... Each version is written by one Spark job whose
output committer publishes ``_SUCCESS`` only after every task has committed, so readers take the
highest version carrying that marker and never see a half-written table. A writer picks the next
number above every existing folder, committed or not, so an interrupted write is never reused. A
writer that names the version it started from is refused if another has been committed since. Writers
that overlap while writing are not told apart: run one merge of a table at a time.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.batches import batch_committed, committed_batches, folder_bytes, write_batch

_VERSION = re.compile(r"^version=(\d+)$")


class OutdatedBase(RuntimeError):
    """The table has moved on from the version that a commit was computed from."""


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, root.getFileSystem(conf), root

    def _versions(self) -> list[tuple[int, bool]]:
        jvm, fs, root = self._fs()
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            m = _VERSION.match(status.getPath().getName())
            if status.isDirectory() and m:
                done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
                found.append((int(m.group(1)), bool(done)))
        return sorted(found)

    def version_path(self, version: int) -> str:
        return f"{self.path}/version={version:06d}"

    def current(self) -> int | None:
        """The highest committed version, or None for a new table."""
        done = [v for v, ok in self._versions() if ok]
        return done[-1] if done else None

    def read(self, version: int | None = None) -> DataFrame:
        v = version if version is not None else self.current()
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.spark.read.parquet(self.version_path(v))

    def commit(self, df: DataFrame, base: int | None = None) -> int:
        """Write ``df`` as the next version; it becomes current when the write job commits.

        ``base`` is the version that ``df`` was computed from, 0 for a new table. If it is no longer the
        current one, nothing is written, since the rows of the versions in between would be lost.
        """
        existing = self._versions()
        current = max((v for v, done in existing if done), default=0)
        if base is not None and base != current:
            raise OutdatedBase(f"{self.path} is at version {current}, not {base}: merge again from there")
        nxt = (existing[-1][0] if existing else 0) + 1
        self._write(df, self.version_path(nxt))
        return nxt

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.mode("errorifexists").parquet(path)

    def _mark(self, folder: str, name: str) -> None:
        """Leave an empty file, whose name says something about the version, in its folder."""
        jvm, fs, _ = self._fs()
        fs.create(jvm.org.apache.hadoop.fs.Path(folder, name)).close()

    def _marked(self, folder: str, prefix: str) -> int | None:
        """The highest number behind ``prefix`` among the marks of a version."""
        jvm, fs, _ = self._fs()
        names = [s.getPath().getName() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder))]
        return max((int(name[len(prefix):]) for name in names if name.startswith(prefix)), default=None)


class ChangeLogTable:
    """A versioned base table plus per-batch change sets, merged when read.

    Appending a batch writes only that batch's rows (one folder per batch under ``changes``), so
    the cost of a micro-batch follows the batch, not the table. ``compact`` folds the changes into a new base
    version and marks in it the last batch it covers; later reads skip those change sets. The
    ``merge`` function must be idempotent (applying a change twice changes nothing), which makes
    a replayed batch or a compaction interrupted before its mark harmless.
    """

    _THROUGH = "_through-"
    # Folding costs a rewrite of the base, so changes gather until they are worth it.
    BASE_PER_CHANGES = 10
    MOST_CHANGE_SETS = 1000

    def __init__(self, spark: SparkSession, path: str, merge):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = VersionedTable(spark, f"{self.path}/base")
        self.changes = f"{self.path}/changes"
        self.merge = merge

    def _through(self, version: int) -> int:
        last = self.base._marked(self.base.version_path(version), self._THROUGH)
        return -1 if last is None else last

    def next_batch(self) -> int:
        """The number after all change sets so far."""
        through = self._through(self.base.current())
        return max(committed_batches(self.spark, self.changes, through), default=through) + 1

    def seeded(self) -> bool:
        return self.base.current() is not None

    def seed(self, rows: DataFrame) -> None:
        """Start the table from ``rows``, merged, so that it is in order before any change arrives."""
        self.base.commit(self.merge(rows))

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch's change set; a replay of a committed batch writes nothing."""
        write_batch(rows, self.changes, batch_id)

    def covers(self, batch_id: int) -> bool:
        """Whether the batch's change set has been committed."""
        return batch_committed(self.spark, self.changes, batch_id)

    def read(self) -> DataFrame:
        version = self.base.current()
        base = self.base.read(version)
        paths = committed_batches(self.spark, self.changes, self._through(version))
        if not paths:
            return base
        return self.merged(base, self.spark.read.schema(base.schema).parquet(*paths.values()))

    def merged(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        return self.merge(base.unionByName(changes))

    def compact_if_due(self, batch_id: int, every: int) -> None:
        """After each ``every`` batches, fold the changes in if they have grown to a tenth of the base, or are very many.

        All foldings together then cost a fixed multiple of the changes, however large the base is.
        """
        if (batch_id + 1) % every:
            return
        base = self.base.current()
        pending = committed_batches(self.spark, self.changes, self._through(base))
        changed = sum(folder_bytes(self.spark, folder) for folder in pending.values())
        if len(pending) >= self.MOST_CHANGE_SETS or changed * self.BASE_PER_CHANGES >= folder_bytes(self.spark, self.base.version_path(base)):
            self.compact()

    def compact(self) -> int:
        """Fold the change sets committed since the last version into a new one; returns the current version."""
        started_from = self.base.current()
        batches = committed_batches(self.spark, self.changes, self._through(started_from))
        if not batches:
            return started_from
        version = self.base.commit(self.read(), started_from)
        self.base._mark(self.base.version_path(version), f"{self._THROUGH}{max(batches)}")
        return version
