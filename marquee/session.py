"""Session helpers: a local session for tests and tools, and the shared work folder for outputs.

Jobs write their intermediate and final tables under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by every executor, so a written table survives the
loss of any executor. Only when the setting is absent *and* Spark runs in local mode is a private
folder created, which is what tests need.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


# Settings the jobs are written for on a large cluster. Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions and turns small sides into broadcasts at run
# time; shuffle partitions start high so no partition outgrows executor memory at 100 TB; stream
# state lives in RocksDB rather than on the JVM heap; times are read and printed in UTC.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def cluster_session(app: str = "marquee", extra: dict[str, str] | None = None) -> SparkSession:
    """A session on the cluster the launcher names, with ``CLUSTER_CONF`` applied.

    ``spark.checkpoint.dir`` is taken from the cluster's own settings: it must name shared
    storage, and it is where every job writes its intermediate and final tables.
    """
    builder = SparkSession.builder.appName(app)
    for key, value in {**CLUSTER_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "marquee") -> SparkSession:
    """A local session configured like the cluster jobs expect: UTC, AQE on, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; made up only for local sessions."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder on shared storage for job outputs"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-checkpoints-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, never-before-used folder for one run of ``job`` under the shared work root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/marquee-runs/{job}/{stamp}-{uuid.uuid4().hex[:12]}"

