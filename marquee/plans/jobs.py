"""Plumbing shared by the job entry points: run folders, outputs and intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import new_run_folder
from marquee.sources.sinks import write_table, write_tsv

POSITION = "_position"


class Run:
    """Output folders of one job run; a new folder unless the caller names one."""

    def __init__(self, spark: SparkSession, job: str, out_dir: str | None = None):
        self.spark = spark
        self.root = (out_dir or new_run_folder(spark, job)).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Compute ``df`` once into a Parquet table and continue from that."""
        return self.spark.read.schema(df.schema).parquet(write_table(df, self.path(name)))

    def export(self, df: DataFrame, name: str = "output", ordered: bool = False) -> DataFrame:
        """Compute ``df`` once into a Parquet table, write that as tab-separated text, return it.

        The written table cuts the lineage: the text export and the caller both read it, so the
        query runs once, and a lost executor costs a re-read rather than a re-run. For a sorted
        result each row keeps its position, taken right after the sort, and the read-back is
        sorted by it again.
        """
        if ordered:
            df = df.withColumn(POSITION, F.monotonically_increasing_id())
        write_table(df, self.path(name + "_table"))
        done = self.spark.read.parquet(self.path(name + "_table"))
        if ordered:
            done = done.orderBy(POSITION).drop(POSITION)
        write_tsv(done, self.path(name))
        return done

    def intermediate(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as an intermediate table and as tab-separated text; continue from the table.

        Text loses tabs and line ends inside values and has to be parsed again, so it is an output only.
        """
        return self.export(df, name)
