"""Streaming versions of the feed jobs.

The feed arrives as Parquet files of delivered lines (file, line_no, line, received_at) in a
landing folder. Every job:

* reads the folder as a file stream with a declared schema;
* accepts every line, however late it arrives and whatever time is written in it: no watermark can
  drop one;
* leaves out redelivered copies before it writes, by an index of the lines taken from each file;
* keeps its progress (source offsets) in a checkpoint folder, so a stopped job resumes where it left off;
* writes each micro-batch exactly once: a batch's output goes to its own folder, a replayed batch
  that has already committed is not written again, and readers take one committed folder per
  batch, so nothing is lost or doubled and no folder is ever deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.plans.feed import MICROS_PER_DAY, MICROS_PER_HOUR, PARSED_COLUMNS, RATING_COLUMNS, RatingsTable, utc_hour
from marquee.sources.batches import read_batches, write_batch
from marquee.sources.delivered import DeliveredLines
from marquee.sources.feed import classify_rating_lines, malformed_lines, valid_ratings
from marquee.sources.tables import FEED_LINES
from marquee.sources.versioned import ChangeLogTable

# Lines may come so long after the hour of their event before it is final.
FINAL_AFTER_DAYS = 31


def feed_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of delivered lines."""
    reader = spark.readStream.schema(FEED_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _run(writer, available_now: bool):
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        q.awaitTermination()
    return q


def _each_new_line(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, write: Callable[[DataFrame, int], None],
    files_per_batch: int | None, available_now: bool,
):
    """Call ``write`` with the classified lines of each batch that no earlier batch has taken, and the batch's number.

    They are kept while ``write`` runs: filters on parsed fields would otherwise split every line again for each field
    that they name. ``write`` may be called again with the same lines and number if the job stopped before it was through.
    """
    delivered = DeliveredLines(spark, f"{out_dir}/delivered")

    def take_batch(batch: DataFrame, batch_id: int) -> None:
        if delivered.holds(batch_id):
            return
        lines = classify_rating_lines(delivered.new_lines(batch)).persist()
        write(lines, batch_id)
        delivered.take(lines, batch_id)
        lines.unpersist()

    lines = feed_stream(spark, landing_dir, files_per_batch)
    return _run(lines.writeStream.foreachBatch(take_batch).option("checkpointLocation", checkpoint_dir), available_now)


def ingest_rating_lines(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = 1, available_now: bool = True,
):
    """Parse arriving lines; append valid rows to ``out_dir/ratings`` and bad ones to ``out_dir/quarantine``.

    Both tables hold each delivered line once, however often and in whatever batches it came.
    """

    def write(lines: DataFrame, batch_id: int) -> None:
        write_batch(valid_ratings(lines).select(*PARSED_COLUMNS), f"{out_dir}/ratings", batch_id)
        write_batch(malformed_lines(lines), f"{out_dir}/quarantine", batch_id)

    return _each_new_line(spark, landing_dir, out_dir, checkpoint_dir, write, files_per_batch, available_now)


PARSED_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def read_ingested(spark: SparkSession, out_dir: str, table: str = "ratings") -> DataFrame:
    """The rows written by ``ingest_rating_lines``: 'ratings' or 'quarantine'."""
    schema = PARSED_SCHEMA if table == "ratings" else QUARANTINE_SCHEMA
    return read_batches(spark, f"{out_dir}/{table}", schema)


def merge_rating_stream(
    spark: SparkSession, ratings: DataFrame, landing_dir: str, table_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = 1, available_now: bool = True, compact_every: int = 100,
):
    """Upsert arriving feed ratings into a ratings table, one commit per micro-batch.

    The table is seeded from ``ratings`` on first use. Each batch commits its valid rows as a
    change set, so a batch costs what its rows cost; readers see the latest rating per pair over
    the base and the change sets. Every ``compact_every`` batches the changes are folded into a new
    base version if they have grown to a tenth of the base. A replayed batch rewrites its own change set, and the merge keeps each
    pair's latest rating, so replays and restarts change nothing.
    """
    table = ratings_change_log(spark, table_dir)
    if not table.seeded():
        table.seed(ratings.select(*RATING_COLUMNS))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.append(valid_ratings(classify_rating_lines(batch)).select(*RATING_COLUMNS), batch_id)
        table.compact_if_due(batch_id, compact_every)

    writer = (
        feed_stream(spark, landing_dir, files_per_batch)
        .writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, available_now)


def ratings_change_log(spark: SparkSession, table_dir: str) -> RatingsTable:
    """The merged ratings table kept by ``merge_rating_stream``; ``.read()`` gives its rows."""
    return RatingsTable(spark, table_dir)


def _totals(spark: SparkSession, path: str, key: str, values: str) -> ChangeLogTable:
    """A table of growing totals per ``key``; of several versions the one with the most ratings counts."""
    names = [name.split()[0] for name in values.split(", ")]

    def newest(rows: DataFrame) -> DataFrame:
        best = rows.groupBy(key.split()[0]).agg(F.max(F.struct(*names)).alias("_best"))
        return best.select(key.split()[0], *(f"_best.{name}" for name in names))

    table = ChangeLogTable(spark, path, newest)
    if not table.seeded():
        table.seed(spark.createDataFrame([], f"{key}, {values}"))
    return table


def user_totals(spark: SparkSession, out_dir: str) -> ChangeLogTable:
    """``user_id`` and ``n_ratings``, kept by ``active_user_stream``; its change sets are what each batch changed."""
    return _totals(spark, f"{out_dir}/totals", "user_id bigint", "n_ratings bigint")


def active_user_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = 1, available_now: bool = True, compact_every: int = 100,
):
    """Count the valid lines of every user; each batch writes the new counts of the users it changed."""
    totals = user_totals(spark, out_dir)

    def write(lines: DataFrame, batch_id: int) -> None:
        added = valid_ratings(lines).groupBy("user_id").agg(F.count(F.lit(1)).alias("added"))
        changed = added.join(totals.read(), "user_id", "left")
        totals.append(changed.select("user_id", (F.coalesce("n_ratings", F.lit(0)) + F.col("added")).alias("n_ratings")), batch_id)
        totals.compact_if_due(batch_id, compact_every)

    return _each_new_line(spark, landing_dir, out_dir, checkpoint_dir, write, files_per_batch, available_now)


def active_users_from_updates(spark: SparkSession, out_dir: str, n: int = 20) -> DataFrame:
    """Users with at least ``n`` ratings by the latest counts."""
    return user_totals(spark, out_dir).read().where(F.col("n_ratings") >= n)


def hour_totals(spark: SparkSession, out_dir: str) -> ChangeLogTable:
    """Per hour the number and sum of its ratings and the latest arrival among them, kept by ``hourly_rating_stream``."""
    return _totals(spark, f"{out_dir}/totals", "hour timestamp", "n_ratings bigint, total double, received_at timestamp")


def _final(hours: DataFrame) -> Column:
    """Whether an hour ended so long before the latest arrival in ``hours`` that nothing is added to it any more."""
    latest = hours.agg(F.max("received_at")).first()[0]
    ended = F.unix_micros("hour") + MICROS_PER_HOUR + FINAL_AFTER_DAYS * MICROS_PER_DAY
    return F.lit(False) if latest is None else ended <= F.unix_micros(F.lit(latest))


def hourly_rating_stream(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
    files_per_batch: int | None = 1, available_now: bool = True, compact_every: int = 100,
):
    """Keep number and sum of ratings per UTC hour of event time; each batch writes the hours it changed.

    An hour is final once a line has arrived 31 days after its end. What comes for it in later batches is set
    aside in ``out_dir/late``, so final figures never change and no line is lost. Arrival times decide, not the
    times written in lines, so a line dated years ahead closes no hour.
    """
    totals = hour_totals(spark, out_dir)

    def write(lines: DataFrame, batch_id: int) -> None:
        if totals.covers(batch_id):
            return
        before = totals.read()
        timed = valid_ratings(lines).where(F.col("ts").isNotNull()).withColumn("hour", utc_hour(F.col("ts")))
        late = _final(before)
        write_batch(timed.where(late).select(*PARSED_COLUMNS), f"{out_dir}/late", batch_id)
        added = timed.where(~late).groupBy("hour").agg(
            F.count(F.lit(1)).alias("added"), F.sum("rating").alias("sum"), F.max("received_at").alias("received")
        )
        changed = added.join(before, "hour", "left").select(
            "hour",
            (F.coalesce("n_ratings", F.lit(0)) + F.col("added")).alias("n_ratings"),
            (F.coalesce("total", F.lit(0.0)) + F.col("sum")).alias("total"),
            F.greatest("received_at", "received").alias("received_at"),
        )
        totals.append(changed, batch_id)
        totals.compact_if_due(batch_id, compact_every)

    return _each_new_line(spark, landing_dir, out_dir, checkpoint_dir, write, files_per_batch, available_now)


def hourly_from_updates(spark: SparkSession, out_dir: str, final_only: bool = False) -> DataFrame:
    """Per UTC hour of event time: count and mean rating by the latest totals; or only of hours that are final."""
    hours = hour_totals(spark, out_dir).read()
    kept = hours.where(_final(hours)) if final_only else hours
    return kept.select("hour", "n_ratings", (F.col("total") / F.col("n_ratings")).alias("avg_rating"))


def late_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Ratings that came after their hour was final."""
    return read_batches(spark, f"{out_dir}/late", PARSED_SCHEMA)
