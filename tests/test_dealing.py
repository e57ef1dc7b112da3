"""Partitions of grouped rows keep their size when a table grows."""

from pyspark.sql import functions as F

from marquee.operators.dealing import ROWS_PER_TASK, deal_out
from marquee.plans.feed import RATING_COLUMNS, latest_rating


def test_partitions_grow_in_number_with_the_table(spark):
    rows = spark.range(4000).select((F.col("id") % 2000).alias("key"))
    dealt = deal_out(rows, "key", per_task=50).groupBy("key", F.spark_partition_id().alias("part")).count()
    assert {r["count"] for r in dealt.collect()} == {2}
    sizes = dealt.groupBy("part").agg(F.sum("count").alias("n")).collect()
    assert sum(r.n for r in sizes) == 4000 and max(r.n for r in sizes) < 150


def test_partitions_too_large_for_one_task_stay_apart(spark):
    rows = spark.range(4000).select((F.col("id") % 2000).alias("key"))
    parts = [deal_out(rows, "key", per_task=n).select(F.spark_partition_id().alias("part")).distinct().count() for n in (3000, 4000)]
    assert parts == [int(spark.conf.get("spark.sql.shuffle.partitions")), 1]


def test_latest_ratings_of_a_large_table_are_spread(spark):
    ratings = spark.range(5000).select(
        F.col("id").alias("user_id"), (F.col("id") % 7).alias("movie_id"), F.lit(3.0).alias("rating"), F.timestamp_seconds("id").alias("ts")
    )
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    latest = latest_rating(ratings.select(*RATING_COLUMNS), n_rows=3 * partitions * ROWS_PER_TASK)
    assert len({r.part for r in latest.withColumn("part", F.spark_partition_id()).collect()}) == 3 * partitions
