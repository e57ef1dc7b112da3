"""Ratings for public release: new user numbers, and profiles shown only as far as several members share them."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import empty_to_null, trim_control
from marquee.operators.ranking import number_rows
from marquee.plans.jobs import Run
from marquee.sources.sinks import write_tsv
from marquee.sources.tables import Tables

PROFILE = ["gender", "age", "occupation", "zip"]
# What each round shows of a profile; ``area`` is the first three digits of the zip.
ROUNDS = [PROFILE, ["gender", "age", "occupation", "area"], ["gender", "age", "occupation"], ["gender", "age"], ["gender"], []]


def profiles_of(members: DataFrame) -> DataFrame:
    """``user_id`` and clean profile columns; a zip that doesn't start with five digits is null."""
    return members.select(
        "user_id",
        empty_to_null(F.upper(trim_control("gender"))).alias("gender"),
        F.col("age").cast("int").alias("age"),
        empty_to_null(trim_control("occupation")).alias("occupation"),
        empty_to_null(F.regexp_extract(trim_control("zip"), "^[0-9]{5}", 0)).alias("zip"),
    )


def values_of(columns: list[str]) -> Column:
    """The columns as one value to group and join by, in which nulls are equal."""
    return F.array(F.lit(""), *(F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in columns))


def release_rounds(profiles: DataFrame, k: int) -> DataFrame:
    """``profile`` (all its values) and ``round``, the first in which ``k`` remaining members share what it shows.

    Members with equal profiles go together, so rounds count profiles. What a round leaves over is fewer than ``k``
    members for each value it showed, so the rounds that show little only sort small rests.
    """
    counted = profiles.groupBy(*PROFILE).agg(F.count(F.lit(1)).alias("n"))
    counted = counted.select("*", F.left("zip", F.lit(3)).alias("area"), values_of(PROFILE).alias("profile"), F.lit(None).cast("int").alias("round"))
    remaining = F.col("round").isNull()
    for number, shown in enumerate(ROUNDS, 1):
        # Released profiles stay apart, each by itself.
        alike = Window.partitionBy("round", F.when(remaining, values_of(shown)).otherwise(F.col("profile")))
        counted = counted.withColumn("alike", F.sum("n").over(alike))
        counted = counted.withColumn("round", F.when(remaining & (F.col("alike") >= k), number).otherwise(F.col("round")))
    return counted.where("round is not null").select("profile", "round")


def release_members(members: DataFrame, k: int = 5) -> DataFrame:
    """``user_id``, its new ``user_no`` and the shown profile of every released member.

    Numbers follow the order of digests made with a key that is drawn for this run and kept nowhere. Only digests
    are stored beside numbers on the way, never user ids.
    """
    profiles = profiles_of(members)
    digest = F.sha2(F.concat_ws(":", F.lit(secrets.token_hex(32)), F.col("user_id")), 256)
    released = profiles.withColumn("profile", values_of(PROFILE)).join(release_rounds(profiles, k), "profile").withColumn("digest", digest)
    numbers = number_rows(released.select("digest"), "digest", out="user_no")

    def shown(column: str) -> Column:
        last = max(i for i, columns in enumerate(ROUNDS, 1) if column in columns)
        return F.when(F.col("round") <= last, F.col(column))

    area = F.when(F.col("round") == 2, F.left("zip", F.lit(3)))
    return released.join(numbers, "digest").select(
        "user_id", "user_no", *(shown(c).alias(c) for c in PROFILE[:3]), F.coalesce(shown("zip"), area).alias("zip")
    )


def plain_text(column: str) -> Column:
    """Text that fits into a field of a '::' line: line ends become blanks, and no colon meets another."""
    return F.regexp_replace(F.regexp_replace(column, r"[\r\n]+", " "), r":(?=:|\z)", "")


def publish_anonymous_ratings_job(spark: SparkSession, tables_dir: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Write released users, their ratings and all films as '::' text, and return the users with their numbers of ratings.

    Ratings of users who aren't released stay out, and no output pairs old and new numbers.
    """
    t, run = Tables(spark, tables_dir), Run(spark, "publish_anonymous_ratings", out_dir)
    released = release_members(t.members, k)
    counts = t.film_ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    users = released.join(counts, "user_id", "left").select("user_no", *PROFILE, F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"))
    users = run.store(users, "users_table")
    texts = [plain_text(c).alias(c) if c in ("gender", "occupation") else F.col(c) for c in PROFILE]
    write_tsv(users.select("user_no", *texts), run.path("users"), "::")
    ratings = t.film_ratings.join(released.select("user_id", "user_no"), "user_id")
    write_tsv(ratings.select("user_no", "movie_id", "rating", F.unix_seconds("ts").alias("ts")), run.path("ratings"), "::")
    write_tsv(t.films.select("movie_id", plain_text("title").alias("title"), plain_text("genres").alias("genres")), run.path("films"), "::")
    return users
