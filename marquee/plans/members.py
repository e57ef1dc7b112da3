"""Member register: field clean-up, occupation names and applying delivered member lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.text import trim_control
from marquee.operators.latest import latest_per_key
from marquee.plans.duckdb_sql import ctrim, member_fields, occupation_lookup, valid_feed_ratings, valid_member_lines
from marquee.plans.jobs import Run
from marquee.sources.feed import parse_member_feed, parse_rating_feed
from marquee.sources.lookup import clean_lookup, fetch_keys, lookup_value
from marquee.sources.sinks import write_table
from marquee.sources.tables import Tables

MEMBER_COLUMNS = ["user_id", "gender", "age", "occupation", "zip"]

# The occupation side table is a fixed-size code list; a count confirms it before it is broadcast.
OCCUPATION_BROADCAST_ROWS = 100_000


def clean_member_fields(members: DataFrame) -> DataFrame:
    """Members with gender, occupation and zip trimmed of U+0000 to U+0020 at both ends."""
    return members.select(
        "user_id",
        trim_control("gender").alias("gender"),
        "age",
        trim_control("occupation").alias("occupation"),
        trim_control("zip").alias("zip"),
    )


def load_occupation_lookup(codes: DataFrame) -> DataFrame:
    """Occupation codes as trimmed (key, value), one row per key, greatest value winning."""
    return clean_lookup(codes)


def fetch_occupations_for_members(codes: DataFrame, members: DataFrame) -> DataFrame:
    """Lookup rows whose key is the trimmed occupation of some member."""
    return fetch_keys(load_occupation_lookup(codes), members, "occupation")


def with_occupation_names(members: DataFrame, codes: DataFrame) -> DataFrame:
    """Members with ``occupation_name``, 'NOT-FOUND' for a null, unknown or empty-named code."""
    return lookup_value(
        members,
        load_occupation_lookup(codes),
        lambda t: trim_control(t["occupation"]),
        "occupation_name",
        max_broadcast_rows=OCCUPATION_BROADCAST_ROWS,
    )


def members_with_occupation_names(members: DataFrame, codes: DataFrame) -> DataFrame:
    """(user_id, occupation, occupation_name) for every member, 'NOT-FOUND' when unnamed."""
    return with_occupation_names(members, codes).select("user_id", "occupation", "occupation_name")


def occupation_rating_counts(members: DataFrame, ratings: DataFrame, codes: DataFrame) -> DataFrame:
    """Per occupation name: members, their rating rows and mean rating.

    Ratings are reduced to one row per user before meeting the members, and the occupation
    names are attached through a broadcast of the small lookup.
    """
    named = with_occupation_names(members.select("user_id", "occupation"), codes)
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"))
    joined = named.join(per_user, "user_id", "left")
    return joined.groupBy("occupation_name").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_ratings"),
        (F.sum("_sum") / F.sum("_n")).alias("avg_rating"),
    )


def quarantine_member_lines(lines: DataFrame) -> DataFrame:
    """Non-blank member lines that fail validation, once per (file, line_no), with a reason."""
    return parse_member_feed(lines)[1]


def upsert_members(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Members after applying the delivered lines: latest valid line per user replaces or adds.

    The latest line per user is chosen by (received_at, file, line_no); stored members without
    a valid line are kept through an anti-join against the updated ids, so the stored table is
    never regrouped.
    """
    updates, _ = parse_member_feed(lines)
    latest = latest_per_key(
        updates, ["user_id"], ["received_at", "file", "line_no"], ["gender", "age", "occupation", "zip"]
    ).select(*MEMBER_COLUMNS)
    kept = members.select(*MEMBER_COLUMNS).join(latest.select("user_id"), "user_id", "left_anti")
    return kept.unionByName(latest)


def member_history(lines: DataFrame) -> DataFrame:
    """Every accepted member line with the time its profile became valid and the time it was replaced.

    A user's lines follow each other by (received_at, file, line_no); the last one has no end.
    """
    changes, _ = parse_member_feed(lines)
    following = Window.partitionBy("user_id").orderBy("received_at", "file", "line_no")
    return changes.select(
        "file",
        "line_no",
        *MEMBER_COLUMNS,
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(following).alias("valid_to"),
    )


def ratings_with_profile_at_time(rating_lines: DataFrame, member_lines: DataFrame, members: DataFrame) -> DataFrame:
    """Feed ratings with the rater's profile as it was at the rating's time, or at its arrival without one.

    A user's stored row is valid until their first change. The periods of a user don't overlap, so a
    rating meets one profile at most and the join returns each rating once. It joins on the user id,
    which lets adaptive execution split the ratings of a very active user.
    """
    changes, _ = parse_member_feed(member_lines)
    profiles = members.select(*MEMBER_COLUMNS).unionByName(changes, allowMissingColumns=True)
    following = Window.partitionBy("user_id").orderBy("received_at", "file", "line_no")
    periods = profiles.select(
        F.col("user_id").alias("_user"),
        *MEMBER_COLUMNS[1:],
        F.col("received_at").alias("_from"),
        F.lead("received_at").over(following).alias("_to"),
    )
    ratings, _ = parse_rating_feed(rating_lines)
    at = F.coalesce("ts", "received_at")
    valid = (F.col("_from").isNull() | (F.col("_from") <= at)) & (F.col("_to").isNull() | (at < F.col("_to")))
    return ratings.join(periods, (F.col("user_id") == F.col("_user")) & valid, "left").select(
        "file", "line_no", "user_id", "movie_id", "rating", "ts", *MEMBER_COLUMNS[1:]
    )


# ---------------------------------------------------------------- jobs


def clean_member_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_member_fields(Tables(spark, tables_dir).members)


def load_occupation_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_occupation_lookup(Tables(spark, tables_dir).occupation_codes)


def fetch_occupations_for_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fetch_occupations_for_members(t.occupation_codes, t.members)


def members_with_occupation_names_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return members_with_occupation_names(t.members, t.occupation_codes)


def occupation_rating_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return occupation_rating_counts(t.members, t.film_ratings, t.occupation_codes)


def quarantine_member_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_member_lines(Tables(spark, tables_dir).member_lines)


def upsert_members_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantined lines and the updated members table; return the written table.

    Applying the same lines to the updated table again gives the same table, since each user's
    latest valid line wins in both runs.
    """
    t = Tables(spark, tables_dir)
    run = Run(spark, "upsert_members", out_dir)
    write_table(quarantine_member_lines(t.member_lines), run.path("quarantine"))
    write_table(upsert_members(t.members, t.member_lines), run.path("members"))
    return spark.read.parquet(run.path("members"))


def member_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return member_history(Tables(spark, tables_dir).member_lines)


def ratings_with_profile_at_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ratings_with_profile_at_time(t.rating_lines, t.member_lines, t.members)


# ---------------------------------------------------------------- DuckDB statements

CLEAN_MEMBER_FIELDS_SQL = f"""
SELECT user_id, {ctrim('gender')} AS gender, age, {ctrim('occupation')} AS occupation, {ctrim('zip')} AS zip FROM members
"""

LOAD_OCCUPATION_LOOKUP_SQL = occupation_lookup()

FETCH_OCCUPATIONS_FOR_MEMBERS_SQL = f"""
SELECT * FROM ({occupation_lookup()}) WHERE key IN (SELECT {ctrim('occupation')} FROM members WHERE occupation IS NOT NULL)
"""

_NAMED = f"""
SELECT m.*, coalesce(nullif(lk.value, ''), 'NOT-FOUND') AS occupation_name
FROM members m LEFT JOIN ({occupation_lookup()}) lk ON {ctrim('m.occupation')} = lk.key
"""

MEMBERS_WITH_OCCUPATION_NAMES_SQL = f"SELECT user_id, occupation, occupation_name FROM ({_NAMED})"

OCCUPATION_RATING_COUNTS_SQL = f"""
SELECT n.occupation_name, count(DISTINCT n.user_id) AS n_members, count(r.user_id) AS n_ratings, avg(r.rating) AS avg_rating
FROM ({_NAMED}) n LEFT JOIN film_ratings r USING (user_id) GROUP BY n.occupation_name
"""

QUARANTINE_MEMBER_LINES_SQL = f"""
SELECT DISTINCT file, line_no, line, reason FROM ({member_fields()}) WHERE reason IS NOT NULL AND reason <> 'blank'
"""

UPSERT_MEMBERS_SQL = f"""
WITH v AS ({valid_member_lines()}),
     l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC, file DESC, line_no DESC) AS rn FROM v) WHERE rn = 1)
SELECT user_id, gender, age, occupation, zip FROM members WHERE user_id NOT IN (SELECT user_id FROM l)
UNION ALL
SELECT user_id, gender, age, occupation, zip FROM l
"""

MEMBER_HISTORY_SQL = f"""
SELECT file, line_no, user_id, gender, age, occupation, zip, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY user_id ORDER BY received_at, file, line_no) AS valid_to
FROM ({valid_member_lines()})
"""

RATINGS_WITH_PROFILE_AT_TIME_SQL = f"""
WITH r AS ({valid_feed_ratings()}), c AS ({valid_member_lines()}),
     changed AS (SELECT r.file, r.line_no, c.gender, c.age, c.occupation, c.zip,
                        row_number() OVER (PARTITION BY r.file, r.line_no
                                           ORDER BY c.received_at DESC, c.file DESC, c.line_no DESC) AS back
                 FROM r JOIN c ON r.user_id = c.user_id AND c.received_at <= coalesce(r.ts, r.received_at))
SELECT r.file, r.line_no, r.user_id, r.movie_id, r.rating, r.ts,
       CASE WHEN l.back = 1 THEN l.gender ELSE m.gender END AS gender,
       CASE WHEN l.back = 1 THEN l.age ELSE m.age END AS age,
       CASE WHEN l.back = 1 THEN l.occupation ELSE m.occupation END AS occupation,
       CASE WHEN l.back = 1 THEN l.zip ELSE m.zip END AS zip
FROM r LEFT JOIN (SELECT * FROM changed WHERE back = 1) l ON r.file = l.file AND r.line_no = l.line_no
LEFT JOIN members m ON r.user_id = m.user_id
"""
