"""Rating activity per user: counts, thresholds, top raters and exports.

Counts are one ``groupBy`` with map-side partial counts; a heavy account only adds to its own
partial counts. Top-k cuts use ``TakeOrderedAndProject`` or a scalar cut-off, never a global window,
and a top-k side is broadcast to the member join because k bounds its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.text import digits, trim_control
from marquee.operators.counting import count_per_key, having_at_least
from marquee.operators.joins import bounded_broadcast
from marquee.operators.ranking import rank_at_most, top_k
from marquee.operators.union import tagged_union
from marquee.plans.duckdb_sql import ctrim, user_counts
from marquee.plans.jobs import Run
from marquee.sources.lookup import lookup_value
from marquee.sources.sinks import write_table, write_tsv
from marquee.sources.tables import Tables
from marquee.sources.text import read_tsv

USER_COUNTS = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("n_ratings", T.LongType())])


# ---------------------------------------------------------------- counts


def ratings_per_user(ratings: DataFrame) -> DataFrame:
    """(user_id, n_ratings) for every user id in the ratings, every row counting."""
    return count_per_key(ratings, "user_id")


def active_users(ratings: DataFrame, n: int = 100) -> DataFrame:
    """Users with at least ``n`` rating rows, counted over all rows before the threshold."""
    return having_at_least(ratings_per_user(ratings), "n_ratings", n)


def max_rating_count(ratings: DataFrame) -> DataFrame:
    """One row: the largest per-user count and its number of decimal digits."""
    return ratings_per_user(ratings).agg(F.max("n_ratings").alias("max_count")).select(
        "max_count", digits("max_count").cast("int").alias("width")
    )


def zero_padded_counts(ratings: DataFrame) -> DataFrame:
    """Per-user counts with ``padded``: the count left-padded with zeros to the widest count.

    The width is a scalar subquery over the same counts, so no cross join is needed.
    """
    counts = ratings_per_user(ratings)
    width = counts.agg(F.length(F.max("n_ratings").cast("string"))).scalar()
    return counts.withColumn("padded", F.lpad(F.col("n_ratings").cast("string"), width, "0"))


def top_rating_counts(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest counts, ties broken by user id as text, highest first."""
    order = [F.col("n_ratings").desc(), F.col("user_id").cast("string").asc()]
    return top_k(ratings_per_user(ratings), k, *order)


# ---------------------------------------------------------------- top raters


def _with_profile(top: DataFrame, members: DataFrame, bound: int | None) -> DataFrame:
    side = bounded_broadcast(top, bound) if bound is not None else top
    m = members.select("user_id", "age", trim_control("gender").alias("gender"))
    return side.join(m, "user_id")


def top_raters(ratings: DataFrame, members: DataFrame, k: int = 10, top: DataFrame | None = None) -> DataFrame:
    """The ``k`` most active users, cut before joining members; unknown users drop out.

    Output (user_id, age, gender, n_ratings), highest count first, ties by user id as text.
    """
    top = top if top is not None else top_rating_counts(ratings, k)
    joined = _with_profile(top, members, bound=k)
    return joined.select("user_id", "age", "gender", "n_ratings").orderBy(
        F.col("n_ratings").desc(), F.col("user_id").cast("string")
    )


def top_raters_with_ties(ratings: DataFrame, members: DataFrame, k: int = 10) -> DataFrame:
    """Users whose count ranks within the top ``k`` (ties kept), joined to members afterwards."""
    ranked = rank_at_most(ratings_per_user(ratings), "n_ratings", k)
    return _with_profile(ranked, members, bound=None).select("user_id", "gender", "age", "n_ratings")


def top_raters_by_profile(ratings: DataFrame, members: DataFrame, k: int = 10) -> DataFrame:
    """Top raters with ties, cut again to rank <= k by the text 'padded count TAB gender TAB age'.

    The count is zero-padded to the widest count among the tied top raters, so the text order
    ranks counts numerically; equal profiles tie.
    """
    base = top_raters_with_ties(ratings, members, k)
    width = base.agg(F.length(F.max("n_ratings").cast("string"))).scalar()
    profile = F.concat_ws(
        "\t",
        F.lpad(F.col("n_ratings").cast("string"), width, "0"),
        F.coalesce(F.col("gender"), F.lit("")),
        F.coalesce(F.col("age").cast("string"), F.lit("")),
    )
    ranked = rank_at_most(base.withColumn("profile", profile), "profile", k)
    return ranked.orderBy(F.col("profile").desc(), F.col("user_id").cast("string")).select(
        "user_id", "age", "gender", "n_ratings"
    )


# ---------------------------------------------------------------- lookups and unions


def enrich_with_lookup(members: DataFrame, lookup: DataFrame) -> DataFrame:
    """Members with ``value`` from a (key, value) lookup on user_id, or 'NOT-FOUND'."""
    base = members.select("user_id", "gender", "age", "occupation")
    return lookup_value(base, lookup, lambda t: t["user_id"], "value", max_broadcast_rows=None)


def active_users_lookup(ratings: DataFrame, n: int = 100) -> DataFrame:
    """The active-users result as a (key, value) lookup: user id to its count as text."""
    return active_users(ratings, n).select(
        F.col("user_id").alias("key"), F.col("n_ratings").cast("string").alias("value")
    )


def tagged_union_by_user(members: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every member row (source 'members') and rating row (source 'ratings') under user_id."""
    return tagged_union({"members": members, "ratings": ratings}, "user_id")


# ---------------------------------------------------------------- jobs


def ratings_per_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings_per_user(Tables(spark, tables_dir).film_ratings)


def active_users_job(spark: SparkSession, tables_dir: str, n: int = 100, out_dir: str | None = None) -> DataFrame:
    """Active users, also written as headerless tab-separated lines to a new output folder."""
    run = Run(spark, "active_users", out_dir)
    return run.export(active_users(Tables(spark, tables_dir).film_ratings, n))


def max_rating_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return max_rating_count(Tables(spark, tables_dir).film_ratings)


def zero_padded_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zero_padded_counts(Tables(spark, tables_dir).film_ratings)


def top_rating_counts_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return top_rating_counts(Tables(spark, tables_dir).film_ratings, k)


def top_raters_job(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Top-k counts written as a side table first, then joined to members and exported."""
    t = Tables(spark, tables_dir)
    run = Run(spark, "top_raters", out_dir)
    write_table(top_rating_counts(t.film_ratings, k), run.path("top_counts"))
    top = spark.read.parquet(run.path("top_counts"))
    return run.export(top_raters(t.film_ratings, t.members, k, top=top), ordered=True)


def top_raters_with_ties_job(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Run(spark, "top_raters_with_ties", out_dir).export(top_raters_with_ties(t.film_ratings, t.members, k))


def top_raters_by_profile_job(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Run(spark, "top_raters_by_profile", out_dir).export(top_raters_by_profile(t.film_ratings, t.members, k), ordered=True)


def enrich_with_lookup_job(spark: SparkSession, tables_dir: str, n: int = 100, out_dir: str | None = None) -> DataFrame:
    """Build the active-users lookup as a written table, then enrich members from it."""
    t = Tables(spark, tables_dir)
    run = Run(spark, "enrich_with_lookup", out_dir)
    write_table(active_users_lookup(t.film_ratings, n), run.path("lookup"))
    lookup = spark.read.parquet(run.path("lookup"))
    return run.export(enrich_with_lookup(t.members, lookup))


def tagged_union_by_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tagged_union_by_user(t.members, t.film_ratings)


def export_tsv_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write per-user counts as 'user_id TAB n_ratings' lines into a new folder; return the lines read back."""
    run = Run(spark, "export_tsv", out_dir)
    path = write_tsv(ratings_per_user(Tables(spark, tables_dir).film_ratings), run.path("counts"))
    return spark.read.text(path).withColumnRenamed("value", "line")


def tsv_round_trip_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export per-user counts as text, then read the folder back with a declared schema."""
    run = Run(spark, "tsv_round_trip", out_dir)
    path = write_tsv(ratings_per_user(Tables(spark, tables_dir).film_ratings), run.path("counts"))
    return read_tsv(spark, path, USER_COUNTS)


# ---------------------------------------------------------------- DuckDB statements

RATINGS_PER_USER_SQL = user_counts()

ACTIVE_USERS_SQL = f"SELECT * FROM ({user_counts()}) WHERE n_ratings >= 100"

MAX_RATING_COUNT_SQL = f"""
SELECT max(n_ratings) AS max_count, CAST(length(CAST(max(n_ratings) AS VARCHAR)) AS INTEGER) AS width
FROM ({user_counts()})
"""

ZERO_PADDED_COUNTS_SQL = f"""
WITH c AS ({user_counts()}), w AS (SELECT length(CAST(max(n_ratings) AS VARCHAR)) AS width FROM c)
SELECT user_id, n_ratings, lpad(CAST(n_ratings AS VARCHAR), CAST(width AS INTEGER), '0') AS padded FROM c, w
"""

TOP_RATING_COUNTS_SQL = f"""
SELECT user_id, n_ratings FROM ({user_counts()})
ORDER BY n_ratings DESC, CAST(user_id AS VARCHAR) LIMIT 10
"""

TOP_RATERS_SQL = f"""
WITH top AS ({TOP_RATING_COUNTS_SQL})
SELECT t.user_id, m.age, {ctrim('m.gender')} AS gender, t.n_ratings
FROM top t JOIN members m USING (user_id)
ORDER BY t.n_ratings DESC, CAST(t.user_id AS VARCHAR)
"""

TOP_RATERS_WITH_TIES_SQL = f"""
WITH c AS ({user_counts()}),
     r AS (SELECT *, rank() OVER (ORDER BY n_ratings DESC) AS rk FROM c)
SELECT r.user_id, {ctrim('m.gender')} AS gender, m.age, r.n_ratings
FROM r JOIN members m USING (user_id) WHERE rk <= 10
"""

TOP_RATERS_BY_PROFILE_SQL = f"""
WITH b AS ({TOP_RATERS_WITH_TIES_SQL}),
     w AS (SELECT length(CAST(max(n_ratings) AS VARCHAR)) AS width FROM b),
     p AS (SELECT b.*, lpad(CAST(n_ratings AS VARCHAR), CAST(width AS INTEGER), '0') || chr(9) || coalesce(gender, '')
                  || chr(9) || coalesce(CAST(age AS VARCHAR), '') AS profile FROM b, w),
     r AS (SELECT *, rank() OVER (ORDER BY profile DESC) AS rk FROM p)
SELECT user_id, age, gender, n_ratings FROM r WHERE rk <= 10
ORDER BY profile DESC, CAST(user_id AS VARCHAR)
"""

ENRICH_WITH_LOOKUP_SQL = f"""
WITH lk AS (SELECT user_id AS key, CAST(n_ratings AS VARCHAR) AS value FROM ({ACTIVE_USERS_SQL}))
SELECT m.user_id, m.gender, m.age, m.occupation, coalesce(nullif(lk.value, ''), 'NOT-FOUND') AS value
FROM members m LEFT JOIN lk ON m.user_id = lk.key
"""

EXPORT_TSV_SQL = f"SELECT CAST(user_id AS VARCHAR) || chr(9) || CAST(n_ratings AS VARCHAR) AS line FROM ({user_counts()})"

TSV_ROUND_TRIP_SQL = user_counts()
