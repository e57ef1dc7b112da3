"""Age and activity by zip code.

Zip means are one aggregate with map-side partial sums. Means that many zips share (a zip with a
single member has a band start as its mean) form large groups, so lists of zips are built with the
chunked sorted join, and bottom-k cuts use a scalar cut-off instead of a global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import trim_control
from marquee.operators.lists import sorted_join, text_chunk
from marquee.operators.ranking import dense_rank_at_most, top_k
from marquee.plans.duckdb_sql import ctrim, zip_means as zip_means_sql
from marquee.plans.jobs import Run
from marquee.sources.tables import Tables


def zip_means(members: DataFrame) -> DataFrame:
    """(zip, avg_age): mean age per trimmed zip; rows without age or zip are skipped."""
    z = trim_control("zip")
    return (
        members.where(F.col("age").isNotNull() & z.isNotNull() & (z != F.lit("")))
        .groupBy(z.alias("zip"))
        .agg(F.avg("age").alias("avg_age"))
    )


def avg_age_by_zip(means: DataFrame) -> DataFrame:
    """Every zip mean, ordered by zip as text."""
    return means.orderBy("zip")


def zips_by_avg_age(means: DataFrame) -> DataFrame:
    """One row per distinct mean with its zips sorted and joined by ',', ascending by mean."""
    grouped = sorted_join(means, ["avg_age"], "zip", ",", text_chunk("zip"), "zips")
    return grouped.orderBy("avg_age")


def youngest_zip_groups(means: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lowest distinct means with their zips, printed highest mean first.

    The cut happens before the lists are built, so only kept means are gathered.
    """
    kept = dense_rank_at_most(means, "avg_age", k)
    grouped = sorted_join(kept, ["avg_age"], "zip", ",", text_chunk("zip"), "zips")
    return grouped.orderBy(F.col("avg_age").desc())


def youngest_zips(means: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` zips with the lowest mean (ties by zip text), printed highest mean first."""
    kept = top_k(means, k, F.col("avg_age").asc(), F.col("zip").asc())
    return kept.orderBy(F.col("avg_age").desc(), F.col("zip").asc())


def youngest_zips_with_ties(means: DataFrame, k: int = 10) -> DataFrame:
    """Every zip whose mean is among the ``k`` lowest distinct means."""
    return dense_rank_at_most(means, "avg_age", k)


def zip_rating_activity(members: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per trimmed zip: members, their rating rows, distinct raters and mean rating.

    Ratings are reduced to one row per user (count and sum) before the join with members, so the
    join and the zip aggregate see users, not rating rows.
    """
    z = trim_control("zip")
    people = members.where(z.isNotNull() & (z != F.lit(""))).select("user_id", z.alias("zip"))
    per_user = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"))
    joined = people.join(per_user, "user_id", "left")
    return joined.groupBy("zip").agg(
        F.count(F.lit(1)).alias("n_members"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_ratings"),
        F.count("_n").alias("n_raters"),
        (F.sum("_sum") / F.sum("_n")).alias("avg_rating"),
    )


# ---------------------------------------------------------------- jobs


def _means_via_table(run: Run, spark: SparkSession, tables_dir: str) -> DataFrame:
    return run.intermediate(zip_means(Tables(spark, tables_dir).members), "zip_means")


def avg_age_by_zip_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    run = Run(spark, "avg_age_by_zip", out_dir)
    return run.export(avg_age_by_zip(_means_via_table(run, spark, tables_dir)), ordered=True)


def zips_by_avg_age_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    run = Run(spark, "zips_by_avg_age", out_dir)
    return run.export(zips_by_avg_age(_means_via_table(run, spark, tables_dir)), ordered=True)


def youngest_zip_groups_job(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    run = Run(spark, "youngest_zip_groups", out_dir)
    return run.export(youngest_zip_groups(_means_via_table(run, spark, tables_dir), k), ordered=True)


def youngest_zips_job(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    run = Run(spark, "youngest_zips", out_dir)
    return run.export(youngest_zips(_means_via_table(run, spark, tables_dir), k), ordered=True)


def youngest_zips_with_ties_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return youngest_zips_with_ties(zip_means(Tables(spark, tables_dir).members), k)


def zip_rating_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return zip_rating_activity(t.members, t.film_ratings)


# ---------------------------------------------------------------- DuckDB statements

AVG_AGE_BY_ZIP_SQL = f"SELECT * FROM ({zip_means_sql()}) ORDER BY zip"

ZIPS_BY_AVG_AGE_SQL = f"""
SELECT avg_age, string_agg(zip, ',' ORDER BY zip) AS zips FROM ({zip_means_sql()})
GROUP BY avg_age ORDER BY avg_age
"""

YOUNGEST_ZIP_GROUPS_SQL = f"""
SELECT * FROM (SELECT * FROM ({ZIPS_BY_AVG_AGE_SQL}) ORDER BY avg_age LIMIT 10) ORDER BY avg_age DESC
"""

YOUNGEST_ZIPS_SQL = f"""
SELECT * FROM (SELECT * FROM ({zip_means_sql()}) ORDER BY avg_age, zip LIMIT 10) ORDER BY avg_age DESC, zip
"""

YOUNGEST_ZIPS_WITH_TIES_SQL = f"""
SELECT zip, avg_age FROM (SELECT *, dense_rank() OVER (ORDER BY avg_age) AS rk FROM ({zip_means_sql()}))
WHERE rk <= 10
"""

ZIP_RATING_ACTIVITY_SQL = f"""
WITH p AS (SELECT user_id, {ctrim('zip')} AS zip FROM members WHERE zip IS NOT NULL AND {ctrim('zip')} <> '')
SELECT p.zip, count(DISTINCT p.user_id) AS n_members, count(r.user_id) AS n_ratings,
       count(DISTINCT r.user_id) AS n_raters, avg(r.rating) AS avg_rating
FROM p LEFT JOIN film_ratings r USING (user_id)
GROUP BY p.zip
"""
