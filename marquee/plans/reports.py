"""Reports over several tables at once: the rating cube, and what a delivery changes in the men's rating band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import trim_control
from marquee.operators.counting import rating_totals
from marquee.operators.dealing import deal_out
from marquee.plans.band import BAND, cohort_ratings, films_in_genres
from marquee.plans.duckdb_sql import ctrim, genre_match, is_male
from marquee.plans.feed import LATEST_RATING_PER_PAIR_SQL, MERGE_RATING_FEED_SQL, latest_rating, merge_rating_feed, quarantine_rating_lines
from marquee.plans.jobs import Run
from marquee.plans.members import UPSERT_MEMBERS_SQL, quarantine_member_lines, upsert_members
from marquee.sources.tables import Tables


def rating_cube(ratings: DataFrame, members: DataFrame, films: DataFrame) -> DataFrame:
    """Ratings, distinct raters and mean rating per gender, age and genre, with every subtotal.

    A null gender, age or genre stands for all of them, '' for a missing one. Only ratings of known members for
    known films count. They shrink to one row per user and film, then per user and genre, before any
    total; raters are counted as rows from there on, so no total has to tell users apart again.
    """
    items = F.array_distinct(F.filter(F.split(F.coalesce("genres", F.lit("")), "[|]"), lambda item: item != ""))
    genres = films.select("movie_id", F.when(F.size(items) == 0, F.array(F.lit(""))).otherwise(items).alias("_genres"))
    per_film = deal_out(ratings.select("user_id", "movie_id", "rating"), "user_id", "movie_id").groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_total"))
    # The null item gathers each film once, for the totals over all genres.
    every = F.concat("_genres", F.array(F.lit(None).cast("string")))
    per_genre = per_film.join(genres, "movie_id").select("user_id", F.explode(every).alias("genre"), "_n", "_total")
    per_genre = per_genre.groupBy("user_id", "genre").agg(F.sum("_n").alias("_n"), F.sum("_total").alias("_total"))
    profiles = members.select(
        "user_id",
        F.coalesce(F.upper(trim_control("gender")), F.lit("")).alias("gender"),
        F.coalesce(F.col("age").cast("string"), F.lit("")).alias("age"),
    )
    sets = [["genre", "gender", "age"], ["genre", "gender"], ["genre", "age"], ["genre"]]
    totals = per_genre.join(profiles, "user_id").groupingSets(sets, "genre", "gender", "age").agg(
        F.sum("_n").alias("n_ratings"), F.count(F.lit(1)).alias("n_raters"), (F.sum("_total") / F.sum("_n")).alias("avg_rating")
    )
    return totals.select("gender", "age", "genre", "n_ratings", "n_raters", "avg_rating")


def band_changes(
    films: DataFrame, before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame], lo: float = BAND[0], hi: float = BAND[1]
) -> DataFrame:
    """Action or Drama films that are in the men's rating band before or after, each state given as ratings and members.

    ``change`` is 'entered', 'left' or 'stayed'; means are null and counts 0 where no man rated a film.
    """

    def means(state: tuple[DataFrame, DataFrame], name: str) -> DataFrame:
        totals = rating_totals(cohort_ratings(*state), "movie_id")
        return totals.select("movie_id", F.col("avg_rating").alias(f"avg_{name}"), F.col("n_ratings").alias(f"n_{name}"))

    both = means(before, "before").join(means(after, "after"), "movie_id", "full_outer")
    was, now = (F.coalesce(F.col(f"avg_{name}").between(lo, hi), F.lit(False)) for name in ("before", "after"))
    change = F.when(was & now, "stayed").when(now, "entered").when(was, "left")
    changed = both.withColumn("change", change).where("change is not null")
    counts = [F.coalesce(f"n_{name}", F.lit(0)).alias(f"n_{name}") for name in ("before", "after")]
    return films_in_genres(films).join(changed, "movie_id").select(
        "movie_id", "title", "genres", "change", "avg_before", "avg_after", *counts
    )


# ---------------------------------------------------------------- jobs


def rating_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, raters and means by gender, age and genre, with all subtotals."""
    t = Tables(spark, tables_dir)
    return rating_cube(t.film_ratings, t.members, t.films)


def band_changes_after_feed_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply delivered member and rating lines and report which films entered, left or stayed in the men's band.

    The updated members and ratings are stored as tables of the run, malformed lines beside them with
    their reasons. Both updates keep the latest state, so applying the same lines to them again changes nothing.
    """
    t, run = Tables(spark, tables_dir), Run(spark, "band_changes_after_feed", out_dir)
    members = run.store(upsert_members(t.members, t.member_lines), "members")
    ratings = run.store(merge_rating_feed(t.film_ratings, t.rating_lines), "film_ratings")
    run.store(quarantine_member_lines(t.member_lines), "malformed_member_lines")
    run.store(quarantine_rating_lines(t.rating_lines), "malformed_rating_lines")
    return band_changes(t.films, (latest_rating(t.film_ratings), t.members), (ratings, members))


# ---------------------------------------------------------------- DuckDB statements

RATING_CUBE_SQL = f"""
WITH r AS (
  SELECT r.user_id, r.rating, upper(coalesce({ctrim('m.gender')}, '')) AS gender, coalesce(CAST(m.age AS VARCHAR), '') AS age,
         list_distinct(list_filter(string_split(coalesce(f.genres, ''), '|'), lambda x: x <> '')) AS items
  FROM film_ratings r JOIN members m USING (user_id) JOIN films f USING (movie_id)),
     g AS (SELECT * EXCLUDE items, unnest(CASE WHEN len(items) = 0 THEN [''] ELSE items END) AS genre FROM r)
SELECT gender, age, genre, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters, avg(rating) AS avg_rating
FROM g GROUP BY genre, CUBE (gender, age)
UNION ALL
SELECT gender, age, NULL, count(*), count(DISTINCT user_id), avg(rating)
FROM r GROUP BY CUBE (gender, age) HAVING count(*) > 0
"""


def _means_of_men(ratings: str, members: str) -> str:
    return f"""SELECT movie_id, avg(rating) AS mean, count(*) AS n FROM ({ratings})
               WHERE user_id IN (SELECT user_id FROM ({members}) WHERE {is_male()}) GROUP BY 1"""


BAND_CHANGES_AFTER_FEED_SQL = f"""
WITH b AS ({_means_of_men(LATEST_RATING_PER_PAIR_SQL, 'SELECT * FROM members')}),
     a AS ({_means_of_men(MERGE_RATING_FEED_SQL, UPSERT_MEMBERS_SQL)}),
     c AS (SELECT f.*, b.mean AS avg_before, a.mean AS avg_after, coalesce(b.n, 0) AS n_before, coalesce(a.n, 0) AS n_after,
                  coalesce(b.mean BETWEEN 4.4 AND 4.7, false) AS was, coalesce(a.mean BETWEEN 4.4 AND 4.7, false) AS is_now
           FROM films f LEFT JOIN b USING (movie_id) LEFT JOIN a USING (movie_id) WHERE {genre_match()})
SELECT movie_id, title, genres, CASE WHEN was AND is_now THEN 'stayed' WHEN is_now THEN 'entered' ELSE 'left' END AS change,
       avg_before, avg_after, n_before, n_after
FROM c WHERE was OR is_now
"""
