"""The male cohort, its ratings, and films whose mean rating lies in a band.

Plans follow one shape: filter the small tables first (cohort members, genre-matching films),
reduce the ratings to one row per movie with map-side partial aggregation, and only then join the
per-movie rows to the catalog. Cohort membership is a semi-join on user_id, which adaptive
execution turns into a broadcast when the cohort is small and a sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.genres import contains_any, genre_list
from marquee.functions.members import in_gender
from marquee.functions.text import trim_control
from marquee.operators.counting import having_between, rating_totals
from marquee.operators.joins import semi_join
from marquee.operators.lists import numeric_chunk, sorted_join
from marquee.operators.ranking import number_rows
from marquee.plans.duckdb_sql import ctrim, genre_items, genre_match, is_male
from marquee.plans.jobs import Run
from marquee.sources.sinks import write_table, write_tsv
from marquee.sources.tables import Tables, read_text_table

DEFAULT_GENRES = ["Action", "Drama"]
BAND = (4.4, 4.7)


def cohort(members: DataFrame, gender: str = "M", occupation: str | None = None) -> DataFrame:
    """Members whose trimmed gender equals ``gender`` ignoring case (and, if given, occupation)."""
    cond = in_gender(gender)
    if occupation is not None:
        cond = cond & F.coalesce(trim_control("occupation") == F.lit(occupation), F.lit(False))
    return members.where(cond)


def cohort_users(members: DataFrame, gender: str = "M") -> DataFrame:
    """Ids of cohort members ordered by id as text."""
    return cohort(members, gender).select("user_id").orderBy(F.col("user_id").cast("string"))


def number_cohort_users(members: DataFrame, gender: str = "M") -> DataFrame:
    """Cohort members numbered 1, 2, ... by user_id ascending."""
    return number_rows(cohort(members, gender).select("user_id"), "user_id")


def cohort_ratings(ratings: DataFrame, members: DataFrame, gender: str = "M", occupation: str | None = None) -> DataFrame:
    """Every rating row of a cohort member; repeats and re-ratings stay."""
    ids = cohort(members, gender, occupation).select("user_id")
    return semi_join(ratings, ids, "user_id").select("user_id", "movie_id", "rating")


def films_in_genres(films: DataFrame, genres: list[str] | None = None) -> DataFrame:
    """Films whose genres text contains any of ``genres`` as a case-sensitive substring."""
    return films.where(contains_any("genres", DEFAULT_GENRES if genres is None else genres)).select("movie_id", "title", "genres")


def band_from_means(
    means: DataFrame, films: DataFrame, genres: list[str] | None = None, lo: float | None = BAND[0], hi: float | None = BAND[1]
) -> DataFrame:
    """Films matching the genres whose per-movie mean (from ``means``) lies in [lo, hi], by id text."""
    kept_means = having_between(means, "avg_rating", lo, hi)
    kept = films_in_genres(films, genres).join(kept_means.select("movie_id", "avg_rating"), "movie_id")
    return kept.select("movie_id", "title", "genres", "avg_rating").orderBy(F.col("movie_id").cast("string"))


def movies_in_band_from(
    rows: DataFrame, films: DataFrame, genres: list[str] | None = None, lo: float | None = BAND[0], hi: float | None = BAND[1]
) -> DataFrame:
    """Per-movie means of ``rows`` kept when in [lo, hi] and the film matches the genres."""
    return band_from_means(rating_totals(rows, "movie_id"), films, genres, lo, hi)


def cohort_movies_in_band(
    ratings: DataFrame, members: DataFrame, films: DataFrame, lo: float = BAND[0], hi: float = BAND[1],
    occupation: str | None = None,
) -> DataFrame:
    """Action or Drama films whose mean among cohort raters lies in [lo, hi]."""
    return movies_in_band_from(cohort_ratings(ratings, members, occupation=occupation), films, lo=lo, hi=hi)


def movies_in_band(ratings: DataFrame, films: DataFrame, lo: float = BAND[0], hi: float = BAND[1]) -> DataFrame:
    """Action or Drama films whose mean over all ratings lies in [lo, hi]."""
    return movies_in_band_from(ratings, films, lo=lo, hi=hi)


def movies_in_band_seen_by_cohort(
    ratings: DataFrame, members: DataFrame, films: DataFrame, means: DataFrame | None = None
) -> DataFrame:
    """Band films by all ratings that at least one cohort member has rated (EXISTS, no lists).

    ``means`` may carry per-movie totals computed once and shared with other outputs.
    """
    seen = cohort_ratings(ratings, members).select("movie_id").distinct()
    band = band_from_means(means if means is not None else rating_totals(ratings, "movie_id"), films)
    return semi_join(band, seen, "movie_id").orderBy(F.col("movie_id").cast("string"))


def genre_films_numbered(films: DataFrame) -> DataFrame:
    """Genre-matching film rows in id order with the number of distinct ids seen up to each.

    Distinct ids are numbered in ranges and the numbers joined back, so a
    repeated id keeps all its rows, each with the same count.
    """
    kept = films_in_genres(films).select("movie_id", "title")
    numbered = number_rows(kept.select("movie_id").distinct(), "movie_id", out="n_seen")
    return kept.join(numbered, "movie_id")


def band_summary(ratings: DataFrame, members: DataFrame, films: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """One row: cohort size, movies whose mean over all ratings is in the band, genre films."""
    n_cohort = cohort(members).agg(F.count(F.lit(1))).scalar()
    band = having_between(means if means is not None else rating_totals(ratings, "movie_id"), "avg_rating", *BAND)
    n_band = band.agg(F.count(F.lit(1))).scalar()
    n_genre = films.where(contains_any("genres", DEFAULT_GENRES)).agg(F.count(F.lit(1))).scalar()
    one = members.sparkSession.range(1)
    return one.select(
        n_cohort.cast("bigint").alias("n_cohort"), n_band.cast("bigint").alias("n_band"), n_genre.cast("bigint").alias("n_genre")
    )


def cohort_vs_all_means(ratings: DataFrame, members: DataFrame, films: DataFrame) -> DataFrame:
    """Per rated film: count and mean over all rows beside those of cohort members.

    Ratings are flagged by a left join to the cohort ids and aggregated once per movie.
    """
    ids = cohort(members).select("user_id", F.lit(True).alias("_in"))
    flagged = ratings.join(ids, "user_id", "left")
    in_cohort = F.coalesce(F.col("_in"), F.lit(False))
    stats = flagged.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_all"),
        F.avg("rating").alias("all_avg"),
        F.count_if(in_cohort).alias("n_cohort"),
        F.avg(F.when(in_cohort, F.col("rating"))).alias("cohort_avg"),
    )
    return films.select("movie_id", "title").join(stats, "movie_id").select(
        "movie_id", "title", "n_all", "all_avg", "n_cohort", "cohort_avg"
    )


def cohort_genre_means(ratings: DataFrame, members: DataFrame, films: DataFrame) -> DataFrame:
    """Per genre item: rating rows and mean over all ratings beside those of cohort members.

    Ratings are reduced to (movie, in cohort) totals before meeting the exploded genre lists, so
    the genre join sees two rows per film at most. A rating counts once per item of its film.
    """
    ids = cohort(members).select("user_id", F.lit(True).alias("_in"))
    flagged = ratings.join(ids, "user_id", "left").withColumn("_in", F.coalesce(F.col("_in"), F.lit(False)))
    per_movie = flagged.groupBy("movie_id", "_in").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"))
    items = films.select("movie_id", F.explode(genre_list("genres")).alias("genre"))
    joined = items.join(per_movie, "movie_id")
    cohort_n = F.sum(F.when(F.col("_in"), F.col("_n")))
    cohort_sum = F.sum(F.when(F.col("_in"), F.col("_sum")))
    return joined.groupBy("genre").agg(
        F.sum("_n").cast("bigint").alias("n_all"),
        (F.sum("_sum") / F.sum("_n")).alias("all_avg"),
        F.coalesce(cohort_n, F.lit(0)).cast("bigint").alias("n_cohort"),
        (cohort_sum / cohort_n).alias("cohort_avg"),
    )


def cohort_raters_per_movie(ratings: DataFrame, members: DataFrame) -> DataFrame:
    """Per movie rated by the cohort: number of cohort rows and their user ids sorted, joined by '::'."""
    rows = cohort_ratings(ratings, members)
    return sorted_join(rows, ["movie_id"], "user_id", "::", numeric_chunk("user_id"), "raters", count_as="n_entries").select(
        "movie_id", F.col("n_entries").cast("bigint").alias("n_entries"), "raters"
    )


def cohort_raters_by_id_range(ratings: DataFrame, members: DataFrame, bits: int = 16) -> DataFrame:
    """The lists of ``cohort_raters_per_movie`` cut into ranges of 2**``bits`` user ids, a row for each range.

    However many raters a film has, no row holds more than one range of them. ``id_range`` orders a film's rows;
    their lists, one after another, are the film's whole list.
    """
    id_range = numeric_chunk("user_id", bits).alias("id_range")
    per_range = cohort_ratings(ratings, members).groupBy("movie_id", id_range)
    raters = F.array_join(F.sort_array(F.collect_list("user_id")).cast("array<string>"), "::").alias("raters")
    return per_range.agg(F.count(F.lit(1)).alias("n_entries"), raters)


# ---------------------------------------------------------------- jobs


def cohort_users_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return Run(spark, "cohort_users", out_dir).export(cohort_users(Tables(spark, tables_dir).members), ordered=True)


def number_cohort_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return number_cohort_users(Tables(spark, tables_dir).members)


def cohort_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cohort_ratings(t.film_ratings, t.members)


def films_in_genres_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return films_in_genres(Tables(spark, tables_dir).films)


def cohort_movies_in_band_job(
    spark: SparkSession, tables_dir: str, lo: float = BAND[0], hi: float = BAND[1], out_dir: str | None = None
) -> DataFrame:
    """Cohort ratings are written as an intermediate text table; the band query continues from it."""
    t = Tables(spark, tables_dir)
    run = Run(spark, "cohort_movies_in_band", out_dir)
    rows = run.intermediate(cohort_ratings(t.film_ratings, t.members), "cohort_ratings")
    return run.export(movies_in_band_from(rows, t.films, lo=lo, hi=hi), ordered=True)


def band_from_text_files(
    spark: SparkSession, members_path: str, films_path: str, ratings_path: str, gender: str = "M",
    genres: list[str] | None = None, lo: float = BAND[0], hi: float = BAND[1], out_dir: str | None = None,
) -> DataFrame:
    """Films of the genres whose mean among raters of one gender lies in [lo, hi], straight from '::' text files.

    The result is also written as tab-separated lines; an output folder that exists is never overwritten.
    """
    members = read_text_table(spark, members_path, "members")
    rows = cohort_ratings(read_text_table(spark, ratings_path, "film_ratings"), members, gender)
    found = movies_in_band_from(rows, read_text_table(spark, films_path, "films"), genres, lo, hi)
    return Run(spark, "band_from_text_files", out_dir).export(found, ordered=True)


def cohort_movies_in_band_by_occupation_job(spark: SparkSession, tables_dir: str, occupation: str = "7") -> DataFrame:
    """The band query with the cohort narrowed to male members of one occupation code."""
    t = Tables(spark, tables_dir)
    return cohort_movies_in_band(t.film_ratings, t.members, t.films, occupation=occupation)


def movies_in_band_job(
    spark: SparkSession, tables_dir: str, lo: float = BAND[0], hi: float = BAND[1], out_dir: str | None = None
) -> DataFrame:
    t = Tables(spark, tables_dir)
    return Run(spark, "movies_in_band", out_dir).export(movies_in_band(t.film_ratings, t.films, lo, hi), ordered=True)


def movies_in_band_seen_by_cohort_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The band result plus three side outputs, each written to its own text folder.

    Per-movie totals are written once and shared by the size summary and the band, so the
    ratings table is aggregated once for both.
    """
    t = Tables(spark, tables_dir)
    run = Run(spark, "movies_in_band_seen_by_cohort", out_dir)
    write_table(rating_totals(t.film_ratings, "movie_id"), run.path("movie_means"))
    means = spark.read.parquet(run.path("movie_means"))
    write_tsv(number_cohort_users(t.members).orderBy("seq"), run.path("cohort_numbered"))
    write_tsv(genre_films_numbered(t.films).orderBy("movie_id"), run.path("genre_films_running"))
    write_tsv(band_summary(t.film_ratings, t.members, t.films, means=means), run.path("sizes"))
    return run.export(movies_in_band_seen_by_cohort(t.film_ratings, t.members, t.films, means=means), ordered=True)


def band_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return band_summary(t.film_ratings, t.members, t.films)


def cohort_vs_all_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cohort_vs_all_means(t.film_ratings, t.members, t.films)


def cohort_genre_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cohort_genre_means(t.film_ratings, t.members, t.films)


def cohort_raters_per_movie_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cohort_raters_per_movie(t.film_ratings, t.members)


def cohort_raters_by_id_range_job(spark: SparkSession, tables_dir: str, bits: int = 16) -> DataFrame:
    """The ids of each film's male raters, in rows of one id range each."""
    t = Tables(spark, tables_dir)
    return cohort_raters_by_id_range(t.film_ratings, t.members, bits)


# ---------------------------------------------------------------- DuckDB statements

_COHORT = f"SELECT * FROM members WHERE {is_male()}"
_COHORT_RATINGS = f"SELECT r.user_id, r.movie_id, r.rating FROM film_ratings r WHERE r.user_id IN (SELECT user_id FROM ({_COHORT}))"


def _band(rows: str) -> str:
    return f"""
    SELECT f.movie_id, f.title, f.genres, m.avg_rating
    FROM (SELECT movie_id, avg(rating) AS avg_rating FROM ({rows}) GROUP BY movie_id) m
    JOIN films f USING (movie_id)
    WHERE {genre_match('f.genres')} AND m.avg_rating BETWEEN 4.4 AND 4.7
    ORDER BY CAST(f.movie_id AS VARCHAR)
    """


COHORT_USERS_SQL = f"SELECT user_id FROM ({_COHORT}) ORDER BY CAST(user_id AS VARCHAR)"

NUMBER_COHORT_USERS_SQL = f"SELECT user_id, row_number() OVER (ORDER BY user_id) AS seq FROM ({_COHORT})"

COHORT_RATINGS_SQL = _COHORT_RATINGS

FILMS_IN_GENRES_SQL = f"SELECT movie_id, title, genres FROM films WHERE {genre_match()}"

COHORT_MOVIES_IN_BAND_SQL = _band(_COHORT_RATINGS)

COHORT_MOVIES_IN_BAND_BY_OCCUPATION_SQL = _band(
    "SELECT r.user_id, r.movie_id, r.rating FROM film_ratings r WHERE r.user_id IN "
    f"(SELECT user_id FROM members WHERE {is_male()} AND coalesce({ctrim('occupation')} = '7', false))"
)

MOVIES_IN_BAND_SQL = _band("SELECT * FROM film_ratings")

MOVIES_IN_BAND_SEEN_BY_COHORT_SQL = f"""
SELECT * FROM ({MOVIES_IN_BAND_SQL}) b WHERE b.movie_id IN (SELECT movie_id FROM ({_COHORT_RATINGS}))
ORDER BY CAST(movie_id AS VARCHAR)
"""

BAND_SUMMARY_SQL = f"""
SELECT (SELECT count(*) FROM ({_COHORT})) AS n_cohort,
       (SELECT count(*) FROM (SELECT movie_id FROM film_ratings GROUP BY movie_id
                              HAVING avg(rating) BETWEEN 4.4 AND 4.7)) AS n_band,
       (SELECT count(*) FROM films WHERE {genre_match()}) AS n_genre
"""

COHORT_VS_ALL_MEANS_SQL = f"""
WITH c AS (SELECT user_id FROM ({_COHORT})),
     s AS (SELECT r.movie_id, count(*) AS n_all, avg(r.rating) AS all_avg,
                  count(*) FILTER (WHERE r.user_id IN (SELECT user_id FROM c)) AS n_cohort,
                  avg(r.rating) FILTER (WHERE r.user_id IN (SELECT user_id FROM c)) AS cohort_avg
           FROM film_ratings r GROUP BY r.movie_id)
SELECT f.movie_id, f.title, s.n_all, s.all_avg, s.n_cohort, s.cohort_avg FROM films f JOIN s USING (movie_id)
"""

COHORT_RATERS_PER_MOVIE_SQL = f"""
SELECT movie_id, count(*) AS n_entries, string_agg(CAST(user_id AS VARCHAR), '::' ORDER BY user_id) AS raters
FROM ({_COHORT_RATINGS}) GROUP BY movie_id
"""

COHORT_RATERS_BY_ID_RANGE_SQL = f"""
SELECT movie_id, user_id >> 16 AS id_range, count(*) AS n_entries,
       string_agg(CAST(user_id AS VARCHAR), '::' ORDER BY user_id) AS raters
FROM ({_COHORT_RATINGS}) GROUP BY ALL
"""

COHORT_GENRE_MEANS_SQL = f"""
WITH c AS (SELECT user_id FROM ({_COHORT})),
     g AS (SELECT movie_id, unnest({genre_items('genres')}) AS genre FROM films),
     r AS (SELECT r.movie_id, r.rating, r.user_id IN (SELECT user_id FROM c) AS in_cohort FROM film_ratings r)
SELECT g.genre, count(*) AS n_all, avg(r.rating) AS all_avg,
       count(*) FILTER (WHERE r.in_cohort) AS n_cohort, avg(r.rating) FILTER (WHERE r.in_cohort) AS cohort_avg
FROM g JOIN r USING (movie_id) GROUP BY g.genre
"""
