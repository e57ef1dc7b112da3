"""Film catalog queries: genre lists, genre prose, title matching and per-film statistics.

All text handling is native column expressions (regular expressions, arrays), so every stage stays
inside whole-stage code generation; no row enters Python. Statistics join the catalog only after the
ratings are reduced to one row per movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.genres import genre_list, prose, prose_reversed, prose_rotated
from marquee.functions.text import CONTROL_AND_SPACE, strip_title_year, trim_control
from marquee.operators.counting import rating_totals
from marquee.plans.duckdb_sql import ctrim, genre_items, short_title
from marquee.plans.jobs import Run
from marquee.sources.sinks import write_table
from marquee.sources.tables import Tables

DEFAULT_TITLES = "Canyon, The|bright voyage|CAFÉ SUMMER|Frozen Tower (1999)|  no such film  |"


def title_items(titles: str) -> list[str]:
    """Items of a '|'-separated title list, trimmed, empty items dropped."""
    trim_chars = "".join(chr(c) for c in range(0x21))
    return [t.strip(trim_chars) for t in titles.split("|") if t.strip(trim_chars)]


def split_genres(films: DataFrame) -> DataFrame:
    """(movie_id, genre_list, n_genres, first_genre) for every film."""
    g = genre_list("genres")
    return films.select(
        "movie_id",
        g.alias("genre_list"),
        F.when(g.isNotNull(), F.size(g)).alias("n_genres"),
        F.get(g, 0).alias("first_genre"),
    )


def film_genres(films: DataFrame) -> DataFrame:
    """One row (movie_id, title, genre) per item of each film's genre list."""
    return films.select("movie_id", "title", F.explode(genre_list("genres")).alias("genre"))


def strip_title_years(films: DataFrame) -> DataFrame:
    """(movie_id, title, short_title) with the parenthesised year and the run before it removed."""
    return films.select("movie_id", "title", strip_title_year("title").alias("short_title"))


def find_films_by_title(films: DataFrame, titles: str = DEFAULT_TITLES) -> DataFrame:
    """Films whose short title equals any list item ignoring case; items are not year-stripped."""
    items = [t.lower() for t in title_items(titles)]
    if not items:
        return films.select("movie_id", "title", "genres").where(F.lit(False))
    return films.where(F.lower(strip_title_year("title")).isin(items)).select("movie_id", "title", "genres")


def genres_of_titles(films: DataFrame, titles: str = DEFAULT_TITLES) -> DataFrame:
    """Distinct genre items of the films named in ``titles``."""
    matched = find_films_by_title(films, titles)
    return matched.select(F.explode(genre_list("genres")).alias("genre")).distinct()


def genres_prose_table(films: DataFrame, style: str = "stored") -> DataFrame:
    """(movie_id, prose): genres as an English list in stored, reversed or rotated order."""
    fn = {"stored": prose, "reversed": prose_reversed, "rotated": prose_rotated}[style]
    return films.select("movie_id", fn("genres").alias("prose"))


def genre_rating_stats(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Per genre item: rating rows, rated films and mean rating, each rating counting once per item.

    Ratings are first reduced to (movie_id, total, n) and only those rows are joined to the
    exploded genre lists, so the join never sees individual ratings.
    """
    per_movie = ratings.groupBy("movie_id").agg(F.sum("rating").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    items = films.select("movie_id", F.explode(genre_list("genres")).alias("genre"))
    joined = items.join(per_movie, "movie_id")
    return joined.groupBy("genre").agg(
        F.sum("_n").cast("bigint").alias("n_ratings"),
        F.count_distinct("movie_id").alias("n_movies"),
        (F.sum("_sum") / F.sum("_n")).alias("avg_rating"),
    )


def movie_rating_stats(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Per rated film: sum, count and mean of its ratings, with title and genres."""
    stats = rating_totals(ratings, "movie_id")
    return films.select("movie_id", "title", "genres").join(stats, "movie_id").select(
        "movie_id", "title", "genres", "total", "n_ratings", "avg_rating"
    )


def rating_histogram_per_movie(ratings: DataFrame) -> DataFrame:
    """Per movie and rating value: the number of rows. An exact basis for medians and bands."""
    return ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n_ratings"))


def top_films_per_genre(ratings: DataFrame, films: DataFrame, k: int = 5, min_ratings: int = 20) -> DataFrame:
    """Per genre item: the ``k`` films with the highest mean rating among those rated at least ``min_ratings`` times.

    Ties rank by more ratings, then lower movie id. Ratings are reduced to one row per movie
    first; the per-genre ranking is a window partitioned by genre whose ``rank <= k`` filter Spark
    applies inside each task before the shuffle, so even a genre holding most films moves only
    k rows per task.
    """
    stats = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    items = films.select("movie_id", "title", F.explode(genre_list("genres")).alias("genre")).distinct()
    rated = items.join(stats.where(F.col("n_ratings") >= F.lit(min_ratings)), "movie_id")
    order = Window.partitionBy("genre").orderBy(F.col("avg_rating").desc(), F.col("n_ratings").desc(), F.col("movie_id"))
    ranked = rated.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.lit(k))
    return ranked.select("genre", F.col("rank").cast("int").alias("rank"), "movie_id", "title", "n_ratings", "avg_rating")


def favourite_genre_per_user(ratings: DataFrame, films: DataFrame) -> DataFrame:
    """Per user: the genre item of most of their rating rows, ties to the genre first in text order.

    Ratings meet their film's genre list where they are read, when the catalog is small enough, and are
    counted by user and genre before any shuffle. A user's window holds one row per genre.
    """
    lists = films.select("movie_id", genre_list("genres").alias("_genres"))
    rated = ratings.select("user_id", "movie_id").join(lists, "movie_id").select("user_id", F.explode("_genres").alias("genre"))
    per_genre = rated.groupBy("user_id", "genre").agg(F.count(F.lit(1)).alias("n_ratings"))
    order = Window.partitionBy("user_id").orderBy(F.col("n_ratings").desc(), F.col("genre"))
    best = per_genre.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") == 1)
    return best.select("user_id", "genre", "n_ratings")


def merged_film_ids(films: DataFrame) -> DataFrame:
    """Per film id the lowest id listed under the same title (``kept_id``), and how many ids share it.

    Titles are the same when equal in lower case with blanks trimmed and inner runs of blanks as one;
    an empty title equals no other.
    """
    title = F.lower(trim_control(F.regexp_replace("title", f"[{CONTROL_AND_SPACE[0]}-{CONTROL_AND_SPACE[-1]}]+", " ")))
    # No title keeps a line end, so one before the id tells films without a title apart.
    own = F.concat(F.lit("\n"), F.col("movie_id").cast("string"))
    keyed = films.select("movie_id", F.when(title == "", own).otherwise(title).alias("_title"))
    kept = keyed.groupBy("_title").agg(F.min("movie_id").alias("kept_id"), F.count(F.lit(1)).alias("n_ids"))
    return keyed.join(kept, "_title").select("movie_id", "kept_id", "n_ids")


def with_merged_ids(ratings: DataFrame, ids: DataFrame) -> DataFrame:
    """Ratings with every merged film id replaced by the id that stays."""
    changed = ids.where(F.col("movie_id") != F.col("kept_id")).select("movie_id", "kept_id")
    movie = F.coalesce("kept_id", "movie_id").alias("movie_id")
    return ratings.join(changed, "movie_id", "left").select("user_id", movie, "rating", "ts")


def merged_films(films: DataFrame, ids: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per distinct film, with the count and mean of ``ratings``, whose ids are merged already."""
    kept = ids.where(F.col("movie_id") == F.col("kept_id")).select("movie_id", "n_ids")
    totals = rating_totals(ratings, "movie_id")
    return films.join(kept, "movie_id").join(totals, "movie_id", "left").select(
        "movie_id", "title", "genres", "n_ids", F.coalesce("n_ratings", F.lit(0).cast("long")).alias("n_ratings"), "avg_rating"
    )


# ---------------------------------------------------------------- jobs


def merge_duplicate_films_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write which id each film id became, all ratings under the ids that stay, and the merged catalog."""
    t = Tables(spark, tables_dir)
    run = Run(spark, "merge_duplicate_films", out_dir)
    write_table(merged_film_ids(t.films), run.path("film_ids"))
    ids = spark.read.parquet(run.path("film_ids"))
    write_table(with_merged_ids(t.film_ratings, ids), run.path("film_ratings"))
    write_table(merged_films(t.films, ids, spark.read.parquet(run.path("film_ratings"))), run.path("films"))
    return spark.read.parquet(run.path("films"))


def split_genres_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_genres(Tables(spark, tables_dir).films)


def film_genres_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return film_genres(Tables(spark, tables_dir).films)


def strip_title_years_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strip_title_years(Tables(spark, tables_dir).films)


def find_films_by_title_job(spark: SparkSession, tables_dir: str, titles: str = DEFAULT_TITLES) -> DataFrame:
    return find_films_by_title(Tables(spark, tables_dir).films, titles)


def genres_of_titles_job(spark: SparkSession, tables_dir: str, titles: str = DEFAULT_TITLES, out_dir: str | None = None) -> DataFrame:
    run = Run(spark, "genres_of_titles", out_dir)
    return run.export(genres_of_titles(Tables(spark, tables_dir).films, titles))


def genres_prose_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each film's genres as an English list in stored order: 'A,B, and C'."""
    return genres_prose_table(Tables(spark, tables_dir).films, "stored")


def genres_prose_reversed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each film's genres as an English list in reverse order: 'C,B and A'."""
    return genres_prose_table(Tables(spark, tables_dir).films, "reversed")


def genres_prose_rotated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each film's genres as an English list with the last genre first: 'C,A and B'."""
    return genres_prose_table(Tables(spark, tables_dir).films, "rotated")


def genre_rating_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return genre_rating_stats(t.film_ratings, t.films)


def rating_histogram_per_movie_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_histogram_per_movie(Tables(spark, tables_dir).film_ratings)


def top_films_per_genre_job(spark: SparkSession, tables_dir: str, k: int = 5, min_ratings: int = 20) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_films_per_genre(t.film_ratings, t.films, k, min_ratings)


def favourite_genre_per_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return favourite_genre_per_user(t.film_ratings, t.films)


def movie_rating_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return movie_rating_stats(t.film_ratings, t.films)


# ---------------------------------------------------------------- DuckDB statements

_ITEMS = ", ".join("'" + t.lower().replace("'", "''") + "'" for t in title_items(DEFAULT_TITLES))
_G = genre_items("genres")

SPLIT_GENRES_SQL = f"""
SELECT movie_id, {_G} AS genre_list, CAST(len({_G}) AS INTEGER) AS n_genres, ({_G})[1] AS first_genre FROM films
"""

FILM_GENRES_SQL = f"SELECT movie_id, title, unnest({_G}) AS genre FROM films"

STRIP_TITLE_YEARS_SQL = f"SELECT movie_id, title, {short_title('title')} AS short_title FROM films"

FIND_FILMS_BY_TITLE_SQL = f"SELECT movie_id, title, genres FROM films WHERE lower({short_title('title')}) IN ({_ITEMS})"

GENRES_OF_TITLES_SQL = f"SELECT DISTINCT unnest({_G}) AS genre FROM ({FIND_FILMS_BY_TITLE_SQL})"


def _english(items: str, conj: str) -> str:
    return (
        f"CASE WHEN len({items}) = 0 THEN '' WHEN len({items}) = 1 THEN ({items})[1] "
        f"ELSE array_to_string(({items})[1:len({items}) - 1], ',') || '{conj}' || ({items})[len({items})] END"
    )


_ROT = f"CASE WHEN len({_G}) <= 1 THEN {_G} ELSE list_concat([({_G})[len({_G})]], ({_G})[1:len({_G}) - 1]) END"

GENRES_PROSE_SQL = f"SELECT movie_id, coalesce({_english(_G, ', and ')}, '') AS prose FROM films"

GENRES_PROSE_REVERSED_SQL = f"SELECT movie_id, {_english('list_reverse(' + _G + ')', ' and ')} AS prose FROM films"

GENRES_PROSE_ROTATED_SQL = f"SELECT movie_id, {_english(_ROT, ' and ')} AS prose FROM films"

GENRE_RATING_STATS_SQL = f"""
WITH g AS (SELECT movie_id, unnest({_G}) AS genre FROM films)
SELECT g.genre, count(*) AS n_ratings, count(DISTINCT g.movie_id) AS n_movies, avg(r.rating) AS avg_rating
FROM g JOIN film_ratings r USING (movie_id) GROUP BY g.genre
"""

MOVIE_RATING_STATS_SQL = """
SELECT f.movie_id, f.title, f.genres, s.total, s.n_ratings, s.avg_rating
FROM films f JOIN (SELECT movie_id, sum(rating) AS total, count(*) AS n_ratings, avg(rating) AS avg_rating
                   FROM film_ratings GROUP BY movie_id) s USING (movie_id)
"""

RATING_HISTOGRAM_PER_MOVIE_SQL = "SELECT movie_id, rating, count(*) AS n_ratings FROM film_ratings GROUP BY movie_id, rating"

TOP_FILMS_PER_GENRE_SQL = f"""
WITH s AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM film_ratings GROUP BY movie_id),
     g AS (SELECT DISTINCT movie_id, title, unnest({_G}) AS genre FROM films),
     r AS (SELECT g.genre, g.movie_id, g.title, s.n_ratings, s.avg_rating,
                  row_number() OVER (PARTITION BY g.genre ORDER BY s.avg_rating DESC, s.n_ratings DESC, g.movie_id) AS rank
           FROM g JOIN s USING (movie_id) WHERE s.n_ratings >= 20)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, n_ratings, avg_rating FROM r WHERE rank <= 5
"""

FAVOURITE_GENRE_PER_USER_SQL = f"""
WITH g AS (SELECT movie_id, unnest({_G}) AS genre FROM films),
     c AS (SELECT r.user_id, g.genre, count(*) AS n_ratings FROM film_ratings r JOIN g USING (movie_id) GROUP BY 1, 2),
     o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n_ratings DESC, genre) AS rk FROM c)
SELECT user_id, genre, n_ratings FROM o WHERE rk = 1
"""

_SAME_TITLE = "lower(" + ctrim(r"regexp_replace(title, '[\x00-\x20]+', ' ', 'g')") + ")"

MERGE_DUPLICATE_FILMS_SQL = f"""
WITH t AS (SELECT *, {_SAME_TITLE} AS same FROM films),
     i AS (SELECT movie_id, CASE WHEN same = '' THEN movie_id ELSE min(movie_id) OVER (PARTITION BY same) END AS kept_id FROM t)
SELECT f.movie_id, f.title, f.genres, count(DISTINCT i.movie_id) AS n_ids, count(r.movie_id) AS n_ratings,
       avg(r.rating) AS avg_rating
FROM i JOIN films f ON f.movie_id = i.kept_id LEFT JOIN film_ratings r ON r.movie_id = i.movie_id
GROUP BY f.movie_id, f.title, f.genres
"""
