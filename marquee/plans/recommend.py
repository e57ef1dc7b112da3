"""Films to recommend to each user, from expected ratings.

The expected rating of a film is the mean of all ratings, plus how far the film lies from it, plus how far the
film lies from that among users of the same taste, plus how far the user's own ratings lie from what is
expected of them. Only the last part differs between users of one taste, and it is the same for all films. So
films are ranked once for every taste, and each user gets the first of that list which they have not
rated: never more rows than users have ratings and recommendations.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.effects import shrunk_means
from marquee.operators.joins import broadcast_if_small
from marquee.operators.ranking import number_rows
from marquee.plans.catalog import favourite_genre_per_user
from marquee.plans.feed import latest_rating
from marquee.plans.jobs import Run
from marquee.sources.tables import Tables

# Rows of the lists' heads that may be sent to every task.
SENT_ROWS = 100_000
HELD_OUT = 10


class RatingModel(NamedTuple):
    """``films``: ``movie_id``, ``of_film``; ``tastes``: ``taste``, ``movie_id``, ``of_taste``; ``users``: ``user_id``,
    ``taste``, ``of_user``. Expected ratings stay between ``lowest`` and ``highest``, as the ratings learned from do."""

    mean: float
    lowest: float
    highest: float
    films: DataFrame
    tastes: DataFrame
    users: DataFrame

    def rating(self) -> Column:
        """The expected rating, from columns ``of_film``, ``of_taste`` and ``of_user``; missing ones count as 0."""
        parts = [F.coalesce(F.col(x), F.lit(0.0)) for x in ("of_film", "of_taste", "of_user")]
        return F.greatest(F.lit(self.lowest), F.least(F.lit(self.highest), F.lit(self.mean) + parts[0] + parts[1] + parts[2]))


def learn_ratings(ratings: DataFrame, films: DataFrame, run: Run, name: str) -> RatingModel:
    """A model of ``ratings``, one row per user and film; a user's taste is the genre they rated most.

    Its tables, one row per film, user, and film of each taste, are stored in ``run`` under ``name``.
    """
    mean, lowest, highest = ratings.agg(F.avg("rating"), F.min("rating"), F.max("rating")).first()
    centred = ratings.select("user_id", "movie_id", (F.col("rating") - F.lit(mean)).alias("left"))

    of_film = run.store(shrunk_means(centred, ["movie_id"], "left", "of_film"), f"{name}_films")
    centred = centred.join(of_film, "movie_id").withColumn("left", F.col("left") - F.col("of_film"))
    tastes = ratings.select("user_id").distinct().join(favourite_genre_per_user(ratings, films), "user_id", "left")
    tastes = run.store(tastes.select("user_id", F.coalesce("genre", F.lit("")).alias("taste")), f"{name}_user_tastes")
    centred = centred.join(tastes, "user_id")
    of_taste = run.store(shrunk_means(centred, ["taste", "movie_id"], "left", "of_taste"), f"{name}_tastes")
    centred = centred.join(of_taste, ["taste", "movie_id"]).withColumn("left", F.col("left") - F.col("of_taste"))
    of_user = run.store(shrunk_means(centred, ["user_id", "taste"], "left", "of_user"), f"{name}_users")
    return RatingModel(mean, lowest, highest, of_film, of_taste, of_user)


def held_out_errors(ratings: DataFrame, films: DataFrame, run: Run) -> DataFrame:
    """One row: the root mean squared error on a tenth of the ratings, of a model learned from the others and of
    always expecting the others' mean."""
    held_out = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(HELD_OUT)) == 0
    model = learn_ratings(ratings.where(~held_out), films, run, "trial")
    rows = ratings.where(held_out).join(model.films, "movie_id", "left").join(model.users, "user_id", "left")
    rows = rows.join(model.tastes, ["taste", "movie_id"], "left")

    def error(expected: Column) -> Column:
        return F.sqrt(F.avg((F.col("rating") - expected) ** 2))

    return rows.agg(F.count(F.lit(1)).alias("n_held_out"), error(model.rating()).alias("error"), error(F.lit(model.mean)).alias("error_of_mean"))


def ranked_lists(model: RatingModel, films: DataFrame) -> DataFrame:
    """For every taste all rated films of the catalog, best first: ``taste``, ``place`` from 1, ``movie_id`` and the
    parts of the score. Places are given in ranges of the lists, so no task sorts a whole one."""
    # One value per genre.
    tastes = [r.taste for r in model.users.select("taste").distinct().collect()]
    rated = model.films.join(films.select("movie_id").distinct(), "movie_id")
    every = rated.withColumn("taste", F.explode(F.lit(tastes).cast("array<string>"))).join(model.tastes, ["taste", "movie_id"], "left")
    worst_first = -(F.col("of_film") + F.coalesce("of_taste", F.lit(0.0)))
    numbered = number_rows(every.withColumn("order", worst_first), "taste", "order", "movie_id", out="place")
    starts = numbered.groupBy("taste").agg((F.min("place") - 1).alias("before"))
    placed = numbered.join(F.broadcast(starts), "taste")
    return placed.select("taste", (F.col("place") - F.col("before")).alias("place"), "movie_id", "of_film", "of_taste")


def recommend_films(ratings: DataFrame, model: RatingModel, lists: DataFrame, k: int = 10) -> DataFrame:
    """Per user of ``ratings`` the ``k`` films with the highest expected rating that they have not rated.

    ``lists`` has the ranked films per taste. A user who has fewer unrated films in them gets these.
    """
    places = lists.select("taste", "movie_id", "place")
    counts = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    users = model.users.join(counts, "user_id")
    # A rated film can only push the k-th unrated one down if fewer than k unrated ones stand above it.
    rated = ratings.select("user_id", "movie_id").join(users, "user_id").join(places, ["taste", "movie_id"])
    rated = rated.where(F.col("place") <= F.col("n") + k).select("user_id", "place")
    nth = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    rated = rated.withColumn("nth", nth).where(F.col("place") - F.col("nth") < k)
    passed = rated.groupBy("user_id").agg(F.collect_list("place").alias("passed"))

    none = F.array().cast("array<bigint>")
    open_places = users.join(passed, "user_id", "left").withColumn("passed", F.coalesce("passed", none))
    reach = F.sequence(F.lit(1).cast("long"), F.size("passed") + F.lit(k).cast("long"))
    open_places = open_places.select(
        "user_id", "taste", "of_user", F.posexplode(F.array_except(reach, "passed")).alias("rank", "place")
    )
    furthest = open_places.agg(F.max("place")).first()[0] or 0
    heads = broadcast_if_small(lists.where(F.col("place") <= furthest), SENT_ROWS)
    return open_places.join(heads, ["taste", "place"]).select("user_id", (F.col("rank") + 1).alias("rank"), "movie_id", model.rating().alias("score"))


def recommend_films_job(spark: SparkSession, tables_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Recommend each user films they have not rated; the model's error on held-out ratings is stored beside."""
    t, run = Tables(spark, tables_dir), Run(spark, "recommend_films", out_dir)
    ratings = run.store(latest_rating(t.film_ratings), "ratings")
    run.export(held_out_errors(ratings, t.films, run), "held_out_errors")
    model = learn_ratings(ratings, t.films, run, "model")
    return recommend_films(ratings, model, run.store(ranked_lists(model, t.films), "lists"), k)
