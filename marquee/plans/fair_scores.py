"""Film scores that allow for strict and generous raters, and for films with few ratings.

A rating is taken for an overall level plus an offset of the user and one of the film, with squares of offsets
weighed by ``strength`` against squares of what is left over. The best offsets solve one linear system. Users drop
out of it, as each one's offset follows from the scores of their films, so conjugate gradients run over films alone:
a step sums ratings up by user and back by film, and nothing is ever solved in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.feed import latest_rating
from marquee.plans.jobs import Run
from marquee.sources.tables import Tables

# What is left over, against what there was: scores are then far more exact than the ratings' last digit.
PRECISION = 1e-7
MOST_STEPS = 200


def _per_film(pairs: DataFrame, value: Column, strength: float) -> DataFrame:
    """Per ``movie_id``, the sum of ``value`` over its ratings less its users' offsets, which follow from ``value`` too."""
    valued = pairs.select("user_id", "movie_id", value.alias("_value"))
    offsets = valued.groupBy("user_id").agg((F.sum("_value") / (F.count(F.lit(1)) + F.lit(strength))).alias("_offset"))
    return valued.join(offsets, "user_id").groupBy("movie_id").agg(F.sum(F.col("_value") - F.col("_offset")).alias("_sum"))


def fair_film_scores(ratings: DataFrame, run: Run, strength: float = 10.0) -> DataFrame:
    """``movie_id``, ``n_ratings``, ``avg_rating`` and ``score`` of every film in ``ratings``, one row per user and film.

    ``run`` takes the stored tables: the ratings once, and one row per film for every step.
    """
    ratings = run.store(ratings.select("user_id", "movie_id", "rating"), "latest_ratings")
    films = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    weight = F.col("n_ratings") + F.lit(strength)
    # Starting at the mean of all ratings, only the ratings' distances from it are left to explain.
    level = ratings.agg(F.avg("rating")).first()[0]
    left = _per_film(ratings, F.col("rating") - F.lit(level), strength)
    state = films.join(left, "movie_id").select(
        "*", F.lit(0.0).alias("score"), F.col("_sum").alias("left"), (F.col("_sum") / weight).alias("way")
    ).drop("_sum")
    state = run.store(state, "step_0")
    size = first = state.agg(F.sum(F.col("left") ** 2 / weight)).first()[0]
    for step in range(1, MOST_STEPS + 1):
        if not size or size <= PRECISION**2 * first:
            break
        # Films' offsets are distances from their mean, which is the level.
        mean = state.agg(F.avg("way")).first()[0]
        pairs = ratings.join(state.select("movie_id", "way"), "movie_id")
        pulled = state.join(_per_film(pairs, F.col("way"), strength), "movie_id")
        pulled = run.store(pulled.withColumn("pull", F.col("_sum") + F.lit(strength) * (F.col("way") - F.lit(mean))).drop("_sum"), f"pull_{step}")
        length = size / pulled.agg(F.sum(F.col("way") * F.col("pull"))).first()[0]
        moved = pulled.withColumn("score", F.col("score") + length * F.col("way")).withColumn("left", F.col("left") - length * F.col("pull"))
        before, size = size, moved.agg(F.sum(F.col("left") ** 2 / weight)).first()[0]
        state = run.store(moved.withColumn("way", F.col("left") / weight + size / before * F.col("way")).drop("pull"), f"step_{step}")
    return state.select("movie_id", "n_ratings", "avg_rating", (F.col("score") + F.lit(level)).alias("score"))


def fair_film_scores_job(spark: SparkSession, tables_dir: str, strength: float = 10.0, out_dir: str | None = None) -> DataFrame:
    """Score every film by its ratings, corrected for strict or generous raters and for few ratings."""
    run = Run(spark, "fair_film_scores", out_dir)
    return fair_film_scores(latest_rating(Tables(spark, tables_dir).film_ratings), run, strength)
