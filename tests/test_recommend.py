"""Recommendations against the model's expected rating of every single film. Small ratings are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from marquee.operators.effects import shrunk_means
from marquee.plans import feed, recommend
from marquee.plans.jobs import Run
from marquee.sources.tables import FILMS, Tables


@pytest.fixture()
def made(spark):
    """Users of two tastes, which decide what they think of half of the films; one rated nearly everything."""
    chance = random.Random(4)
    films = [(f, f"Film {f}", "Action" if f % 2 else "Drama|War") for f in range(1, 61)]
    rows = {}
    for user in range(1, 121):
        favours = user % 2
        for film in range(1, 58) if user == 7 else chance.sample(range(1, 59), 12):
            if chance.random() < (0.9 if film % 2 == favours else 0.3) or user == 7:
                liked = 1.0 if film % 2 == favours else -1.0
                rows[user, film] = min(5.0, max(0.5, 3 + liked * (film % 5 > 2) + (film % 3) / 3 + (user % 7) / 7 + chance.gauss(0, 0.3)))
    rows |= {(500, 999): 4.0, (501, 2): 2.0}
    ratings = [(user, film, rating) for (user, film), rating in rows.items()]
    return spark.createDataFrame(ratings, "user_id long, movie_id long, rating double").repartition(5), spark.createDataFrame(films, FILMS)


@pytest.mark.parametrize("k", [1, 10, 100])
def test_equals_ranking_every_film_for_every_user(spark, made, tmp_path, k):
    ratings, films = made
    model = recommend.learn_ratings(ratings, films, Run(spark, "test", str(tmp_path)), "model")
    got = recommend.recommend_films(ratings, model, recommend.ranked_lists(model, films), k).collect()

    rated = {}
    for r in ratings.collect():
        rated.setdefault(r.user_id, set()).add(r.movie_id)
    of_film = {r.movie_id: r.of_film for r in model.films.collect()}
    of_taste = {(r.taste, r.movie_id): r.of_taste for r in model.tastes.collect()}
    known = {r.movie_id for r in films.collect()} & set(of_film)
    want = {}
    for user in model.users.collect():
        parts = {film: of_film[film] + of_taste.get((user.taste, film), 0.0) for film in known - rated[user.user_id]}
        for i, film in enumerate(sorted(parts, key=lambda f: (-parts[f], f))[:k]):
            expected = min(model.highest, max(model.lowest, model.mean + parts[film] + user.of_user))
            want[user.user_id, i + 1] = (film, pytest.approx(expected))
    assert {(r.user_id, r["rank"]): (r.movie_id, r.score) for r in got} == want and len(got) == len(want)


def test_taste_lowers_the_error(spark, made, tmp_path):
    errors = recommend.held_out_errors(*made, Run(spark, "test", str(tmp_path))).first()
    assert errors.n_held_out > 60 and errors.error < 0.75 * errors.error_of_mean


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recommendations_of_a_table(spark, data_root, tmp_path, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    got = recommend.recommend_films_job(spark, f"{data_root}/{folder}", out_dir=str(tmp_path / "out")).toPandas()
    errors = spark.read.parquet(str(tmp_path / "out/held_out_errors_table")).first()
    assert errors.error < errors.error_of_mean

    ratings = feed.latest_rating(t.film_ratings).toPandas()
    means = t.film_ratings.groupBy("movie_id").agg(F.avg("rating").alias("mean")).join(t.films.select("movie_id").distinct(), "movie_id").toPandas()
    mean = dict(zip(means.movie_id, means["mean"]))
    given, taken, left = got.groupby("user_id"), [], []
    for user, rated in ratings.groupby("user_id").movie_id:
        candidates = set(mean) - set(rated)
        rows = given.get_group(user).sort_values("rank") if candidates else []
        assert len(rows) == min(10, len(candidates))
        if candidates:
            assert list(rows["rank"]) == list(range(1, len(rows) + 1)) and rows.score.is_monotonic_decreasing
            assert set(rows.movie_id) <= candidates and rows.movie_id.is_unique
        if len(candidates) > 10:
            taken += [mean[f] for f in rows.movie_id]
            left += [mean[f] for f in candidates - set(rows.movie_id)]
    assert sum(taken) / len(taken) > sum(left) / len(left) + 0.2


def test_means_without_spread_are_zero(spark):
    noise = [(i % 50, [1.0, -1.0][i // 50 % 2]) for i in range(1000)]
    df = spark.createDataFrame(noise, "k long, v double")
    assert {r.m for r in shrunk_means(df, ["k"], "v", "m").collect()} == {0.0}
    real = spark.createDataFrame([(k, v + 0.1 * i) for k, v in [(1, 2.0), (2, -2.0), (3, 0.0)] for i in range(20)], "k long, v double")
    means = {r.k: r.m for r in shrunk_means(real, ["k"], "v", "m").collect()}
    assert 2.5 < means[1] < 2.95 and means[2] < means[3] < means[1]
    assert shrunk_means(df.limit(0), ["k"], "v", "m").count() == 0
