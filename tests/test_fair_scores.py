"""Fair film scores against the linear system solved directly."""

import numpy as np
import pytest

from marquee.plans import fair_scores, feed
from marquee.plans.jobs import Run
from marquee.sources.tables import Tables


def solved(rows, strength):
    """Least squares over level, user and film offsets, each offset with a row of its own that draws it to 0."""
    users, films = (sorted({r[i] for r in rows}) for i in (0, 1))
    a = np.zeros((len(rows) + len(users) + len(films), 1 + len(users) + len(films)))
    b = np.zeros(len(a))
    for i, (user, film, rating) in enumerate(rows):
        a[i, [0, 1 + users.index(user), 1 + len(users) + films.index(film)]] = 1
        b[i] = rating
    a[len(rows) :, 1:] = np.sqrt(strength) * np.eye(len(users) + len(films))
    x = np.linalg.lstsq(a, b, rcond=None)[0]
    return {film: x[0] + x[1 + len(users) + i] for i, film in enumerate(films)}


def test_scores_of_a_table(spark, data_root, tmp_path):
    ratings = feed.latest_rating(Tables(spark, f"{data_root}/odd").film_ratings)
    rows = [(r.user_id, r.movie_id, r.rating) for r in ratings.collect()]
    got = fair_scores.fair_film_scores_job(spark, f"{data_root}/odd", out_dir=str(tmp_path / "out")).collect()
    assert {r.movie_id: r.score for r in got} == pytest.approx(solved(rows, 10.0), rel=1e-5)
    assert sum(r.n_ratings for r in got) == len(rows)


def test_strict_raters_and_separate_groups(spark, tmp_path):
    """Made up: user 1 is strict and alone rated film 3; users 8 and 9 share no film with the others."""
    rows = [(1, 1, 2.0), (2, 1, 4.0), (1, 2, 1.0), (2, 2, 3.0), (1, 3, 2.0), (2, 4, 3.0), (8, 8, 5.0), (9, 8, 4.0), (9, 9, 1.0)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    for strength in (0.1, 10.0):
        got = fair_scores.fair_film_scores(ratings, Run(spark, "test", str(tmp_path / str(strength))), strength).collect()
        assert {r.movie_id: r.score for r in got} == pytest.approx(solved(rows, strength), rel=1e-5)
    none = fair_scores.fair_film_scores(ratings.limit(0), Run(spark, "test", str(tmp_path / "none")))
    assert none.count() == 0
