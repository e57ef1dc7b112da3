"""Approximate aggregates checked against exact answers computed by brute force."""

import math

import pytest

from pyspark.sql import functions as F

from marquee.plans import feed
from marquee.sources.tables import Tables


def test_distinct_raters_within_ten_percent(spark, data_root, split_tables):
    for folder in [f"{data_root}/sf0.01", f"{data_root}/odd", split_tables]:
        r = Tables(spark, folder).film_ratings
        est = feed.approx_distinct_raters_per_movie(r)
        exact = r.groupBy("movie_id").agg(F.count_distinct("user_id").alias("exact"))
        rows = est.join(exact, "movie_id", "full").collect()
        assert rows and all(x.est_raters is not None and x.exact is not None for x in rows)
        for x in rows:
            assert abs(x.est_raters - x.exact) <= 0.1 * x.exact, x
            if x.exact == 1:
                assert x.est_raters == 1


@pytest.mark.parametrize("where", ["sf0.01", "split"])
def test_median_rank_within_one_percent(spark, data_root, split_tables, where):
    r = Tables(spark, split_tables if where == "split" else f"{data_root}/sf0.01").film_ratings
    got = {x.movie_id: x for x in feed.approx_median_rating_per_movie(r).collect()}
    by_movie = {}
    for x in r.select("movie_id", "rating").collect():
        by_movie.setdefault(x.movie_id, []).append(x.rating)
    assert set(got) == set(by_movie)
    for movie, values in by_movie.items():
        values.sort()
        n = len(values)
        g = got[movie]
        assert g.n_ratings == n
        middle = math.ceil(n / 2)
        slack = max(1, 0.01 * n)
        # ranks (1-based) that hold the returned value
        lo = values.index(g.median_rating) + 1
        hi = n - values[::-1].index(g.median_rating)
        assert lo - slack <= middle <= hi + slack, (movie, g, middle)


def test_single_row_movie_median_is_that_rating(spark):
    df = spark.createDataFrame([(1, 7, 3.5, None), (2, 8, 1.0, None), (3, 8, 5.0, None)],
                               "user_id bigint, movie_id bigint, rating double, ts timestamp")
    got = {x.movie_id: (x.n_ratings, x.median_rating) for x in feed.approx_median_rating_per_movie(df).collect()}
    assert got[7] == (1, 3.5)
    assert got[8] == (2, 1.0)
