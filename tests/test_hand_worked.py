"""Answers worked out by hand for statistics, lookups and feed reports. All rows are made up for the tests."""

import datetime

import pytest

from marquee.plans import activity, band, catalog, feed, members, zips
from marquee.sources.tables import FEED_LINES, OCCUPATION_CODES
from tests import golden


@pytest.fixture(scope="module", params=[1, 7], ids=["1-partition", "7-partitions"])
def t(spark, request):
    return golden.tables(spark, request.param)


@pytest.fixture(scope="module")
def codes(spark):
    # Code 4 is listed twice, 0 has no name and nobody works as 9.
    rows = [("4", "college"), (" 4 ", "student"), ("7", " executive "), ("0", " "), ("1", "academic"), ("9", "lawyer")]
    return spark.createDataFrame(rows, OCCUPATION_CODES)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def more(spark, ratings, *rows):
    return ratings.unionByName(spark.createDataFrame(list(rows), ratings.schema))


def day(number):
    return datetime.datetime(2020, 1, number, 12)


def test_counts_per_user_and_their_padding(spark, t):
    m, f, r = t
    assert rows_of(activity.ratings_per_user(r)) == [(1, 4), (2, 3), (3, 2), (4, 2), (5, 1), (99, 1)]
    assert rows_of(activity.max_rating_count(r)) == [(4, 1)]
    busy = more(spark, r, *[(7, film, 3.0, None) for film in range(10)])
    assert rows_of(activity.max_rating_count(busy)) == [(10, 2)]
    assert {x.user_id: x.padded for x in activity.zero_padded_counts(busy).collect()} == {
        1: "04", 2: "03", 3: "02", 4: "02", 5: "01", 7: "10", 99: "01"
    }


def test_film_and_genre_statistics(t):
    m, f, r = t
    assert [(x[0], *x[3:]) for x in rows_of(catalog.movie_rating_stats(r, f))] == [
        (1, 10.0, 3, 10 / 3), (2, 9.0, 2, 4.5), (3, 9.0, 2, 4.5), (4, 9.0, 2, 4.5), (10, 18.0, 4, 4.5)
    ]
    assert rows_of(catalog.genre_rating_stats(r, f)) == [
        ("Action", 7, 2, 4.0), ("Comedy", 5, 2, 3.8), ("Crime", 2, 1, 4.5), ("Drama", 7, 3, 4.0), ("War", 4, 1, 4.5)
    ]
    assert [x[1:] for x in rows_of(catalog.rating_histogram_per_movie(r)) if x[0] == 10] == [(4.0, 2), (5.0, 2)]


def test_genres_of_films(t):
    m, f, r = t
    assert [(x[0], x[2]) for x in rows_of(catalog.film_genres(f))] == [
        (1, "Action"), (1, "Comedy"), (1, "Drama"), (2, "Comedy"), (3, "Crime"), (3, "Drama"), (4, "Drama"), (10, "Action"), (10, "War")
    ]
    assert [x[0] for x in rows_of(band.films_in_genres(f))] == [1, 3, 4, 10]
    assert [x[0] for x in rows_of(band.films_in_genres(f, ["War", "Com"]))] == [1, 2, 10]
    assert rows_of(band.films_in_genres(f, [])) == []


def test_best_films_and_favourite_genres(t):
    m, f, r = t
    best = catalog.top_films_per_genre(r, f, k=1, min_ratings=2)
    assert {x.genre: x.movie_id for x in best.collect()} == {"Action": 10, "Comedy": 2, "Crime": 3, "Drama": 3, "War": 10}
    assert rows_of(catalog.favourite_genre_per_user(r, f)) == [
        (1, "Action", 2), (2, "Drama", 3), (3, "Action", 2), (4, "Action", 1), (5, "Drama", 1), (99, "Action", 1)
    ]


def test_raters_over_time(spark, t):
    m, f, r = t
    later = more(spark, r, (1, 1, 3.0, day(2)), (7, 1, 3.0, day(3)), (8, 1, 3.0, None))
    assert [(x[0].day, *x[1:]) for x in rows_of(feed.running_distinct_raters(later))] == [(1, 13, 6, 6), (2, 1, 0, 6), (3, 1, 1, 7)]
    assert rows_of(feed.monthly_rating_activity(r)) == [(datetime.date(2020, 1, 1), 13, 6, 55 / 13)]


def test_repeats_and_changed_ratings(spark, t):
    m, f, r = t
    repeated = more(spark, r.unionByName(r), (1, 10, 3.0, None), (1, 10, 3.0, None))
    assert feed.dedupe_film_ratings(repeated).count() == 14
    assert rows_of(feed.rerated_pairs(repeated)) == [(1, 10, 2, 3.0, 4.0)]


def test_zip_codes_with_and_without_ratings(t):
    m, f, r = t
    assert rows_of(zips.zip_rating_activity(m, r)) == [
        ("01001", 2, 7, 2, 29 / 7), ("20002", 1, 2, 1, 4.5), ("30003-1234", 1, 2, 1, 4.5), ("40004", 1, 1, 1, 4.0), ("50005", 1, 0, 0, None)
    ]


def test_occupation_names(t, codes):
    m, f, r = t
    named = [("0", ""), ("1", "academic"), ("4", "student"), ("7", "executive")]
    assert rows_of(members.load_occupation_lookup(codes)) == [*named, ("9", "lawyer")]
    assert rows_of(members.fetch_occupations_for_members(codes, m)) == named
    assert {x[0]: x[2] for x in rows_of(members.members_with_occupation_names(m, codes))} == {
        1: "student", 2: "executive", 3: "NOT-FOUND", 4: "academic", 5: "NOT-FOUND", 10: "student"
    }
    assert rows_of(members.occupation_rating_counts(m, r, codes)) == [
        ("NOT-FOUND", 2, 3, 13 / 3), ("academic", 1, 2, 4.5), ("executive", 1, 3, 11 / 3), ("student", 2, 4, 4.5)
    ]


def test_cohort_beside_everyone(t):
    m, f, r = t
    assert [(x[0], *x[2:]) for x in rows_of(band.cohort_vs_all_means(r, m, f))] == [
        (1, 3, 10 / 3, 2, 4.5), (2, 2, 4.5, 2, 4.5), (3, 2, 4.5, 1, 4.0), (4, 2, 4.5, 0, None), (10, 4, 4.5, 3, 14 / 3)
    ]
    assert rows_of(band.cohort_genre_means(r, m, f)) == [
        ("Action", 7, 4.0, 5, 4.6), ("Comedy", 5, 3.8, 4, 4.5), ("Crime", 2, 4.5, 1, 4.0), ("Drama", 7, 4.0, 3, 13 / 3), ("War", 4, 4.5, 3, 14 / 3)
    ]
    students = band.cohort_movies_in_band(r, m, f, lo=4.0, hi=4.2, occupation="4")
    assert [(x.movie_id, x.avg_rating) for x in students.collect()] == [(10, 4.0), (3, 4.0)]


def test_feed_reports_count_a_redelivered_line_once(spark):
    def line(number, hours_before):
        arrived = datetime.datetime(2026, 1, 10, tzinfo=datetime.timezone.utc)
        rated = int(arrived.timestamp()) - hours_before * 3600
        return ("a", number, f"7::{number}::4::{rated}", arrived)

    lines = spark.createDataFrame([line(1, 24), line(2, 48), line(2, 48), ("b", 1, " ", line(1, 0)[3])], FEED_LINES)
    assert rows_of(feed.feed_lateness_by_day(lines)) == [(datetime.date(2026, 1, 10), 2, 1, 48.0)]
    assert rows_of(feed.feed_redelivery_by_file(lines)) == [("a", 3, 2, 1), ("b", 1, 1, 0)]
