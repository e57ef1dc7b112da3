"""Profiles over time, merged films and retention, with answers worked out by hand.

All rows, feed lines included, are made up for the tests.
"""

import datetime

from marquee.plans import catalog, feed, members
from marquee.sources.tables import FEED_LINES, FILM_RATINGS, FILMS, MEMBERS


def at(day, month=1):
    return datetime.datetime(2026, month, day)


def epoch(day):
    return int(datetime.datetime(2026, 1, day, tzinfo=datetime.timezone.utc).timestamp())


MEMBER_LINES = [
    ("u1", 1, "7::F::25::4::01001", at(10)),
    ("u1", 1, "7::F::25::4::01001", at(10)),
    ("u1", 2, "7::::35::4::01001", at(10)),
    ("u2", 1, "7::M::45::5::02002::more", at(20)),
    ("u2", 2, "8::M::18::0::03003", at(20)),
    ("u2", 3, "8::M::18::0", at(21)),
    ("u2", 4, "  ", at(22)),
]


def test_member_history_has_no_gaps_and_one_open_end(spark):
    got = members.member_history(spark.createDataFrame(MEMBER_LINES, FEED_LINES)).collect()
    assert sorted((r.user_id, r.file, r.line_no, r.gender, r.age, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got) == [
        (7, "u1", 1, "F", 25, 10, 10),
        (7, "u1", 2, None, 35, 10, 20),
        (7, "u2", 1, "M", 45, 20, None),
        (8, "u2", 2, "M", 18, 20, None),
    ]


def test_ratings_meet_the_profile_of_their_time(spark):
    stored = spark.createDataFrame([(7, " f", 18, "1", None)], MEMBERS)
    lines = [
        ("r", 1, f"7::1::4::{epoch(9)}", at(30)),
        ("r", 2, f"7::1::4::{epoch(10)}", at(30)),
        ("r", 3, "7::1::4::", at(25)),
        ("r", 4, f"8::1::4::{epoch(19)}", at(30)),
        ("r", 5, f"9::1::4::{epoch(19)}", at(30)),
        ("r", 5, f"9::1::4::{epoch(19)}", at(30)),
    ]
    got = members.ratings_with_profile_at_time(
        spark.createDataFrame(lines, FEED_LINES), spark.createDataFrame(MEMBER_LINES, FEED_LINES), stored
    )
    assert sorted((r.line_no, r.gender, r.age, r.zip) for r in got.collect()) == [
        (1, " f", 18, None), (2, None, 35, "01001"), (3, "M", 45, "02002"), (4, None, None, None), (5, None, None, None)
    ]


def test_merged_films_take_the_lowest_id_and_all_ratings(spark, tmp_path):
    films = [(5, " red  KITE (1995)", "War"), (2, "Red\tKite (1995) ", "Drama"), (3, "Red Kite", None), (8, " ", ""), (9, "", "")]
    ratings = [(1, 5, 5.0, None), (1, 2, 4.0, None), (1, 2, 3.0, at(1)), (1, 77, 1.0, None), (2, 9, 2.0, None)]
    spark.createDataFrame(films, FILMS).write.parquet(str(tmp_path / "in/films.parquet"))
    spark.createDataFrame(ratings, FILM_RATINGS).write.parquet(str(tmp_path / "in/film_ratings.parquet"))
    got = catalog.merge_duplicate_films_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert sorted(tuple(r) for r in got.collect()) == [
        (2, "Red\tKite (1995) ", "Drama", 2, 3, 4.0), (3, "Red Kite", None, 1, 0, None), (8, " ", "", 1, 0, None), (9, "", "", 1, 1, 2.0)
    ]
    moved = spark.read.parquet(str(tmp_path / "out/film_ratings")).collect()
    assert sorted((r.movie_id, r.rating) for r in moved) == [(2, 3.0), (2, 4.0), (2, 5.0), (9, 2.0), (77, 1.0)]
    assert {r.movie_id: r.kept_id for r in spark.read.parquet(str(tmp_path / "out/film_ids")).collect()} == {2: 2, 3: 3, 5: 2, 8: 8, 9: 9}


def test_retention_lists_months_without_activity(spark):
    rows = [(1, 1, 4.0, at(5)), (1, 2, 4.0, at(9)), (2, 1, 4.0, at(31)), (1, 1, 4.0, at(1, 4)), (3, 1, 4.0, at(1, 3)), (4, 1, 4.0, None)]
    got = feed.rater_retention(spark.createDataFrame(rows, FILM_RATINGS)).collect()
    assert sorted((r.cohort_month.month, r.months_later, r.cohort_size, r.n_active, r.retention) for r in got) == [
        (1, 0, 2, 2, 1.0), (1, 1, 2, 0, 0.0), (1, 2, 2, 0, 0.0), (1, 3, 2, 1, 0.5), (3, 0, 1, 1, 1.0), (3, 1, 1, 0, 0.0)
    ]
