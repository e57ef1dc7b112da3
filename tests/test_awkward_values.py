"""Values that text files and patterns handle badly: inner tabs and line ends, line separators, no genre."""

import datetime

from pyspark.sql import functions as F

from marquee.functions.genres import genre_list
from marquee.plans import band, feed, zips
from marquee.sources.tables import FEED_LINES, FILMS, MEMBERS

RECEIVED = datetime.datetime(2026, 1, 5)


def store(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_zips_keep_inner_tabs_and_line_ends(spark, tmp_path):
    codes = ["12\t34", "12\n34", " 12345\n", "12345"]
    store(spark, tmp_path, "members", [(i, "M", 20 + 10 * i, "1", z) for i, z in enumerate(codes)], MEMBERS)
    means = [("12\t34", 20.0), ("12\n34", 30.0), ("12345", 45.0)]
    rows = zips.avg_age_by_zip_job(spark, str(tmp_path)).collect()
    assert [(r.zip, r.avg_age) for r in rows] == means
    assert [(r.zip, r.avg_age) for r in zips.youngest_zips_job(spark, str(tmp_path)).collect()] == means[::-1]
    assert [r.zips for r in zips.zips_by_avg_age_job(spark, str(tmp_path)).collect()] == [z for z, _ in means]
    assert [r.zips for r in zips.youngest_zip_groups_job(spark, str(tmp_path)).collect()] == [z for z, _ in means[::-1]]


def test_a_line_separator_after_a_number_is_malformed(spark, tmp_path):
    lines = [("f", 1, "1::2::3\u2028::5", RECEIVED), ("f", 2, "1\u2028::2::3::5", RECEIVED)]
    store(spark, tmp_path, "rating_lines", lines, FEED_LINES)
    assert feed.parse_rating_lines_job(spark, str(tmp_path), str(tmp_path / "bad")).count() == 0
    assert feed.read_quarantine(spark, str(tmp_path / "bad" / "feed")).count() == 2


def test_a_clean_feed_has_an_empty_quarantine(spark, tmp_path):
    store(spark, tmp_path, "rating_lines", [("f", 1, "1::2::3::1700000000", RECEIVED)], FEED_LINES)
    assert feed.parse_rating_lines_job(spark, str(tmp_path), str(tmp_path / "good")).count() == 1
    assert feed.read_quarantine(spark, str(tmp_path / "good" / "feed")).count() == 0


def test_genres(spark):
    films = spark.createDataFrame([(1, "A", "Drama"), (2, "B", "A|\n")], FILMS)
    assert band.films_in_genres(films, []).count() == 0
    assert band.films_in_genres(films).count() == 1
    assert [r[0] for r in films.orderBy("movie_id").select(genre_list(F.col("genres"))).collect()] == [["Drama"], ["A", "\n"]]


def test_latest_rating_by_hand(spark):
    early, late = datetime.datetime(2020, 1, 1), datetime.datetime(2021, 1, 1)
    rows = [(1, 1, 5.0, early), (1, 1, 2.0, late), (1, 1, 3.0, late), (1, 2, 4.0, None), (1, 2, 1.0, early), (2, 1, 1.0, None), (2, 1, 2.0, None)]
    latest = feed.latest_rating(spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts timestamp"))
    assert sorted(map(tuple, latest.select("user_id", "movie_id", "rating", "ts").collect()), key=str) == [
        (1, 1, 3.0, late), (1, 2, 1.0, early), (2, 1, 2.0, None),
    ]
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan
