"""Delimited-text scans, the TSV sink and read-back, file-name filters and the tagged union.

The text lines are made up for the tests, including deliberately broken ones.
"""

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marquee.plans import activity
from marquee.sources.sinks import write_tsv
from marquee.sources.tables import FILMS, MEMBERS
from marquee.sources.text import read_delimited, read_files_named

MOVIE_LINES = ['1::"Q" A: b (1999)::Drama', "", "3::Title (1990)::Drama::extra", "   "]


def write_lines(tmp_path, name, lines):
    path = tmp_path / name
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def test_strict_scan_keeps_quotes_and_ignores_extra_fields(spark, tmp_path):
    path = write_lines(tmp_path, "movies.dat", MOVIE_LINES)
    got = [tuple(r) for r in read_delimited(spark, path, FILMS).orderBy("movie_id").collect()]
    assert got == [(1, '"Q" A: b (1999)', "Drama"), (3, "Title (1990)", "Drama")]


def test_strict_scan_raises_on_a_short_line_lenient_drops_it(spark, tmp_path):
    path = write_lines(tmp_path, "movies.dat", MOVIE_LINES + ["2::short"])
    with pytest.raises(PySparkException):
        read_delimited(spark, path, FILMS).collect()
    got = read_delimited(spark, path, FILMS, strict=False).orderBy("movie_id").collect()
    assert [r.movie_id for r in got] == [1, 3]


def test_lenient_scan_drops_rows_missing_required_fields(spark, tmp_path):
    path = write_lines(tmp_path, "users.dat", ["1::M::25::4::01001", "x::F::30::1::02002", "3::m::abc::2::03003"])
    got = read_delimited(spark, path, MEMBERS, strict=False, required=["user_id"]).orderBy("user_id").collect()
    assert [(r.user_id, r.age) for r in got] == [(1, 25), (3, None)]


def test_tsv_round_trip_with_nulls_in_text_fields(spark, tmp_path):
    df = spark.createDataFrame([(1, "M", 25, None, "01001"), (2, None, None, "7", "")], MEMBERS)
    path = write_tsv(df, str(tmp_path / "out"))
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert lines == ["1\tM\t25\t\t01001", "2\t\t\t7\t"]
    back = read_delimited(spark, path, MEMBERS, sep="\t", strict=False, required=["user_id"]).orderBy("user_id").collect()
    assert [(r.user_id, r.age) for r in back] == [(1, 25), (2, None)]
    with pytest.raises(Exception):
        write_tsv(df, path)


def test_file_name_filter_opens_only_matching_files(spark, tmp_path):
    folder = tmp_path / "d"
    folder.mkdir()
    pd.DataFrame({"id": range(3)}).to_parquet(folder / "ratings-20260201.parquet")
    pd.DataFrame({"id": range(5)}).to_parquet(folder / "ratings-20260301.parquet")
    assert read_files_named(spark, str(folder), "-202602").count() == 3
    assert read_files_named(spark, str(folder), "").count() == 8


def test_tagged_union_keeps_every_row(spark):
    m = spark.createDataFrame([(1, "M", 25, "4", "01001"), (2, None, None, None, None)], MEMBERS)
    r = spark.createDataFrame([(1, 10, 4.0, None), (1, 10, 4.0, None), (9, 1, 2.0, None)],
                              "user_id bigint, movie_id bigint, rating double, ts timestamp")
    u = activity.tagged_union_by_user(m, r)
    counts = {(x.user_id, x.source): x.n for x in u.groupBy("user_id", "source").agg(F.count("*").alias("n")).collect()}
    assert counts == {(1, "members"): 1, (2, "members"): 1, (1, "ratings"): 2, (9, "ratings"): 1}
    assert u.where("user_id = 2").first().payload == '{"gender":null,"age":null,"occupation":null,"zip":null}'
