"""Loading '::' text files, setting a query's parameters, and the band question over text files.

The text lines are made up for the tests.
"""

import pytest
from pyspark.errors import PySparkException

from marquee.__main__ import jobs, settings
from marquee.plans import activity, band
from marquee.sources.sinks import write_table
from marquee.sources.tables import read_text_table

USERS = "1::M::25::4::01001\n2::F::::7::\n3:: m ::18::0::20002\n"
FILMS = "1:: Red Kite (1995)::Action|Comedy\n2::Liftoff! (1980)::Comedy\n3::Quiet Field (2001)::drama|Drama\n"
RATINGS = "1::1::5::1577836800\n3::1::4::\n2::1::1::1577836800\n1::2::5::1577836800\n1::3::4::1577836800\n"


@pytest.fixture
def files(tmp_path):
    for name, text in [("users.dat", USERS), ("movies.dat", FILMS), ("ratings.dat", RATINGS)]:
        (tmp_path / name).write_text(text)
    return [str(tmp_path / name) for name in ("users.dat", "movies.dat", "ratings.dat")]


def test_band_from_text_files_with_its_own_settings(spark, files, tmp_path):
    out = str(tmp_path / "out")
    got = band.band_from_text_files(spark, *files, out_dir=out).collect()
    assert [tuple(r) for r in got] == [(1, " Red Kite (1995)", "Action|Comedy", 4.5)]
    assert [r.value for r in spark.read.text(f"{out}/output").collect()] == ["1\t Red Kite (1995)\tAction|Comedy\t4.5"]
    with pytest.raises(PySparkException):
        band.band_from_text_files(spark, *files, out_dir=out)
    women = band.band_from_text_files(spark, *files, gender="f", genres=["Comedy"], lo=1, hi=1)
    assert [r.movie_id for r in women.collect()] == [1]


def test_active_users_over_a_loaded_text_file(spark, files, tmp_path):
    ratings = read_text_table(spark, files[2], "film_ratings")
    assert sorted((r.user_id, r.ts and r.ts.year) for r in ratings.collect() if r.movie_id == 1)[2] == (3, None)
    write_table(ratings, str(tmp_path / "tables/film_ratings.parquet"))
    fn = jobs()["active_users"]
    got = fn(spark, str(tmp_path / "tables"), **settings(fn, ["n=3"]))
    assert [tuple(r) for r in got.collect()] == [(1, 3)]


def test_settings_take_the_type_of_the_default():
    assert settings(band.cohort_movies_in_band_job, ["lo=4", "out_dir=/x=y"]) == {"lo": 4.0, "out_dir": "/x=y"}
    with pytest.raises(SystemExit):
        settings(activity.active_users_job, ["k=3"])


def test_a_line_without_its_id_stops_the_scan(spark, tmp_path):
    (tmp_path / "users.dat").write_text("::M::25::4::01001\n")
    with pytest.raises(PySparkException):
        read_text_table(spark, str(tmp_path / "users.dat"), "members").collect()
