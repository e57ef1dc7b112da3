"""Hand-checked answers on the golden data set, in the order each query promises."""

import pytest
from pyspark.sql import functions as F

from marquee.plans import activity, band, catalog, zips
from tests import golden


@pytest.fixture(scope="module", params=[1, 7], ids=["1-partition", "7-partitions"])
def t(spark, request):
    return golden.tables(spark, request.param)


def collect(df):
    return [tuple(r) for r in df.collect()]


def test_active_users(t):
    m, f, r = t
    assert sorted(collect(activity.active_users(r, 3))) == [(1, 4), (2, 3)]


def test_genres_of_titles_matches_without_year_and_case(t):
    m, f, r = t
    assert sorted(x[0] for x in collect(catalog.genres_of_titles(f, "red kite| LIFTOFF |"))) == ["Action", "Comedy", "Drama"]
    assert collect(catalog.genres_of_titles(f, "Liftoff!")) == []


def test_zip_queries(t):
    m, f, r = t
    means = zips.zip_means(m)
    assert collect(zips.avg_age_by_zip(means)) == [
        ("01001", 30.0), ("20002", 18.0), ("30003-1234", 30.0), ("40004", 45.0), ("50005", 18.0)
    ]
    assert collect(zips.zips_by_avg_age(means)) == [(18.0, "20002,50005"), (30.0, "01001,30003-1234"), (45.0, "40004")]
    assert collect(zips.youngest_zip_groups(means, 2)) == [(30.0, "01001,30003-1234"), (18.0, "20002,50005")]
    assert collect(zips.youngest_zips(means, 3)) == [("01001", 30.0), ("20002", 18.0), ("50005", 18.0)]
    assert sorted(collect(zips.youngest_zips_with_ties(means, 1))) == [("20002", 18.0), ("50005", 18.0)]


def test_top_raters_cut_before_join(t):
    m, f, r = t
    assert collect(activity.top_raters(r, m, 3)) == [(1, 25, "M", 4), (2, 35, "F", 3), (3, 18, "m", 2)]
    assert [x[0] for x in collect(activity.top_raters(r, m, 10))] == [1, 2, 3, 4, 5]


def test_top_raters_with_ties_and_by_profile(t):
    m, f, r = t
    assert sorted(x[0] for x in collect(activity.top_raters_with_ties(r, m, 3))) == [1, 2, 3, 4]
    assert [x[0] for x in collect(activity.top_raters_by_profile(r, m, 3))] == [1, 2, 3]


def test_band_queries_separate_the_cohort_rules(t):
    m, f, r = t
    assert collect(band.cohort_movies_in_band(r, m, f)) == [
        (1, "Red Kite (1995)", "Action|Comedy|Drama", 4.5),
        (10, "Iron Gate (1988)", "Action|War", 14 / 3),
    ]
    assert [(x[0], x[3]) for x in collect(band.movies_in_band(r, f))] == [(10, 4.5), (3, 4.5), (4, 4.5)]
    assert [(x[0], x[3]) for x in collect(band.movies_in_band_seen_by_cohort(r, m, f))] == [(10, 4.5), (3, 4.5)]


def test_cohort_users_and_numbering(t):
    m, f, r = t
    assert [x[0] for x in collect(band.cohort_users(m))] == [1, 10, 3, 4]
    assert sorted(collect(band.number_cohort_users(m))) == [(1, 1), (3, 2), (4, 3), (10, 4)]


def test_enrich_with_lookup(t):
    m, f, r = t
    got = dict((x[0], x[4]) for x in collect(activity.enrich_with_lookup(m, activity.active_users_lookup(r, 3))))
    assert got == {1: "4", 2: "3", 3: "NOT-FOUND", 4: "NOT-FOUND", 5: "NOT-FOUND", 10: "NOT-FOUND"}


def test_cohort_raters_per_movie_keeps_order_and_repeats(spark, t):
    m, f, r = t
    again = spark.createDataFrame([(1, 10, 3.0, None)], r.schema)
    got = dict((x[0], (x[1], x[2])) for x in collect(band.cohort_raters_per_movie(r.unionByName(again), m)))
    assert got[10] == (4, "1::1::3::4")
    assert got[1] == (2, "1::3")


def test_band_summary(t):
    m, f, r = t
    assert collect(band.band_summary(r, m, f)) == [(4, 4, 4)]


def test_genre_films_running_distinct_keeps_repeated_ids(spark, t):
    m, f, r = t
    again = spark.createDataFrame([(3, "Harbor, The (1972)", "Crime|Drama")], f.schema)
    got = sorted((x.movie_id, x.n_seen) for x in band.genre_films_numbered(f.unionByName(again)).collect())
    assert got == [(1, 1), (3, 2), (3, 2), (4, 3), (10, 4)]


def test_rater_lists_in_ranges_make_up_whole_lists(spark, t):
    m, f, r = t
    ranges = band.cohort_raters_by_id_range(r, m, bits=1).collect()
    whole = {x.movie_id: (x.n_entries, x.raters) for x in band.cohort_raters_per_movie(r, m).collect()}
    parts = {}
    for x in sorted(ranges):
        assert {int(i) >> 1 for i in x.raters.split("::")} == {x.id_range}
        parts.setdefault(x.movie_id, []).append(x)
    assert {k: (sum(x.n_entries for x in v), "::".join(x.raters for x in v)) for k, v in parts.items()} == whole
    assert len(ranges) > len(whole)


def test_numbering_of_sparse_keys(spark):
    from marquee.operators.ranking import number_rows

    ids = [1, 2, 70_000, 70_001, 1 << 20, -5, (1 << 62) + 1, (1 << 62) + 2, None]
    df = spark.createDataFrame([(i,) for i in ids], "k bigint").repartition(3)
    got = sorted((r.k, r.seq) for r in number_rows(df.where("k is not null"), "k").collect())
    assert got == [(k, i + 1) for i, k in enumerate(sorted(ids[:-1]))]
    assert [r.seq for r in number_rows(df, "k").where("k is null").collect()] == [1]
    assert number_rows(df.limit(0), "k").count() == 0


def test_sparse_keys_are_numbered_by_many_tasks(spark, tmp_path, monkeypatch):
    from marquee.operators import ranking

    ids = [(i * 2_654_435_761 % (1 << 32)) << 30 for i in range(20_000)]
    df = spark.createDataFrame([(i,) for i in ids], "k bigint")
    monkeypatch.setattr(ranking, "new_run_folder", lambda *_: str(tmp_path))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = ranking.number_rows(df, "k", out="n")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stored = spark.read.parquet(str(tmp_path / "table")).groupBy(F.input_file_name().alias("file")).count()
    assert max(r["count"] for r in stored.collect()) < 8_000
    assert [r.k for r in numbered.orderBy("n").collect()] == sorted(ids)


def test_band_job_writes_its_side_outputs(spark, t, tmp_path):
    m, f, r = t
    folder = tmp_path / "tables"
    for name, df in [("members", m), ("films", f), ("film_ratings", r)]:
        df.write.parquet(str(folder / f"{name}.parquet"))
    out = tmp_path / "out"
    got = band.movies_in_band_seen_by_cohort_job(spark, str(folder), out_dir=str(out))
    assert [x.movie_id for x in got.collect()] == [10, 3]

    def lines(name):
        return sorted(x.value for x in spark.read.text(str(out / name)).collect())

    assert lines("sizes") == ["4\t4\t4"]
    assert lines("cohort_numbered") == ["1\t1", "10\t4", "3\t2", "4\t3"]
    assert lines("genre_films_running") == [
        "1\tRed Kite (1995)\t1", "10\tIron Gate (1988)\t4", "3\tHarbor, The (1972)\t2", "4\tQuiet Field (2001)\t3"
    ]
    assert lines("output") == ["10\tIron Gate (1988)\tAction|War\t4.5", "3\tHarbor, The (1972)\tCrime|Drama\t4.5"]
