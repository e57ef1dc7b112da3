"""Physical plans: no Python evaluation, bounded broadcasts, top-k without a global sort, pushdown."""

import pytest

from marquee.plans import activity, band, catalog, feed, members, zips
from marquee.sources.tables import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.001")


def test_no_python_evaluation_anywhere(t):
    frames = [
        catalog.genres_prose_table(t.films, "rotated"), catalog.genre_rating_stats(t.film_ratings, t.films),
        feed.parse_rating_lines(t.rating_lines), members.upsert_members(t.members, t.member_lines),
        band.cohort_raters_per_movie(t.film_ratings, t.members), zips.zips_by_avg_age(zips.zip_means(t.members)),
    ]
    for df in frames:
        p = plan(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_top_k_uses_take_ordered(t):
    assert "TakeOrderedAndProject" in plan(activity.top_rating_counts(t.film_ratings, 10))


def test_top_raters_broadcasts_only_the_top_k(t):
    p = plan(activity.top_raters(t.film_ratings, t.members, 10))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_ties_use_a_scalar_cut_not_a_global_window(t):
    p = plan(activity.top_raters_with_ties(t.film_ratings, t.members, 10))
    assert "Subquery" in p and "Window" not in p


def test_file_fragment_filter_reaches_the_scan(t):
    df = feed.scan_feed_files_by_name(t.rating_lines, "-202602")
    df.explain()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(file,-202602)" in text


def test_scans_read_only_needed_columns(t):
    text = plan(activity.ratings_per_user(t.film_ratings))
    assert "ReadSchema: struct<user_id:bigint>" in text


def test_per_genre_top_k_is_limited_inside_tasks(t):
    p = plan(catalog.top_films_per_genre(t.film_ratings, t.films))
    assert "WindowGroupLimit" in p


def test_numbering_moves_no_rows_for_its_window(t):
    p = plan(band.number_cohort_users(t.members))
    # The one window runs over the sizes of ranges, after they are counted.
    assert p.count("Window ") == 1 and "HashAggregate(keys=[_range" in p and "SortMergeJoin" not in p


def test_broadcast_only_behind_a_bound(spark):
    from marquee.operators.joins import bounded_broadcast, broadcast_if_small

    big = spark.range(50).withColumnRenamed("id", "k")
    small = spark.range(5).withColumnRenamed("id", "k")
    assert "BroadcastHashJoin" in plan(big.join(broadcast_if_small(small, 10), "k"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in plan(small.join(broadcast_if_small(big, 10), "k"))
        assert "BroadcastHashJoin" not in plan(small.join(bounded_broadcast(big, 10_000_000), "k"))
        assert "BroadcastHashJoin" in plan(big.join(bounded_broadcast(small, 5), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
