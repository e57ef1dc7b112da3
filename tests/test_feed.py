"""Feed parsing, quarantine, merge and member upserts on small rows built here.

The feed lines below are made up for the tests, including deliberately broken ones.
"""

import datetime
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marquee.plans import feed, members
from marquee.sources.tables import FEED_LINES, FILM_RATINGS, MEMBERS
from marquee.sources.versioned import OutdatedBase, VersionedTable

T0 = datetime.datetime(2026, 1, 1)

RATING_LINES = [
    ("ratings-a.dat", 1, "1::10::4::1767225600", T0),
    ("ratings-a.dat", 1, "1::10::4::1767225600", T0),  # redelivered copy
    ("ratings-a.dat", 2, "   ", T0),
    ("ratings-a.dat", 3, "2::short", T0),
    ("ratings-a.dat", 4, "#12::10::3::1767225600", T0),
    ("ratings-a.dat", 5, "3::45a::3::1767225600", T0),
    ("ratings-a.dat", 6, "3::11::4,5::1767225600", T0),
    ("ratings-a.dat", 7, " 4 :: 11 :: 3.5 :: 1767229200 ::extra\r", T0),
    ("ratings-b.dat", 1, "5::12::7", T0),
    ("ratings-b.dat", 2, "", T0),
    ("ratings-b.dat", 3, "6::12::x::1", T0),
    ("ratings-b.dat", 4, "1::10::5::notatime", T0),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(RATING_LINES, FEED_LINES)


def test_parse_keeps_each_valid_line_once(lines):
    got = {(r.file, r.line_no): (r.user_id, r.movie_id, r.rating, r.ts) for r in feed.parse_rating_lines(lines).collect()}
    assert got == {
        ("ratings-a.dat", 1): (1, 10, 4.0, datetime.datetime(2026, 1, 1, 0, 0)),
        ("ratings-a.dat", 7): (4, 11, 3.5, datetime.datetime(2026, 1, 1, 1, 0)),
        ("ratings-b.dat", 1): (5, 12, 7.0, None),
        ("ratings-b.dat", 4): (1, 10, 5.0, None),
    }


def test_quarantine_reasons(lines):
    got = {(r.file, r.line_no): r.reason for r in feed.quarantine_rating_lines(lines).collect()}
    assert got == {
        ("ratings-a.dat", 3): "too_few_fields",
        ("ratings-a.dat", 4): "bad_user_id",
        ("ratings-a.dat", 5): "bad_movie_id",
        ("ratings-a.dat", 6): "bad_rating",
        ("ratings-b.dat", 3): "bad_rating",
    }


def test_audit_accounts_for_every_row(lines):
    r = feed.feed_audit(lines).first()
    assert (r.n_records, r.n_files, r.n_blank, r.n_malformed, r.n_valid) == (12, 2, 2, 5, 5)


def test_strict_scan_stops_at_a_malformed_line(lines):
    with pytest.raises(PySparkException, match="malformed rating line"):
        feed.scan_rating_lines_strict(lines).collect()
    clean = lines.where(F.col("line_no").isin(1, 2, 7) & (F.col("file") == "ratings-a.dat"))
    assert feed.scan_rating_lines_strict(clean).count() == 3


def test_merge_keeps_latest_and_is_idempotent(spark, lines):
    stored = spark.createDataFrame(
        [(1, 10, 2.0, datetime.datetime(2025, 1, 1)), (1, 10, 2.0, datetime.datetime(2025, 1, 1)),
         (4, 11, 1.0, None), (9, 9, 3.0, None), (9, 9, 4.0, None)],
        FILM_RATINGS,
    )
    once = feed.merge_rating_feed(stored, lines)
    got = {(r.user_id, r.movie_id): (r.rating, r.ts) for r in once.collect()}
    assert got == {
        (1, 10): (4.0, datetime.datetime(2026, 1, 1)),
        (4, 11): (3.5, datetime.datetime(2026, 1, 1, 1)),
        (5, 12): (7.0, None),
        (9, 9): (4.0, None),
    }
    twice = feed.merge_rating_feed(once, lines)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_versioned_table_commits_whole_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.current() is None
    table.commit(spark.range(3))
    table.commit(spark.range(5))
    assert table.current() == 2
    assert table.read().count() == 5
    assert table.read(1).count() == 3


MEMBER_LINES = [
    ("users-a.dat", 1, "1::F::35::7::01001", T0),
    ("users-a.dat", 2, "1::M::40::3::02002", T0 + datetime.timedelta(days=2)),
    ("users-a.dat", 2, "1::M::40::3::02002", T0 + datetime.timedelta(days=2)),  # redelivered copy
    ("users-a.dat", 3, "7::m::::12::", T0),
    ("users-a.dat", 4, "8::M", T0),
    ("users-a.dat", 5, "x9::M::25::1::1", T0),
    ("users-a.dat", 6, "9::M::abc::1::1", T0),
    ("users-a.dat", 7, "", T0),
]


def test_a_merge_from_an_outdated_version_is_refused(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "t"))
    assert table.commit(spark.range(3), base=0) == 1
    first, second = (table.read(1).unionByName(spark.range(n, n + 1)) for n in (10, 20))
    assert table.commit(first, base=1) == 2
    with pytest.raises(OutdatedBase):
        table.commit(second, base=1)
    table.commit(table.read(2).unionByName(spark.range(20, 21)), base=2)
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2, 10, 20]


def test_upsert_members(spark):
    stored = spark.createDataFrame([(1, "M", 25, "4", "01001"), (2, " F ", None, None, None)], MEMBERS)
    lines = spark.createDataFrame(MEMBER_LINES, FEED_LINES)
    out = members.upsert_members(stored, lines)
    got = {r.user_id: tuple(r)[1:] for r in out.collect()}
    assert got == {1: ("M", 40, "3", "02002"), 2: (" F ", None, None, None), 7: ("m", None, "12", None)}
    again = members.upsert_members(out, lines)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, out.collect()), key=repr)
    reasons = {r.line_no: r.reason for r in members.quarantine_member_lines(lines).collect()}
    assert reasons == {4: "too_few_fields", 5: "bad_user_id", 6: "bad_age"}


def test_one_pass_job_writes_both_tables(spark, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    spark.createDataFrame(RATING_LINES, FEED_LINES).write.parquet(str(folder / "rating_lines.parquet"))
    out = tmp_path / "out"
    got = feed.parse_rating_lines_job(spark, str(folder), out_dir=str(out))
    assert got.count() == 4
    bad = feed.read_quarantine(spark, str(out / "feed"))
    assert sorted(r.line_no for r in bad.collect()) == [3, 3, 4, 5, 6]
    audit = spark.read.parquet(str(out / "audit")).first().asDict()
    assert audit == {"n_records": 12, "n_blank": 2, "n_valid_lines": 4, "n_quarantined_lines": 5}


def test_change_log_replay_and_compaction(spark, tmp_path):
    from marquee.sources.versioned import ChangeLogTable

    table = ChangeLogTable(spark, str(tmp_path / "t"), feed.latest_rating)
    table.seed(spark.createDataFrame([(1, 1, 2.0, None), (2, 2, 3.0, datetime.datetime(2025, 1, 1))], FILM_RATINGS))
    change = spark.createDataFrame([(1, 1, 4.0, datetime.datetime(2026, 1, 1))], FILM_RATINGS)
    table.append(change, 0)
    table.append(change, 0)
    table.append(spark.createDataFrame([(3, 3, 5.0, None)], FILM_RATINGS), 1)
    want = {(1, 1): 4.0, (2, 2): 3.0, (3, 3): 5.0}
    assert {(r.user_id, r.movie_id): r.rating for r in table.read().collect()} == want
    assert table.compact() == 2
    assert table._through(2) == 1
    assert {(r.user_id, r.movie_id): r.rating for r in table.read().collect()} == want


def test_batches_are_written_once_and_failed_attempts_ignored(spark, tmp_path):
    from marquee.sources.batches import committed_batches, read_batches, write_batch

    root = str(tmp_path / "out")
    first = write_batch(spark.range(3), root, 0)
    assert write_batch(spark.range(10), root, 0) == first
    (tmp_path / "out" / "batch-000000001-deadbeef").mkdir()
    write_batch(spark.range(2), root, 2)
    assert sorted(committed_batches(spark, root)) == [0, 2]
    schema = spark.range(1).schema
    assert read_batches(spark, root, schema).count() == 5
    assert read_batches(spark, root, schema, after=0).count() == 2
    assert read_batches(spark, str(tmp_path / "none"), schema).count() == 0


def test_merge_job_rerun_leaves_rows_unchanged(spark, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    spark.createDataFrame(RATING_LINES, FEED_LINES).write.parquet(str(folder / "rating_lines.parquet"))
    spark.createDataFrame([(9, 9, 3.0, None), (1, 10, 2.0, datetime.datetime(2025, 1, 1))], FILM_RATINGS).write.parquet(
        str(folder / "film_ratings.parquet")
    )
    table_dir = str(tmp_path / "merged")
    once = sorted(map(tuple, feed.merge_rating_feed_job(spark, str(folder), table_dir).collect()), key=repr)
    twice = sorted(map(tuple, feed.merge_rating_feed_job(spark, str(folder), table_dir).collect()), key=repr)
    assert once == twice and len(once) == 4
    # The second run wrote the feed's ratings only, not the table.
    table = feed.RatingsTable(spark, table_dir)
    assert table.base.current() == 1 and table.next_batch() == 1
    assert table.compact() == 2 and sorted(map(tuple, table.read().collect()), key=repr) == once


def test_merging_changes_leaves_stored_ratings_where_they_are(spark, tmp_path):
    chance = random.Random(1)
    days = [None, datetime.datetime(2025, 1, 1), datetime.datetime(2026, 1, 1)]
    rows = [(chance.randrange(40), chance.randrange(20), chance.randrange(1, 6) / 1.0, chance.choice(days)) for _ in range(900)]
    stored, change = spark.createDataFrame(rows[:700], FILM_RATINGS), spark.createDataFrame(rows[700:], FILM_RATINGS)
    feed.RatingsTable(spark, str(tmp_path / "t")).seed(stored)
    table = feed.RatingsTable(spark.newSession(), str(tmp_path / "t"))
    table.append(change, 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = table.read()
        want = feed.latest_rating(stored.unionByName(change)).collect()
        assert sorted(map(tuple, merged.collect()), key=repr) == sorted(map(tuple, want), key=repr)
        plan = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    stored_side = plan[: plan.index("Initial Plan") if "Initial Plan" in plan else None].split("SortMergeJoin")[1].split("HashAggregate")[0]
    assert "Bucketed: true" in stored_side and "Exchange" not in stored_side
