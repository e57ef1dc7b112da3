"""Stream jobs over landing files written here, stopped and resumed from their checkpoints.

The feed lines are made up for the tests. Each stream's final output must equal the batch query
over all lines, whatever the batch boundaries, redeliveries and restarts.
"""

import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from marquee.plans import feed
from marquee.sources import batches
from marquee.sources.delivered import DeliveredLines
from marquee.sources.tables import FEED_LINES, FILM_RATINGS
from marquee.sources.versioned import ChangeLogTable
from marquee.streaming import feed_stream as fs
from tests.frames import assert_same_rows

T0 = datetime.datetime(2026, 1, 1)


def day_lines(day: int):
    """Lines delivered on one day: valid ratings, a late one, a copy, a blank and a broken line."""
    at = T0 + datetime.timedelta(days=day)
    epoch = int((at - datetime.datetime(1970, 1, 1)).total_seconds())
    f = f"ratings-{day:02d}.dat"
    rows = [(f, i + 1, f"{100 + i % 3}::{i % 4}::{(i % 5) + 1}::{epoch - 60 * i}", at + datetime.timedelta(minutes=i)) for i in range(6)]
    rows.append((f, 7, f"{101}::9::4.5::{epoch - 86400 * 20}", at + datetime.timedelta(minutes=7)))
    rows.append(rows[2])
    rows.append((f, 8, "  ", at + datetime.timedelta(minutes=8)))
    rows.append((f, 9, "12::oops", at + datetime.timedelta(minutes=9)))
    return rows


@pytest.fixture()
def landing(spark, tmp_path):
    path = str(tmp_path / "landing")

    def drop(days):
        for d in days:
            spark.createDataFrame(day_lines(d), FEED_LINES).coalesce(1).write.mode("append").parquet(path)

    return path, drop


def all_lines(spark, days):
    return spark.createDataFrame([r for d in days for r in day_lines(d)], FEED_LINES)


def test_ingest_survives_restart(spark, tmp_path, landing):
    path, drop = landing
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    drop(range(3))
    fs.ingest_rating_lines(spark, path, out, ckpt, files_per_batch=1)
    drop(range(3, 6))
    fs.ingest_rating_lines(spark, path, out, ckpt, files_per_batch=2)
    fs.ingest_rating_lines(spark, path, out, ckpt, files_per_batch=2)
    expected = feed.parse_rating_lines(all_lines(spark, range(6)))
    assert_same_rows(fs.read_ingested(spark, out).toPandas(), expected.toPandas())
    bad = fs.read_ingested(spark, out, "quarantine")
    assert bad.count() == 6 and bad.where(F.col("reason") == "too_few_fields").count() == 6


def test_active_users_and_hourly_after_restart(spark, tmp_path, landing):
    path, drop = landing
    drop(range(2))
    counts, hours = str(tmp_path / "counts"), str(tmp_path / "hours")
    fs.active_user_stream(spark, path, counts, str(tmp_path / "c1"))
    fs.hourly_rating_stream(spark, path, hours, str(tmp_path / "c2"))
    drop(range(2, 4))
    fs.active_user_stream(spark, path, counts, str(tmp_path / "c1"))
    fs.hourly_rating_stream(spark, path, hours, str(tmp_path / "c2"))

    valid = feed.parse_rating_lines(all_lines(spark, range(4)))
    want_counts = valid.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings")).where("n_ratings >= 5")
    assert_same_rows(fs.active_users_from_updates(spark, counts, n=5).toPandas(), want_counts.toPandas())

    timed = valid.where(F.col("ts").isNotNull())
    want_hours = timed.groupBy(feed.utc_hour(F.col("ts")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )
    assert_same_rows(fs.hourly_from_updates(spark, hours).toPandas(), want_hours.toPandas())


def test_merge_stream_equals_batch_merge(spark, tmp_path, landing):
    path, drop = landing
    stored = spark.createDataFrame(
        [(100, 0, 1.0, datetime.datetime(2020, 1, 1)), (555, 5, 2.0, None), (555, 5, 2.0, None)], FILM_RATINGS
    )
    table_dir, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    drop(range(2))
    fs.merge_rating_stream(spark, stored, path, table_dir, ckpt, compact_every=2)
    drop(range(2, 5))
    fs.merge_rating_stream(spark, stored, path, table_dir, ckpt, files_per_batch=2, compact_every=2)
    table = fs.ratings_change_log(spark, table_dir)
    want = feed.merge_rating_feed(stored, all_lines(spark, range(5)))
    assert_same_rows(table.read().toPandas(), want.toPandas())
    table.compact()
    assert_same_rows(table.read().toPandas(), want.toPandas())


def test_few_changes_do_not_rewrite_a_large_table(spark, tmp_path):
    stored = spark.range(20_000).selectExpr("id AS user_id", "id * 7919 AS movie_id", "3.5D AS rating", "timestamp_seconds(id * 104729) AS ts")
    table = fs.ratings_change_log(spark, str(tmp_path / "table"))
    table.BASE_PER_CHANGES = 1
    table.seed(stored)
    for batch, day in enumerate(range(2)):
        table.append(feed.parse_rating_lines(all_lines(spark, [day])).select(*feed.RATING_COLUMNS), batch)
        table.compact_if_due(batch, 1)
    assert table.base.current() == 1
    assert_same_rows(table.read().toPandas(), feed.merge_rating_feed(stored, all_lines(spark, range(2))).toPandas())
    table.append(stored.selectExpr("user_id + 50000 AS user_id", "movie_id", "rating", "ts"), 2)
    table.compact_if_due(2, 2)
    assert table.base.current() == 1
    table.append(stored.selectExpr("user_id + 90000 AS user_id", "movie_id", "rating", "ts"), 3)
    table.compact_if_due(3, 2)
    assert table.base.current() == 2


def test_no_line_is_too_late_or_misled_by_a_future_one(spark, tmp_path, landing):
    """Made-up lines: one dated years ahead, then normal ones, then a folder delivered 59 days late."""
    path, drop = landing
    future = [("ratings-99.dat", 1, "1::1::5::4000000000", T0 + datetime.timedelta(days=60))]
    spark.createDataFrame(future, FEED_LINES).write.mode("append").parquet(path)
    jobs = [
        (fs.ingest_rating_lines, str(tmp_path / "out"), str(tmp_path / "c1")),
        (fs.hourly_rating_stream, str(tmp_path / "hours"), str(tmp_path / "c2")),
        (fs.active_user_stream, str(tmp_path / "users"), str(tmp_path / "c3")),
    ]
    for days in ([], [60], [1]):
        drop(days)
        for job, out, checkpoint in jobs:
            job(spark, path, out, checkpoint)
    # Each day has seven valid lines, one of them delivered twice.
    assert fs.read_ingested(spark, jobs[0][1]).count() == 15
    # The folder came when its hours were final, so its lines are set aside; the line dated ahead closed none.
    assert fs.hourly_from_updates(spark, jobs[1][1]).agg(F.sum("n_ratings")).first()[0] == 8
    assert fs.late_ratings(spark, jobs[1][1]).count() == 7
    assert fs.active_users_from_updates(spark, jobs[2][1], n=1).agg(F.sum("n_ratings")).first()[0] == 15


def stored(spark, folder):
    """Every row of every file under a batch folder, whatever readers make of it."""
    return spark.read.option("recursiveFileLookup", "true").parquet(folder)


def test_copies_in_later_batches_add_no_row(spark, tmp_path, landing):
    path, drop = landing
    out, users, hours = (str(tmp_path / name) for name in ("out", "users", "hours"))
    for days in ([0, 1], [1], [0, 2], [2]):
        drop(days)
        fs.ingest_rating_lines(spark, path, out, str(tmp_path / "c1"))
        fs.active_user_stream(spark, path, users, str(tmp_path / "c2"), compact_every=3)
        fs.hourly_rating_stream(spark, path, hours, str(tmp_path / "c3"), compact_every=3)
    expected = feed.parse_rating_lines(all_lines(spark, range(3)))
    assert_same_rows(stored(spark, f"{out}/ratings").toPandas(), expected.toPandas())
    assert stored(spark, f"{out}/quarantine").count() == 3
    assert fs.active_users_from_updates(spark, users, n=1).agg(F.sum("n_ratings")).first()[0] == 21
    assert fs.hourly_from_updates(spark, hours).agg(F.sum("n_ratings")).first()[0] == 21


def test_every_batch_writes_the_counts_it_changed(spark, tmp_path, landing):
    path, drop = landing
    out, ckpt = str(tmp_path / "users"), str(tmp_path / "ckpt")
    drop([0])
    fs.active_user_stream(spark, path, out, ckpt)
    one = [("ratings-77.dat", 1, "101::1::5::1767225600", T0), ("ratings-77.dat", 2, "900::1::5::1767225600", T0)]
    spark.createDataFrame(one, FEED_LINES).coalesce(1).write.mode("append").parquet(path)
    fs.active_user_stream(spark, path, out, ckpt)
    last = max(batches.committed_batches(spark, f"{out}/totals/changes").items())[1]
    assert sorted(map(tuple, spark.read.parquet(last).collect())) == [(101, 4), (900, 1)]


def test_a_batch_stopped_halfway_is_written_again_as_it_was(spark, tmp_path, landing, monkeypatch):
    path, drop = landing
    drop([0])
    jobs = [(fs.ingest_rating_lines, "out"), (fs.active_user_stream, "users"), (fs.hourly_rating_stream, "hours")]
    with monkeypatch.context() as stopped:
        # The outputs are written, the index is not.
        stopped.setattr(DeliveredLines, "take", lambda *_: 1 / 0)
        for job, name in jobs:
            with pytest.raises(StreamingQueryException):
                job(spark, path, str(tmp_path / name), str(tmp_path / f"{name}-c"))
    drop([0, 1])
    for job, name in jobs:
        job(spark, path, str(tmp_path / name), str(tmp_path / f"{name}-c"))
    assert stored(spark, str(tmp_path / "out/ratings")).count() == 14
    assert fs.active_users_from_updates(spark, str(tmp_path / "users"), n=1).agg(F.sum("n_ratings")).first()[0] == 14
    assert fs.hourly_from_updates(spark, str(tmp_path / "hours")).agg(F.sum("n_ratings")).first()[0] == 14


def test_final_hours(spark, tmp_path, landing):
    path, drop = landing
    out, ckpt = str(tmp_path / "hours"), str(tmp_path / "ckpt")
    drop([0, 20, 40])
    fs.hourly_rating_stream(spark, path, out, ckpt)
    hours = {r.hour: r.n_ratings for r in fs.hourly_from_updates(spark, out, final_only=True).collect()}
    # Of the line 20 days before the first day, of that day, and of the line 20 days before the second.
    assert hours == {T0 - datetime.timedelta(days=20): 1, T0 - datetime.timedelta(hours=1): 5, T0: 2}


@pytest.mark.parametrize("job", [fs.hourly_rating_stream, fs.active_user_stream])
def test_counting_splits_no_line_again(spark, tmp_path, landing, monkeypatch, job):
    path, drop = landing
    drop([0])
    plans, append = [], ChangeLogTable.append

    def watched(table, rows, batch_id):
        if table.path.endswith("/totals"):
            plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        append(table, rows, batch_id)

    monkeypatch.setattr(ChangeLogTable, "append", watched)
    job(spark, path, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    # What stands above the kept lines is done again for every table made of them.
    above, kept = plans[0].split("InMemoryRelation", 1)
    assert "split(" in kept and "split(" not in above
