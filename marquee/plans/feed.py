"""The ratings feed and the stored ratings: parsing, audit, merge, de-duplication and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.counting import median_from_counts
from marquee.operators.dealing import deal_out
from marquee.operators.sketches import approx_distinct
from marquee.plans.duckdb_sql import rating_fields, valid_feed_ratings
from marquee.plans.jobs import Run
from marquee.functions.text import is_blank
from marquee.sources.bucketed import BucketedTable
from marquee.sources.feed import classify_rating_lines, parse_rating_feed, sorted_rating_feed, strict_ratings
from marquee.sources.sinks import write_table
from marquee.sources.tables import Tables
from marquee.sources.versioned import ChangeLogTable

PAIR = ["user_id", "movie_id"]
RATING_COLUMNS = [*PAIR, "rating", "ts"]
PARSED_COLUMNS = ["file", "line_no", "user_id", "movie_id", "rating", "ts", "received_at"]
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Typed ratings of the valid feed lines, once per (file, line_no)."""
    return parse_rating_feed(lines)[0].select(*PARSED_COLUMNS)


def quarantine_rating_lines(lines: DataFrame) -> DataFrame:
    """Non-blank feed lines that fail validation, once per (file, line_no), with a reason."""
    return parse_rating_feed(lines)[1]


def feed_audit(lines: DataFrame) -> DataFrame:
    """One row over all stored feed rows: records, files, blank, malformed and valid lines."""
    reason = F.col("reason")
    return classify_rating_lines(lines).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("file").alias("n_files"),
        F.count_if(reason == F.lit("blank")).alias("n_blank"),
        F.count_if(reason.isNotNull() & (reason != F.lit("blank"))).alias("n_malformed"),
        F.count_if(reason.isNull()).alias("n_valid"),
    )


def scan_feed_files_by_name(lines: DataFrame, fragment: str = "-202602") -> DataFrame:
    """Feed rows whose file name contains ``fragment``; the test is pushed down to the Parquet scan."""
    return lines.where(F.col("file").contains(fragment)).select("file", "line_no", "line", "received_at")


def scan_rating_lines_strict(lines: DataFrame) -> DataFrame:
    """Typed ratings of every non-blank line; the job stops with an error at a malformed line."""
    return strict_ratings(lines).select(*PARSED_COLUMNS)


def latest_rating(rows: DataFrame, n_rows: int | None = None) -> DataFrame:
    """One row per (user_id, movie_id): latest ts (null oldest), then greatest rating.

    ``n_rows`` is about the number of ``rows``, if counting them is costly.
    """
    # Dealt out once by pair; numbers as buffers keep both steps in hash aggregates, without sorting.
    at_time = deal_out(rows, *PAIR, n_rows=n_rows).groupBy(*PAIR, "ts").agg(F.max("rating").alias("rating"))
    moment = F.coalesce(F.unix_micros("ts"), F.lit(-(1 << 63)))
    best = at_time.groupBy(*PAIR).agg(F.max_by("rating", moment).alias("rating"), F.max("ts").alias("ts"))
    return best.select(*RATING_COLUMNS)


def merge_rating_feed(ratings: DataFrame, lines: DataFrame) -> DataFrame:
    """Stored ratings upserted with the valid feed rows; both compete alike for each pair."""
    feed = parse_rating_lines(lines).select(*RATING_COLUMNS)
    return latest_rating(ratings.select(*RATING_COLUMNS).unionByName(feed), ratings.count() + lines.count())


class RatingsTable(ChangeLogTable):
    """Stored ratings, one per user and film, with the change sets of later merges.

    The stored rows are bucketed by user and film, so merging changes into them when read shuffles the
    changes alone.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, latest_rating)
        self.base = BucketedTable(spark, f"{self.path}/base", PAIR)

    def seed(self, rows: DataFrame, n_rows: int | None = None) -> None:
        """Start the table from about ``n_rows`` rows."""
        self.base.commit(latest_rating(rows, n_rows))

    def merged(self, base: DataFrame, changes: DataFrame) -> DataFrame:
        def packed(rows: DataFrame, name: str) -> DataFrame:
            return rows.select(*PAIR, F.struct("ts", "rating").alias(name))

        both = packed(base, "_stored").join(packed(latest_rating(changes), "_new"), PAIR, "full_outer")
        # A missing time is older than any, and of equal times the greater rating counts.
        best = both.select(*PAIR, F.greatest("_stored", "_new").alias("_best"))
        return best.select(*PAIR, "_best.rating", "_best.ts")


def dedupe_film_ratings(ratings: DataFrame) -> DataFrame:
    """Stored ratings without exact repeats (a null ts equals a null ts)."""
    return ratings.select(*RATING_COLUMNS).distinct()


def utc_day(ts) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts) -> F.Column:
    """A timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def running_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Per UTC day: ratings, users first seen that day, and distinct users seen so far.

    Each user's first day comes from one aggregate; the running total is a window over the day
    table, whose size is bounded by the calendar span, not by the number of ratings.
    """
    dated = ratings.where(F.col("ts").isNotNull()).select("user_id", utc_day(F.col("ts")).alias("day"))
    per_day = dated.groupBy("day").agg(F.count(F.lit(1)).alias("n_ratings"))
    first_days = dated.groupBy("user_id").agg(F.min("day").alias("day"))
    new_users = first_days.groupBy("day").agg(F.count(F.lit(1)).alias("n_new_users"))
    days = per_day.join(new_users, "day", "left").withColumn(
        "n_new_users", F.coalesce(F.col("n_new_users"), F.lit(0)).cast("bigint")
    )
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("cum_users", F.sum("n_new_users").over(running).cast("bigint")).select(
        "day", "n_ratings", "n_new_users", "cum_users"
    )


def rerated_pairs(ratings: DataFrame) -> DataFrame:
    """Pairs of user and film stored with more than one distinct (rating, ts) row.

    Exact repeats count once. ``first_rating`` is the oldest version (a null ts oldest, then the
    lower rating) and ``latest_rating`` the one ``latest_rating_per_pair`` keeps.
    """
    # Rows of a pair are brought together once; both aggregates below work on that partitioning.
    versions = deal_out(ratings.select(*RATING_COLUMNS), *PAIR).distinct()
    packed = F.struct("ts", "rating")
    per_pair = versions.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n_versions"), F.min(packed).alias("_first"), F.max(packed).alias("_last")
    )
    return per_pair.where(F.col("n_versions") >= F.lit(2)).select(
        "user_id", "movie_id", "n_versions",
        F.col("_first.rating").alias("first_rating"), F.col("_last.rating").alias("latest_rating"),
    )


def feed_lateness_by_day(lines: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per UTC day of arrival: valid feed lines with a time, how many arrived late, the longest delay.

    A line is late when it arrived more than ``late_after_hours`` after its event time. Each
    delivered (file, line_no) counts once.
    """
    rows = parse_rating_lines(lines).where(F.col("ts").isNotNull())
    delay_hours = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(MICROS_PER_HOUR)
    return rows.groupBy(utc_day(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(delay_hours > F.lit(late_after_hours)).alias("n_late"),
        F.max(delay_hours).alias("max_delay_hours"),
    )


def feed_redelivery_by_file(lines: DataFrame) -> DataFrame:
    """Per delivered file: stored rows, distinct lines, and lines stored more than once.

    Copies are counted per (file, line_no) first, with partial counts combined map-side, so a
    file whose lines were redelivered many times still reduces to one row per line before the
    per-file totals.
    """
    per_line = lines.groupBy("file", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    return per_line.groupBy("file").agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("_copies") > F.lit(1)).alias("n_redelivered"),
    )


def utc_month(ts) -> F.Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def monthly_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per UTC month of ts: rating rows, distinct raters and mean rating; rows without ts skipped."""
    dated = ratings.where(F.col("ts").isNotNull()).withColumn("month", utc_month(F.col("ts")))
    return dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_raters"),
        F.avg("rating").alias("avg_rating"),
    )


def rater_retention(ratings: DataFrame) -> DataFrame:
    """Per UTC month in which users began rating and each month since: how many of them rated then.

    Ratings shrink to one row per user and month before users meet their first month; what remains is
    one row per pair of calendar months, and only that is spread over the months without activity.
    """
    months = ratings.where(F.col("ts").isNotNull()).select("user_id", utc_month(F.col("ts")).alias("month")).distinct()
    began = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    active = began.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("n"))
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "n")))
    cohorts = active.groupBy("cohort_month").agg(by_month.alias("by_month"), F.max("month").alias("last"))
    # One row per starting month.
    cohorts = cohorts.withColumn("last", F.max("last").over(Window.partitionBy()))
    since = F.sequence("cohort_month", "last", F.expr("INTERVAL 1 MONTH"))
    rows = cohorts.select("cohort_month", "by_month", F.posexplode(since).alias("months_later", "month"))
    size = F.try_element_at("by_month", F.col("cohort_month"))
    n_active = F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0).cast("long"))
    return rows.select(
        "cohort_month", "months_later", size.alias("cohort_size"), n_active.alias("n_active"), (n_active / size).alias("retention")
    )


def approx_distinct_raters_per_movie(ratings: DataFrame) -> DataFrame:
    """Per rated film: an HLL estimate of its distinct raters (about 0.8% standard error)."""
    return approx_distinct(ratings, "movie_id", "user_id", "est_raters")


def approx_median_rating_per_movie(ratings: DataFrame) -> DataFrame:
    """Per rated film: its row count and its median rating, the lower one of two middle ratings."""
    return median_from_counts(ratings, "movie_id", "rating", "median_rating")


# ---------------------------------------------------------------- jobs


def parse_rating_lines_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every line in one pass, writing ``status=valid`` ratings and ``status=quarantine`` lines.

    Both tables come from a single scan and de-duplication of the feed, written as one table
    partitioned by status; the ratings are read back from their partition. An input audit is observed while the table is written, with no extra pass over the feed,
    and saved beside it as a one-row table.
    """
    lines = Tables(spark, tables_dir).rating_lines
    run = Run(spark, "parse_rating_lines", out_dir)
    seen, kept = Observation("feed_lines"), Observation("feed_rows")
    observed = lines.observe(
        seen,
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(is_blank("line")).alias("n_blank"),
    )
    rows = sorted_rating_feed(observed).observe(
        kept,
        F.count_if(F.col("status") == F.lit("valid")).alias("n_valid_lines"),
        F.count_if(F.col("status") == F.lit("quarantine")).alias("n_quarantined_lines"),
    )
    rows.write.partitionBy("status").mode("errorifexists").parquet(run.path("feed"))
    audit = {**seen.get, **kept.get}
    write_table(spark.createDataFrame([audit]), run.path("audit"))
    return _feed_rows(spark, run.path("feed"), "valid").select(*PARSED_COLUMNS)


# Columns of the stored feed, so that it can be read when no line is valid or none is malformed.
FEED_ROWS = (
    "file string, line_no bigint, received_at timestamp, user_id bigint, movie_id bigint, rating double, ts timestamp,"
    " line string, reason string, status string"
)


def _feed_rows(spark: SparkSession, feed_dir: str, status: str) -> DataFrame:
    return spark.read.schema(FEED_ROWS).parquet(feed_dir).where(F.col("status") == status)


def read_quarantine(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The quarantined lines written by ``parse_rating_lines_job``."""
    return _feed_rows(spark, feed_dir, "quarantine").select("file", "line_no", "line", "reason")


def quarantine_rating_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_rating_lines(Tables(spark, tables_dir).rating_lines)


def feed_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_audit(Tables(spark, tables_dir).rating_lines)


def scan_feed_files_by_name_job(spark: SparkSession, tables_dir: str, fragment: str = "-202602") -> DataFrame:
    return scan_feed_files_by_name(Tables(spark, tables_dir).rating_lines, fragment)


def scan_rating_lines_strict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_rating_lines_strict(Tables(spark, tables_dir).rating_lines)


def latest_rating_per_pair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ratings reduced to the latest rating of each user for each film."""
    return latest_rating(Tables(spark, tables_dir).film_ratings)


def dedupe_film_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_film_ratings(Tables(spark, tables_dir).film_ratings)


def merge_rating_feed_job(
    spark: SparkSession, tables_dir: str, table_dir: str | None = None, compact_every: int = 30
) -> DataFrame:
    """Merge the feed into a ratings table and return the merged rows.

    The first run stores the merged table. Later runs commit the feed's latest ratings as one change set, so a
    small feed writes little; every ``compact_every`` of them the changes are folded into a new version. Each
    commit is one step, so a stopped run leaves the table as it was. Merging an already merged feed gives
    the same rows, because every pair keeps its latest rating either way.
    """
    t = Tables(spark, tables_dir)
    table = RatingsTable(spark, table_dir or Run(spark, "merge_rating_feed").path("ratings"))
    feed = parse_rating_lines(t.rating_lines).select(*RATING_COLUMNS)
    if not table.seeded():
        table.seed(t.film_ratings.select(*RATING_COLUMNS).unionByName(feed), t.film_ratings.count() + t.rating_lines.count())
        return table.read()
    batch = table.next_batch()
    table.append(latest_rating(feed, t.rating_lines.count()), batch)
    if (batch + 1) % compact_every == 0:
        table.compact()
    return table.read()


def running_distinct_raters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return running_distinct_raters(Tables(spark, tables_dir).film_ratings)


def rerated_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rerated_pairs(Tables(spark, tables_dir).film_ratings)


def feed_lateness_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_lateness_by_day(Tables(spark, tables_dir).rating_lines)


def feed_redelivery_by_file_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_redelivery_by_file(Tables(spark, tables_dir).rating_lines)


def monthly_rating_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_rating_activity(Tables(spark, tables_dir).film_ratings)


def rater_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rater_retention(Tables(spark, tables_dir).film_ratings)


def approx_distinct_raters_per_movie_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_raters_per_movie(Tables(spark, tables_dir).film_ratings)


def approx_median_rating_per_movie_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_median_rating_per_movie(Tables(spark, tables_dir).film_ratings)


# ---------------------------------------------------------------- DuckDB statements

PARSE_RATING_LINES_SQL = valid_feed_ratings()

QUARANTINE_RATING_LINES_SQL = f"""
SELECT DISTINCT file, line_no, line, reason FROM ({rating_fields()}) WHERE reason IS NOT NULL AND reason <> 'blank'
"""

FEED_AUDIT_SQL = f"""
SELECT count(*) AS n_records, count(DISTINCT file) AS n_files,
       count(*) FILTER (WHERE reason = 'blank') AS n_blank,
       count(*) FILTER (WHERE reason IS NOT NULL AND reason <> 'blank') AS n_malformed,
       count(*) FILTER (WHERE reason IS NULL) AS n_valid
FROM ({rating_fields()})
"""

SCAN_FEED_FILES_BY_NAME_SQL = "SELECT file, line_no, line, received_at FROM rating_lines WHERE contains(file, '-202602')"

_LATEST = """
SELECT user_id, movie_id, rating, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) AS rn
  FROM ({rows})) WHERE rn = 1
"""

LATEST_RATING_PER_PAIR_SQL = _LATEST.format(rows="SELECT user_id, movie_id, rating, ts FROM film_ratings")

MERGE_RATING_FEED_SQL = _LATEST.format(
    rows=f"SELECT user_id, movie_id, rating, ts FROM film_ratings UNION ALL SELECT user_id, movie_id, rating, ts FROM ({valid_feed_ratings()})"
)

DEDUPE_FILM_RATINGS_SQL = "SELECT DISTINCT user_id, movie_id, rating, ts FROM film_ratings"

RUNNING_DISTINCT_RATERS_SQL = """
WITH d AS (SELECT user_id, CAST(timezone('UTC', ts) AS DATE) AS day FROM film_ratings WHERE ts IS NOT NULL),
     per_day AS (SELECT day, count(*) AS n_ratings FROM d GROUP BY day),
     firsts AS (SELECT user_id, min(day) AS day FROM d GROUP BY user_id),
     new_users AS (SELECT day, count(*) AS n_new_users FROM firsts GROUP BY day)
SELECT p.day, p.n_ratings, coalesce(n.n_new_users, 0) AS n_new_users,
       CAST(sum(coalesce(n.n_new_users, 0)) OVER (ORDER BY p.day) AS BIGINT) AS cum_users
FROM per_day p LEFT JOIN new_users n USING (day)
"""

MONTHLY_RATING_ACTIVITY_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_raters, avg(rating) AS avg_rating
FROM film_ratings WHERE ts IS NOT NULL GROUP BY 1
"""

RATER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month
           FROM film_ratings WHERE ts IS NOT NULL),
     s AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY user_id),
     size AS (SELECT cohort_month, count(*) AS cohort_size FROM s GROUP BY cohort_month),
     grid AS (SELECT cohort_month, cohort_size, CAST(unnest(range(0, date_diff('month', cohort_month, last) + 1)) AS INTEGER) AS months_later
              FROM size, (SELECT max(month) AS last FROM m)),
     a AS (SELECT s.cohort_month, date_diff('month', s.cohort_month, m.month) AS months_later, count(*) AS n
           FROM m JOIN s USING (user_id) GROUP BY ALL)
SELECT g.cohort_month, g.months_later, g.cohort_size, coalesce(a.n, 0) AS n_active, coalesce(a.n, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN a ON g.cohort_month = a.cohort_month AND g.months_later = a.months_later
"""

RERATED_PAIRS_SQL = """
WITH v AS (SELECT DISTINCT user_id, movie_id, rating, ts FROM film_ratings),
     o AS (SELECT *, count(*) OVER (PARTITION BY user_id, movie_id) AS n_versions,
                  row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts ASC NULLS FIRST, rating ASC) AS up,
                  row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, rating DESC) AS down
           FROM v)
SELECT user_id, movie_id, n_versions, max(rating) FILTER (WHERE up = 1) AS first_rating,
       max(rating) FILTER (WHERE down = 1) AS latest_rating
FROM o WHERE n_versions >= 2 GROUP BY user_id, movie_id, n_versions
"""

FEED_LATENESS_BY_DAY_SQL = f"""
WITH p AS ({valid_feed_ratings()}),
     d AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day,
                  (epoch_us(received_at) - epoch_us(ts)) / 3600000000.0 AS delay_hours FROM p WHERE ts IS NOT NULL)
SELECT day, count(*) AS n_lines, count(*) FILTER (WHERE delay_hours > 24) AS n_late, max(delay_hours) AS max_delay_hours
FROM d GROUP BY day
"""

FEED_REDELIVERY_BY_FILE_SQL = """
WITH per_line AS (SELECT file, line_no, count(*) AS copies FROM rating_lines GROUP BY file, line_no)
SELECT file, sum(copies) AS n_rows, count(*) AS n_lines, count(*) FILTER (WHERE copies > 1) AS n_redelivered
FROM per_line GROUP BY file
"""
