"""Declared schemas of the ratings tables and a loader for a folder of Parquet tables.

Every table is read with its declared schema, so no job depends on schema inference, and the
Parquet reader prunes columns and pushes filters down to the scan. Tables delivered as '::' text are
read with the same schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.text import read_delimited

MEMBERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("zip", T.StringType()),
    ]
)

FILMS = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)

FILM_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

FEED_LINES = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

OCCUPATION_CODES = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)

SCHEMAS: dict[str, T.StructType] = {
    "members": MEMBERS,
    "films": FILMS,
    "film_ratings": FILM_RATINGS,
    "rating_lines": FEED_LINES,
    "member_lines": FEED_LINES,
    "occupation_codes": OCCUPATION_CODES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


# Fields that a text line of the table must hold.
TEXT_FIELDS = {
    "members": ["user_id"],
    "films": ["movie_id", "title"],
    "film_ratings": ["user_id", "movie_id", "rating"],
}


def read_text_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Table ``name`` from '::' text files: fields in stored order, times as epoch seconds.

    Text fields stay as they stand in the file. A missing id or title, or a number that can't be read,
    stops the job.
    """
    schema = SCHEMAS[name]
    times = [f.name for f in schema if isinstance(f.dataType, T.TimestampType)]
    written = T.StructType([T.StructField(f.name, T.LongType() if f.name in times else f.dataType) for f in schema])
    rows = read_delimited(spark, path, written, required=TEXT_FIELDS[name], trim=False)
    return rows.withColumns({c: F.timestamp_seconds(c) for c in times})


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
