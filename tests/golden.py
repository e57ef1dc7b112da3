"""A small hand-made ratings data set whose answers are worked out by hand.

All rows are made up for the tests. User 99 is unknown to the members table, user 10 has no
ratings, user 3 is a lower-case 'm' and user 4 has a ZIP+4 code.
"""

import datetime

from pyspark.sql import SparkSession

from marquee.sources.tables import FILMS, FILM_RATINGS, MEMBERS

MEMBER_ROWS = [
    (1, "M", 25, "4", "01001"),
    (2, "F", 35, "7", "01001"),
    (3, "m", 18, "0", "20002"),
    (4, "M", 30, "1", "30003-1234"),
    (5, "F", 45, "2", "40004"),
    (10, " M ", 18, "4", "50005"),
]

FILM_ROWS = [
    (1, "Red Kite (1995)", "Action|Comedy|Drama"),
    (2, "Liftoff! (1980)", "Comedy"),
    (3, "Harbor, The (1972)", "Crime|Drama"),
    (4, "Quiet Field (2001)", "Drama"),
    (10, "Iron Gate (1988)", "Action|War"),
]


def _ts(i):
    return datetime.datetime(2020, 1, 1, 0, 0, i)


RATING_ROWS = [
    (1, 1, 5.0, _ts(0)),
    (3, 1, 4.0, _ts(1)),
    (2, 1, 1.0, _ts(2)),
    (1, 2, 5.0, _ts(3)),
    (4, 2, 4.0, _ts(4)),
    (1, 3, 4.0, _ts(5)),
    (2, 3, 5.0, _ts(6)),
    (2, 4, 5.0, _ts(7)),
    (5, 4, 4.0, _ts(8)),
    (1, 10, 4.0, _ts(9)),
    (3, 10, 5.0, _ts(10)),
    (4, 10, 5.0, _ts(11)),
    (99, 10, 4.0, _ts(12)),
]


def tables(spark: SparkSession, partitions: int = 1):
    return (
        spark.createDataFrame(MEMBER_ROWS, MEMBERS).repartition(partitions),
        spark.createDataFrame(FILM_ROWS, FILMS).repartition(partitions),
        spark.createDataFrame(RATING_ROWS, FILM_RATINGS).repartition(partitions),
    )
