"""marquee: batch and streaming analytics over movie-ratings data, written as Spark jobs.

The package is organised by role:

* ``functions`` - column expressions (trimming, title stripping, genre lists, feed-field checks).
* ``operators`` - reusable DataFrame operators (counting, ranking, latest-row selection, ordered
  list aggregation, sketches, tagged unions).
* ``sources`` - table loading, delimited-text scans, feed parsing, lookups and sinks.
* ``plans`` - the end-to-end queries, each a pure DataFrame transform plus a job entry point.
* ``streaming`` - Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
