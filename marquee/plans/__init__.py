"""End-to-end queries.

Each query is a pure ``DataFrame -> DataFrame`` transform named for what it computes, plus a job
``<name>_job(spark, tables_dir, ...)`` that reads the tables of a folder, runs the transform with
its default parameters, performs the query's output steps (text exports, intermediate tables,
side outputs) under a fresh run folder, and returns the result. Where DuckDB SQL states the same
result, it sits beside the query as a constant ending in ``_SQL``.
"""
