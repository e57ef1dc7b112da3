"""Run a query from the command line.

    python -m marquee list
    python -m marquee run cohort_movies_in_band /data/ratings-tables --show 20
    python -m marquee run active_users /data/ratings-tables --set n=50 --out /shared/exports/active-2026-02 --local
    python -m marquee load film_ratings /data/ratings.dat /data/ratings-tables

Every ``<name>_job`` function of the query modules can be run by name. The result is written as
Parquet to ``--out`` when given (jobs with their own text outputs also place those there), and
the first rows can be printed with ``--show``. ``--set`` changes a parameter of the query, such as n, k,
titles, lo, hi or occupation. ``load`` turns '::' text files into a table that every query can read.
"""

from __future__ import annotations

import argparse
import inspect

from marquee.plans import activity, band, catalog, fair_scores, feed, members, recommend, release, reports, similar, zips
from marquee.session import cluster_session, local_session
from marquee.sources.sinks import write_table
from marquee.sources.tables import TEXT_FIELDS, read_text_table, table_path

MODULES = [activity, band, catalog, fair_scores, feed, members, recommend, release, reports, similar, zips]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return found


def describe(name: str, fn) -> str:
    """First docstring line of the job, or of the transform it runs."""
    module = inspect.getmodule(fn)
    for candidate in (fn, getattr(module, name, None)):
        doc = inspect.getdoc(candidate) if candidate is not None else None
        if doc:
            return doc.split("\n")[0]
    return ""


def settings(fn, given: list[str]) -> dict:
    """``name=value`` texts as arguments of ``fn``, each of the type of the parameter's default."""
    params = {n: p for n, p in inspect.signature(fn).parameters.items() if p.default is not p.empty}
    found = {}
    for text in given:
        name, _, value = text.partition("=")
        if name not in params:
            raise SystemExit(f"no parameter {name!r}; the query has: {', '.join(params) or 'none'}")
        default = params[name].default
        found[name] = value if default is None else type(default)(value)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query over a folder of tables")
    run.add_argument("query")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="folder for the query's outputs and its Parquet result")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="set a parameter of the query")
    load = sub.add_parser("load", help="write '::' text files as a table")
    load.add_argument("table", choices=sorted(TEXT_FIELDS))
    load.add_argument("text_path")
    load.add_argument("tables_dir")
    for command in (run, load):
        command.add_argument("--local", action="store_true", help="run in a local session")
    args = parser.parse_args(argv)

    known = jobs()
    if args.command == "list":
        for name in sorted(known):
            print(f"{name}\t{describe(name, known[name])}")
        return
    if args.command == "run":
        fn = known[args.query]
        kwargs = settings(fn, args.set)
    spark = local_session() if args.local else cluster_session()
    if args.command == "load":
        write_table(read_text_table(spark, args.text_path, args.table), table_path(args.tables_dir, args.table))
        return
    params = inspect.signature(fn).parameters
    if args.out and "out_dir" in params:
        kwargs.setdefault("out_dir", f"{args.out.rstrip('/')}/outputs")
    result = fn(spark, args.tables_dir, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(f"{args.out.rstrip('/')}/result")
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
