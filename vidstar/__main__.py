"""Command line: run a named query over a data folder, or list the queries.

    python -m vidstar list
    python -m vidstar run NAME DATA_DIR [--from DATE] [--to DATE] [--channel ID ...]
                          [--out PATH] [--show N] [--master URL]

``--from``, ``--to`` (both included) and ``--channel`` narrow the dashboard
queries that take them.

``--out`` writes the result as Parquet (replacing that folder); otherwise
the first ``--show`` rows are printed. Jobs that write intermediate data use
the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments and run the command; returns the exit status."""
    parser = argparse.ArgumentParser(prog="vidstar")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the query names")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("name")
    run.add_argument("data_dir")
    run.add_argument("--from", dest="lo", metavar="DATE")
    run.add_argument("--to", dest="hi", metavar="DATE")
    run.add_argument("--channel", dest="channels", metavar="ID", action="append")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master")
    args = parser.parse_args(argv)

    from vidstar.plans.catalog import all_queries

    queries = all_queries()
    if args.command == "list":
        for name in sorted(queries):
            doc = (queries[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.name not in queries:
        print(f"unknown query {args.name!r}; see 'python -m vidstar list'", file=sys.stderr)
        return 2

    query = queries[args.name]
    selection = {name: value for name in ("lo", "hi", "channels") if (value := getattr(args, name)) is not None}
    if refused := selection.keys() - inspect.signature(query).parameters.keys():
        print(f"{args.name} has no selection by {', '.join(sorted(refused))}", file=sys.stderr)
        return 2

    from vidstar.session import build_session

    spark = build_session(args.master)
    result = query(spark, args.data_dir, **selection)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
