"""Run a named study query from the command line.

    python -m tabstudy QUERY FOLDER [--out PATH] [--master local[8]] [--show N]

FOLDER holds the study's Parquet tables.  The result is shown, or written as Parquet to
PATH.  ``python -m tabstudy --list`` prints the query names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tabstudy.plans import queries
from tabstudy.session import build_session


def named_queries() -> dict:
    """Query functions of ``plans.queries``: public functions of (spark, folder)."""
    out = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if fn.__module__ != queries.__name__ or name.startswith("_"):
            continue
        params = list(inspect.signature(fn).parameters)
        if params == ["spark", "folder"]:
            out[name.removesuffix("_query")] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tabstudy", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = named_queries()
    if args.list or not args.query:
        print("\n".join(sorted(registry)))
        return 0
    if args.query not in registry or not args.folder:
        parser.error(f"unknown query {args.query!r} or missing folder")
    spark = build_session(master=args.master)
    df = registry[args.query](spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
