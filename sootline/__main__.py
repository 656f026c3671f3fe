"""Run one report or job from the command line.

    python -m sootline <name> <tables_dir> [--out PATH] [--format parquet|csv|show] [--rows N]

``name`` is any function of :mod:`sootline.runners` (``python -m sootline --list`` prints
them). The result is shown, or written to ``--out`` as Parquet or CSV.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from . import runners
from .session import prepare


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(runners, inspect.isfunction)
        if fn.__module__ == runners.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m sootline", description=__doc__.split("\n\n")[0])
    parser.add_argument("name", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="show", choices=["show", "parquet", "csv"])
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available()
    if args.list or not args.name:
        print("\n".join(sorted(jobs)))
        return 0
    if args.name not in jobs or not args.tables_dir:
        parser.error(f"unknown report {args.name!r} or missing tables_dir")
    spark = prepare(SparkSession.builder.appName(f"sootline-{args.name}").getOrCreate())
    df = jobs[args.name](spark, args.tables_dir)
    if args.format == "show" or not args.out:
        df.show(args.rows, truncate=False)
    elif args.format == "parquet":
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.write.mode("overwrite").option("header", True).csv(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
