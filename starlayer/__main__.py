"""Command line: run a layer job or a report with the session from ``spark-submit`` / ``pyspark``.

    python -m starlayer refresh --source EXPORTS --lake LAKE [--format csv] [--file TABLE=PATH ...] [--table-format orc]
    python -m starlayer ingest|silver|gold --lake LAKE [--source EXPORTS] [the same options]
    python -m starlayer report NAME --source EXPORTS [--format parquet] [--output PATH]

Reports read the raw exports directly; with ``--output`` the result is written as Parquet,
otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from starlayer.plans import jobs, reports
from starlayer.sources.lake import Lake


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starlayer")
    parser.add_argument("command", choices=["refresh", "ingest", "silver", "gold", "report"])
    parser.add_argument("name", nargs="?", help="report name, for the report command")
    parser.add_argument("--source", help="folder of raw exports, one <table>.<format> per table")
    parser.add_argument("--lake", help="root folder of the lake")
    parser.add_argument("--format", default=None, help="format of the raw exports (csv for ingest jobs)")
    parser.add_argument("--file", action="append", default=[], metavar="TABLE=PATH", help="an export that is not called <table>.<format>")
    parser.add_argument("--table-format", default="parquet", help="format of the lake's tables")
    parser.add_argument("--output", help="where a report is written as Parquet")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName(f"starlayer-{args.command}").getOrCreate()

    if args.command == "report":
        query = getattr(reports, args.name or "", None)
        if query is None or not hasattr(query, "over_model"):
            parser.error(f"unknown report {args.name!r}")
        df = query(spark, args.source, args.format or "parquet")
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(50, truncate=False)
        return

    if not all("=" in f for f in args.file):
        parser.error("--file takes TABLE=PATH")
    fmt, files = args.format or "csv", dict(f.split("=", 1) for f in args.file)
    if args.command == "refresh":
        out = jobs.full_refresh(spark, args.source, args.lake, fmt, files, args.table_format)
    else:
        lake = Lake(spark, args.lake, args.table_format)
        if args.command == "ingest":
            out = jobs.ingest_bronze(spark, args.source, lake, fmt, files)
        else:
            out = (jobs.build_silver if args.command == "silver" else jobs.build_gold)(spark, lake)
    out.show(50, truncate=False)


if __name__ == "__main__":
    main()
