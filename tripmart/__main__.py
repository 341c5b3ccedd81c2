"""Command line: run a tripmart job with ``python -m tripmart`` (on a cluster, pass
``tripmart/__main__.py`` to ``spark-submit`` with the package shipped via ``--py-files``).

Examples::

    python -m tripmart refresh --tables /data/trips --root /warehouse --first 2024-01 --last 2024-12
    python -m tripmart gate --tables /data/trips --first 2024-01 --last 2024-06
    python -m tripmart audit --tables /data/curated
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tripmart.plans import quality, refresh, staging, star
from tripmart.streaming import staging_stream


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripmart", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name, needs_root in (("stage", True), ("build-star", True), ("stream", True), ("refresh", True), ("gate", False), ("audit", False)):
        cmd = sub.add_parser(name)
        cmd.add_argument("--tables", required=True, help="folder of <table>.parquet datasets")
        if needs_root:
            cmd.add_argument("--root", required=True, help="folder the job writes its tables to")
        if name in ("refresh", "gate", "audit"):
            cmd.add_argument("--first", help="first month, YYYY-MM")
            cmd.add_argument("--last", help="last month, YYYY-MM")
        if name in ("refresh", "gate"):
            cmd.add_argument("--min-rows", type=int, default=None)
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    # Batch jobs need no web UI; it stays off so the job opens no port of its own.
    spark = SparkSession.builder.appName(f"tripmart-{args.command}").config("spark.ui.enabled", "false").getOrCreate()
    months = {k: v for k, v in (("first", getattr(args, "first", None)), ("last", getattr(args, "last", None))) if v}
    limits = {"min_rows": args.min_rows} if getattr(args, "min_rows", None) is not None else {}
    if args.command == "stage":
        result = staging.stage_trips(spark, args.tables, root=args.root).groupBy("year", "month").count()
    elif args.command == "build-star":
        result = star.build_star(spark, args.tables, root=args.root).groupBy("year", "month").count()
    elif args.command == "stream":
        result = staging_stream.stage_trips_stream(spark, args.tables, root=args.root).groupBy("year", "month").count()
    elif args.command == "refresh":
        result = refresh.refresh_periods(spark, args.tables, root=args.root, **months, **limits)
    elif args.command == "gate":
        result = quality.raw_quality_gate(spark, args.tables, **months, **limits, enforce=True)
    else:
        result = quality.curated_audit(spark, args.tables, **months, enforce=True)
    result = result.orderBy(*result.columns[:2]).persist()
    result.show(max(1, result.count()), truncate=False)


if __name__ == "__main__":
    main()
