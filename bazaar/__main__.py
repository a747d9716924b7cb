"""Command line: run a checked refresh, a transform, an ingest or any job.

    python -m bazaar refresh --landing <csv folder> --warehouse <folder> [--validate]
    python -m bazaar transform --raw <raw store> --warehouse <folder> [--validate]
    python -m bazaar ingest --landing <csv folder> --raw <raw store> [--all-or-nothing]
    python -m bazaar job <name> --raw <raw store> --out <parquet folder>

The Spark session comes from ``spark-submit`` (or a local one when run directly).
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    from bazaar.session import configure

    return configure(SparkSession.builder.appName("bazaar").getOrCreate())


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bazaar")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("refresh", help="ingest, check and publish the marts")
    p.add_argument("--landing", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--validate", action="store_true", help="quarantine unparsable rows instead of failing")
    p = sub.add_parser("transform", help="staging gate, then marts and their rules")
    p.add_argument("--raw", required=True)
    p.add_argument("--warehouse", required=True)
    p.add_argument("--validate", action="store_true", help="quarantine unparsable rows instead of failing")
    p = sub.add_parser("ingest", help="load CSV exports into the raw store")
    p.add_argument("--landing", required=True)
    p.add_argument("--raw", required=True)
    p.add_argument("--all-or-nothing", action="store_true")
    p = sub.add_parser("job", help="run one job and write its result as Parquet")
    p.add_argument("name")
    p.add_argument("--raw", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")

    spark = _session()
    if args.command == "refresh":
        from bazaar.plans.refresh import refresh

        result = refresh(spark, args.landing, args.warehouse, validate=args.validate)
        result.report.show(100, truncate=False)
        if result.quarantine is not None:
            result.quarantine.show(100, truncate=False)
        return 0 if result.published else 1
    if args.command == "transform":
        from bazaar.plans.refresh import transform

        result = transform(spark, args.raw, args.warehouse, validate=args.validate)
        result.report.show(100, truncate=False)
        if result.quarantine is not None:
            result.quarantine.show(100, truncate=False)
        return 0 if result.published else 1
    if args.command == "ingest":
        from bazaar.sources.ingest import ingest_exports

        mode = "skip_all" if args.all_or_nothing else "skip_file"
        ingest_exports(spark, args.landing, args.raw, on_missing=mode, require_rows=args.all_or_nothing).show()
        return 0
    from bazaar import jobs

    job = getattr(jobs, args.name, None)
    if job is None or args.name.startswith("_"):
        parser.error(f"unknown job {args.name}")
    job(spark, args.raw).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
