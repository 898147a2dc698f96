"""Command line for the batch jobs and reports, for use with spark-submit.

    spark-submit --py-files fieldkpi.zip fieldkpi/__main__.py validate /data/star/latest --root /data/out
    python -m fieldkpi report top_prescribers /data/star/latest

``validate`` exits with status 1 when any check fails, so a scheduler can stop the load.
"""

from __future__ import annotations

import argparse
import sys

JOBS = {
    "clean": "clean_tables",
    "validate": "validate_tables",
    "publish": "publish_warehouse",
    "diagnostics": "diagnostic_report",
    "opportunity": "opportunity_register",
    "dashboard": "dashboard_extracts",
    "incentives": "rep_incentives",
    "plan": "publish_plan",
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fieldkpi", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in JOBS:
        p = sub.add_parser(name)
        p.add_argument("data_dir")
        p.add_argument("--root", default=None, help="output root (default: under the warehouse folder)")
    rep = sub.add_parser("report")
    rep.add_argument("name")
    rep.add_argument("data_dir")
    rep.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from fieldkpi.plans import jobs, reports

    spark = SparkSession.builder.appName(f"fieldkpi-{args.command}").getOrCreate()
    if args.command == "report":
        getattr(reports, args.name)(spark, args.data_dir).show(args.rows, truncate=False)
        return 0
    if args.command == "validate":
        try:
            jobs.validate_tables(spark, args.data_dir, args.root, fail=True).show(100, truncate=False)
        except jobs.ChecksFailed as err:
            print(f"validation failed: {err}", file=sys.stderr)
            return 1
        return 0
    getattr(jobs, JOBS[args.command])(spark, args.data_dir, args.root).show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
