"""Command line for scheduled runs.

    python -m arrears daily  --source DIR --output DIR [--date YYYY-MM-DD] [--jobs a,b] [--parallel N]
                           [--templates FILE]
    python -m arrears ingest --source DIR --output DIR
    python -m arrears list

Under ``spark-submit`` the cluster's master and settings apply; a plain run
uses ``--master`` if given, else Spark's default (``local[*]``).
"""

from __future__ import annotations

import argparse
import json
import sys

from arrears.plans import daily, ingest
from arrears.settings import build_session, to_date


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="arrears", description="Debt-collection jobs on Spark.")
    parser.add_argument("--master", default=None, help="Spark master; leave out under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("daily", help="run the daily jobs for one date and write their files")
    run.add_argument("--source", required=True, help="folder holding the source tables")
    run.add_argument("--output", required=True, help="folder the job outputs go under")
    run.add_argument("--date", default=None, help="run date (default: the session's arrears.as_of)")
    run.add_argument("--jobs", default=None, help="comma-separated subset of the daily jobs")
    run.add_argument("--templates", default=None, help="JSON file with the campaign texts per job")
    run.add_argument("--parallel", type=int, default=4, help="jobs submitted at once")
    load = sub.add_parser("ingest", help="publish the clean tables and their quarantines")
    load.add_argument("--source", required=True)
    load.add_argument("--output", required=True)
    sub.add_parser("list", help="print the daily job names")
    return parser


def _templates(path: str) -> dict:
    """Campaign texts by job; portfolio codes are numbers."""
    with open(path, encoding="utf-8") as file:
        texts = json.load(file)
    return {job: {int(k): v for k, v in t.items()} if isinstance(t, dict) else t for job, t in texts.items()}


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(daily.DAILY_JOBS))
        return 0
    spark = build_session(args.master, app=f"arrears-{args.command}")
    if args.command == "daily":
        jobs = [j for j in (args.jobs or "").split(",") if j] or None
        unknown = sorted(set(jobs or ()) - set(daily.DAILY_JOBS))
        if unknown:
            raise SystemExit(f"unknown jobs: {', '.join(unknown)}")
        as_of = to_date(args.date) if args.date else None
        templates = _templates(args.templates) if args.templates else None
        rows = daily.daily_batch_run(
            spark, args.source, as_of, args.output, jobs, args.parallel, templates=templates).collect()
        print(json.dumps({r["job"]: r["linhas"] for r in rows}))
    else:
        print(json.dumps(ingest.publish_ingest(spark, args.source, args.output)))
    return 0


if __name__ == "__main__":
    sys.exit(main())
