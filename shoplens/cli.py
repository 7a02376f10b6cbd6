"""Command-line entry for the jobs.

    python -m shoplens.cli prepare  --raw in/a.csv in/b.csv --store lake/clean [--overwrite]
    python -m shoplens.cli refresh  --raw in/dec.csv --store lake/clean --months 2019-12
    python -m shoplens.cli marts    --store lake/clean --marts lake/marts
    python -m shoplens.cli export   --marts lake/marts --out lake/exports
    python -m shoplens.cli profile  --store lake/clean --out lake/profile
    python -m shoplens.cli check-timestamps --store lake/clean

Each command prints its result table.  ``profile`` and ``check-timestamps``
exit with status 1 when a clean event lacks a timestamp.
"""

from __future__ import annotations

import argparse
import sys

from shoplens.operators.profile import null_timestamp_check
from shoplens.plans import jobs
from shoplens.session import get_session
from shoplens.sources.store import read_clean_events


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="shoplens")
    p.add_argument("--master", default=None, help="Spark master, for example local[8]")
    sub = p.add_subparsers(dest="command", required=True)
    c = sub.add_parser("prepare")
    c.add_argument("--raw", nargs="+", required=True)
    c.add_argument("--store", required=True)
    c.add_argument("--overwrite", action="store_true")
    c = sub.add_parser("refresh")
    c.add_argument("--raw", nargs="+", required=True)
    c.add_argument("--store", required=True)
    c.add_argument("--months", nargs="+", required=True)
    c = sub.add_parser("marts")
    c.add_argument("--store", required=True)
    c.add_argument("--marts", required=True)
    c = sub.add_parser("export")
    c.add_argument("--marts", required=True)
    c.add_argument("--out", required=True)
    c = sub.add_parser("profile")
    c.add_argument("--store", required=True)
    c.add_argument("--out", required=True)
    c = sub.add_parser("check-timestamps")
    c.add_argument("--store", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = get_session("shoplens-" + args.command, master=args.master)
    if args.command == "prepare":
        result = jobs.prepare_clean_events(spark, args.raw, args.store, args.overwrite)
        print(f"stored {result.count()} clean events in {args.store}")
    elif args.command == "refresh":
        result = jobs.refresh_clean_months(spark, args.raw, args.store, args.months)
        print(f"store {args.store} now holds {result.count()} clean events")
    elif args.command == "marts":
        jobs.build_marts(spark, args.store, args.marts).show(truncate=False)
    elif args.command == "export":
        jobs.export_dashboard_datasets(spark, args.marts, args.out).show(truncate=False)
    elif args.command == "profile":
        try:
            jobs.profile_clean_events(spark, args.store, args.out).show(200, truncate=False)
        except jobs.TimestampCheckFailed as failure:
            print(failure, file=sys.stderr)
            return 1
    elif args.command == "check-timestamps":
        row = null_timestamp_check(read_clean_events(spark, args.store)).first()
        print(f"null_event_ts={row['null_event_ts']} passed={row['passed']}")
        return 0 if row["passed"] else 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
