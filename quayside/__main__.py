"""Command line: run a job and print or write its result.

    python -m quayside report foreign_key_violations --landing DIR [--out PATH]
    python -m quayside ingest --inbox DIR --target DIR        (real CSV files)
    python -m quayside ingest --lines DIR --target DIR        (DIR/raw_lines.parquet)
    python -m quayside refresh --landing DIR --target DIR
    python -m quayside clean --landing DIR --out DIR

With ``spark-submit`` the cluster's settings apply; the library's
recommended settings are added where the session does not set them.
"""

from __future__ import annotations

import argparse
import sys

from quayside.plans import cast_reports, cleaning, inbox_reports, ingest, landing_reports, refresh
from quayside.session import build_session

REPORT_MODULES = (landing_reports, cast_reports, inbox_reports)


def find_report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown report: {name}")


def emit(df, out: str | None) -> None:
    if out:
        df.write.mode("overwrite").parquet(out)
    else:
        df.show(1000, truncate=False)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quayside")
    sub = parser.add_subparsers(dest="cmd", required=True)
    rep = sub.add_parser("report", help="run one report over a landing or inbox folder")
    rep.add_argument("name")
    rep.add_argument("--landing", required=True, help="folder of <table>.parquet")
    rep.add_argument("--out")
    ing = sub.add_parser("ingest", help="land CSV exports as text")
    src = ing.add_mutually_exclusive_group(required=True)
    src.add_argument("--inbox", help="folder of batch folders of CSV files")
    src.add_argument("--lines", help="folder holding raw_lines.parquet")
    ing.add_argument("--target", required=True)
    ing.add_argument("--max-errors", type=int, default=inbox_reports.MAX_ERRORS)
    ref = sub.add_parser("refresh", help="rebuild, validate and publish the typed tables")
    ref.add_argument("--landing", required=True)
    ref.add_argument("--target", required=True)
    cln = sub.add_parser("clean", help="profile, convert strictly and export cleaned CSV")
    cln.add_argument("--landing", required=True)
    cln.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.cmd == "report":
        emit(find_report(args.name)(spark, args.landing), args.out)
    elif args.cmd == "ingest":
        if args.inbox:
            report = ingest.ingest_csv_folder(spark, args.inbox, args.target, args.max_errors)
        else:
            report = ingest.ingest_folder(spark, args.lines, args.target, args.max_errors)
        emit(report, None)
    elif args.cmd == "refresh":
        emit(refresh.refresh_all(spark, args.landing, args.target), None)
    elif args.cmd == "clean":
        emit(cleaning.clean_export_folder(spark, args.landing, args.out), None)


if __name__ == "__main__":
    main(sys.argv[1:])
