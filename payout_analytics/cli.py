"""Command line: refresh the snapshot from CSV exports, write the report, income exports and dashboards, run a job.

    python -m payout_analytics sync --contests contests.csv --findings findings.csv --root /data/snapshot
    python -m payout_analytics report --root /data/snapshot --out /data/report
    python -m payout_analytics income --root /data/snapshot --out /data/income
    python -m payout_analytics dashboard --tables /data/exports --out /data/view --from 2023-01-01 --to 2023-12-31 --coin USDC
    python -m payout_analytics job top_handles --tables /data/exports --show 25

The session comes from ``spark-submit`` (or a local session when run
directly); side outputs go where the arguments say.
"""

from __future__ import annotations

import argparse
import datetime
import sys

from payout_analytics import jobs
from payout_analytics.operators import saved_views
from payout_analytics.operators.populations import (
    DEFAULT_MIN_YEAR,
    Populations,
    dated_findings,
    enriched_findings,
    joinable_dimension,
)
from payout_analytics.plans import dashboard, income, report, sync
from payout_analytics.session import build_session
from payout_analytics.sources import snapshot
from payout_analytics.sources.csv_files import read_export


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="payout_analytics", description=__doc__.split("\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)

    run_sync = commands.add_parser("sync", help="clean both CSV exports, check ids, build rollups, store a snapshot")
    run_sync.add_argument("--contests", required=True, help="contests CSV export (file or folder)")
    run_sync.add_argument("--findings", required=True, help="findings CSV export (file or folder)")
    run_sync.add_argument("--root", required=True, help="snapshot folder")
    run_sync.add_argument("--min-year", type=int, default=DEFAULT_MIN_YEAR, help="first contest year of the rollups")
    run_sync.add_argument(
        "--single-line", action="store_true", help="exports hold no quoted line breaks (lets large files split)"
    )

    for name, text in (("report", "write every report section"), ("income", "write the income CSV exports")):
        sub = commands.add_parser(name, help=f"{text} from the latest snapshot")
        sub.add_argument("--root", required=True, help="snapshot folder")
        sub.add_argument("--out", required=True, help="output folder")

    board = commands.add_parser("dashboard", help="write every dashboard view of the findings that pass the filters")
    board.add_argument("--tables", required=True, help="folder with contest_rows.parquet and finding_rows.parquet")
    board.add_argument("--out", required=True, help="output folder")
    board.add_argument("--from", dest="date_start", type=datetime.date.fromisoformat, help="first contest start (with --to)")
    board.add_argument("--to", dest="date_end", type=datetime.date.fromisoformat, help="last contest start (with --from)")
    for name in ("sponsor", "handle", "coin"):
        board.add_argument(f"--{name}", dest=f"{name}s", action="append", default=[], help=f"only this {name}; may be repeated")
    board.add_argument("--top", type=int, default=saved_views.DEFAULT_N, help="length of top lists, 5 to 100")

    run_job = commands.add_parser("job", help="run one job over a folder of export tables and show its rows")
    run_job.add_argument("name", help="job name, e.g. top_handles")
    run_job.add_argument("--tables", required=True, help="folder with contest_rows.parquet, finding_rows.parquet, ...")
    run_job.add_argument("--show", type=int, default=20, help="rows to print")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session()
    if args.command == "sync":
        multi_line = not args.single_line
        version = sync.sync_snapshot(
            spark,
            read_export(spark, args.findings, "findings", multi_line),
            read_export(spark, args.contests, "contests", multi_line),
            args.root,
            min_year=args.min_year,
            sources={"findings": args.findings, "contests": args.contests, "source": "csv exports"},
        )
        print(f"committed snapshot {version}")
    elif args.command in ("report", "income"):
        stored = snapshot.read_version(spark, args.root)
        if args.command == "report":
            paths = report.write_report(stored["findings"], stored["contests"], args.out)
        else:
            dimension = joinable_dimension(stored["contests"])
            paths = income.write_income_exports(dated_findings(enriched_findings(stored["findings"], dimension)), args.out)
        for name, path in paths.items():
            print(f"{name}\t{path}")
    elif args.command == "dashboard":
        handles = tuple(handle.lower() for handle in args.handles)
        selection = dashboard.Selection(args.date_start, args.date_end, tuple(args.sponsors), handles, tuple(args.coins), args.top)
        for name, path in dashboard.write_dashboard(Populations.from_tables(spark, args.tables), selection, args.out).items():
            print(f"{name}\t{path}")
    elif args.command == "job":
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            print(f"unknown job {args.name!r}", file=sys.stderr)
            return 2
        job(spark, args.tables).show(args.show, truncate=False)
    return 0
