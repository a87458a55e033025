"""Command-line entry point. See ``python -m seatledger --help``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from seatledger.audits.pins import read_pins
from seatledger.plans import reporting, scheduled, streams
from seatledger.plans.coverage_replay import replay_coverage
from seatledger.plans.coverage_sync import sync_coverage
from seatledger.plans.lineage import build_lineage
from seatledger.plans.warehouse import view
from seatledger.queries.index import discover_queries
from seatledger.run import Run, RunFailed
from seatledger.runtime import STARTUP_SETTINGS, releasing_scratch
from seatledger.settings import DEFAULTS, Settings, read_settings
from seatledger.sources.search_loader import load_search
from seatledger.sources.spend_loader import read_drop_folder
from seatledger.sources.store import TableStore
from seatledger.staging.search import DIMENSION_SETS


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if any job step failed, otherwise 0."""
    args = _build_parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"seatledger-{args.command}")
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    try:
        with releasing_scratch(spark):
            if args.command == "query":
                _run_query(spark, args)
            elif args.command == "stream":
                store = TableStore(spark, args.store, args.namespace)
                streams.follow(
                    store, args.data, args.table, _load_settings(args), args.every
                )
            elif args.command == "expired":
                for path in TableStore(spark, args.store, args.namespace).expired(
                    _load_settings(args).retained_versions
                ):
                    print(path)
            else:
                _run_job(spark, args)
    except RunFailed as exc:
        print(f"failed: {exc}", file=sys.stderr)
        return 1
    return 0


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = discover_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = replace(_load_settings(args), as_of=args.as_of)
    definitions = build_lineage(spark, args.data, settings)
    with Run(
        args.command, TableStore(spark, args.store, args.namespace), settings
    ) as run:
        match args.command:
            case "daily":
                if args.spend_drop:
                    definitions["spend_files"] = view(
                        read_drop_folder, spark=spark, root=args.spend_drop
                    )
                scheduled.run_daily(
                    run, definitions, args.full, args.tables, args.shop_export
                )
            case "hourly":
                scheduled.run_hourly(run, definitions, args.shop_export, args.full)
            case "search":
                load_search(
                    run, definitions["search_rows"].build(), args.full, args.sets
                )
            case "report":
                reporting.publish_report(run, definitions, args.report)
            case "coverage":
                sync_coverage(run, definitions, args.dry_run).groupBy(
                    "action", "applied"
                ).count().show()
            case "replay":
                replay_coverage(run, definitions).groupBy("run_date", "applied").pivot(
                    "action"
                ).count().show(100)
            case "pins":
                if args.file:
                    definitions["pinned_values"] = view(
                        read_pins, spark=spark, path=args.file
                    )
                reporting.check_pinned_values(run, definitions)


def _load_settings(args: argparse.Namespace) -> Settings:
    return read_settings(args.settings) if args.settings else DEFAULTS


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    data_options = argparse.ArgumentParser(add_help=False)
    data_options.add_argument(
        "--data", required=True, help="folder of the landed tables"
    )
    store_options = argparse.ArgumentParser(add_help=False)
    store_options.add_argument(
        "--store", required=True, help="folder of the raw logs and published tables"
    )
    store_options.add_argument(
        "--namespace", default="", help="prefix for all table names, for trial runs"
    )
    store_options.add_argument(
        "--settings", help="TOML file that overrides the default business rules"
    )
    job_options = argparse.ArgumentParser(
        add_help=False, parents=[data_options, store_options]
    )
    job_options.add_argument(
        "--as-of",
        required=True,
        type=_parse_timestamp,
        help="ISO instant that the run counts from",
    )
    shop_options = argparse.ArgumentParser(add_help=False)
    shop_options.add_argument(
        "--shop-export", help="load the shop from the JSON pages in this folder"
    )

    parser = argparse.ArgumentParser(prog="seatledger")
    commands = parser.add_subparsers(dest="command", required=True)
    daily = commands.add_parser(
        "daily",
        parents=[job_options, shop_options],
        help="load all sources and publish all tables",
    )
    daily.add_argument(
        "--full",
        action="store_true",
        help="ignore watermarks and rebuild the clickstream tables",
    )
    tables = scheduled.DAILY_TABLES
    daily.add_argument(
        "--tables",
        nargs="+",
        choices=tables,
        default=tables,
        metavar="NAME",
        help="publish only these",
    )
    daily.add_argument(
        "--spend-drop", help="load spend from the CSV files under this folder's spend/"
    )
    hourly = commands.add_parser(
        "hourly",
        parents=[job_options, shop_options],
        help="load the shop and carry its changes forward",
    )
    hourly.add_argument(
        "--full", action="store_true", help="rebuild the commerce tables whole"
    )
    search = commands.add_parser(
        "search",
        parents=[job_options],
        help="load or backfill chosen grains of the search reports",
    )
    search.add_argument(
        "--sets",
        nargs="+",
        choices=DIMENSION_SETS,
        default=list(DIMENSION_SETS),
        help="only these",
    )
    search.add_argument(
        "--full", action="store_true", help="ignore watermarks and go 480 days back"
    )
    report = commands.add_parser(
        "report", parents=[job_options], help="publish a report's tables"
    )
    report.add_argument("report", choices=reporting.REPORTS)
    coverage = commands.add_parser(
        "coverage",
        parents=[job_options],
        help="plan ad coverage for the newest listings",
    )
    coverage.add_argument(
        "--dry-run", action="store_true", help="keep neither the plan nor the counts"
    )
    commands.add_parser(
        "replay",
        parents=[job_options],
        help="plan and apply ad coverage for every run not yet applied",
    )
    pins = commands.add_parser(
        "pins",
        parents=[job_options],
        help="compare hand-worked figures with the tables",
    )
    pins.add_argument(
        "file",
        nargs="?",
        help="CSV to read instead of the landed pinned_values, with its columns",
    )
    stream = commands.add_parser(
        "stream",
        parents=[data_options, store_options],
        help="keep a live table current as files arrive",
    )
    stream.add_argument(
        "table", choices=streams.STREAMED_TABLES, help="the landed folder to follow"
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute', instead of catching up",
    )
    commands.add_parser(
        "expired",
        parents=[store_options],
        help="list the folders of versions past their retention",
    )
    query = commands.add_parser(
        "query",
        parents=[data_options],
        help="run one named query on the landed tables",
        epilog="\n".join(
            f"{name:28}{query_fn.__doc__}"
            for name, query_fn in discover_queries().items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument(
        "--output",
        help="write the result to this new folder instead of showing its first rows",
    )
    return parser


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("seatledger").setLevel(logging.INFO)
    sys.exit(main())
