"""Command-line interface with one subcommand per job, for scheduled or manual runs.

The exit status is 0 on success and 1 if the job did not finish, in which case it is safe to retry.
It is 3 if the job found a data quality problem, such as an incomplete delivery, a failed check or a
stale table, which a retry would not fix.
"""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmart.catalog import get_named_queries
from starmart.functions.dates import get_load_time
from starmart.models.warehouse import Warehouse
from starmart.plans.certified import CertificationError, certified_warehouse
from starmart.plans.daily import raw_location, run_daily_chain
from starmart.plans.ingestion import RawZone, ingest_landing
from starmart.plans.publishing import Namespaces, publish_catalog
from starmart.plans.refresh import PublishedWarehouse, run_summary
from starmart.plans.screening import StaleRunError
from starmart.plans.snapshots import get_run_stats, snapshot_orders
from starmart.plans.uploads import load_upload
from starmart.quality import freshness
from starmart.quality.suite import quality_report
from starmart.session import build_session
from starmart.sources.csv_inference import inferred_format, positional_format
from starmart.sources.csv_loader import (
    MAX_BAD_RECORDS,
    REJECTS_FOLDER,
    BudgetExceededError,
    LoadResult,
    load_csv,
)
from starmart.sources.feeds import FEEDS
from starmart.sources.landing import feed_files
from starmart.sources.tables import Table
from starmart.streaming.arrivals import watch_feed

logger = logging.getLogger(__name__)

JOB_FAILED, DATA_FAULT = 1, 3


def _show_report(rows: DataFrame, failure_condition: str = "false") -> int:
    """Print a full report (one row per table, check or feed) and return ``DATA_FAULT`` if any row fails, else 0."""
    rows.show(rows.count(), truncate=False)
    return 0 if rows.filter(failure_condition).isEmpty() else DATA_FAULT


def _filter_latest_delivery(rows: DataFrame) -> DataFrame:
    return rows.filter(rows.arrived_at == rows.selectExpr("max(arrived_at)").scalar())


def _ingest(spark: SparkSession, args: Namespace) -> int:
    """Load deliveries from a landing folder into the raw tables."""
    raw_zone = ingest_landing(
        spark, args.landing, args.raw, args.run_time, args.max_bad_records
    )
    return _show_report(
        _filter_latest_delivery(raw_zone.report()), "NOT delivery_complete"
    )


def _load_folder(spark: SparkSession, args: Namespace) -> int:
    """Load a flat folder of CSV files, named after their feeds, as one delivery."""
    raw_zone = RawZone(spark, args.raw, args.max_bad_records)
    raw_zone.ingest(feed_files(spark, args.folder), args.run_time)
    return _show_report(
        _filter_latest_delivery(raw_zone.report()), "NOT delivery_complete"
    )


def _load_csv(spark: SparkSession, args: Namespace) -> int:
    """Load any CSV file or folder into a table, inferring the schema. An unmatched quote affects only its record."""
    table = Table(spark, args.table)
    choose_format = positional_format if args.by_position else inferred_format
    options = {
        "max_bad_records": args.max_bad_records,
        "record_start": args.record_start,
        "choose_format": choose_format,
    }
    return _run_load(partial(load_csv, args.csv, table, args.run_time, **options))


def _load_upload(spark: SparkSession, args: Namespace) -> int:
    """Load an uploaded CSV file with standard quoting into a table, by position if its header is not usable."""
    table = Table(spark, args.table)
    return _run_load(
        partial(
            load_upload,
            args.csv,
            table,
            args.run_time,
            args.by_position,
            args.max_bad_records,
        )
    )


def _run_load(load: Callable[[], LoadResult]) -> int:
    try:
        result = load()
    except BudgetExceededError as error:
        logger.error("%s", error)
        return DATA_FAULT
    print(
        f"{result.good_records} rows loaded, {result.bad_records} malformed records dropped"
    )
    return 0


def _watch(spark: SparkSession, args: Namespace) -> int:
    """Overwrite a raw table whenever a new export of its feed arrives."""
    watch_feed(spark, args.landing, args.raw, args.feed, args.every)
    return 0


def _refresh(spark: SparkSession, args: Namespace) -> int:
    """Rebuild the marts, update the order history and run the data quality checks."""
    warehouse = PublishedWarehouse(spark, args.target)
    run = warehouse.refresh(Warehouse.at(spark, args.raw), args.run_time)
    if args.namespaces:
        publish_catalog(warehouse, args.raw, args.namespaces)
    return _show_report(run_summary(spark, run), "checks_failed > 0")


def _publish(spark: SparkSession, args: Namespace) -> int:
    """Register the staging views, marts and order history of a refreshed warehouse under persistent catalog names."""
    publish_catalog(
        PublishedWarehouse(spark, args.target),
        args.raw,
        args.namespaces or Namespaces(),
    )
    return 0


def _certify(spark: SparkSession, args: Namespace) -> int:
    """Quarantine invalid raw rows, build marts from the rest and publish them if all checks pass."""
    try:
        return _show_report(certified_warehouse(spark, args.raw, args.target))
    except CertificationError as error:
        logger.error("%s", error)
        return DATA_FAULT


def _daily(spark: SparkSession, args: Namespace) -> int:
    """Load each new delivery and refresh the warehouse after each complete one."""
    runs = run_daily_chain(
        spark, args.landing, args.target, args.max_bad_records, args.namespaces
    )
    loads = RawZone(spark, raw_location(args.target)).report()
    return max(
        _show_report(_filter_latest_delivery(loads), "NOT delivery_complete"),
        _show_report(_filter_latest_delivery(runs), "checks_failed > 0"),
    )


def _snapshot(spark: SparkSession, args: Namespace) -> int:
    """Snapshot a Parquet export of orders into the order history and show statistics for the latest run."""
    history = snapshot_orders(
        spark.read.parquet(args.source), args.history, args.run_time
    )
    return _show_report(get_run_stats(spark, [history.versions.notes()]))


def _check(spark: SparkSession, args: Namespace) -> int:
    """Run the data quality checks on models built from the raw tables, without publishing anything."""
    return _show_report(quality_report(spark, args.raw).cache(), "status = 'fail'")


def _freshness(spark: SparkSession, args: Namespace) -> int:
    """Check source freshness and report which raw tables are stale."""
    report = freshness.source_freshness(
        spark, args.raw, args.run_time, args.warn_after, args.error_after
    )
    return _show_report(report.cache(), "status = 'error'")


def _show_or_write(rows: DataFrame, output: str | None) -> int:
    if output:
        rows.write.parquet(output)
    else:
        rows.show()
    return 0


def _run_query(spark: SparkSession, args: Namespace) -> int:
    """Run a named query and show its first rows, or write the full result."""
    return _show_or_write(get_named_queries()[args.name](spark, args.data), args.output)


def _run_sql(spark: SparkSession, args: Namespace) -> int:
    """Run Spark SQL on the staging views, marts and order history, and show or write the result."""
    Warehouse.at(spark, args.raw).publish_staging_views()
    PublishedWarehouse(spark, args.target).publish_views()
    return _show_or_write(spark.sql(args.statement), args.output)


def _list_unused_folders(spark: SparkSession, args: Namespace) -> int:
    """List a table's unused folders, excluding those of rejected records. Nothing is deleted."""
    for folder in Table(spark, args.table).unused_folders():
        if not folder.endswith(REJECTS_FOLDER):
            print(folder)
    return 0


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _parse_namespaces(text: str) -> Namespaces:
    return Namespaces(*text.split(","))


def _build_option_specs() -> dict[str, dict]:
    return {
        "--landing": {
            "required": True,
            "help": "folder with delivery=<time>/feed=<name>/ folders of CSV files",
        },
        "--raw": {"required": True, "help": "location of the raw tables"},
        "--target": {"required": True, "help": "location of the warehouse"},
        "--source": {"required": True, "help": "Parquet file or folder of orders"},
        "--history": {"required": True, "help": "location of the order history"},
        "--table": {"required": True, "help": "location of a table"},
        "--data": {
            "required": True,
            "help": "folder of Parquet exports, or location of the raw tables",
        },
        "--output": {"help": "new folder for the result as Parquet"},
        "--run-time": {
            "type": _parse_utc_time,
            "default": get_load_time(),
            "help": "ISO time, UTC unless stated; default: now",
        },
        "--max-bad-records": {
            "type": int,
            "default": MAX_BAD_RECORDS,
            "help": "malformed records allowed per file",
        },
        "--record-start": {
            "metavar": "REGEX",
            "help": "what every record begins with; default: go by the quotes",
        },
        "--by-position": {
            "action": "store_true",
            "help": "skip the header, and load text columns named by position",
        },
        "--namespaces": {
            "type": _parse_namespaces,
            "metavar": "STAGING,MARTS,SNAPSHOTS,RAW",
            "help": "names in the catalog",
        },
        "--warn-after": {
            "type": _parse_hours,
            "default": freshness.WARN_AFTER,
            "metavar": "HOURS",
        },
        "--error-after": {
            "type": _parse_hours,
            "default": freshness.ERROR_AFTER,
            "metavar": "HOURS",
        },
        "--every": {
            "metavar": "INTERVAL",
            "help": 'keep watching, for example "1 minute"; default: stop when done',
        },
        "feed": {"choices": list(FEEDS)},
        "folder": {
            "help": "folder with files such as orders.csv and shop_order_items_1.csv"
        },
        "statement": {"help": "a SELECT statement"},
        "csv": {"help": "CSV file or folder"},
        "name": {
            "choices": list(get_named_queries()),
            "metavar": "NAME",
            "help": "see the list command",
        },
    }


COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], int], Sequence[str]]] = {
    "daily": (_daily, ["--landing", "--target", "--max-bad-records", "--namespaces"]),
    "ingest": (_ingest, ["--landing", "--raw", "--run-time", "--max-bad-records"]),
    "load-folder": (
        _load_folder,
        ["folder", "--raw", "--run-time", "--max-bad-records"],
    ),
    "load-csv": (
        _load_csv,
        [
            "csv",
            "--table",
            "--run-time",
            "--max-bad-records",
            "--record-start",
            "--by-position",
        ],
    ),
    "load-upload": (
        _load_upload,
        ["csv", "--table", "--run-time", "--max-bad-records", "--by-position"],
    ),
    "watch": (_watch, ["feed", "--landing", "--raw", "--every"]),
    "refresh": (_refresh, ["--raw", "--target", "--run-time", "--namespaces"]),
    "publish": (_publish, ["--raw", "--target", "--namespaces"]),
    "certify": (_certify, ["--raw", "--target"]),
    "snapshot": (_snapshot, ["--source", "--history", "--run-time"]),
    "check": (_check, ["--raw"]),
    "freshness": (_freshness, ["--raw", "--run-time", "--warn-after", "--error-after"]),
    "run": (_run_query, ["name", "--data", "--output"]),
    "sql": (_run_sql, ["statement", "--raw", "--target", "--output"]),
    "unused": (_list_unused_folders, ["--table"]),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    options = _build_option_specs()
    for name, (job, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **options[argument])
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in get_named_queries().items():
            print(f"{name}: {function.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(
        level=logging.WARNING, format="%(asctime)s %(levelname)s %(message)s"
    )
    job, _ = COMMANDS[args.command]
    try:
        return job(build_session(), args)
    except (FileNotFoundError, StaleRunError) as error:
        logger.error("%s", error)
        return JOB_FAILED
