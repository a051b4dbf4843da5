"""Daily ingestion: each delivery's nine CSV feeds replace the nine raw tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starmart.catalog import query
from starmart.models.staging import stage_translation
from starmart.plans.screening import StaleRunError
from starmart.session import run_concurrently
from starmart.sources import landing
from starmart.sources.csv_fields import well_formed_rows
from starmart.sources.csv_loader import (
    MAX_BAD_RECORDS,
    LoadResult,
    last_load,
    load_files,
    read_loaded,
)
from starmart.sources.csv_records import list_files, read_files
from starmart.sources.feeds import FEEDS, ORDER_COLUMNS
from starmart.sources.journal import Journal, entries_to_df
from starmart.sources.scratch import create_scratch_dir, scratch_scope
from starmart.sources.tables import Table

logger = logging.getLogger(__name__)

Manifest = Mapping[str, str | list[str]]

# A delivery without this feed is treated as not having arrived.
LEADING_FEED = "orders"

REPORT_SCHEMA = """
    arrived_at timestamp_ntz, feed string, status string, good_records bigint, bad_records bigint,
    table_rows bigint, table_loaded_at timestamp_ntz, delivery_complete boolean
"""


class RawZone:
    """The raw layer: one table per feed, a journal of deliveries, and a journal of fully loaded deliveries.

    An entry in ``completions`` triggers downstream jobs. It is written once per complete delivery, and
    again, with a higher ``revision``, only if files of that delivery are later added or changed.
    """

    def __init__(
        self, spark: SparkSession, location: str, max_bad_records: int = MAX_BAD_RECORDS
    ):
        self.spark = spark
        self.location = location
        self.max_bad_records = max_bad_records
        self.tables = {feed: Table(spark, f"{location}/{feed}") for feed in FEEDS}
        self.deliveries = Journal(spark, f"{location}/deliveries")
        self.completions = Journal(spark, f"{location}/completions")
        self._overtaken = Journal(spark, f"{location}/overtaken")

    @scratch_scope()
    def load_feed(
        self, feed: str, path: str | list[str], run_time: datetime
    ) -> LoadResult:
        """Replace one raw table if its files are within the bad record limit.

        Reloading the same files with the same ``run_time`` is a no-op that returns the previous result.
        """
        table = self.tables[feed]
        listing = list_files(self.spark, path)
        latest_load = last_load(table)
        if latest_load and (latest_load.loaded_at, latest_load.fingerprint) == (
            run_time.isoformat(),
            listing.fingerprint,
        ):
            return latest_load
        if latest_load and datetime.fromisoformat(latest_load.loaded_at) > run_time:
            raise StaleRunError(
                f"{table.location} already holds a later load than {run_time}"
            )
        files = read_files(self.spark, path, FEEDS[feed].record_start, listing)
        return load_files(
            files, FEEDS[feed], table, run_time, self.max_bad_records, listing
        )

    def ingest(self, manifest: Manifest, run_time: datetime) -> bool:
        """Load one delivery, given as the files or folders of each feed. Returns whether it is complete.

        Feeds load concurrently and independently. Rerunning the latest delivery, after an interruption or
        after files were fixed or added, skips the feeds already loaded from the same files.
        """
        unknown_feeds = manifest.keys() - FEEDS.keys()
        if unknown_feeds:
            raise ValueError(f"unknown feeds: {sorted(unknown_feeds)}")
        latest_outcome = self.deliveries.last()
        if (
            latest_outcome
            and datetime.fromisoformat(latest_outcome["arrived_at"]) > run_time
        ):
            recorded_outcome = self._outcomes().get(run_time.isoformat())
            if recorded_outcome is None:
                raise StaleRunError(
                    f"{self.location} has reached {latest_outcome['arrived_at']} and cannot load {run_time}"
                )
            return recorded_outcome["complete"]

        feed_results = run_concurrently(
            self.spark,
            (partial(self._ingest_feed, feed, manifest, run_time) for feed in FEEDS),
        )
        arrived_at = run_time.isoformat()
        outcome = {
            "arrived_at": arrived_at,
            "complete": all(result["status"] == "loaded" for result in feed_results),
            "feeds": feed_results,
        }
        if outcome != latest_outcome:
            self.deliveries.append(outcome)
        last_completion = self.completions.last()
        fingerprints = [feed.get("fingerprint") for feed in feed_results]
        is_rerun = (
            last_completion is not None and last_completion["arrived_at"] == arrived_at
        )
        if outcome["complete"] and not (
            is_rerun and last_completion["files"] == fingerprints
        ):
            revision = last_completion["revision"] + 1 if is_rerun else 0
            self.completions.append(
                {"arrived_at": arrived_at, "revision": revision, "files": fingerprints}
            )
        return outcome["complete"]

    def pending(self, landing_dir: str) -> list[landing.Delivery]:
        """Return the deliveries to process: the last one recorded, in case it is unfinished, and all later ones.

        A delivery that lands after a newer one has been loaded would overwrite newer data, so it is reported as skipped.
        """
        deliveries = landing.list_deliveries(self.spark, landing_dir)
        recorded_outcomes = self._outcomes()
        watermark = max(
            map(datetime.fromisoformat, recorded_outcomes), default=datetime.min
        )
        for older_delivery in (
            delivery for delivery in deliveries if delivery.arrived_at < watermark
        ):
            if older_delivery.arrived_at.isoformat() not in recorded_outcomes:
                logger.warning(
                    "%s is skipped, as %s has reached %s",
                    older_delivery.folder,
                    self.location,
                    watermark,
                )
                feed_results = [
                    self._ingest_feed(feed, {}, older_delivery.arrived_at)
                    for feed in FEEDS
                ]
                self._overtaken.append(
                    {
                        "arrived_at": older_delivery.arrived_at.isoformat(),
                        "complete": False,
                        "feeds": feed_results,
                    }
                )
        return [delivery for delivery in deliveries if delivery.arrived_at >= watermark]

    def report(self) -> DataFrame:
        """Return the load status and resulting table state for each delivery and feed."""
        rows = [
            {"arrived_at": arrived_at, "delivery_complete": outcome["complete"], **feed}
            for arrived_at, outcome in self._outcomes().items()
            for feed in outcome["feeds"]
        ]
        return entries_to_df(self.spark, rows, REPORT_SCHEMA)

    def _outcomes(self) -> dict[str, dict[str, Any]]:
        return {
            outcome["arrived_at"]: outcome
            for outcome in [*self._overtaken.entries(), *self.deliveries.entries()]
        }

    def _ingest_feed(
        self, feed: str, manifest: Manifest, run_time: datetime
    ) -> dict[str, Any]:
        if LEADING_FEED not in manifest:
            outcome = {"status": "skipped"}
        elif feed not in manifest:
            outcome = {"status": "missing"}
        else:
            result = self.load_feed(feed, manifest[feed], run_time)
            outcome = {
                "status": "loaded" if result.within_budget else "failed",
                "good_records": result.good_records,
                "bad_records": result.bad_records,
                "rejects_path": result.rejects_path,
                "fingerprint": result.fingerprint,
            }
        latest_load = last_load(self.tables[feed])
        row_count = latest_load.good_records if latest_load else 0
        return {
            "feed": feed,
            **outcome,
            "table_rows": row_count,
            "table_loaded_at": latest_load.loaded_at if row_count else None,
        }


def ingest_landing(
    spark: SparkSession,
    landing_dir: str,
    raw_location: str,
    run_time: datetime = datetime.max,
    max_bad_records: int = MAX_BAD_RECORDS,
) -> RawZone:
    """Load every pending delivery that has arrived by ``run_time``, oldest first."""
    raw = RawZone(spark, raw_location, max_bad_records)
    for delivery in raw.pending(landing_dir):
        if delivery.arrived_at <= run_time:
            raw.ingest(delivery.feed_folders(spark), delivery.arrived_at)
    return raw


@query
def raw_ingestion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived deliveries as files, load them day by day, and report the status per delivery and feed.

    A feed is ``skipped`` if its delivery has no orders feed, ``missing`` if it has no files, ``failed`` if any file
    is empty or exceeds the bad record limit, and ``loaded`` otherwise. Only a ``loaded`` feed updates its table.
    """
    return ingest_landing(
        spark,
        landing.restore_landing(spark, data_dir),
        f"{create_scratch_dir(spark)}/raw",
    ).report()


@query
def csv_load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery's multi-line review files; the table keeps the last delivery within the bad record limit."""
    feed = "order_reviews"
    raw = RawZone(spark, f"{create_scratch_dir(spark)}/raw")
    for delivery in landing.list_deliveries(
        spark, landing.restore_landing(spark, data_dir, [feed])
    ):
        raw.load_feed(feed, delivery.feed_folder(feed), delivery.arrived_at)
    return read_loaded(raw.tables[feed], FEEDS[feed])


def _scan_restored_files(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    files = read_files(
        spark,
        landing.restore_landing(spark, data_dir, [feed]),
        FEEDS[feed].record_start,
    )
    parsed = well_formed_rows(files, FEEDS[feed])
    return parsed.withColumn("arrived_at", landing.arrival_of("file"))


@query
def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered order files into typed rows, each with its arrival time and file number.

    Malformed records are dropped; the bad record limit does not apply.
    """
    orders = _scan_restored_files(spark, data_dir, "orders")
    return orders.select(
        "arrived_at", landing.file_no_of("file").alias("file_no"), *ORDER_COLUMNS
    )


@query
def csv_positional_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered translation files with positional column names, and rename the columns in staging."""
    raw = Table(spark, create_scratch_dir(spark))
    raw.replace(_scan_restored_files(spark, data_dir, "product_category_translation"))
    return stage_translation(raw.read(), keep=["arrived_at"])
