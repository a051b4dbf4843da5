"""Streaming ingestion that overwrites a raw table whenever a new full export of its feed lands."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from starmart.catalog import query
from starmart.plans.ingestion import RawZone
from starmart.plans.screening import StaleRunError
from starmart.sources import landing
from starmart.sources.csv_loader import read_loaded
from starmart.sources.feeds import FEEDS
from starmart.streaming.replay import Replay, run_with_replays
from starmart.streaming.runner import INBOX_OPTIONS, run_stream

logger = logging.getLogger(__name__)

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def watch_feed(
    spark: SparkSession,
    landing_dir: str,
    raw_location: str,
    feed: str,
    poll_interval: str | None = None,
) -> DataFrame:
    """Load a feed's new files, one delivery at a time, and return its raw table.

    A new file triggers a reload of its entire delivery, so a delivery that arrives in parts is eventually loaded in
    full. A delivery that exceeds the malformed record threshold or is older than the table leaves it unchanged.
    """
    raw_zone = RawZone(spark, raw_location)
    table = raw_zone.tables[feed]

    def load_deliveries(new_files: DataFrame, _batch_id: int) -> None:
        delivery_names = new_files.select(
            collect_set(landing.delivery_name_of("path"))
        ).first()[0]
        for name in sorted(delivery_names, key=landing.arrival_time):
            try:
                raw_zone.load_feed(
                    feed,
                    f"{landing_dir}/{name}/feed={feed}",
                    landing.arrival_time(name),
                )
            except StaleRunError as error:
                logger.warning("ignoring %s: %s", name, error)

    reader = spark.readStream.schema(FILE_SCHEMA).options(
        recursiveFileLookup=True, **INBOX_OPTIONS
    )
    file_stream = reader.load(
        f"{landing_dir}/delivery=*/feed={feed}", "binaryFile"
    ).select("path")
    run_stream(file_stream, table.location, load_deliveries, poll_interval)
    return read_loaded(table, FEEDS[feed])


@query
def ingest_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived order item deliveries, restarting the stream for each one, and return the raw table."""
    feed = "order_items"
    replay = Replay(
        spark,
        partial(landing.write_files, landing.read_archive(spark, data_dir, [feed])),
    )
    return run_with_replays(partial(watch_feed, feed=feed), spark, replay)
