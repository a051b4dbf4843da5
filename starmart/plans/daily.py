"""The end-to-end daily pipeline: delivered files, raw tables, marts, history and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.catalog import query
from starmart.models.warehouse import Warehouse
from starmart.plans.ingestion import RawZone
from starmart.plans.publishing import Namespaces, publish_catalog
from starmart.plans.refresh import PublishedWarehouse
from starmart.sources.csv_loader import MAX_BAD_RECORDS
from starmart.sources.journal import entries_to_df
from starmart.sources.landing import restore_landing
from starmart.sources.scratch import create_scratch_dir

RUNS_SCHEMA = """
    arrived_at timestamp_ntz, object_name string, row_count bigint, amount double, checks_failed bigint, failures bigint
"""


def raw_location(target: str) -> str:
    """Return the location of the pipeline's raw tables."""
    return f"{target}/raw"


def run_daily_chain(
    spark: SparkSession,
    landing_dir: str,
    target: str,
    max_bad_records: int = MAX_BAD_RECORDS,
    namespaces: Namespaces | None = None,
) -> DataFrame:
    """Load each new delivery into ``<target>/raw`` and, only if it is complete, refresh the warehouse from it.

    After an interruption, the pipeline resumes from the first unfinished delivery. If files were added to the latest
    one, it is loaded and transformed again. Returns a summary of every non-staging table after each run so far.
    """
    raw = RawZone(spark, raw_location(target), max_bad_records)
    warehouse = PublishedWarehouse(spark, target)
    for delivery in raw.pending(landing_dir):
        if raw.ingest(delivery.feed_folders(spark), delivery.arrived_at):
            completion = raw.completions.last()
            last_run = warehouse.runs.last()
            if last_run is None or (last_run["run_time"], last_run["revision"]) < (
                completion["arrived_at"],
                completion["revision"],
            ):
                warehouse.refresh(
                    Warehouse.at(spark, raw.location),
                    delivery.arrived_at,
                    completion["revision"],
                )
    if namespaces and warehouse.runs.last():
        publish_catalog(warehouse, raw.location, namespaces)

    summaries_by_run = {
        run["run_time"]: run["objects"] for run in warehouse.runs.entries()
    }
    rows = [
        {"arrived_at": run_time, **summary}
        for run_time, summaries in summaries_by_run.items()
        for summary in summaries
    ]
    return entries_to_df(
        spark, (row for row in rows if row["layer"] != "staging"), RUNS_SCHEMA
    )


@query
def files_to_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Restore the archived deliveries as files and run the full daily pipeline on them.

    Returns the row count, amount and failed checks of every mart and of the history, after each complete delivery.
    """
    return run_daily_chain(
        spark, restore_landing(spark, data_dir), target or create_scratch_dir(spark)
    )
