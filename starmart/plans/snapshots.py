"""SCD Type 2 history tables for order status and for product category and weight."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import asdict
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from starmart.catalog import query
from starmart.functions.dates import moment
from starmart.operators import scd2
from starmart.operators.dedup import get_unambiguous_rows
from starmart.operators.joins import union_all
from starmart.plans.history import History
from starmart.plans.screening import ValidatedExtracts, exclude_extracts
from starmart.sources.csv_fields import judge_records, typed_columns
from starmart.sources.csv_loader import MAX_BAD_RECORDS
from starmart.sources.extracts import (
    PURCHASE_MONTH_PARTITIONING,
    EXTRACTED_AT,
    extract_times,
    read_order_extracts,
)
from starmart.sources.feeds import FEEDS, ORDER_COLUMNS, read_raw
from starmart.sources.journal import entries_to_df
from starmart.sources.landing import archived_files
from starmart.sources.scratch import materialize, create_scratch_dir

TRACKED_ORDER_COLUMNS = ["order_status", "order_delivered_customer_date"]
TRACKED_PRODUCT_COLUMNS = ["product_category_name", "product_weight_g"]

FIRST_RUN_TIME = datetime(2024, 12, 3, 4)


def order_history(spark: SparkSession, location: str) -> History:
    """Return the SCD2 table at ``location`` that tracks order status and delivery time."""
    return History(
        spark, location, "order_id", TRACKED_ORDER_COLUMNS, PURCHASE_MONTH_PARTITIONING
    )


def snapshot_orders(source_df: DataFrame, location: str, run_time: datetime) -> History:
    """Merge a snapshot of orders as of ``run_time`` into the history table at ``location``."""
    history = order_history(source_df.sparkSession, location)
    history.apply(source_df.select(ORDER_COLUMNS), run_time)
    return history


def get_run_stats(spark: SparkSession, runs: Iterable[Mapping[str, Any]]) -> DataFrame:
    """Return the stored statistics of order history runs, one row per run."""
    column_mapping = {
        "source_rows": "source_rows",
        "rows_set_aside": "rows_set_aside",
        "new_keys": "new_orders",
        "changed_keys": "changed_orders",
        "unchanged_keys": "unchanged_orders",
        "absent_keys": "absent_orders",
        "total_versions": "total_versions",
    }
    schema = ", ".join(
        ["run_time timestamp_ntz", *(f"{name} bigint" for name in column_mapping)]
    )
    return entries_to_df(spark, runs, schema).toDF(
        EXTRACTED_AT, *column_mapping.values()
    )


@query
def scd2_initial(
    spark: SparkSession, data_dir: str, run_time: datetime = FIRST_RUN_TIME
) -> DataFrame:
    """Run the initial order history load from raw orders, creating one current version per valid order."""
    return snapshot_orders(
        read_raw(spark, data_dir, "orders"), create_scratch_dir(spark), run_time
    ).read()


@query
def scd2_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest extract into a history of all raw orders and return the merge action for each order.

    The action is ``inserted``, ``changed``, ``untracked``, ``unchanged`` or ``absent``. Values come from the
    current version after the merge, so changes to untracked columns alone are not reflected.
    """
    raw_orders_df = read_raw(spark, data_dir, "orders").select(ORDER_COLUMNS)
    extracts_df = read_order_extracts(spark, data_dir)
    run_time = max(extract_times(extracts_df), default=FIRST_RUN_TIME)
    latest_extract_df = extracts_df.filter(col(EXTRACTED_AT) == moment(run_time)).drop(
        EXTRACTED_AT
    )

    history = snapshot_orders(
        raw_orders_df,
        create_scratch_dir(spark),
        min(FIRST_RUN_TIME, run_time - datetime.resolution),
    )
    changes_df = scd2.detect_changes(
        history.read(),
        get_unambiguous_rows(latest_extract_df, "order_id"),
        "order_id",
        TRACKED_ORDER_COLUMNS,
    )
    history.apply(latest_extract_df, run_time)

    history_df = history.read().selectExpr(
        "*", "count(*) OVER (PARTITION BY order_id) AS versions"
    )
    return (
        history_df.filter("valid_to IS NULL")
        .join(changes_df.select("order_id", "_action"), "order_id")
        .selectExpr(
            "order_id",
            "_action AS action",
            "versions",
            *TRACKED_ORDER_COLUMNS,
            "order_estimated_delivery_date",
        )
    )


@query
def snapshot_order_status(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the SCD2 history of order status and delivery time, committing one run per daily extract."""
    history = order_history(spark, target or create_scratch_dir(spark))
    history.catch_up(read_order_extracts(spark, data_dir))
    return history.read(FEEDS["orders"].ddl)


@query
def extract_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extract rows rejected by SCD2 merges and upserts, with the reason, for reporting to the source owners."""
    return ValidatedExtracts(
        read_order_extracts(spark, data_dir), "order_id"
    ).set_aside()


@query
def snapshot_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure halfway through the history job, restart it, and return statistics for all runs.

    The job stops between a run's write and its commit, which leaves the most uncommitted data. ``total_versions``
    is counted from the stored history to expose any lost or duplicated versions.
    """
    location = create_scratch_dir(spark)
    extracts_df = read_order_extracts(spark, data_dir)
    failure_index = len(extract_times(extracts_df)) // 2

    interrupted = order_history(spark, location)
    for index, prepared in enumerate(interrupted.prepare_each(extracts_df)):
        if index == failure_index:
            break
        interrupted.commit(prepared)

    restarted = order_history(spark, location)
    restarted.catch_up(extracts_df)
    run_stats = [{**asdict(run), "total_versions": 0} for run in restarted.runs()]
    snapshot_dfs = (
        restarted.versions.read(version=i + 1).select(lit(i).alias("run"))
        for i in range(len(run_stats))
    )
    for run_index, n_versions in (
        union_all(snapshot_dfs).groupBy("run").count().collect() if run_stats else ()
    ):
        run_stats[run_index]["total_versions"] = n_versions
    return get_run_stats(spark, run_stats)


@query
def product_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the SCD2 history of product category and weight, committing one run per loadable delivery.

    A delivery is loadable if none of its product files exceeds the malformed record limit.
    """
    product_format = FEEDS["products"]
    records_df = materialize(
        judge_records(
            archived_files(spark, data_dir, ["products"]), product_format
        ).selectExpr(
            f"arrived_at AS {EXTRACTED_AT}",
            "file_no",
            "reason",
            *typed_columns(product_format),
        )
    )
    error_counts_df = (
        records_df.filter("reason IS NOT NULL").groupBy(EXTRACTED_AT, "file_no").count()
    )
    failed_times = (
        error_counts_df.filter(f"count > {MAX_BAD_RECORDS}")
        .select(collect_set(EXTRACTED_AT))
        .first()[0]
    )

    history = History(
        spark,
        target or create_scratch_dir(spark),
        "product_id",
        TRACKED_PRODUCT_COLUMNS,
    )
    valid_df = exclude_extracts(records_df.filter("reason IS NULL"), failed_times)
    history.catch_up(valid_df.select(*product_format.names, EXTRACTED_AT))
    history_df = history.read(product_format.ddl)
    return history_df.select(
        "product_id",
        *TRACKED_PRODUCT_COLUMNS,
        "product_photos_qty",
        "valid_from",
        "valid_to",
    )
