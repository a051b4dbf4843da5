"""Order status reports. Each rebuilds the SCD Type 2 history from all extracts without persisting it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, expr

from starmart.catalog import query
from starmart.functions.dates import hours_between
from starmart.operators import scd2
from starmart.operators.calendar import date_bounds, date_spine
from starmart.plans.snapshots import TRACKED_ORDER_COLUMNS
from starmart.sources.extracts import (
    EXTRACTED_AT,
    deduplicate_order_extracts,
    read_order_extracts,
)
from starmart.sources.feeds import read_raw

AS_OF_TIMES = (datetime(2024, 12, 6, 3), datetime(2024, 12, 8, 12))

_ORDER_HISTORY_WINDOW = "OVER (PARTITION BY order_id ORDER BY valid_from)"


def _build_order_history(extracts: DataFrame, tracked_cols: Sequence[str]) -> DataFrame:
    return scd2.build_history_from_extracts(
        deduplicate_order_extracts(extracts), "order_id", EXTRACTED_AT, tracked_cols
    )


@query
def orders_as_of(
    spark: SparkSession, data_dir: str, as_of_times: Sequence[datetime] = AS_OF_TIMES
) -> DataFrame:
    """Return a point-in-time snapshot of the orders at each of ``as_of_times``.

    Untracked columns keep their values from the start of the version.
    """
    history = _build_order_history(
        read_order_extracts(spark, data_dir), TRACKED_ORDER_COLUMNS
    )
    return scd2.as_of(history, as_of_times).select(
        "as_of",
        "order_id",
        *TRACKED_ORDER_COLUMNS,
        "order_estimated_delivery_date",
        "valid_from",
    )


@query
def items_status_at_deadline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item with its order's status as of the shipping deadline, excluding orders with no history.

    The status is null if the deadline is null or precedes the order's first version.
    """
    deadline_col = "shipping_limit_date"
    items = read_raw(spark, data_dir, "order_items").select(
        "order_id", "order_item_id", "seller_id", deadline_col
    )
    history = _build_order_history(
        read_order_extracts(spark, data_dir), TRACKED_ORDER_COLUMNS
    )
    joined = scd2.join_as_of(
        items, history, "order_id", deadline_col, ["order_status", "valid_from"]
    )
    return joined.withColumnRenamed("order_status", "status_at_deadline")


@query
def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between order statuses and summarize the time spent in the previous status.

    A status interval runs from the first extract with that status to the first with a different one. It stays
    open if the order is missing from an extract.
    """
    intervals = _build_order_history(
        read_order_extracts(spark, data_dir), ["order_status"]
    )
    hours_in_status = hours_between("valid_from", "valid_to")
    return (
        intervals.selectExpr(
            "*",
            "order_status AS from_status",
            f"lead(order_status) {_ORDER_HISTORY_WINDOW} AS to_status",
        )
        .filter("valid_to IS NOT NULL")
        .groupBy("from_status", "to_status")
        .agg(
            expr("count(*) AS transitions"),
            expr("count(DISTINCT order_id) AS n_orders"),
            avg(hours_in_status).alias("avg_hours"),
            F.max(hours_in_status).alias("max_hours"),
        )
    )


@query
def status_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in each status at the end of each day, and how many entered the status that day.

    To avoid exploding orders to one row per day, each status interval emits +1 on its start date and -1 on its
    end date. Only the running totals per status are forward-filled, which also covers days without an extract.
    """
    extracts = read_order_extracts(spark, data_dir)
    intervals = (
        _build_order_history(extracts, ["order_status"])
        .filter("to_date(valid_from) IS DISTINCT FROM to_date(valid_to)")
        .selectExpr(
            "*",
            f"IF(struct(order_status) <=> lag(struct(order_status)) {_ORDER_HISTORY_WINDOW}, 0, 1) AS is_new",
        )
    )
    deltas_expr = "stack(2, to_date(valid_from), 1, is_new, to_date(valid_to), -1, 0) AS (day, step, entered)"
    window = "OVER (PARTITION BY order_status ORDER BY day)"
    backlog = (
        intervals.selectExpr("order_status", deltas_expr)
        .filter("day IS NOT NULL")
        .groupBy("order_status", "day")
        .agg(expr("sum(step) AS step"), expr("sum(entered) AS entered"))
        .selectExpr(
            "*",
            "day AS first_day",
            f"sum(step) {window} AS n_orders",
            f"lead(day) {window} - 1 AS until",
        )
        .withColumn(
            "last_day",
            coalesce(
                "until", date_bounds(extracts, EXTRACTED_AT).select("last_day").scalar()
            ),
        )
    )
    return date_spine(backlog.filter("n_orders > 0")).selectExpr(
        "date_day",
        "order_status",
        "n_orders",
        "IF(date_day = day, entered, 0) AS n_entered",
    )
