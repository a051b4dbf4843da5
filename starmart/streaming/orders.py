"""Streaming jobs over order extracts, which arrive complete and in chronological order.

Each order must be evaluated using all its rows in an extract, and its state never expires. The target table
therefore holds the state, and each micro-batch merges its changes into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starmart.catalog import query
from starmart.operators.joins import union_all
from starmart.operators.skew import hint_by_size, estimate_row_bytes
from starmart.plans.snapshots import TRACKED_ORDER_COLUMNS, order_history
from starmart.sources.extracts import (
    EXTRACTED_AT,
    deduplicate_order_extracts,
    read_order_extracts,
)
from starmart.sources.feeds import FEEDS
from starmart.sources.scratch import materialize_with_metrics
from starmart.sources.tables import Table, partition_by_month
from starmart.streaming.replay import Replay, run_with_replays
from starmart.streaming.runner import is_batch_committed, read_inbox, run_stream

EXTRACT_SCHEMA = f"{FEEDS['orders'].ddl}, {EXTRACTED_AT} timestamp_ntz"

ALERT_SCHEMA = """
    order_id string, alerted_at timestamp_ntz, order_status string,
    order_estimated_delivery_date timestamp_ntz, cleared_at timestamp_ntz
"""

IS_OVERDUE = f"""coalesce(
    order_delivered_customer_date IS NULL
    AND order_estimated_delivery_date < {EXTRACTED_AT}
    AND (order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable')),
    false)"""


def keep_order_history(
    spark: SparkSession, inbox: str, target: str, poll_interval: str | None = None
) -> DataFrame:
    """Update the order history in ``target`` with one run per incoming extract, and return it."""
    history = order_history(spark, target)
    extracts = read_inbox(spark, inbox, EXTRACT_SCHEMA)
    run_stream(
        extracts, target, lambda batch, _: history.catch_up(batch), poll_interval
    )
    return history.read(FEEDS["orders"].ddl)


def alert_changes(alerts: DataFrame, extracts: DataFrame) -> DataFrame:
    """Return the alerts raised or cleared by new extracts.

    Each existing alert is treated as an overdue event at ``alerted_at``, replacing the extract row that raised it.
    """
    snapshots = deduplicate_order_extracts(extracts).selectExpr(
        "order_id",
        f"{EXTRACTED_AT} AS at",
        "order_status",
        "order_estimated_delivery_date",
        f"{IS_OVERDUE} AS overdue",
    )
    snapshots, metrics = materialize_with_metrics(
        snapshots, bytes=F.sum(estimate_row_bytes(snapshots.select("order_id")))
    )
    existing_alerts = alerts.join(
        hint_by_size(snapshots.select("order_id"), metrics["bytes"]),
        "order_id",
        "left_semi",
    )
    events = union_all(
        [
            snapshots,
            existing_alerts.selectExpr("*", "alerted_at AS at", "true AS overdue"),
        ]
    )
    return (
        events.selectExpr(
            "*", "min(IF(overdue, at, NULL)) OVER (PARTITION BY order_id) AS raised"
        )
        .filter("at >= raised")
        .groupBy("order_id", "raised")
        .agg(
            expr("min_by(order_status, at) AS order_status"),
            expr(
                "min_by(order_estimated_delivery_date, at) AS order_estimated_delivery_date"
            ),
            expr("min(at) FILTER (WHERE NOT overdue) AS cleared"),
            expr("count(alerted_at) = 0 AS is_new"),
            expr("count(cleared_at) = 0 AS was_open"),
        )
        .filter("is_new OR (was_open AND cleared IS NOT NULL)")
        .drop("is_new", "was_open")
        .toDF(*alerts.columns)
    )


def keep_overdue_alerts(
    spark: SparkSession, inbox: str, target: str, poll_interval: str | None = None
) -> DataFrame:
    """Maintain and return a table with one alert per order that has ever been overdue, including when it cleared."""
    alerts = Table(spark, target, ["order_id"], partition_by_month("alerted_at"))

    def upsert_alerts(extracts: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(alerts, batch_id):
            alerts.merge(
                alert_changes(alerts.read(if_absent=ALERT_SCHEMA), extracts),
                batch_id=batch_id,
            )

    run_stream(
        read_inbox(spark, inbox, EXTRACT_SCHEMA), target, upsert_alerts, poll_interval
    )
    return alerts.read(if_absent=ALERT_SCHEMA)


@query
def stream_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the extracts as a stream into the order history, and number each order's versions."""
    history = run_with_replays(
        keep_order_history,
        spark,
        Replay.of_extracts(read_order_extracts(spark, data_dir)),
    )
    version_no = "BIGINT(row_number() OVER (PARTITION BY order_id ORDER BY valid_from)) AS version_no"
    return history.selectExpr(
        "order_id", version_no, *TRACKED_ORDER_COLUMNS, "valid_from", "valid_to"
    )


@query
def stream_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the extracts as a stream, raising one alert per overdue order and recording when it clears.

    An order is overdue while it is undelivered past its estimated delivery date and neither canceled nor
    unavailable. An order missing from an extract does not have its alert cleared.
    """
    return run_with_replays(
        keep_overdue_alerts,
        spark,
        Replay.of_extracts(read_order_extracts(spark, data_dir)),
    )
