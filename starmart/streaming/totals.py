"""Running aggregates over streams. No watermark is set, so late data is never dropped."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr

from starmart.catalog import query
from starmart.functions.dates import day_of
from starmart.models.marts import POSTAL_MEANS
from starmart.models.order_totals import aggregate_fact_totals, count_order_rows
from starmart.models.staging import stage_geolocation, stage_order_items, stage_orders
from starmart.operators.joins import skew_join
from starmart.operators.skew import input_bytes, select_keys_with_join_hint
from starmart.sources.feeds import FEEDS, read_raw
from starmart.sources.scratch import materialize, materialize_with_metrics
from starmart.sources.tables import Partitioning, Table, partition_by_month
from starmart.streaming.replay import Replay, run_with_replays
from starmart.streaming.runner import (
    is_batch_committed,
    read_inbox,
    run_stream,
    upsert_aggregate,
)

SALES_KEY = ["order_date", "seller_id"]
SALES_SCHEMA = "order_date date, seller_id string, n_items bigint, revenue double, late_items bigint"

INPUT_BYTES_PER_STATE_STORE = 256 << 20

# Partition by the first digit of the five-digit postal prefix.
POSTAL_REGION_PARTITIONING = Partitioning(
    "coalesce(STRING(zip_code_prefix DIV 10000 % 10), 'none')"
)


def build_order_date_lookup(raw_orders: DataFrame) -> DataFrame:
    """Materialize the static join side of :func:`keep_daily_seller_sales` to avoid aggregating it in every batch."""
    return materialize(
        count_order_rows(
            stage_orders(raw_orders), order_date=day_of("order_purchase_timestamp")
        )
    )


def _aggregate_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy(SALES_KEY).agg(
        *(F.sum(name).alias(name) for name in sales.columns if name not in SALES_KEY)
    )


def compute_batch_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute sales deltas for a batch of items. Only matching orders are shuffled unless the key set is large."""
    matched_orders = skew_join(
        orders, select_keys_with_join_hint(items, "order_id"), "order_id", "left_semi"
    )
    sales = aggregate_fact_totals(
        stage_order_items(items),
        matched_orders,
        by=["seller_id"],
        revenue="total_item_value",
    )
    measures = (
        "n_rows AS n_items",
        "coalesce(revenue, 0) AS revenue",
        "late_rows AS late_items",
    )
    return _aggregate_sales(sales.selectExpr(*SALES_KEY, *measures))


def keep_daily_seller_sales(
    spark: SparkSession,
    inbox: str,
    target: str,
    orders: DataFrame,
    poll_interval: str | None = None,
) -> DataFrame:
    """Incrementally update each seller's daily item count, revenue and late item count from a stream of items.

    ``orders`` comes from :func:`build_order_date_lookup`. The target table holds the state, and each batch reads
    and overwrites only the month partitions it has sales in. Unlike in a stateful query, each batch is
    pre-aggregated before the join with orders, and skewed order keys are split.
    """
    table = Table(
        spark, target, SALES_KEY, partition_by_month("order_date", follows_key=True)
    )

    def process_batch(items: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(table, batch_id):
            months = collect_set(expr(table.partitioning.name))
            deltas, metrics = materialize_with_metrics(
                compute_batch_sales(items, orders), months=months
            )
            existing = table.read(SALES_SCHEMA, metrics["months"])
            table.replace_partitions(
                _aggregate_sales(existing.unionByName(deltas)),
                metrics["months"],
                batch_id=batch_id,
            )

    run_stream(
        read_inbox(spark, inbox, FEEDS["order_items"].ddl),
        target,
        process_batch,
        poll_interval,
    )
    return table.read(if_absent=SALES_SCHEMA)


def keep_postal_centres(
    spark: SparkSession,
    inbox: str,
    target: str,
    poll_interval: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Incrementally update the centroid of each postal prefix using Spark's state store.

    Duplicate points are counted only once.
    """
    stream = read_inbox(spark, inbox, FEEDS["geolocation"].ddl)
    # The state store compares keys bytewise, so add zero to normalise -0.0 to 0.0.
    points = stage_geolocation(
        stream.withColumns(
            {name: expr(f"{name} + 0") for name in POSTAL_MEANS.values()}
        )
    )
    centroids = points.groupBy(
        expr("geolocation_zip_code_prefix AS zip_code_prefix")
    ).agg(
        expr("count(*) AS n_points"),
        *(expr(f"avg({column}) AS {name}") for name, column in POSTAL_MEANS.items()),
    )
    table = Table(spark, target, ["zip_code_prefix"], POSTAL_REGION_PARTITIONING)
    return upsert_aggregate(centroids, table, poll_interval, state_partitions)


@query
def stream_daily_seller_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay order items as a stream to compute daily sales per seller."""
    job = partial(
        keep_daily_seller_sales,
        orders=build_order_date_lookup(read_raw(spark, data_dir, "orders")),
    )
    return run_with_replays(
        job, spark, Replay.of_rows(read_raw(spark, data_dir, "order_items"))
    )


@query
def stream_postal_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay geolocation points as a stream to compute the centroid of each postal area."""
    points = read_raw(spark, data_dir, "geolocation")
    state_partitions = max(
        spark.sparkContext.defaultParallelism,
        input_bytes(points) // INPUT_BYTES_PER_STATE_STORE,
    )
    job = partial(keep_postal_centres, state_partitions=state_partitions)
    return run_with_replays(job, spark, Replay.of_rows(points))
