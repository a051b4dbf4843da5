"""Reports on delivery times, delays and their effect on reviews. Orders are deduplicated by order id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr, percentile_approx, when

from starmart.catalog import query
from starmart.functions.dates import calendar_days_between, hours_between, month_start
from starmart.models.warehouse import Warehouse
from starmart.operators.joins import salted_join

# (count column, duration column, end timestamp column) for each fulfilment step.
FUNNEL_STEPS = [
    ("n_approved", "hours_to_approve", "order_approved_at"),
    ("n_shipped", "hours_to_ship", "order_delivered_carrier_date"),
    ("n_delivered", "hours_to_deliver", "order_delivered_customer_date"),
]

DELIVERY_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
QUANTILE_ACCURACY = 10_000


@query
def fulfilment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count and mean duration of each fulfilment step by purchase month.

    An order counts towards a step only if it completed that step and all earlier ones. Mean durations include
    only orders whose start and end timestamps are non-null and in chronological order.
    """
    ts_cols = ["order_purchase_timestamp", *(end_col for _, _, end_col in FUNNEL_STEPS)]
    counts = [expr("count(*) AS n_orders")]
    durations = []
    for i, (count_col, duration_col, end_col) in enumerate(FUNNEL_STEPS):
        is_completed = " AND ".join(
            f"{ts_col} IS NOT NULL" for ts_col in ts_cols[1 : i + 2]
        )
        counts.append(expr(f"count_if({is_completed}) AS {count_col}"))
        durations.append(
            avg(
                when(
                    expr(f"{ts_cols[i]} <= {end_col}"),
                    hours_between(ts_cols[i], end_col),
                )
            ).alias(duration_col)
        )
    orders = Warehouse.at(spark, data_dir).orders(*ts_cols)
    return orders.groupBy(month_start(ts_cols[0]).alias("order_month")).agg(
        *counts, *durations
    )


@query
def route_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery days and the late shipment rate by seller state and customer state.

    A shipment is one seller's part of a delivered order. Exact percentiles are computed from a histogram of
    whole days, so the sort size depends on a route's distinct delivery times rather than its shipment volume.
    """
    warehouse = Warehouse.at(spark, data_dir)
    orders = warehouse.orders_with_customer(
        ["delivery_days", "is_late_delivery"], ["customer_state"]
    )
    items = warehouse["stg_order_items"].select("order_id", "seller_id").dropna()
    shipments = salted_join(
        items.distinct(), warehouse.sellers("seller_state"), "seller_id", sample=items
    )
    route_window = "PARTITION BY seller_state, customer_state"
    histogram = (
        salted_join(
            shipments,
            orders.filter("delivery_days IS NOT NULL"),
            "order_id",
            "inner",
            sample=items,
        )
        .groupBy("seller_state", "customer_state", "delivery_days")
        .agg(expr("count(*) AS n"), expr("count_if(is_late_delivery) AS late"))
        .selectExpr(
            "*",
            f"sum(n) OVER ({route_window} ORDER BY delivery_days) AS through",
            f"sum(n) OVER ({route_window}) AS total",
        )
    )
    return histogram.groupBy("seller_state", "customer_state").agg(
        expr("sum(n) AS n_shipments"),
        expr("sum(delivery_days * n) / sum(n) AS avg_days"),
        expr(
            "min(delivery_days) FILTER (WHERE 100 * through >= 50 * total) AS median_days"
        ),
        expr(
            "min(delivery_days) FILTER (WHERE 100 * through >= 90 * total) AS p90_days"
        ),
        expr("sum(late) / sum(n) AS late_share"),
    )


@query
def approx_delivery_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 hours from purchase to delivery per customer state."""
    ts_cols = ["order_purchase_timestamp", "order_delivered_customer_date"]
    orders = (
        Warehouse.at(spark, data_dir)
        .orders_with_customer(ts_cols, ["customer_state"])
        .dropna(subset=ts_cols)
    )
    quantiles = percentile_approx(
        hours_between(*ts_cols), list(DELIVERY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    state_stats = orders.groupBy("customer_state").agg(
        expr("count(*) AS n_orders"), quantiles.alias("hours")
    )
    quantile_exprs = [
        f"hours[{i}] AS {name}" for i, name in enumerate(DELIVERY_QUANTILES)
    ]
    return state_stats.selectExpr("customer_state", "n_orders", *quantile_exprs)


@query
def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by delay band, in calendar days past the estimated delivery date.

    Reviews of unmatched orders and undelivered orders each get a separate band. Whitespace-only messages count
    as comments; empty strings do not.
    """
    warehouse = Warehouse.at(spark, data_dir)
    delay_bands = (
        warehouse.orders(
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
            "is_late_delivery",
        )
        .withColumn(
            "delay",
            calendar_days_between(
                "order_estimated_delivery_date", "order_delivered_customer_date"
            ),
        )
        .selectExpr(
            "order_id",
            """CASE
                WHEN order_delivered_customer_date IS NULL THEN 'not_delivered'
                WHEN NOT is_late_delivery THEN 'on_time'
                WHEN delay <= 3 THEN 'late_0_3'
                WHEN delay <= 7 THEN 'late_4_7'
                ELSE 'late_8_plus'
            END AS band""",
        )
    )
    reviews_by_order = warehouse["stg_order_reviews"].groupBy("order_id")
    review_stats = reviews_by_order.agg(
        expr("count(*) AS n"),
        expr("count(review_score) AS scored"),
        expr("sum(DOUBLE(review_score)) AS score_sum"),
        expr("count_if(is_negative_review) AS negative"),
        expr("count_if(review_comment_message != '') AS commented"),
    )
    return (
        review_stats.join(delay_bands, "order_id", "left")
        .groupBy(expr("coalesce(band, 'no_order') AS delay_band"))
        .agg(
            expr("sum(n) AS n_reviews"),
            expr("try_divide(sum(score_sum), sum(scored)) AS avg_score"),
            expr("sum(negative) AS negative_reviews"),
            expr("sum(commented) AS commented_reviews"),
        )
    )
