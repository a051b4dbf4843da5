"""Buyer reports, keyed by ``customer_unique_id`` because every order gets a new ``customer_id``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, hll_sketch_agg, xxhash64

from starmart.catalog import query
from starmart.functions.dates import calendar_days_between, month_start
from starmart.functions.numbers import to_cents, sum_or_zero
from starmart.models.warehouse import Warehouse
from starmart.operators.ranking import quantile_scores
from starmart.sources.scratch import materialize

SCORING_DAY = date(2024, 12, 4)
SCORE_LEVELS = 5

# 2^15 registers give a standard error of about 0.6%.
SKETCH_BITS = 15


@query
def buyer_rfm(
    spark: SparkSession, data_dir: str, as_of_date: date = SCORING_DAY
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    Scores are quintiles over all buyers: 5 is best, and ties get the same score. Orders of all statuses are included.
    """
    warehouse = Warehouse.at(spark, data_dir)
    payments = (
        warehouse["stg_order_payments"]
        .groupBy("order_id")
        .agg(F.sum(to_cents("payment_value")).alias("paid"))
    )
    buyers = (
        warehouse.buyer_orders()
        .join(payments, "order_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            calendar_days_between(
                F.max("order_purchase_timestamp"), expr(f"DATE '{as_of_date}'")
            ).alias("recency_days"),
            expr("count(*) AS n_orders"),
            sum_or_zero("paid").alias("paid_cents"),
        )
    )
    measures = {
        "r_score": "-recency_days",
        "f_score": "n_orders",
        "m_score": "paid_cents",
    }
    return quantile_scores(materialize(buyers), measures, SCORE_LEVELS)


@query
def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first order month.

    ``retention`` is the share of the cohort that is active, so it is 1 in month 0. Months without orders are
    omitted.
    """
    active_months = (
        Warehouse.at(spark, data_dir)
        .buyer_orders()
        .groupBy(
            "customer_unique_id", month_start("order_purchase_timestamp").alias("month")
        )
        .count()
        .selectExpr(
            "*", "min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month"
        )
    )
    return (
        active_months.groupBy(
            "cohort_month",
            expr("BIGINT(months_between(month, cohort_month)) AS months_since"),
        )
        .agg(expr("sum(count) AS n_orders"), expr("count(*) AS active_buyers"))
        .selectExpr(
            "*",
            "first(active_buyers) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cohort_buyers",
        )
        .selectExpr("*", "active_buyers / cohort_buyers AS retention")
    )


@query
def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers per state using HyperLogLog sketches.

    A returning buyer counts once in ``buyers_to_date``. The order count is exact.
    """
    sketch = hll_sketch_agg(xxhash64("customer_unique_id"), SKETCH_BITS)
    monthly_sketches = (
        Warehouse.at(spark, data_dir)
        .buyer_orders("customer_state")
        .groupBy(
            "customer_state",
            month_start("order_purchase_timestamp").alias("order_month"),
        )
        .agg(expr("count(*) AS n_orders"), sketch.alias("seen"))
    )
    cumulative_sketch = (
        "hll_union_agg(seen) OVER (PARTITION BY customer_state ORDER BY order_month)"
    )
    return monthly_sketches.selectExpr(
        "customer_state",
        "order_month",
        "n_orders",
        "hll_sketch_estimate(seen) AS buyers",
        f"hll_sketch_estimate({cumulative_sketch}) AS buyers_to_date",
    )
