"""Seller sales and performance reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, isnotnull

from starmart.catalog import query
from starmart.functions.numbers import to_cents, sum_or_zero
from starmart.models.warehouse import Warehouse
from starmart.operators.joins import salted_join
from starmart.operators.ranking import running_totals

# A seller gets the first class whose limit exceeds the cumulative sales percentage of all higher-ranked sellers.
ABC_LIMITS = {"A": 80, "B": 95}


@query
def seller_sales_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers by sales and assign each an ABC class based on cumulative share of sales.

    Sales are item prices in whole cents, excluding freight. If total sales are not positive, all sellers are in
    class C.
    """
    sales = (
        Warehouse.at(spark, data_dir)["stg_order_items"]
        .filter("seller_id IS NOT NULL")
        .groupBy("seller_id")
        .agg(F.sum(to_cents("price")).alias("sales_cents"))
    )
    ranked = running_totals(
        sales,
        [desc("sales_cents"), "seller_id"],
        {"sales_rank": "1", "cumulative_cents": "sales_cents"},
    )
    total = ranked.selectExpr("CAST(sum(sales_cents) AS DECIMAL(30))").scalar()
    prior_sales = "CAST(cumulative_cents - sales_cents AS DECIMAL(30))"
    cases = " ".join(
        f"WHEN total > 0 AND 100 * {prior_sales} < {limit} * total THEN '{name}'"
        for name, limit in ABC_LIMITS.items()
    )
    return ranked.withColumn("total", total).selectExpr(
        *ranked.columns, f"CASE {cases} ELSE 'C' END AS abc_class"
    )


@query
def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, on-time delivery and review metrics per seller.

    Each order and its reviews count once per seller, regardless of the number of items.
    """
    warehouse = Warehouse.at(spark, data_dir)
    reviews = (
        warehouse["stg_order_reviews"]
        .groupBy("order_id")
        .agg(
            expr("count(review_score) AS n_reviews"),
            expr("sum(DOUBLE(review_score)) AS score_sum"),
        )
    )
    order_outcomes = (
        warehouse.orders(
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
            "is_late_delivery",
        )
        .withColumn("delivered", isnotnull("order_delivered_customer_date"))
        .join(reviews, "order_id", "full")
    )
    seller_orders = (
        salted_join(
            warehouse["stg_order_items"].filter("seller_id IS NOT NULL"),
            order_outcomes,
            "order_id",
        )
        .groupBy(
            "seller_id",
            "order_id",
            "delivered",
            "is_late_delivery",
            "n_reviews",
            "score_sum",
        )
        .agg(
            expr("count(*) AS n_items"),
            expr("sum(total_item_value) AS revenue"),
            expr(
                "count_if(order_delivered_carrier_date > shipping_limit_date) AS missed"
            ),
        )
    )
    return seller_orders.groupBy("seller_id").agg(
        expr("sum(n_items) AS n_items"),
        expr("count(order_id) AS n_orders"),
        sum_or_zero("revenue").alias("revenue"),
        expr("sum(missed) AS missed_deadline_items"),
        expr("count_if(delivered) AS delivered_orders"),
        expr("count_if(is_late_delivery) AS late_orders"),
        sum_or_zero("n_reviews").alias("n_reviews"),
        expr("try_divide(sum(score_sum), sum(n_reviews)) AS avg_review_score"),
    )
