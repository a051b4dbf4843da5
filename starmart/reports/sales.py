"""Sales by time, location, category and product. As in the item fact, all statuses and duplicate rows are included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starmart.catalog import query
from starmart.functions import dates
from starmart.functions.numbers import to_cents, sum_or_zero
from starmart.models.marts import ITEM_FACT_COLUMNS, select_order_attributes
from starmart.models.order_totals import aggregate_fact_totals, count_order_rows
from starmart.models.warehouse import Warehouse
from starmart.operators.joins import many_to_many_left_join, salted_join
from starmart.operators.ranking import top_per_group
from starmart.sources.scratch import materialize

# The attributes that the star join selects from each dimension.
STAR_CUSTOMER = ("customer_unique_id", "customer_city", "customer_state")
STAR_PRODUCT = ("product_category_name_english", "product_weight_g")
STAR_SELLER = ("seller_city", "seller_state")

PERIODS = ("month", "quarter", "year")
TRAILING_DAYS = 7


@query
def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the item fact with customer, product, seller and calendar attributes, preserving its row count.

    Customers are looked up once per order rather than once per item. Calendar attributes are derived from
    the order date, which avoids a join to the date dimension.
    """
    warehouse = Warehouse.at(spark, data_dir)
    items = warehouse["stg_order_items"]
    orders = warehouse["stg_orders"]
    with_customer = salted_join(
        select_order_attributes(orders),
        warehouse.customers(*STAR_CUSTOMER),
        "customer_id",
    )
    with_product = salted_join(items, warehouse.products(*STAR_PRODUCT), "product_id")
    with_seller = salted_join(
        with_product, warehouse.sellers(*STAR_SELLER), "seller_id", sample=items
    )
    joined = many_to_many_left_join(
        with_seller, with_customer, "order_id", samples=(items, orders)
    )
    calendar_cols = {
        **dates.date_parts("order_date", "year", "month"),
        "is_weekend": dates.is_weekend("order_date"),
    }
    return joined.select(
        *ITEM_FACT_COLUMNS, *STAR_CUSTOMER, *STAR_PRODUCT, *STAR_SELLER
    ).withColumns(calendar_cols)


@query
def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate items, orders, revenue and late items by purchase month and English product category.

    Revenue includes freight. Unknown months and categories form separate groups, so ``n_items`` sums to
    the item fact's row count.
    """
    warehouse = Warehouse.at(spark, data_dir)
    items = salted_join(
        warehouse["stg_order_items"], warehouse.product_categories(), "product_id"
    )
    orders = count_order_rows(
        warehouse["stg_orders"],
        **dates.date_parts("order_purchase_timestamp", "year", "month"),
    )
    return (
        aggregate_fact_totals(
            items, orders, by=["category"], revenue="total_item_value"
        )
        .groupBy("year", "month", "category")
        .agg(
            expr("sum(n_rows) AS n_items"),
            expr("count(order_id) AS n_orders"),
            sum_or_zero("revenue").alias("revenue"),
            expr("sum(late_rows) AS late_items"),
        )
    )


@query
def daily_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales with rolling seven-day and month-to-date revenue, including days with no sales."""
    warehouse = Warehouse.at(spark, data_dir)
    orders = count_order_rows(
        warehouse["stg_orders"], date_day=dates.day_of("order_purchase_timestamp")
    )
    daily_sales = (
        aggregate_fact_totals(
            warehouse["stg_order_items"], orders, revenue="total_item_value"
        )
        .filter("date_day IS NOT NULL")
        .groupBy("date_day")
        .agg(
            expr("sum(n_rows) AS n_items"),
            expr("count(*) AS n_orders"),
            expr("sum(revenue) AS revenue"),
        )
    )
    # Explode each day's revenue to every date whose trailing window includes that day.
    rolling_sales = (
        daily_sales.selectExpr(
            "*", f"explode(sequence(0, {TRAILING_DAYS - 1})) AS later"
        )
        .groupBy(expr("date_day + later AS date_day"))
        .agg(
            *(
                expr(f"sum({name}) FILTER (WHERE later = 0) AS {name}")
                for name in ("n_items", "n_orders", "revenue")
            ),
            expr("sum(revenue) AS revenue_7d"),
        )
    )
    measures = [f"coalesce({name}, 0) AS {name}" for name in rolling_sales.columns[1:]]
    days = (
        warehouse["dim_data"]
        .join(rolling_sales, "date_day", "left")
        .selectExpr("date_day", "is_weekend", *measures)
    )
    return days.selectExpr(
        "*",
        "sum(revenue) OVER (PARTITION BY trunc(date_day, 'month') ORDER BY date_day) AS revenue_month_to_date",
    )


@query
def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by month, quarter, year and overall, per customer state and across all states.

    Nearly every order belongs to a single month and state, so its count is additive across rollup levels. Only
    order ids that span multiple months or states are carried into the subtotals for a distinct count.
    """
    warehouse = Warehouse.at(spark, data_dir)
    orders = count_order_rows(
        salted_join(
            warehouse["stg_orders"],
            warehouse.customers("customer_state"),
            "customer_id",
        ),
        month=dates.month_start("order_purchase_timestamp"),
        state=col("customer_state"),
    ).selectExpr(
        "*",
        "IF(count(*) OVER (PARTITION BY order_id) > 1, order_id, NULL) AS scattered_id",
    )
    base_totals = (
        aggregate_fact_totals(
            warehouse["stg_order_items"], orders, revenue="total_item_value"
        )
        .groupBy("month", "state", "scattered_id")
        .agg(
            expr("sum(n_rows) AS n_items"),
            expr("count(order_id) - count(scattered_id) AS whole_orders"),
            expr("sum(revenue) AS revenue"),
        )
    )
    levels = ", ".join(f"'{period}', trunc(month, '{period}')" for period in PERIODS)
    return (
        base_totals.selectExpr(
            "*",
            f"stack({len(PERIODS) + 1}, {levels}, 'all', NULL) AS (period_level, period_start)",
        )
        .selectExpr(
            "*", "stack(2, false, state, true, NULL) AS (all_states, customer_state)"
        )
        .groupBy("period_level", "period_start", "all_states", "customer_state")
        .agg(
            expr("sum(n_items) AS n_items"),
            expr("sum(whole_orders) + count(DISTINCT scattered_id) AS n_orders"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )


@query
def top_products_per_category(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` products by sales, excluding freight, in each English category.

    Ties are broken by the smaller product id, so ranks are unique and consecutive.
    """
    warehouse = Warehouse.at(spark, data_dir)
    sales = (
        warehouse["stg_order_items"]
        .filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(expr("count(*) AS n_items"), F.sum(to_cents("price")).alias("sales_cents"))
        .join(warehouse.product_categories(), "product_id", "left")
    )
    ranked = top_per_group(
        sales, ["category"], "sales_cents DESC, product_id", k, "sales_rank"
    )
    return ranked.select(
        "category", "sales_rank", "product_id", "n_items", "sales_cents"
    )


@query
def approx_top_products_monthly(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return each month's top ``k`` products by items sold, with product and monthly item counts.

    An approximation would suffice, but Spark's sketch does not support weights, so it would need every fact row
    produced by duplicate order ids. Summing weighted counts is both cheaper and exact.
    """
    warehouse = Warehouse.at(spark, data_dir)
    orders = count_order_rows(
        warehouse["stg_orders"],
        order_month=dates.month_start("order_purchase_timestamp"),
    )
    sales = aggregate_fact_totals(
        warehouse["stg_order_items"], orders, by=["product_id"]
    ).dropna()
    product_counts = materialize(
        sales.groupBy("order_month", "product_id").agg(expr("sum(n_rows) AS n_items"))
    )
    monthly_totals = product_counts.groupBy("order_month").agg(
        expr("sum(n_items) AS month_items")
    )
    ranked = top_per_group(
        product_counts, ["order_month"], "n_items DESC, product_id", k, "sales_rank"
    )
    return ranked.join(monthly_totals, "order_month").select(
        "order_month", "sales_rank", "month_items", "product_id", "n_items"
    )
