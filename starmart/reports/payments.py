"""Payment reports. Payments and items are each aggregated per order before being matched, to avoid join fan-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starmart.catalog import query
from starmart.functions.dates import month_start
from starmart.functions.numbers import to_cents, sum_or_zero
from starmart.models.order_totals import aggregate_fact_totals, count_order_rows
from starmart.models.warehouse import Warehouse
from starmart.operators.allocation import allocate
from starmart.operators.joins import salted_join, union_all
from starmart.operators.skew import find_hot_keys

TOLERANCE_CENTS = 1

# Months are indexed from January of year 0. This is the first index outside the supported date range.
END_OF_CALENDAR = 10_000 * 12


def _item_cents() -> Column:
    return to_cents("price") + to_cents("freight_value")


def roll_up_orders(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Count and sum items and payments per non-null ``order_id`` in a single shuffle.

    Accepts the two fact tables, or any order-keyed DataFrames with ``total_item_value`` and ``payment_value``
    respectively.
    """
    tagged_inputs = [
        items.selectExpr("order_id", "true AS is_item", "total_item_value"),
        payments.selectExpr("order_id", "false AS is_item", "payment_value"),
    ]
    return (
        union_all(tagged_inputs)
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            expr("count_if(is_item) AS n_items"),
            expr("sum(total_item_value) AS items_value"),
            expr("count_if(NOT is_item) AS n_payments"),
            expr("sum(payment_value) AS paid_value"),
        )
    )


@query
def order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate both fact tables to one row per order, without double-counting payments across items.

    An order that appears in only one fact table has a count of 0 and a null sum for the other.
    """
    warehouse = Warehouse.at(spark, data_dir)
    totals = roll_up_orders(
        warehouse["stg_order_items"], warehouse["stg_order_payments"]
    )
    weighted_measures = [
        f"{name} * coalesce(copies, 1) AS {name}" for name in totals.columns[1:]
    ]
    return totals.join(
        count_order_rows(warehouse["stg_orders"]), "order_id", "left"
    ).selectExpr("order_id", *weighted_measures)


@query
def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose payment and item totals differ by more than a cent, or that have no items or no payments.

    Amounts are converted to integer cents before summing, so floating-point error cannot cause false mismatches.
    """
    warehouse = Warehouse.at(spark, data_dir)
    totals = roll_up_orders(
        warehouse["stg_order_items"].withColumn("total_item_value", _item_cents()),
        warehouse["stg_order_payments"].withColumn(
            "payment_value", to_cents("payment_value")
        ),
    )
    return totals.selectExpr(
        "order_id",
        "coalesce(items_value, 0) AS due_cents",
        "coalesce(paid_value, 0) AS paid_cents",
        "coalesce(paid_value, 0) - coalesce(items_value, 0) AS difference_cents",
        f"""CASE
            WHEN n_items = 0 THEN 'no_items'
            WHEN n_payments = 0 THEN 'no_payments'
            WHEN paid_value - items_value > {TOLERANCE_CENTS} THEN 'overpaid'
            WHEN items_value - paid_value > {TOLERANCE_CENTS} THEN 'underpaid'
        END AS issue""",
    ).filter("issue IS NOT NULL")


@query
def payment_allocation_to_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's payments to its sellers pro rata by item value, preserving the total to the cent.

    A seller with a negative item total gets no share, unless no seller in the order has a positive total. Payments
    for orders without items are excluded.
    """
    warehouse = Warehouse.at(spark, data_dir)
    items = warehouse["stg_order_items"].filter("order_id IS NOT NULL")
    seller_totals = items.groupBy("order_id", "seller_id").agg(
        F.sum(_item_cents()).alias("item_cents")
    )
    payments = (
        warehouse["stg_order_payments"]
        .groupBy("order_id")
        .agg(F.sum(to_cents("payment_value")).alias("amount"))
    )
    weights = seller_totals.selectExpr("*", "greatest(item_cents, 0) AS weight")
    allocations = allocate(
        weights,
        payments,
        "order_id",
        "seller_id",
        large_groups=find_hot_keys(items, ["order_id"]),
    )
    return allocations.selectExpr(
        "order_id", "seller_id", "item_cents", "share AS allocated_cents"
    )


@query
def payment_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by purchase month and type, with mean installments and each type's share of monthly value."""
    warehouse = Warehouse.at(spark, data_dir)
    totals = aggregate_fact_totals(
        warehouse["stg_order_payments"],
        count_order_rows(
            warehouse["stg_orders"], order_month=month_start("order_purchase_timestamp")
        ),
        by_code=["payment_type"],
        paid="payment_value",
        installments="DOUBLE(payment_installments)",
        with_installments="IF(payment_installments IS NULL, 0, 1)",
    )
    mix = totals.groupBy("order_month", "payment_type").agg(
        expr("sum(n_rows) AS n_payments"),
        expr("count(order_id) AS n_orders"),
        sum_or_zero("paid").alias("paid_value"),
        expr(
            "try_divide(sum(installments), sum(with_installments)) AS avg_installments"
        ),
    )
    return mix.selectExpr(
        "*",
        "try_divide(paid_value, sum(paid_value) OVER (PARTITION BY order_month)) AS value_share",
    )


@query
def installment_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount due and the outstanding balance on purchases to date, by month and payment type.

    Each payment is split into equal monthly installments in integer cents, starting in the purchase month, with the
    remainder added to the first. Installments are never exploded into rows, as a bad count could be in the billions.
    Instead, each payment emits a delta at the start and end of its schedule, and running sums give the monthly totals.
    """
    warehouse = Warehouse.at(spark, data_dir)
    month_index = expr(
        "year(order_purchase_timestamp) * 12L + month(order_purchase_timestamp) - 1"
    )
    orders = count_order_rows(warehouse["stg_orders"], first_month=month_index).filter(
        "first_month IS NOT NULL"
    )
    payment_terms = to_cents("payment_value").alias("total"), expr(
        "greatest(payment_installments, 1) AS n"
    )
    payments = warehouse["stg_order_payments"].select(
        "order_id", "payment_type", *payment_terms
    )
    deltas = salted_join(payments, orders, "order_id", "inner").selectExpr(
        "payment_type",
        f"""stack(
            2,
            first_month, copies, copies * (total DIV n), copies * (total % n), copies * total,
            first_month + least(n, {END_OF_CALENDAR} - first_month), -copies, -copies * (total DIV n), 0L, 0L
        ) AS (month, running, monthly, remainders, sold)""",
    )
    # Each payment type has at most one row per calendar month, which bounds the window partition size.
    window = "OVER (PARTITION BY payment_type ORDER BY month)"
    return (
        deltas.groupBy("payment_type", "month")
        .agg(*(F.sum(name).alias(name) for name in deltas.columns[2:]))
        .selectExpr(
            "*",
            f"sum(running) {window} AS n_installments",
            f"sum(monthly) {window} AS level",
            f"lead(month) {window} AS next_change",
        )
        .filter("n_installments > 0")
        .withColumnRenamed("month", "changed")
        .selectExpr("*", "explode(sequence(changed, next_change - 1)) AS month")
        .selectExpr("*", "level + IF(month = changed, remainders, 0) AS due_cents")
        .selectExpr(
            "payment_type",
            "make_date(floor(month / 12), pmod(month, 12) + 1, 1) AS due_month",
            "n_installments",
            "due_cents",
            f"sum(IF(month = changed, sold, 0) - due_cents) {window} AS outstanding_cents",
        )
    )
