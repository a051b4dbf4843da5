"""Audits for issues that the standard data quality checks do not detect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import equal_null, expr, isnull, when

from starmart.catalog import query
from starmart.functions.numbers import sum_or_zero
from starmart.functions.text import fold_spelling
from starmart.models.warehouse import Warehouse
from starmart.operators.checks import find_rule_violations
from starmart.operators.joins import skew_join, union_all
from starmart.operators.skew import broadcast_if_small

TIMELINE_RULES = {
    "approved_before_purchase": "order_approved_at < order_purchase_timestamp",
    "handover_before_approval": "order_delivered_carrier_date < order_approved_at",
    "delivery_before_handover": "order_delivered_customer_date < order_delivered_carrier_date",
    "delivered_without_date": "order_status = 'delivered' AND order_delivered_customer_date IS NULL",
    "date_without_delivered": "order_status IS DISTINCT FROM 'delivered' AND order_delivered_customer_date IS NOT NULL",
}

COVERAGE_VIEWS = {
    "order": "stg_orders",
    "items": "stg_order_items",
    "payments": "stg_order_payments",
    "reviews": "stg_order_reviews",
}

# Every order ID in the first view of a pair should also exist in the second.
COVERAGE_RULES = [
    ("items", "order"),
    ("payments", "order"),
    ("reviews", "order"),
    ("order", "items"),
    ("order", "payments"),
]


@query
def check_order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with out-of-sequence timestamps or a status inconsistent with their delivery time.

    Returns one row for each rule in :data:`TIMELINE_RULES` that an order row violates. Null timestamps do not
    count as out of sequence.
    """
    violations_df = find_rule_violations(
        Warehouse.at(spark, data_dir)["stg_orders"], TIMELINE_RULES, "rule_name"
    )
    return violations_df.select("order_id", "order_status", "rule_name")


@query
def check_order_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned items, payments and reviews, and orders without items or payments.

    The standard checks miss most of these because an orphaned item just gets null order attributes.
    ``n_rows`` is the order ID's row count in the view where it exists.
    """
    warehouse = Warehouse.at(spark, data_dir)
    counts_df = (
        union_all(
            warehouse[view].selectExpr("order_id", f"'{side}' AS side")
            for side, view in COVERAGE_VIEWS.items()
        )
        .filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            *(expr(f"count_if(side = '{side}') AS n_{side}") for side in COVERAGE_VIEWS)
        )
    )
    stack_args = ", ".join(
        f"'{left}_without_{right}', IF(n_{right} = 0, n_{left}, 0)"
        for left, right in COVERAGE_RULES
    )
    return counts_df.selectExpr(
        "order_id", f"stack({len(COVERAGE_RULES)}, {stack_args}) AS (issue, n_rows)"
    ).filter("n_rows > 0")


def measure_fanout(
    df: DataFrame, lookup_df: DataFrame, join_key: str, amount_col: str | None = None
) -> DataFrame:
    """Return one row of fan-out metrics for a left join of ``df`` to ``lookup_df``, using only per-key aggregates."""
    totals_df = df.groupBy(join_key).agg(
        expr("count(*) AS n"), expr(f"sum(DOUBLE({amount_col or 'NULL'})) AS amount")
    )
    match_counts_df = lookup_df.groupBy(join_key).agg(expr("count(*) AS matches"))
    excess = (
        sum_or_zero("IF(matches > 1, (matches - 1) * amount, NULL)")
        if amount_col
        else expr("DOUBLE(NULL)")
    )
    return totals_df.join(match_counts_df, join_key, "left").agg(
        sum_or_zero("n").alias("input_rows"),
        sum_or_zero("n * coalesce(matches, 1)").alias("output_rows"),
        sum_or_zero("IF(matches IS NULL, n, 0)").alias("unmatched_rows"),
        sum_or_zero("IF(matches > 1, n, 0)").alias("multiplied_rows"),
        excess.alias("excess_amount"),
    )


@query
def fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate lookup keys inflate row counts and monetary totals in the marts."""
    warehouse = Warehouse.at(spark, data_dir)
    orders_df = warehouse["stg_orders"]
    translation_df = warehouse["stg_product_category_translation"]
    audits = {
        "fct_pedidos": measure_fanout(
            warehouse["stg_order_items"], orders_df, "order_id", "total_item_value"
        ),
        "fct_pagamentos": measure_fanout(
            warehouse["stg_order_payments"], orders_df, "order_id", "payment_value"
        ),
        "dim_produtos": measure_fanout(
            warehouse["stg_products"], translation_df, "product_category_name"
        ),
    }
    return union_all(
        audit_df.selectExpr(f"'{mart}' AS table_name", "*")
        for mart, audit_df in audits.items()
    )


@query
def address_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and sellers whose address does not match the geolocation dimension.

    The comparison ignores case, accents and surrounding spaces. ``issue`` is the first match among ``no_prefix``,
    ``unknown_prefix``, ``state_differs`` and ``city_differs``.
    """
    warehouse = Warehouse.at(spark, data_dir)
    address_cols = ("zip_code_prefix", "city", "state")
    parties_df = union_all(
        warehouse[dimension].selectExpr(
            f"'{party}' AS party",
            f"{party}_id AS party_id",
            *(f"{party}_{col} AS {col}" for col in address_cols),
        )
        for party, dimension in (
            ("customer", "dim_clientes"),
            ("seller", "dim_vendedores"),
        )
    )
    geolocation_df = warehouse["dim_geolocalizacao"].selectExpr(
        "zip_code_prefix",
        "city AS expected_city",
        "state AS expected_state",
        "true AS known",
    )
    issue = when(isnull("zip_code_prefix"), "no_prefix").when(
        isnull("known"), "unknown_prefix"
    )
    for col in ("state", "city"):
        col_pair = (col, f"expected_{col}")
        issue = issue.when(
            ~equal_null(*col_pair) & ~equal_null(*map(fold_spelling, col_pair)),
            f"{col}_differs",
        )
    checked_df = skew_join(
        parties_df, broadcast_if_small(geolocation_df), "zip_code_prefix"
    ).withColumn("issue", issue)
    return checked_df.filter("issue IS NOT NULL").drop("known")
