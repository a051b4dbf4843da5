"""Data quality checks that run after every refresh, and queries that return the failing rows."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starmart.catalog import query
from starmart.models.marts import MARTS
from starmart.models.order_totals import aggregate_fact_totals, count_order_rows
from starmart.models.warehouse import Warehouse
from starmart.operators import checks
from starmart.operators.checks import WEIGHT
from starmart.operators.joins import salted_join, skew_join, union_all
from starmart.operators.skew import broadcast_if_small
from starmart.session import run_concurrently
from starmart.sources.scratch import materialize

NO_NEGATIVE_DELIVERY_DAYS = checks.accepted_range(
    "stg_orders", "delivery_days", min_value=0, name="non_negative"
)
KNOWN_CUSTOMERS = checks.relationships("fct_pedidos", "customer_id", "dim_clientes")

WAREHOUSE_CHECKS = [
    checks.unique("stg_orders", "order_id"),
    checks.not_null("stg_orders", "order_id"),
    NO_NEGATIVE_DELIVERY_DAYS,
    checks.not_null("fct_pedidos", "order_id"),
    checks.not_null("fct_pedidos", "order_item_id"),
    checks.relationships("fct_pedidos", "product_id", "dim_produtos"),
    checks.relationships("fct_pedidos", "seller_id", "dim_vendedores"),
    KNOWN_CUSTOMERS,
    checks.accepted_range("fct_pedidos", "price", min_value=0),
    checks.unique("dim_clientes", "customer_id"),
    checks.not_null("dim_clientes", "customer_id"),
    checks.unique("dim_produtos", "product_id"),
    checks.not_null("dim_produtos", "product_id"),
    checks.unique("dim_vendedores", "seller_id"),
    checks.not_null("dim_vendedores", "seller_id"),
    checks.unique_combination("fct_pagamentos", "order_id", "payment_sequential"),
    checks.not_null("fct_pagamentos", "order_id"),
    checks.relationships("fct_pagamentos", "order_id", "stg_orders"),
    checks.accepted_range("fct_pagamentos", "payment_value", min_value=0),
]

# Expected source system codes. Reports match them exactly, so any other spelling is misclassified.
ORDER_STATUSES = (
    "created",
    "approved",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)
PAYMENT_TYPES = ("credit_card", "debit_card", "bank_slip", "transfer", "voucher")
REVIEW_SCORES = (1, 2, 3, 4, 5)

CODE_CHECKS = [
    checks.accepted_values("stg_orders", "order_status", ORDER_STATUSES),
    checks.accepted_values("stg_order_payments", "payment_type", PAYMENT_TYPES),
    checks.accepted_values("stg_order_reviews", "review_score", REVIEW_SCORES),
]

# The column that numbers each fact table's rows within an order.
SEQUENCE_COLUMNS = {
    "fct_pedidos": "order_item_id",
    "fct_pagamentos": "payment_sequential",
}


def _get_checks_by_name(name: str) -> list[checks.Check]:
    return [check for check in WAREHOUSE_CHECKS if check.name == name]


def _find_duplicate_orders(warehouse: Warehouse) -> DataFrame:
    return broadcast_if_small(
        count_order_rows(warehouse["stg_orders"]).filter("copies > 1")
    )


def _get_labelled_violations(
    check: checks.Check, tables: checks.Tables, *columns: str
) -> DataFrame:
    """Select ``columns`` from a check's violations, preceded by the checked table and column names."""
    labels = [f"'{check.table}' AS table_name", f"'{check.columns[0]}' AS column_name"]
    return check.violations(tables).selectExpr(*labels, *columns)


@query
def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all warehouse data quality checks and return the failure count for each.

    Uniqueness checks count one failure per duplicated value; all other checks count one per row. The fact tables
    are never built, because duplicate order ids, one of the issues being checked, would make them grow quadratically.
    Instead, each item or payment is weighted by its order's row count, and each order row by its item count.
    """
    warehouse = Warehouse.at(spark, data_dir)
    orders = warehouse["stg_orders"]
    duplicates = _find_duplicate_orders(warehouse).withColumnRenamed("copies", WEIGHT)
    weighted_lines = {
        fact: skew_join(
            warehouse[MARTS[fact].inputs[0]], duplicates, "order_id"
        ).fillna(1, WEIGHT)
        for fact in SEQUENCE_COLUMNS
    }
    overrides = {
        check: weighted_lines[check.table]
        for check in WAREHOUSE_CHECKS
        if check.table in weighted_lines
    }
    item_counts = (
        warehouse["stg_order_items"].groupBy("order_id").agg(count("*").alias(WEIGHT))
    )
    overrides[KNOWN_CUSTOMERS] = salted_join(
        orders.select("order_id", "customer_id"), item_counts, "order_id", "inner"
    )
    return checks.run_checks(warehouse, WAREHOUSE_CHECKS, overrides)


@query
def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item fact rows with null keys, once per null key column."""
    rules = {
        check.columns[0]: check.fails_if
        for check in _get_checks_by_name("not_null")
        if check.table == "fct_pedidos"
    }
    invalid_rows = Warehouse.at(spark, data_dir).fact_rows(
        "fct_pedidos", " OR ".join(rules.values())
    )
    return checks.find_rule_violations(invalid_rows, rules, "column_name")


@query
def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ids in the staged orders and the keyed dimensions."""
    warehouse = Warehouse.at(spark, data_dir)
    return union_all(
        _get_labelled_violations(
            check, warehouse, f"{check.columns[0]} AS id_value", "occurrences"
        )
        for check in _get_checks_by_name("unique")
    )


@query
def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (order id, sequence number) keys in either fact table, treating nulls as equal.

    Each key's row count is multiplied by its order's row count to avoid building the fact tables.
    """
    warehouse = Warehouse.at(spark, data_dir)
    duplicate_orders = _find_duplicate_orders(warehouse)

    def find_duplicate_keys(fact: str, sequence_col: str) -> DataFrame:
        lines = warehouse[MARTS[fact].inputs[0]]
        duplicate_keys = aggregate_fact_totals(
            lines, duplicate_orders, by=[sequence_col]
        ).filter("n_rows > 1")
        return duplicate_keys.selectExpr(
            f"'{fact}' AS table_name",
            "order_id",
            f"{sequence_col} AS sequence_no",
            "n_rows AS occurrences",
        )

    return union_all(
        find_duplicate_keys(fact, sequence_col)
        for fact, sequence_col in SEQUENCE_COLUMNS.items()
    )


@query
def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows that reference a missing product, seller, customer or order.

    Null foreign keys pass, and a row is returned once per unmatched foreign key. Orphans are found in the
    staging views before joining, so only the failing fact rows are built.
    """
    warehouse = Warehouse.at(spark, data_dir)
    items = warehouse["stg_order_items"]
    orders = warehouse["stg_orders"]

    def find_orphans(check: checks.RelationshipCheck) -> DataFrame:
        (foreign_key,), sequence_col = check.columns, SEQUENCE_COLUMNS[check.table]
        child_df = (
            orders
            if check is KNOWN_CUSTOMERS
            else warehouse[MARTS[check.table].inputs[0]]
        )
        orphans = checks.flag_orphans(
            child_df, {foreign_key: warehouse[check.parent]}
        ).filter(f"_lacks_{foreign_key}")
        if check is KNOWN_CUSTOMERS:
            orphans = skew_join(
                items,
                broadcast_if_small(orphans.select("order_id", foreign_key)),
                "order_id",
                "inner",
            )
        elif foreign_key != "order_id":
            orphans = warehouse.fact_rows(check.table, materialize(orphans))
        labels = f"'{check.table}' AS table_name", f"'{foreign_key}' AS column_name"
        return orphans.selectExpr(
            *labels,
            "order_id",
            f"{sequence_col} AS sequence_no",
            f"{foreign_key} AS missing_value",
        )

    return union_all(
        run_concurrently(
            spark,
            (
                partial(find_orphans, check)
                for check in _get_checks_by_name("relationships")
            ),
        )
    )


@query
def check_accepted_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows whose price or payment value is negative or NaN."""
    warehouse = Warehouse.at(spark, data_dir)
    range_checks = _get_checks_by_name("accepted_range")
    invalid_rows = {
        check.table: warehouse.fact_rows(check.table, check.fails_if)
        for check in range_checks
    }

    def get_violations(check: checks.Check) -> DataFrame:
        sequence_no = f"{SEQUENCE_COLUMNS[check.table]} AS sequence_no"
        return _get_labelled_violations(
            check,
            invalid_rows,
            "order_id",
            sequence_no,
            f"{check.columns[0]} AS bad_value",
        )

    return union_all(map(get_violations, range_checks))


@query
def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unexpected order statuses, payment types and review scores, with their row counts."""
    warehouse = Warehouse.at(spark, data_dir)
    violations = union_all(
        _get_labelled_violations(
            check, warehouse, f"STRING({check.columns[0]}) AS bad_value"
        )
        for check in CODE_CHECKS
    )
    return violations.groupBy(violations.columns).agg(count("*").alias("n_rows"))


@query
def check_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose delivery date is earlier than their purchase date."""
    return NO_NEGATIVE_DELIVERY_DAYS.violations(Warehouse.at(spark, data_dir)).select(
        "order_id", "delivery_days"
    )
