"""A separate set of certified marts that passes every data test by quarantining invalid rows and their dependents."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id, struct

from starmart.catalog import query
from starmart.functions import rules
from starmart.models.warehouse import Warehouse
from starmart.operators.checks import flag_orphans, run_checks
from starmart.operators.joins import skew_join, union_all
from starmart.operators.skew import broadcast_if_small
from starmart.quality.suite import WAREHOUSE_CHECKS
from starmart.session import run_concurrently
from starmart.sources.feeds import FEEDS
from starmart.sources.journal import Journal, entries_to_df
from starmart.sources.scratch import materialize, create_scratch_dir, scratch_scope
from starmart.sources.tables import Table

VALID_OUTCOME = "kept"


class ValidationRules(NamedTuple):
    """Constraints on a raw table: a unique, non-null ``key``, a non-negative ``measure`` and valid ``parents``."""

    key: Sequence[str]
    measure: str = "0"
    parents: Sequence[str] = ()
    amount: str = "NULL"


# The tables in each stage depend only on those in earlier stages.
VALIDATION_STAGES = [
    {
        "customers": ValidationRules(["customer_id"]),
        "products": ValidationRules(["product_id"]),
        "sellers": ValidationRules(["seller_id"]),
        "product_category_translation": ValidationRules(["string_field_0"]),
    },
    {"orders": ValidationRules(["order_id"], rules.DELIVERY_DAYS, ["customers"])},
    {
        "order_items": ValidationRules(
            ["order_id", "order_item_id"],
            "price",
            ["orders", "products", "sellers"],
            rules.TOTAL_ITEM_VALUE,
        ),
        "order_payments": ValidationRules(
            ["order_id", "payment_sequential"],
            "payment_value",
            ["orders"],
            "payment_value",
        ),
    },
]
RULES_BY_FEED = {
    feed: feed_rules
    for stage in VALIDATION_STAGES
    for feed, feed_rules in stage.items()
}

CERTIFIED_MODELS = [
    "stg_orders",
    "fct_pedidos",
    "fct_pagamentos",
    "dim_clientes",
    "dim_produtos",
    "dim_vendedores",
]


class CertificationError(ValueError):
    """Raised when the models built from the valid rows fail a check and cannot be published."""


def validate_rows(
    rows: DataFrame, feed: str, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a validation ``outcome`` to each row of a raw table, given the valid rows of its ``parents``.

    The outcome is the first match among ``null_key``, ``conflict`` (rows with the same key differ), ``repeat``
    (every exact duplicate but one), ``out_of_range``, ``orphan`` and ``kept``. Full rows are shuffled only for
    duplicate keys.
    """
    key, measure, parent_feeds, _ = RULES_BY_FEED[feed]
    key_counts = rows.select(key).dropna().groupBy(key).count()
    duplicate_keys = broadcast_if_small(key_counts.filter("count > 1").select(key))
    duplicates = skew_join(rows, duplicate_keys, key, "left_semi")
    duplicates = materialize(
        duplicates.withColumn("_copy", monotonically_increasing_id())
    )
    row_struct = struct(*FEEDS[feed].names)
    has_conflict = F.min(row_struct) != F.max(row_struct)
    duplicate_summary = duplicates.groupBy(key).agg(
        has_conflict.alias("_differ"), F.min("_copy").alias("_first")
    )
    flagged = union_all(
        [
            skew_join(rows, duplicate_keys, key, "left_anti"),
            skew_join(duplicates, duplicate_summary, key),
        ]
    )

    foreign_keys = {
        RULES_BY_FEED[parent].key[0]: parents[parent] for parent in parent_feeds
    }
    outcome_expr = f"""CASE
        WHEN {" OR ".join(f"{column} IS NULL" for column in key)} THEN 'null_key'
        WHEN _differ THEN 'conflict'
        WHEN _copy != _first THEN 'repeat'
        WHEN {measure} < 0 OR isnan({measure}) THEN 'out_of_range'
        WHEN {" OR ".join(["false", *(f"_lacks_{column}" for column in foreign_keys)])} THEN 'orphan'
        ELSE '{VALID_OUTCOME}'
    END AS outcome"""
    return flag_orphans(flagged, foreign_keys, values_in=rows).select(
        *rows.columns, expr(outcome_expr)
    )


@scratch_scope()
def certify(raw: Warehouse, target: str) -> list[dict[str, Any]]:
    """Publish the certified models and quarantine tables under ``<target>/certified``.

    Returns the row count and amount per table and outcome, covering every validated raw row.

    Raises:
        CertificationError: A check fails. Nothing is published, and any earlier certification stays in place.
    """
    spark, outcomes_by_feed, valid_by_feed = raw.spark, {}, {}

    def validate_feed(feed: str) -> DataFrame:
        return materialize(
            validate_rows(raw.raw(feed), feed, valid_by_feed), partition_by="outcome"
        )

    for stage in VALIDATION_STAGES:
        outcomes_by_feed |= zip(
            stage,
            run_concurrently(spark, (partial(validate_feed, feed) for feed in stage)),
            strict=True,
        )
        valid_by_feed |= {
            feed: outcomes_by_feed[feed]
            .filter(col("outcome") == VALID_OUTCOME)
            .drop("outcome")
            for feed in stage
        }

    models = Warehouse(spark, valid_by_feed.__getitem__)
    outputs = {name: models[name] for name in CERTIFIED_MODELS}
    outputs |= {
        f"quarantine/{feed}": rows.filter(col("outcome") != VALID_OUTCOME)
        for feed, rows in outcomes_by_feed.items()
    }
    tables = {name: Table(spark, f"{target}/certified/{name}") for name in outputs}
    writes = run_concurrently(
        spark, (partial(tables[name].stage, rows) for name, rows in outputs.items())
    )
    staged = dict(zip(outputs, writes, strict=True))

    report = run_checks(
        {name: tables[name].read_staged(staged[name]) for name in CERTIFIED_MODELS},
        WAREHOUSE_CHECKS,
    )
    failed_checks, outcome_totals = run_concurrently(
        spark,
        [
            report.filter("failures > 0").collect,
            _summarise_outcomes(outcomes_by_feed).collect,
        ],
    )
    if failed_checks:
        raise CertificationError(
            f"the kept rows still fail {[tuple(check[:4]) for check in failed_checks]}"
        )
    for name, table in tables.items():
        table.replace(staged[name])
    entry = {
        "accounts": [row.asDict() for row in outcome_totals],
        "versions": {n: t.version() for n, t in tables.items()},
    }
    Journal(spark, f"{target}/certified/runs").append(entry)
    return entry["accounts"]


def _summarise_outcomes(outcomes_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    rows = union_all(
        df.selectExpr(
            f"'{feed}' AS table_name",
            "outcome",
            f"DOUBLE({RULES_BY_FEED[feed].amount}) AS amount",
        )
        for feed, df in outcomes_by_feed.items()
    )
    return rows.groupBy("table_name", "outcome").agg(
        expr("count(*) AS n_rows"), expr("sum(amount) AS amount")
    )


@query
def certified_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish marts that pass all data tests, and return the row count and monetary amount per table and outcome.

    Quarantining cascades from customers to their orders, and from orders to their items and payments. The raw tables
    and the regular marts are not modified.
    """
    outcome_totals = certify(
        Warehouse.at(spark, data_dir), target or create_scratch_dir(spark)
    )
    return entries_to_df(
        spark,
        outcome_totals,
        "table_name string, outcome string, n_rows bigint, amount double",
    )
