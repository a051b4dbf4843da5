"""Per-order fact totals, computed without building the fact table.

A fact contains each item or payment once per matching order row. Pre-aggregating both sides and then
multiplying gives the same totals from a much smaller join, and stays cheap when either or both tables
are heavily skewed on one order id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import skew_join


def count_order_rows(orders: DataFrame, **attributes: Column) -> DataFrame:
    """Count total and late staged order rows per non-null ``order_id`` and combination of ``attributes``."""
    return (
        orders.filter("order_id IS NOT NULL")
        .groupBy(
            "order_id", *(column.alias(name) for name, column in attributes.items())
        )
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("count_if(is_late_delivery) AS late_copies"),
        )
    )


def aggregate_fact_totals(
    lines: DataFrame,
    order_counts: DataFrame,
    by: Sequence[str] = (),
    by_code: Sequence[str] = (),
    **sums: str,
) -> DataFrame:
    """Compute the fact's ``n_rows``, ``late_rows`` and the given SQL ``sums`` from staged items or payments.

    Returns one row per ``order_id``, ``by`` columns of ``lines`` and attributes of :func:`count_order_rows`. Pass
    low-cardinality columns in ``by_code`` instead: they cannot skew the join key, so a plain join is enough.
    """
    totals = lines.groupBy("order_id", *by, *by_code).agg(
        F.expr("count(*) AS n_rows"),
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sums.items()),
    )
    joined = (
        skew_join(totals, order_counts, "order_id")
        if by
        else totals.join(order_counts, "order_id", "left")
    )
    scaled_totals = {
        name: F.expr(f"{name} * coalesce(copies, 1)") for name in ("n_rows", *sums)
    }
    late_rows = F.expr("n_rows * coalesce(late_copies, 0)")
    return joined.withColumns({**scaled_totals, "late_rows": late_rows}).drop(
        "copies", "late_copies"
    )
