"""Proportional allocation of integer amounts by weight, preserving totals exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, desc, expr, row_number

from starmart.operators.joins import skew_join
from starmart.operators.ranking import running_totals
from starmart.operators.skew import broadcast_if_small
from starmart.sources.scratch import materialize


def allocate(
    parts: DataFrame,
    amounts: DataFrame,
    group_col: str,
    part_col: str,
    large_groups: DataFrame | None = None,
) -> DataFrame:
    """Add each part's ``share`` of its group's amount, using the largest remainder method.

    Shares are first rounded down to integers. Leftover units go one each to the parts with the largest
    remainders, with ties broken by ``part_col`` ascending, nulls last. If all weights in a group are 0,
    its parts are weighted equally.

    Args:
        parts: One row per non-null ``group_col`` and ``part_col``, with a non-negative integer ``weight``.
        amounts: At most one row per ``group_col``, with an integer ``amount``. A missing amount is treated as 0.
        large_groups: A materialized table of the groups with too many parts for one task. These use aggregates
            and a range-partitioned rank instead of a window, with the same result.
    """
    if large_groups is None:
        return _allocate_with_windows(parts, amounts, group_col, part_col).select(
            *parts.columns, "share"
        )
    large_keys = broadcast_if_small(large_groups.select(group_col))
    large_parts, large_amounts = (
        skew_join(df, large_keys, group_col, "left_semi") for df in (parts, amounts)
    )
    large_shares = _allocate_large_groups(
        materialize(large_parts), large_amounts, group_col, part_col
    ).select(*parts.columns, "share")
    return allocate(
        skew_join(parts, large_keys, group_col, "left_anti"),
        amounts,
        group_col,
        part_col,
    ).union(large_shares)


def _compute_base_shares(parts: DataFrame) -> DataFrame:
    """Compute floored shares from ``amount``, ``_weights`` and ``_parts``. Decimals keep the multiplication exact."""
    return (
        parts.selectExpr(
            "*",
            "CAST(coalesce(amount, 0) AS DECIMAL(19)) * CAST(IF(_weights = 0, 1, weight) AS DECIMAL(19)) AS _claim",
            "IF(_weights = 0, _parts, _weights) AS _divisor",
        )
        .selectExpr("*", "BIGINT(pmod(_claim, _divisor)) AS _remainder")
        .selectExpr("*", "(_claim - _remainder) DIV _divisor AS _whole")
    )


def _distribute_remainder(parts: DataFrame) -> DataFrame:
    return parts.selectExpr(
        "*", "_whole + IF(_place <= coalesce(amount, 0) - _handed_out, 1, 0) AS share"
    )


def _remainder_sort_order(part_col: str) -> list[Column]:
    return [desc("_remainder"), asc_nulls_last(part_col)]


def _allocate_with_windows(
    parts: DataFrame, amounts: DataFrame, group_col: str, part_col: str
) -> DataFrame:
    group_window = Window.partitionBy(group_col)
    parts_with_totals = parts.join(amounts, group_col, "left").withColumns(
        {
            "_weights": F.sum("weight").over(group_window),
            "_parts": count("*").over(group_window),
        }
    )
    ranked = _compute_base_shares(parts_with_totals).withColumns(
        {
            "_handed_out": F.sum("_whole").over(group_window),
            "_place": row_number().over(
                group_window.orderBy(*_remainder_sort_order(part_col))
            ),
        }
    )
    return _distribute_remainder(ranked)


def _allocate_large_groups(
    parts: DataFrame, amounts: DataFrame, group_col: str, part_col: str
) -> DataFrame:
    totals = parts.groupBy(group_col).agg(
        expr("sum(weight) AS _weights"), expr("count(*) AS _parts")
    )
    shares = _compute_base_shares(
        skew_join(
            parts,
            broadcast_if_small(totals.join(amounts, group_col, "left")),
            group_col,
        )
    )
    allocated_totals = shares.groupBy(group_col).agg(expr("sum(_whole) AS _handed_out"))
    ranked = running_totals(
        shares, _remainder_sort_order(part_col), {"_place": "1"}, within=[group_col]
    )
    return _distribute_remainder(
        skew_join(ranked, broadcast_if_small(allocated_totals), group_col)
    )
