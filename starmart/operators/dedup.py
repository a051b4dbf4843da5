"""Three deduplication strategies for sources that do not enforce key constraints.

Each reduces duplicates before the shuffle, so a heavily skewed key adds no extra cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from starmart.functions.sql import identifier, format_identifiers
from starmart.operators.ranking import top_per_group


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``. Nulls compare equal and strings are compared exactly."""
    return df.select(*columns).distinct()


def deduplicate_by_key(df: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Return ``key`` and ``value_cols`` from the first row in sort order for each non-null key.

    Rows are sorted by their columns from left to right, nulls last. Columns after the last of
    ``value_cols`` cannot affect the result and are not read.
    """
    columns = df.columns
    sort_cols = [
        name
        for name in columns[: max(map(columns.index, value_cols)) + 1]
        if name != key
    ]
    order_by = ", ".join(f"{identifier(name)} NULLS LAST" for name in sort_cols)
    return top_per_group(
        df.filter(f"{identifier(key)} IS NOT NULL"), [key], order_by, 1
    ).select(key, *value_cols)


def validate_keys(df: DataFrame, key: str, within: Sequence[str] = ()) -> DataFrame:
    """Return one row per ``key`` and ``within`` group, with its source row count as ``_copies``.

    ``set_aside_for`` holds the rejection reason: null for a valid row, ``null_key`` for a null key, or ``conflict``
    if the key's rows differ. Conflicts are detected by comparing the group's minimum and maximum rows.
    """
    group_cols = [*within, key]
    values = expr(
        f"struct({format_identifiers(name for name in df.columns if name not in group_cols)})"
    )
    ranges = df.groupBy(*group_cols).agg(
        F.min(values).alias("_least"),
        F.max(values).alias("_greatest"),
        count("*").alias("_copies"),
    )
    reason = f"CASE WHEN {identifier(key)} IS NULL THEN 'null_key' WHEN _least != _greatest THEN 'conflict' END"
    columns = [
        identifier(name) if name in group_cols else f"_least.{identifier(name)}"
        for name in df.columns
    ]
    return ranges.selectExpr(*columns, "_copies", f"{reason} AS set_aside_for")


def get_unambiguous_rows(
    df: DataFrame, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row for each non-null key whose rows in a ``within`` group are all identical."""
    return (
        validate_keys(df, key, within)
        .filter("set_aside_for IS NULL")
        .drop("_copies", "set_aside_for")
    )
