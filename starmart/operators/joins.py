"""Joins that tolerate skewed join keys.

:func:`salted_join` detects hot keys up front, and suits inputs that are cheap to sample. :func:`skew_join`
leaves them to adaptive query execution (AQE). In both, ``where`` is an additional SQL join condition,
key columns appear once in the output, and Spark still broadcasts a side that it measures to be small.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from starmart.functions.sql import identifier
from starmart.operators import skew
from starmart.session import shuffle_partitions

# A salt bucket holds this fraction of the hot-key row threshold, subject to a cap on a key's buckets per task.
SALT_BUCKET_FRACTION = 0.25
SALT_BUCKETS_PER_TASK = 16
NULL_SALTS = 1 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    where: str | None = None,
) -> DataFrame:
    """Equi-join two DataFrames in a form that lets AQE split a hot key across many tasks.

    Spark splits a skewed join partition only if each input comes directly from a shuffle and nothing
    downstream depends on the join's partitioning. An input that was just grouped by the key, or a later
    ``groupBy`` on it, silently disables the optimization. Joining on ``greatest(key, key)`` gives the
    same rows but hides the key from the planner, so the join gets its own shuffles.
    """
    equals = (
        "<=> greatest({1}, {1})"
        if nulls_match
        else "= greatest({1}, {1}) AND {1} IS NOT NULL"
    )
    return _join(
        left,
        right,
        [on] if isinstance(on, str) else on,
        how,
        where,
        "greatest({0}, {0}) " + equals,
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: str | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting any number of hot keys on the left side regardless of session settings.

    With no hot keys this is a plain join, which reuses existing partitioning. If ``left`` is expensive to
    compute, pass a table with at least as many rows per key as ``sample`` to detect hot keys from.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hot_keys = skew.find_hot_keys(left if sample is None else sample, keys)
    if hot_keys is None:
        return _join(left, right, keys, how, where)
    grids = hot_keys.selectExpr(
        *keys,
        f"ceil(_rows / {_rows_per_salt_bucket(left, '_rows')}) AS _down",
        "1L AS _across",
    )
    return _grid_join(left, right, keys, grids, how, where).drop("_across")


def many_to_many_left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    samples: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Left-join two DataFrames, salting keys by output size: the product of their row counts on both sides.

    The right sample must contain only keys present in ``right``. A key salted on the right side is then
    guaranteed to have a match, so unmatched replicas of its left rows can be dropped.
    """
    hot_keys = skew.find_hot_keys_by_join_size(*(samples or (left, right)), key)
    if hot_keys is None:
        return _join(left, right, [key], "left")
    # Square grid cells minimize replication, unless one input has fewer rows than the side of such a square.
    size = _rows_per_salt_bucket(left, "_left * _right")
    height, width = (
        f"ceil({a} / greatest(sqrt({size}), {size} / {b}))"
        for a, b in permutations(["_left", "_right"])
    )
    grids = hot_keys.selectExpr(key, f"{height} AS _down", f"{width} AS _across")
    joined = _grid_join(
        left, right.withColumn("_matched", lit(True)), [key], grids, "left"
    )
    return joined.filter("_matched OR _across = 1").drop("_across", "_matched")


def _rows_per_salt_bucket(df: DataFrame, row_count_expr: str) -> str:
    max_buckets = SALT_BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)
    return f"greatest({skew.HOT_KEY_ROWS * SALT_BUCKET_FRACTION}D, {row_count_expr} / {max_buckets})"


def _grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    grids: DataFrame,
    how: str,
    where: str | None = None,
) -> DataFrame:
    """Join each hot key over a ``_down`` by ``_across`` grid of salt buckets (a fragment-and-replicate join).

    Left rows are hashed to a grid row and right rows to a grid column, then replicated along it.
    Null keys never match, so they are salted but not replicated.
    """
    grids = skew.broadcast_if_small(grids.dropna())

    def add_grid_size(df: DataFrame) -> DataFrame:
        return skew_join(df, grids, keys).fillna(1, ["_down", "_across"])

    def explode_salts(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    has_null = expr(" OR ".join(f"{identifier(key)} IS NULL" for key in keys))
    row_salt = pmod(_salt(left), when(has_null, NULL_SALTS).otherwise(col("_down")))
    salted_left = (
        add_grid_size(left)
        .withColumn("_row", row_salt)
        .withColumn("_column", explode_salts("_across"))
        .drop("_down")
    )
    column_salt = pmod(_salt(right), "_across")
    salted_right = (
        add_grid_size(right)
        .withColumn("_column", column_salt)
        .withColumn("_row", explode_salts("_down"))
    )
    joined = _join(
        salted_left,
        salted_right.drop("_down", "_across"),
        [*keys, "_row", "_column"],
        how,
        where,
    )
    return joined.drop("_row", "_column")


def _salt(df: DataFrame) -> Column:
    """Hash each row with its partition ID, spreading both a partition's rows and duplicates across partitions.

    Unlike a random salt, the hash is stable across task retries.
    """
    return xxhash64(spark_partition_id(), *map(identifier, df.columns))


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    where: str | None = None,
    match: str = "{0} = {1}",
) -> DataFrame:
    """Join on the ``match`` condition template for each key. Unlike a join by name, this preserves column order."""
    renamed = {key: f"_right_{key}" for key in keys}
    conditions = [
        match.format(identifier(key), identifier(right_key))
        for key, right_key in renamed.items()
    ]
    condition = " AND ".join([*conditions, f"({where})"] if where else conditions)
    return left.join(right.withColumnsRenamed(renamed), expr(condition), how).drop(
        *renamed.values()
    )
