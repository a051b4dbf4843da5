"""Ranks and running totals that never sort a whole group, or the whole table, in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, broadcast, count, lit, when

from starmart.functions.sql import format_identifiers
from starmart.operators.joins import skew_join
from starmart.operators.skew import broadcast_if_small
from starmart.sources.scratch import materialize


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, k: int, rank_col: str = "_rank"
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1 by the SQL sort expression ``order_by``.

    For ``k`` below 1000 Spark applies the limit inside every input partition before the shuffle, so a
    group of any size shuffles at most ``k`` rows per partition.
    """
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {format_identifiers(keys)} ORDER BY {order_by}) AS {rank_col}",
    )
    return ranked.filter(f"{rank_col} <= {k}").withColumn(
        rank_col, F.expr(f"BIGINT({rank_col})")
    )


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum column for each ``name: SQL expression`` in ``totals``. Summing ``"1"`` gives a rank.

    The rows are range-partitioned evenly. Sums are computed within each partition and then offset by the
    total of the preceding partitions. Totals reset for each ``within`` group; ``order_by`` should
    have no ties inside a group.
    """
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    partition_keys = [*within, "_slice"]
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in totals.items()))
        .select(
            *partition_keys,
            count("*").over(preceding_window).alias("_earlier_slices"),
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in totals
            ),
        )
        .filter("_earlier_slices > 0")
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals = partitioned.withColumns(
        {
            name: F.sum(F.expr(expr)).over(running_window)
            for name, expr in totals.items()
        }
    )
    # Safe to broadcast: only a partition's first group can span earlier partitions, so each has at most one offset row.
    joined = skew_join(
        local_totals, broadcast(offsets), partition_keys, nulls_match=True
    )
    return joined.select(
        *df.columns,
        *(
            F.expr(f"coalesce({name}, 0) + coalesce(_before_{name}, 0) AS {name}")
            for name in totals
        ),
    )


def exact_medians(df: DataFrame, key: str, columns: Mapping[str, str]) -> DataFrame:
    """Compute the exact median of each ``name: column`` per non-null ``key``, ignoring null values.

    An even count gives the mean of the two middle values. Values are ranked across range partitions, so a
    key's values do not have to fit in one task.
    """
    stack_args = ", ".join(
        f"'{name}', DOUBLE({column})" for name, column in columns.items()
    )
    group_keys = [key, "measure"]
    unpivoted = df.selectExpr(
        key, f"stack({len(columns)}, {stack_args}) AS (measure, value)"
    ).dropna()
    ranked = running_totals(
        unpivoted.groupBy(*group_keys, "value").count(),
        ["value"],
        {"through": "count"},
        within=group_keys,
    )
    with_counts = skew_join(
        ranked,
        broadcast_if_small(unpivoted.groupBy(group_keys).agg(F.expr("count(*) AS n"))),
        group_keys,
    )
    middle_values = with_counts.filter(
        "2 * through >= n AND 2 * (through - count) <= n"
    )
    return middle_values.groupBy(key).agg(
        *(
            F.expr(f"avg(IF(measure = '{name}', value, NULL)) AS {name}")
            for name in columns
        )
    )


def quantile_scores(
    df: DataFrame, measures: Mapping[str, str], num_buckets: int
) -> DataFrame:
    """Add a quantile score from 1 to ``num_buckets`` for each integer-valued ``name: SQL expression``.

    The score is 1 plus the floor of ``num_buckets`` times the fraction of rows with a strictly lower value, so
    ties get the same score. Only distinct values are ranked; rows are then compared with the few resulting cutoffs.
    ``df`` is read twice.
    """
    stack_args = ", ".join(
        f"'{name}', BIGINT({expr})" for name, expr in measures.items()
    )
    histogram = df.selectExpr(
        f"stack({len(measures)}, {stack_args}) AS (measure, value)"
    ).groupBy("measure", "value")
    ranked = running_totals(
        histogram.count(), ["value"], {"through": "count"}, within=["measure"]
    )
    bucket_expr = F.expr(
        f"{num_buckets} * (through - count) DIV {max(df.count(), 1)} AS steps"
    )
    cutoffs = (
        ranked.groupBy("measure", bucket_expr)
        .agg(F.expr("min(value) AS lowest"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        value = F.expr(measures[name])
        candidate_scores = (
            when(value >= cutoff, bucket + 1)
            for measure, bucket, cutoff in cutoffs
            if measure == name
        )
        return array_max(array(lit(1), *candidate_scores)).cast("long")

    return df.withColumns({name: build_score_column(name) for name in measures})
