"""Per-group means and modes, exact or approximated with a sketch. Modes treat null as a value."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# A frequent-items sketch that tracks m values has a count error below 3.5 / m of the row count.
TRACKED_VALUES_PER_ERROR = 4


def group_mean(
    df: DataFrame, keys: Sequence[str], means: Mapping[str, str]
) -> DataFrame:
    """Return the per-group mean of the non-null values of each ``name: column`` in ``means``."""
    return df.groupBy(*keys).agg(
        *(expr(f"avg({column}) AS {name}") for name, column in means.items())
    )


def most_frequent(
    df: DataFrame,
    keys: Sequence[str],
    modes: Mapping[str, str],
    means: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return, per group, any ``means`` followed by the exact mode of each ``name: column`` in ``modes``.

    Ties go to the smallest non-null value. All columns are counted in one pass, and each group's counting
    is distributed across the cluster, unlike in ``F.mode``, which also skips nulls.
    """
    means = means or {}
    mode_cols = list(modes.values())
    value_counts = df.groupingSets(
        [[*keys, column] for column in mode_cols], *keys, *mode_cols
    ).agg(
        expr("count(*) AS _votes"),
        *(expr(f"grouping({column}) = 0 AS _for_{column}") for column in mode_cols),
        *(
            expr(f"sum(DOUBLE({column})) AS _sum_{name}")
            for name, column in means.items()
        ),
        *(expr(f"count({column}) AS _count_{name}") for name, column in means.items()),
    )
    set_filter = f"FILTER (WHERE _for_{mode_cols[0]})"
    mean_exprs = [
        f"try_divide(sum(_sum_{name}) {set_filter}, sum(_count_{name}) {set_filter}) AS {name}"
        for name in means
    ]
    mode_exprs = [
        f"(min(struct(-_votes, isnull({column}), {column} AS value)) FILTER (WHERE _for_{column})).value AS {name}"
        for name, column in modes.items()
    ]
    return value_counts.groupBy(*keys).agg(*map(expr, mean_exprs + mode_exprs))


def approx_top_value(
    df: DataFrame, keys: Sequence[str], column: str, error: float
) -> DataFrame:
    """Return each group's ``group_rows``, its most frequent ``value`` and that value's estimated ``value_rows``.

    The count error is at most ``error`` times the group's row count, and only fixed-size sketches are shuffled. A
    sketch is empty only if no value reaches that count. Any value is then within tolerance, so the minimum is used.
    """
    sketch = expr(
        f"get(approx_top_k({column}, 1, {math.ceil(TRACKED_VALUES_PER_ERROR / error)}), 0) AS top"
    )
    aggregated = df.groupBy(*keys).agg(
        expr("count(*) AS group_rows"), sketch, expr(f"min({column}) AS least")
    )
    return aggregated.selectExpr(
        *keys,
        "group_rows",
        "IF(top IS NULL, least, top.item) AS value",
        "coalesce(top.count, 1) AS value_rows",
    )
