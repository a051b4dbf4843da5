"""Size estimation and skew detection for choosing an execution plan."""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from starmart.functions.sql import identifier
from starmart.sources.scratch import materialize, materialize_with_metrics

HOT_KEY_ROWS = 100_000
SAMPLE_HITS = 20

SMALL_INPUT_BYTES = 8 << 20
MAX_FOOTERS_TO_READ = 16
MAX_BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 32


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the files and other sources that ``rows`` reads; very large if any size is unknown."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).computeStats().sizeInBytes()))
        for i in range(sources.size())
    )


def is_small_input(rows: DataFrame) -> bool:
    """Return whether the input of ``rows`` is too small to justify an extra job to optimize the plan."""
    return input_bytes(rows) < SMALL_INPUT_BYTES


def has_fewer_rows(rows: DataFrame, limit: int) -> bool:
    """Return whether Parquet footers show that the input of ``rows`` has fewer than ``limit`` rows.

    Returns False unless the input is a few small Parquet files. File size alone is not enough, since a repeated
    key compresses to almost nothing.
    """
    files = rows.inputFiles() if is_small_input(rows) else []
    if (
        not files
        or len(files) > MAX_FOOTERS_TO_READ
        or not all(file.endswith(".parquet") for file in files)
    ):
        return False
    jvm = rows.sparkSession._jvm
    hadoop_conf = rows.sparkSession._jsc.hadoopConfiguration()
    for file in files:
        path = getattr(jvm, "org.apache.hadoop.fs.Path")(
            getattr(jvm, "java.net.URI")(file)
        )
        with closing(
            getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
                hadoop_conf, path
            )
        ) as reader:
            limit -= reader.getRecordCount()
    return limit > 0


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Sample ``rows`` to find the keys, including null, that have too many rows for one task.

    Returns a materialized DataFrame with the estimated counts in ``_rows``, or None if there are no hot keys.
    Callers use it only to route rows between equivalent plans, so a false negative or false positive
    affects performance but never correctness.
    """
    if has_fewer_rows(rows, HOT_KEY_ROWS):
        return None
    fraction = min(1.0, SAMPLE_HITS / HOT_KEY_ROWS)
    counts = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg((count("*") / fraction).alias("_rows"))
    )
    return _materialize_if_nonempty(counts.filter(f"_rows >= {HOT_KEY_ROWS}"))


def find_hot_keys_by_join_size(
    left: DataFrame, right: DataFrame, key: str
) -> DataFrame | None:
    """Find hot keys like :func:`find_hot_keys`, but by estimated join output: ``_left`` rows times ``_right`` rows."""
    fraction = min(1.0, SAMPLE_HITS / math.sqrt(HOT_KEY_ROWS))
    tagged_keys = left.select(key, lit(1).alias("_is_left")).union(
        right.select(key, lit(0)).dropna()
    )
    counts = (
        tagged_keys.sample(fraction, seed=0)
        .groupBy(key)
        .agg(
            expr(f"greatest(sum(_is_left) / {fraction}D, 1) AS _left"),
            expr(f"greatest(sum(1 - _is_left) / {fraction}D, 1) AS _right"),
        )
    )
    return _materialize_if_nonempty(counts.filter(f"_left * _right >= {HOT_KEY_ROWS}"))


def _materialize_if_nonempty(rows: DataFrame) -> DataFrame | None:
    # Sorting makes this a single job; head() alone would scan the partitions incrementally over several jobs.
    return materialize(rows) if rows.orderBy(rows.columns[-1]).head() else None


def estimate_row_bytes(rows: DataFrame) -> Column:
    """Return a column that estimates each row's in-memory size when broadcast."""
    fixed_bytes = f"{ROW_OVERHEAD_BYTES + 8 * len(rows.columns)}L"
    variable_width_columns = [
        name
        for name, dtype in rows.dtypes
        if dtype.startswith(("string", "binary", "array", "map", "struct"))
    ]
    return expr(
        " + ".join(
            [
                fixed_bytes,
                *(
                    f"coalesce(octet_length(STRING({identifier(name)})), 0)"
                    for name in variable_width_columns
                ),
            ]
        )
    )


def fits_broadcast(size_bytes: int | None) -> bool:
    """Return whether ``size_bytes``, a sum of :func:`estimate_row_bytes`, is within the broadcast threshold."""
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def hint_by_size(rows: DataFrame, size_bytes: int | None) -> DataFrame:
    """Add a broadcast join hint to ``rows`` if the measured size allows it, or a sort-merge join hint otherwise."""
    return rows.hint("broadcast" if fits_broadcast(size_bytes) else "merge")


def broadcast_if_small(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregate of a large table for a join back to that table, broadcasting it if it fits.

    Spark assumes that an aggregate is about as large as its input, and would shuffle the large side
    before finding out otherwise. So the aggregate is materialized and measured first, unless its input is small.
    """
    return (
        aggregated
        if is_small_input(aggregated)
        else materialize_with_join_hint(aggregated)
    )


def materialize_with_join_hint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and add a join hint based on the measured size."""
    materialized, metrics = materialize_with_metrics(
        rows, bytes=F.sum(estimate_row_bytes(rows))
    )
    return hint_by_size(materialized, metrics["bytes"])


def select_keys_with_join_hint(rows: DataFrame, key: str) -> DataFrame:
    """Select the ``key`` column with a size-based join hint, for filtering a large table.

    ``rows`` is read twice, so it should be cheap to compute.
    """
    keys = rows.select(key)
    return hint_by_size(keys, keys.select(F.sum(estimate_row_bytes(keys))).first()[0])
