"""SCD Type 2 history: one row per version of a key, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

Changes are detected by comparing the tracked columns, because sources rarely have a reliable update time.
Comparisons are null-safe. Changes to untracked columns and keys missing from the source create no new version.
Sources must have one row per non-null key; see :func:`starmart.operators.dedup.get_unambiguous_rows`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    inline,
    isnull,
    lag,
    lead,
    lit,
    md5,
    row_number,
    struct,
    when,
)

from starmart.functions.dates import moment
from starmart.functions.sql import identifier
from starmart.operators.joins import salted_join

VERSION_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")
VERSION_DDL = "scd_id string, updated_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz"


def _source_columns(history_columns: Sequence[str]) -> list[str]:
    return [name for name in history_columns if name not in VERSION_COLUMNS]


def _differs(columns: Sequence[str]) -> Column:
    return expr(
        " OR ".join(
            f"{name} IS DISTINCT FROM _previous.{name}"
            for name in map(identifier, columns)
        )
    )


def detect_changes(
    history: DataFrame, source: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return each key's source row, with its open version as ``_previous`` and the change type as ``_action``.

    The action is ``inserted``, ``absent``, ``changed``, ``untracked`` (only untracked columns differ) or ``unchanged``.
    """
    open_versions = history.filter("valid_to IS NULL").select(
        key, struct("*").alias("_previous")
    )
    action = (
        when(isnull("_previous"), "inserted")
        .when(isnull("_in_source"), "absent")
        .when(_differs(tracked_columns), "changed")
        .when(_differs(_source_columns(history.columns)), "untracked")
        .otherwise("unchanged")
    )
    joined = source.withColumn("_in_source", lit(True)).join(open_versions, key, "full")
    return joined.withColumn("_action", action).drop("_in_source")


def apply_changes(changes: DataFrame, key: str, run_time: datetime) -> DataFrame:
    """Return the unchanged, newly closed and newly opened versions that replace the open versions in ``changes``.

    A version's ``scd_id`` depends only on the key and the run time, so it is deterministic across reruns.
    """
    run_timestamp = moment(run_time)
    new_version = struct(
        *_source_columns(changes.schema["_previous"].dataType.names),
        md5(concat_ws("|", key, lit(run_time.isoformat()))).alias("scd_id"),
        run_timestamp.alias("updated_at"),
        run_timestamp.alias("valid_from"),
        moment(None).alias("valid_to"),
    )
    closed_version = col("_previous").withField("valid_to", run_timestamp)
    versions = (
        when(col("_action") == "inserted", array(new_version))
        .when(col("_action") == "changed", array(new_version, closed_version))
        .otherwise(array("_previous"))
    )
    return changes.select(inline(versions))


def build_history_from_extracts(
    extracts: DataFrame, key: str, time_col: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build the history in one pass, as if the extracts were applied in order, and add ``version_no``.

    ``extracts`` has one row per key and ``time_col``, so no key has more rows than there are extracts.
    """
    key_window = Window.partitionBy(key).orderBy("valid_from")
    tracked_values = struct(*tracked_columns)
    return (
        extracts.withColumnRenamed(time_col, "valid_from")
        .withColumn(
            "_opens", ~tracked_values.eqNullSafe(lag(tracked_values).over(key_window))
        )
        .filter("_opens")
        .drop("_opens")
        .withColumns(
            {
                "version_no": row_number().over(key_window).cast("long"),
                "valid_to": lead("valid_from").over(key_window),
            }
        )
    )


def _valid_at(time_expr: str) -> str:
    return f"valid_from <= {time_expr} AND (valid_to IS NULL OR {time_expr} < valid_to)"


def as_of(history: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Return the versions valid at each of the given timestamps, with the timestamp as ``as_of``."""
    return history.withColumn("as_of", explode(array(*map(moment, timestamps)))).filter(
        _valid_at("as_of")
    )


def join_as_of(
    events: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``columns`` from the version valid at each event's ``time_col``, using a point-in-time join.

    Returns one row per event whose key is in ``history``. The added columns are null if the event time is null or
    before the first version. ``history`` must have a ``version_no`` column.
    """
    versions = history.select(
        *dict.fromkeys([key, "version_no", "valid_from", "valid_to", *columns])
    )
    before_first_version = (
        f"version_no = 1 AND coalesce({identifier(time_col)} < valid_from, true)"
    )
    joined = salted_join(
        events,
        versions,
        key,
        "inner",
        where=f"({_valid_at(identifier(time_col))}) OR ({before_first_version})",
    )
    is_effective = col("valid_from") <= col(time_col)
    return joined.select(
        *events.columns,
        *(when(is_effective, col(name)).alias(name) for name in columns),
    )
