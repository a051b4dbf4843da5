"""Source freshness checks for the raw tables."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, when

from starmart.catalog import query
from starmart.functions.dates import hours_between, moment
from starmart.functions.sql import text_literal
from starmart.operators.checks import Tables
from starmart.operators.joins import union_all
from starmart.session import run_concurrently
from starmart.sources.feeds import FEEDS, LOADED_AT, read_raw
from starmart.sources.journal import entries_to_df

CHECK_TIME = datetime(2024, 12, 4, 3)
WARN_AFTER = timedelta(hours=24)
ERROR_AFTER = timedelta(hours=72)


def check_freshness(
    tables: Tables,
    now: datetime,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return each table's latest load timestamp, age and status (``error`` if it is empty or has no timestamp)."""
    spark = next(iter(tables.values())).sparkSession
    placeholder_rows = [{"table_name": name} for name in tables]
    timestamp_dfs = [
        entries_to_df(
            spark, placeholder_rows, f"table_name string, {LOADED_AT} timestamp_ntz"
        )
    ]
    for name, df in tables.items():
        if LOADED_AT in df.columns:
            timestamp_dfs.append(
                df.selectExpr(f"{text_literal(name)} AS table_name", LOADED_AT)
            )
    latest_df = (
        union_all(timestamp_dfs)
        .groupBy("table_name")
        .agg(expr(f"max({LOADED_AT}) AS max_loaded_at"))
    )
    status = (
        when(
            isnull("max_loaded_at")
            | (col("max_loaded_at") < moment(now - error_after)),
            "error",
        )
        .when(col("max_loaded_at") < moment(now - warn_after), "warn")
        .otherwise("pass")
    )
    age_df = latest_df.withColumn("now", moment(now)).withColumn(
        "age_hours", hours_between("max_loaded_at", "now")
    )
    return age_df.select(
        "table_name", "max_loaded_at", "age_hours", status.alias("status")
    )


@query
def source_freshness(
    spark: SparkSession,
    data_dir: str,
    now: datetime = CHECK_TIME,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Report the freshness of the nine raw tables, flagging any that are stale or have never been loaded.

    An age exactly equal to a threshold does not breach it.
    """

    def read_if_loaded(feed: str) -> DataFrame:
        try:
            return read_raw(spark, data_dir, feed)
        except FileNotFoundError:
            return spark.range(0)

    tables = run_concurrently(spark, (partial(read_if_loaded, feed) for feed in FEEDS))
    return check_freshness(
        dict(zip(FEEDS, tables, strict=True)), now, warn_after, error_after
    )
