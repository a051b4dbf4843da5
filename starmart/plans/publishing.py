"""Register the warehouse under persistent catalog names so other applications can query it without this library."""

from __future__ import annotations

import uuid
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starmart.catalog import query
from starmart.functions.dates import moment
from starmart.functions.sql import identifier
from starmart.models.staging import STAGING_VIEWS
from starmart.models.warehouse import Warehouse
from starmart.plans.refresh import LAYERS, ORDER_HISTORY, PublishedWarehouse
from starmart.plans.snapshots import FIRST_RUN_TIME
from starmart.session import run_concurrently
from starmart.sources.extracts import EXTRACTED_AT, read_order_extracts
from starmart.sources.feeds import export_path
from starmart.sources.filesystem import Location
from starmart.sources.journal import entries_to_df
from starmart.sources.scratch import create_scratch_dir
from starmart.sources.tables import Table

DESCRIPTION_SCHEMA = """
    layer string, object_name string, column_name string, column_position bigint, data_type string,
    row_count bigint, null_count bigint
"""


class Namespaces(NamedTuple):
    """Catalog database name for each layer. ``raw`` is used only for tables loaded by ingestion."""

    staging: str = "staging"
    marts: str = "marts"
    snapshots: str = "snapshots"
    raw: str = "raw"

    def name_of(self, object_name: str) -> str:
        """Return the qualified name of a staging view, mart or history table."""
        return f"{identifier(getattr(self, LAYERS[object_name]))}.{object_name}"


def publish_catalog(
    warehouse: PublishedWarehouse,
    raw_location: str,
    namespaces: Namespaces = Namespaces(),
) -> None:
    """Register the nine staging views, seven marts and order history, creating any missing namespaces.

    This is idempotent and only needs to run once. Afterwards, any job that reloads a raw table, rebuilds
    a mart or updates the history repoints the catalog entry after it commits.
    """
    spark = warehouse.spark

    def publish_view(name: str) -> None:
        view = STAGING_VIEWS[name]
        relation = _raw_relation(spark, raw_location, view.feed, namespaces.raw)
        statement = view.statement(
            relation, spark.sql(f"SELECT * FROM {relation}").columns
        )
        spark.sql(f"CREATE OR REPLACE VIEW {namespaces.name_of(name)} AS {statement}")

    for database in (namespaces.staging, namespaces.marts, namespaces.snapshots):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier(database)}")
    view_tasks = [partial(publish_view, name) for name in STAGING_VIEWS]
    mart_tasks = [
        partial(table.register, namespaces.marts, name)
        for name, table in warehouse.marts.items()
    ]
    history_task = partial(
        warehouse.history.versions.register, namespaces.snapshots, ORDER_HISTORY
    )
    run_concurrently(spark, [*view_tasks, *mart_tasks, history_task])


def describe_catalog(
    spark: SparkSession, namespaces: Namespaces = Namespaces()
) -> list[dict[str, Any]]:
    """Return the data type, row count and null count of every published column, reading only through the catalog."""

    def describe_table(name: str) -> list[dict[str, Any]]:
        df = spark.table(namespaces.name_of(name))
        n_rows, *non_null_counts = df.agg(count("*"), *map(count, df.columns)).first()
        info = {"layer": LAYERS[name], "object_name": name, "row_count": n_rows}
        return [
            {
                **info,
                "column_name": column,
                "column_position": i,
                "data_type": dtype,
                "null_count": n_rows - n_non_null,
            }
            for i, ((column, dtype), n_non_null) in enumerate(
                zip(df.dtypes, non_null_counts, strict=True), start=1
            )
        ]

    return [
        col
        for cols in run_concurrently(
            spark, (partial(describe_table, name) for name in LAYERS)
        )
        for col in cols
    ]


@query
def warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    namespaces: Namespaces | None = None,
) -> DataFrame:
    """Publish the warehouse to the catalog, merge later extracts, and describe the catalog from a new session.

    Without a ``target``, the run writes to a scratch directory and defaults to unique namespaces to avoid collisions.
    """
    suffix = "" if target else f"_{uuid.uuid4().hex}"
    namespaces = namespaces or Namespaces(*(name + suffix for name in Namespaces()))
    warehouse = PublishedWarehouse(spark, target or create_scratch_dir(spark))
    warehouse.refresh(Warehouse.at(spark, data_dir), FIRST_RUN_TIME)
    publish_catalog(warehouse, data_dir, namespaces)
    warehouse.history.catch_up(
        read_order_extracts(spark, data_dir).filter(
            F.col(EXTRACTED_AT) > moment(FIRST_RUN_TIME)
        )
    )
    return entries_to_df(
        spark, describe_catalog(spark.newSession(), namespaces), DESCRIPTION_SCHEMA
    )


def _raw_relation(
    spark: SparkSession, raw_location: str, feed: str, database: str
) -> str:
    """Return a raw table's SQL relation: its export path if present, else a registered name that tracks reloads."""
    export = Location(spark, export_path(raw_location, f"raw_{feed}"))
    if export.exists():
        return f"parquet.{identifier(export.address())}"
    Table(spark, f"{raw_location}/{feed}").register(database, feed)
    return f"{identifier(database)}.{feed}"
