"""Transform raw tables into staging views, marts and order history, then run data quality checks."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from starmart.catalog import query
from starmart.models.marts import MARTS
from starmart.models.staging import STAGING_VIEWS
from starmart.models.warehouse import Warehouse
from starmart.operators.checks import Tables, run_checks
from starmart.operators.joins import union_all
from starmart.plans.snapshots import FIRST_RUN_TIME, order_history
from starmart.quality.suite import WAREHOUSE_CHECKS
from starmart.session import run_concurrently
from starmart.sources.feeds import ORDER_COLUMNS
from starmart.sources.journal import Journal, entries_to_df
from starmart.sources.scratch import create_scratch_dir, scratch_scope
from starmart.sources.tables import StagedWrite, Table

logger = logging.getLogger(__name__)

ORDER_HISTORY = "snapshot_order_status"
LAYERS = {
    **dict.fromkeys(STAGING_VIEWS, "staging"),
    **dict.fromkeys(MARTS, "marts"),
    ORDER_HISTORY: "snapshots",
}
AMOUNT_COLUMNS = {"fct_pedidos": "total_item_value", "fct_pagamentos": "payment_value"}

SUMMARY_SCHEMA = """
    layer string, object_name string, row_count bigint, amount double,
    checks_run bigint, checks_failed bigint, failures bigint
"""


class PublishedWarehouse:
    """A target directory containing the ``marts`` and ``snapshots`` namespaces and a journal of completed ``runs``.

    Each journal entry pins the version of every table, so readers never see a partial run.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.marts = {name: Table(spark, f"{location}/marts/{name}") for name in MARTS}
        self.history = order_history(spark, f"{location}/snapshots/{ORDER_HISTORY}")
        self.runs = Journal(spark, f"{location}/runs")
        self._stored = {**self.marts, ORDER_HISTORY: self.history.versions}

    def tables(self, versions: Mapping[str, int] | None = None) -> dict[str, DataFrame]:
        """Read the marts and order history at the given ``versions``, defaulting to the last completed run."""
        if not (versions := versions or (self.runs.last() or {}).get("versions")):
            raise FileNotFoundError("the warehouse has no completed run")
        return {
            name: table.read(version=versions[name])
            for name, table in self._stored.items()
        }

    def publish_views(self) -> None:
        """Register the stored tables as temporary views for use in ``spark.sql``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    @scratch_scope()
    def refresh(
        self, models: Warehouse, run_time: datetime, revision: int = 0
    ) -> dict[str, Any]:
        """Rebuild and validate the warehouse, and return the journal entry with its ``objects`` and ``checks``.

        Nothing is committed until all tables are written. Checks run last because some span two layers, and
        failed checks do not trigger a rollback. Repeating a run adds no rows or history versions. A ``revision``
        is a rerun on corrected raw tables; its history timestamp is ``run_time`` plus that many microseconds.
        """
        views = models.publish_staging_views()

        def stage_mart(name: str) -> StagedWrite:
            return self.marts[name].stage(models[name])

        orders_df = models.raw("orders").select(ORDER_COLUMNS)
        prepare_history = partial(
            self.history.prepare, orders_df, run_time + revision * datetime.resolution
        )
        prepared, *staged = run_concurrently(
            self.spark,
            [prepare_history, *(partial(stage_mart, name) for name in MARTS)],
        )
        for name, staged_write in zip(MARTS, staged, strict=True):
            self.marts[name].replace(staged_write, run_time=run_time.isoformat())
        self.history.commit(prepared)

        versions = {name: table.version() for name, table in self._stored.items()}
        published = {**views, **self.tables(versions)}
        metrics, check_results = run_concurrently(
            self.spark,
            [
                _compute_table_metrics(published).collect,
                run_checks(published, WAREHOUSE_CHECKS).collect,
            ],
        )
        for check in check_results:
            if check.failures:
                logger.warning("check failed: %s %s(%s), %d failures", *check[:4])
        entry = {
            "run_time": run_time.isoformat(),
            "revision": revision,
            "versions": versions,
            "objects": [_summarise(name, metrics, check_results) for name in LAYERS],
            "checks": [check.asDict() for check in check_results],
        }
        self.runs.append(entry)
        return entry


def _compute_table_metrics(tables: Tables) -> DataFrame:
    """Compute the row count and total amount of each non-empty table."""
    amounts_df = union_all(
        df.selectExpr(
            f"'{name}' AS name", f"DOUBLE({AMOUNT_COLUMNS.get(name, 'NULL')}) AS amount"
        )
        for name, df in tables.items()
    )
    return amounts_df.groupBy("name").agg(
        expr("count(*) AS row_count"), expr("sum(amount) AS amount")
    )


def _summarise(
    name: str, metrics: list[Row], check_results: list[Row]
) -> dict[str, Any]:
    table_metrics = next(
        (row for row in metrics if row.name == name), Row(row_count=0, amount=None)
    )
    failure_counts = [
        check.failures for check in check_results if check.table_name == name
    ]
    return {
        "layer": LAYERS[name],
        "object_name": name,
        "row_count": table_metrics.row_count,
        "amount": table_metrics.amount,
        "checks_run": len(failure_counts),
        "checks_failed": sum(count > 0 for count in failure_counts),
        "failures": sum(failure_counts),
    }


def run_summary(spark: SparkSession, run: dict[str, Any]) -> DataFrame:
    """Return one row per object published by a run, with its metrics and check results."""
    return entries_to_df(spark, run["objects"], SUMMARY_SCHEMA)


@query
def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    run_time: datetime = FIRST_RUN_TIME,
) -> DataFrame:
    """Publish staging views, marts and order history from the raw tables, and return a summary of each object.

    Row counts and amounts are computed by reading back the published data.
    """
    run = PublishedWarehouse(spark, target or create_scratch_dir(spark)).refresh(
        Warehouse.at(spark, data_dir), run_time
    )
    return run_summary(spark, run)
