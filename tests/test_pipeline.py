"""Tests for ingestion, warehouse refresh and the daily pipeline: results, failure recovery and idempotency."""

import pytest

from starmart.models.warehouse import Warehouse
from starmart.plans.refresh import ORDER_HISTORY, PublishedWarehouse, warehouse_refresh
from starmart.sources.feeds import FEEDS
from starmart.sources.tables import Table
from tests.helpers import assert_matches_sql, at, select, stopping
from tests.marketplace import COMPLETE_DELIVERIES, write_exports

PARSERS = {"string": str, "bigint": int, "double": float, "timestamp": at}


def expected_runs(odd_dir, output_dir):
    """Yield the expected refresh summary rows for each complete delivery.

    Each delivery is parsed with SQL, written as exports and summarized with the reference refresh query.
    """
    valid_records_query = (
        "SELECT arrived_at, feed, v FROM delivered_records WHERE reason IS NULL"
    )
    records = select(odd_dir, valid_records_query, "delivered_records")
    extracts = []
    for delivery in COMPLETE_DELIVERIES:
        tables = {f"raw_{feed}": [] for feed in FEEDS}
        for _, feed, raw_values in (
            record for record in records if record[0] == delivery
        ):
            fields = zip(raw_values, FEEDS[feed].columns.values(), strict=True)
            tables[f"raw_{feed}"].append(
                [value and PARSERS[dtype](value) for value, dtype in fields]
            )
        extracts += [(*order, delivery) for order in tables["raw_orders"]]
        exports_dir = write_exports(
            output_dir / str(delivery.day), {**tables, "order_extracts": extracts}
        )
        summary_query = f"""
            SELECT object_name, row_count, amount, checks_failed, failures FROM warehouse_refresh WHERE layer = 'marts'
            UNION ALL SELECT '{ORDER_HISTORY}', count(*), NULL, 0, 0 FROM {ORDER_HISTORY}
        """
        yield from (
            (delivery, *row)
            for row in select(
                exports_dir, summary_query, "warehouse_refresh", ORDER_HISTORY
            )
        )


def test_refresh_is_rerunnable_and_keeps_previous_version_on_failure(
    spark, odd_dir, empty_dir, tmp_path
):
    warehouse = PublishedWarehouse(spark, str(tmp_path))
    warehouse.refresh(Warehouse.at(spark, odd_dir), at("2024-12-03 04:00"))
    warehouse.marts["dim_produtos"].register("published_marts", "dim_produtos")
    assert_matches_sql(
        spark.table("published_marts.dim_produtos"), "dim_produtos", odd_dir
    )

    with stopping(
        Table,
        "replace",
        lambda table, *_, **kwargs: table.location.endswith("dim_data"),
    ):
        warehouse.refresh(Warehouse.at(spark, empty_dir), at("2024-12-04 04:00"))
    assert_matches_sql(warehouse.tables()["fct_pedidos"], "fct_pedidos", odd_dir)

    assert_matches_sql(
        warehouse_refresh(spark, odd_dir, str(tmp_path)), "warehouse_refresh", odd_dir
    )
    assert_matches_sql(warehouse.tables()[ORDER_HISTORY], "scd2_initial", odd_dir)
