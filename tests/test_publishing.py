"""Tests for publishing under stable catalog names and for mart certification."""

import pytest

from starmart.models.warehouse import Warehouse
from starmart.operators import checks
from starmart.plans import certified
from starmart.plans.ingestion import RawZone
from starmart.plans.publishing import Namespaces, publish_catalog, warehouse_catalog
from starmart.plans.refresh import LAYERS, ORDER_HISTORY, PublishedWarehouse
from starmart.plans.snapshots import FIRST_RUN_TIME
from starmart.sources.feeds import FEEDS
from starmart.sources.tables import Table
from tests.helpers import (
    SPARK_TYPES,
    assert_matches_sql,
    assert_rows,
    create_df,
    select,
)
from tests.marketplace import CLEAN_DELIVERY, read_exports, write_exports


def test_published_objects_resolve_by_name_in_new_session(spark, odd_dir, tmp_path):
    namespaces = Namespaces("odd_staging", "odd_marts", "odd_snapshots")
    tables = read_exports(odd_dir)
    catalog_df = warehouse_catalog(
        spark, odd_dir, str(tmp_path / "ware house"), namespaces
    )

    tables["order_extracts"] += [
        (*order[:-1], FIRST_RUN_TIME) for order in tables["raw_orders"]
    ]
    all_runs_dir = write_exports(tmp_path / "all_runs", tables)
    expected = []
    for name, layer in LAYERS.items():
        rows = select(all_runs_dir, f"FROM {name}", name)
        for n, (column, dtype, *_) in enumerate(
            select(all_runs_dir, f"DESCRIBE {name}", name)
        ):
            null_count = sum(row[n] is None for row in rows)
            expected.append(
                (layer, name, column, n + 1, SPARK_TYPES[dtype], len(rows), null_count)
            )
    assert_rows(catalog_df, expected)
    publish_catalog(
        PublishedWarehouse(spark, str(tmp_path / "ware house")), odd_dir, namespaces
    )
    for name in (
        "stg_orders",
        "stg_products",
        "stg_geolocation",
        "fct_pedidos",
        ORDER_HISTORY,
    ):
        assert_matches_sql(
            spark.newSession().table(namespaces.name_of(name)), name, all_runs_dir
        )


def test_catalog_reports_zero_counts_for_empty_objects(spark, empty_dir):
    catalog_df = (
        warehouse_catalog(spark, empty_dir)
        .select("object_name", "row_count", "null_count")
        .distinct()
    )
    assert_rows(catalog_df, [(name, 0, 0) for name in LAYERS])


def test_staging_view_reflects_raw_table_reload(spark, tmp_path):
    raw_zone = RawZone(spark, str(tmp_path / "raw"))
    namespaces = Namespaces(*(f"reloaded_{n}" for n in Namespaces._fields))
    for feed, table in raw_zone.tables.items():
        table.replace(create_df(spark, [CLEAN_DELIVERY[feed]], FEEDS[feed].ddl))
    publish_catalog(
        PublishedWarehouse(spark, str(tmp_path)), raw_zone.location, namespaces
    )
    for seller, schema in (
        ("s2", FEEDS["sellers"].ddl),
        ("s3", f"{FEEDS['sellers'].ddl}, extra int"),
    ):
        RawZone(spark, raw_zone.location).tables["sellers"].replace(
            create_df(spark, [(seller,)], schema)
        )
        assert_rows(
            spark.newSession().table(namespaces.name_of("stg_sellers")),
            [(seller, None, None, None)],
        )


def test_rejections_cascade_and_every_row_is_retained_or_quarantined(
    spark, tmp_path, monkeypatch
):
    tables = {
        "raw_customers": [("c1", "a"), ("c2", "a"), ("c2", "b")],
        "raw_orders": [("o1", "c1"), ("o1", "c1"), ("o2", "c2"), ("o3", None)],
        "raw_order_items": [
            (order_id, item_id, None, seller_id, None, price, 1.0)
            for order_id, item_id, seller_id, price in [
                *[
                    ("o1", 1, None, 10.0),
                    ("o1", 2, None, -5.0),
                    ("o1", None, None, 20.0),
                ],
                *[("o2", 1, None, 30.0), ("o3", 1, "stranger", 40.0)],
            ]
        ],
    }
    data_dir = write_exports(tmp_path / "raw", tables)
    target = str(tmp_path)
    assert_rows(
        certified.certified_warehouse(spark, data_dir, target),
        [
            *[("customers", "kept", 1, None), ("customers", "conflict", 2, None)],
            *[
                ("orders", "kept", 2, None),
                ("orders", "repeat", 1, None),
                ("orders", "orphan", 1, None),
            ],
            *[
                ("order_items", "kept", 1, 11.0),
                ("order_items", "out_of_range", 1, -4.0),
            ],
            *[("order_items", "null_key", 1, 21.0), ("order_items", "orphan", 2, 72.0)],
        ],
    )
    fact, quarantine = (
        Table(spark, f"{target}/certified/{name}")
        for name in ("fct_pedidos", "quarantine/orders")
    )
    assert_rows(
        fact.read().select("order_id", "customer_id", "price"), [("o1", "c1", 10.0)]
    )
    assert_rows(
        quarantine.read().select("order_id", "outcome"),
        [("o1", "repeat"), ("o2", "orphan")],
    )

    monkeypatch.setattr(
        certified, "WAREHOUSE_CHECKS", [checks.not_null("fct_pedidos", "seller_id")]
    )
    with pytest.raises(certified.CertificationError):
        certified.certify(Warehouse.at(spark, data_dir), target)
    assert fact.version() == quarantine.version() == 1
