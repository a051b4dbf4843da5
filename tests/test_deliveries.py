"""Partial, late, empty or unterminated deliveries must not load as complete. All files are synthetic."""

import pytest

from starmart.plans.daily import raw_location, run_daily_chain
from starmart.plans.ingestion import RawZone, ingest_landing
from starmart.sources.feeds import FEEDS
from starmart.streaming.arrivals import watch_feed
from tests.helpers import assert_rows, at
from tests.marketplace import CLEAN_DELIVERY, write_feed

SECOND_ORDER = ("o2", *CLEAN_DELIVERY["orders"][1:])


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


def landing_file_path(landing, day, feed, filename="1.csv"):
    return landing / f"delivery=202401{day}T030000" / f"feed={feed}" / filename


def list_paths_recursively(directory):
    return set(directory.rglob("*"))


def test_late_arriving_file_triggers_reload_and_refresh(spark, landing, tmp_path):
    target = tmp_path / "warehouse"
    for feed in FEEDS:
        write_feed(landing_file_path(landing, 10, feed), feed)
    run_daily_chain(spark, str(landing), str(target))
    write_feed(
        landing_file_path(landing, 10, "orders", "2.csv"), "orders", [SECOND_ORDER]
    )
    runs_df = run_daily_chain(spark, str(landing), str(target))
    assert_rows(
        runs_df.filter("object_name = 'snapshot_order_status'").select("row_count"),
        [(2,)],
    )

    raw_zone = RawZone(spark, raw_location(str(target)))
    assert (
        raw_zone.tables["orders"].read().count(),
        raw_zone.tables["sellers"].version(),
    ) == (2, 1)
    assert [entry["revision"] for entry in raw_zone.completions.entries()] == [0, 1]
    paths_before_rerun = list_paths_recursively(target)
    run_daily_chain(spark, str(landing), str(target))
    assert list_paths_recursively(target) == paths_before_rerun


def test_watch_feed_loads_delivery_files_that_arrive_separately(
    spark, landing, tmp_path
):
    write_feed(landing_file_path(landing, 10, "orders"), "orders")
    watch_feed(spark, str(landing), str(tmp_path / "raw"), "orders")
    write_feed(
        landing_file_path(landing, 10, "orders", "2.csv"), "orders", [SECOND_ORDER]
    )
    assert_rows(
        watch_feed(spark, str(landing), str(tmp_path / "raw"), "orders").select(
            "order_id"
        ),
        [("o1",), ("o2",)],
    )


def test_zero_byte_file_fails_feed_but_header_only_file_loads(spark, landing, tmp_path):
    for day in (10, 11):
        write_feed(landing_file_path(landing, day, "orders"), "orders")
    landing_file_path(landing, 11, "orders", "not yet 100%.csv").touch()
    write_feed(landing_file_path(landing, 12, "orders"), "orders", [])
    report_df = (
        ingest_landing(spark, str(landing), str(tmp_path / "raw"))
        .report()
        .filter("feed = 'orders'")
    )
    expected = [(10, "loaded", 1), (11, "failed", 1), (12, "loaded", 0)]
    assert_rows(
        report_df.selectExpr("day(arrived_at)", "status", "table_rows"), expected
    )


def test_out_of_order_delivery_is_reported_and_skipped(
    spark, landing, tmp_path, caplog
):
    write_feed(landing_file_path(landing, 11, "orders"), "orders")
    ingest_landing(spark, str(landing), str(tmp_path / "raw"))
    write_feed(landing_file_path(landing, 10, "orders"), "orders", [SECOND_ORDER])
    for _ in range(2):
        raw_zone = ingest_landing(spark, str(landing), str(tmp_path / "raw"))
    report_df = (
        raw_zone.report().filter("feed = 'orders'").select("arrived_at", "status")
    )
    assert_rows(
        report_df,
        [(at("2024-01-10 03:00"), "skipped"), (at("2024-01-11 03:00"), "loaded")],
    )
    assert_rows(raw_zone.tables["orders"].read().select("order_id"), [("o1",)])
    assert caplog.text.count("is skipped") == 1
