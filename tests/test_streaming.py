"""Check that streaming jobs process their input exactly once across crashes and restarts."""

from functools import partial
from unittest import mock

import pytest

from starmart.sources.extracts import read_order_extracts
from starmart.sources.feeds import FEEDS, read_raw
from starmart.sources.tables import Table
from starmart.streaming.arrivals import watch_feed
from starmart.streaming.orders import keep_order_history, keep_overdue_alerts
from starmart.streaming.payments import keep_payment_fact
from starmart.streaming.replay import Replay
from starmart.streaming.totals import (
    keep_daily_seller_sales,
    keep_postal_centres,
    build_order_date_lookup,
)
from tests.helpers import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    at,
    create_df,
    stopping,
)


def job_and_replays(spark, data_dir, name):
    """Return the streaming job expected to match the SQL statement ``name``, and its input replays."""

    def create_replay(feed):
        return Replay.of_rows(read_raw(spark, data_dir, feed))

    match name:
        case "stream_fct_pagamentos":
            return keep_payment_fact, [
                create_replay("order_payments"),
                create_replay("orders"),
            ]
        case "stream_daily_seller_sales":
            order_dates = build_order_date_lookup(read_raw(spark, data_dir, "orders"))
            return partial(keep_daily_seller_sales, orders=order_dates), [
                create_replay("order_items")
            ]
        case "stream_postal_centres":
            return keep_postal_centres, [create_replay("geolocation")]
    job = keep_overdue_alerts if name == "stream_overdue_alerts" else keep_order_history
    return job, [Replay.of_extracts(read_order_extracts(spark, data_dir))]


@pytest.mark.parametrize(
    "name",
    [
        "stream_fct_pagamentos",
        "stream_daily_seller_sales",
        "stream_postal_centres",
        "stream_overdue_alerts",
        "snapshot_order_status",
    ],
)
def test_processes_exactly_once_with_crashes_before_and_after_commit(
    spark, odd_dir, tmp_path, name
):
    job, replays = job_and_replays(spark, odd_dir, name)
    original_commit = Table.replace_partitions

    def run_next_batch():
        for replay in replays:
            replay.release_next()
        return job(spark, *(replay.inbox for replay in replays), str(tmp_path))

    def commit_and_crash(table, *args, **kwargs):
        original_commit(table, *args, **kwargs)
        if table.location == str(tmp_path):
            raise SimulatedCrash("stopped on purpose")

    with stopping(
        Table,
        "replace_partitions",
        lambda table, *_, **kwargs: table.location == str(tmp_path),
    ):
        run_next_batch()
    with (
        mock.patch.object(Table, "replace_partitions", commit_and_crash),
        pytest.raises(Exception, match="on purpose"),
    ):
        run_next_batch()
    with mock.patch.object(
        Table, "log", side_effect=AssertionError("a batch must not read all commits")
    ):
        assert_matches_sql(run_next_batch(), name, odd_dir)

    commits = Table(spark, str(tmp_path)).log()
    run_next_batch()
    assert Table(spark, str(tmp_path)).log() == commits


def test_late_arriving_order_updates_unmatched_payment(spark, tmp_path):
    payments_dir = tmp_path / "payments"
    orders_dir = tmp_path / "orders"
    orders_dir.mkdir()
    run_job = partial(
        keep_payment_fact,
        spark,
        str(payments_dir),
        str(orders_dir),
        str(tmp_path / "fact"),
    )
    create_df(
        spark, [("late", 1), ("never", 1)], FEEDS["order_payments"].ddl
    ).write.parquet(str(payments_dir / "1"))
    assert_rows(
        run_job().select("order_id", "order_date"), [("late", None), ("never", None)]
    )

    purchase_ts = at("2024-05-01 23:59")
    create_df(
        spark, [("late", "c", "created", purchase_ts)], FEEDS["orders"].ddl
    ).write.parquet(str(orders_dir / "1"))
    assert_rows(
        run_job().select("order_id", "order_date"),
        [("late", purchase_ts.date()), ("never", None)],
    )


def test_watch_feed_overwrites_table_only_for_newer_deliveries_within_error_budget(
    spark, tmp_path
):
    def write_delivery(day, csv_body):
        feed_dir = (
            tmp_path / "landing" / f"delivery=2024010{day}T030000" / "feed=sellers"
        )
        feed_dir.mkdir(parents=True)
        (feed_dir / "sellers.csv").write_text("seller_id\n" + csv_body)

    def run_watcher():
        return watch_feed(
            spark, str(tmp_path / "landing"), str(tmp_path), "sellers"
        ).select("seller_id", "_loaded_at")

    write_delivery(2, "first\n")
    write_delivery(3, "second\n")
    expected = [("second", at("2024-01-03 03:00"))]
    assert_rows(run_watcher(), expected)
    write_delivery(1, "outdated\n")
    write_delivery(4, "third\n" + "too,wide\n" * 201)
    assert_rows(run_watcher(), expected)
    assert_rows(run_watcher(), expected)
    assert len(Table(spark, str(tmp_path / "sellers")).log()) == 2
