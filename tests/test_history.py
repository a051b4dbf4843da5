"""Tests for SCD Type 2 and incremental tables: merge rules, failure recovery and idempotency."""

import pytest

from starmart.operators import scd2, skew
from starmart.plans.history import History, Run
from starmart.plans.incremental import (
    CurrentOrders,
    IncrementalItemFact,
    fct_pedidos_incremental,
    orders_upsert,
)
from starmart.plans.screening import StaleRunError
from starmart.plans.snapshots import snapshot_order_status, snapshot_orders
from starmart.sources.extracts import EXTRACTED_AT, read_order_extracts
from starmart.sources.feeds import FEEDS, read_raw
from starmart.sources.tables import Partitioning, Table
from tests.helpers import assert_matches_sql, assert_rows, at, create_df, stopping
from tests.marketplace import EXTRACT_TIMES

SCHEMA = "id bigint, status string, note string"
DAY_1, DAY_2, DAY_3, DAY_4 = (at(f"2024-01-0{day} 03:00") for day in (1, 2, 3, 4))

# By id: 1 changes status and reverts, 2 starts with a null status, 3 changes only an untracked column,
# 4 disappears from the source, 5 first appears on day 2 and 6 has conflicting duplicates.
SOURCES = {
    DAY_1: [
        (1, "a", "x"),
        (1, "a", "x"),
        (2, None, "x"),
        (3, "a", "old"),
        (4, "a", "x"),
        (None, "a", "x"),
    ],
    DAY_2: [
        (1, "b", "x"),
        (2, "a", "x"),
        (3, "a", "new"),
        (5, "a", "x"),
        (6, "a", "x"),
        (6, "a", "x"),
        (6, "a", None),
    ],
    DAY_3: [(1, "a", "y"), (2, "a", "x"), (3, "a", "new"), (5, "a", "x")],
    DAY_4: [],
}
VERSIONS = [
    (1, "a", "x", DAY_1, DAY_2),
    (1, "b", "x", DAY_2, DAY_3),
    (1, "a", "y", DAY_3, None),
    (2, None, "x", DAY_1, DAY_2),
    (2, "a", "x", DAY_2, None),
    (3, "a", "old", DAY_1, None),
    (4, "a", "x", DAY_1, None),
    (5, "a", "x", DAY_2, None),
]


def versions(history):
    return history.read().drop("scd_id", "updated_at")


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    table = History(spark, str(tmp_path_factory.mktemp("history")), "id", ["status"])
    for run_time, rows in SOURCES.items():
        table.apply(create_df(spark, rows, SCHEMA), run_time)
    return table


def test_only_tracked_column_changes_create_versions(history):
    assert_rows(versions(history), VERSIONS)
    assert history.read().select("scd_id").distinct().count() == len(VERSIONS)


def test_records_stats_for_every_run(history):
    assert history.runs() == [
        Run(DAY_1.isoformat(), 6, 1, 4, 0, 0, 0, 4, 4),
        Run(DAY_2.isoformat(), 7, 3, 1, 2, 1, 1, 5, 7),
        Run(DAY_3.isoformat(), 4, 0, 0, 1, 3, 1, 5, 8),
        Run(DAY_4.isoformat(), 0, 0, 0, 0, 0, 5, 5, 8),
    ]


def test_invalid_rows_are_quarantined_with_reason(history):
    conflicts = [(6, "a", note, DAY_2, "conflict") for note in ("x", "x", None)]
    assert_rows(
        history.quarantine.read(), [(None, "a", "x", DAY_1, "null_key"), *conflicts]
    )


def test_skips_completed_run_and_rejects_stale_run(spark, history):
    source_df = create_df(spark, [(1, "z", "z"), (None, "z", "z")], SCHEMA)
    history.apply(source_df, DAY_2)
    with pytest.raises(StaleRunError):
        history.apply(source_df, at("2024-01-02 12:00"))
    assert_rows(versions(history), VERSIONS)
    assert history.quarantine.read().filter("status = 'z'").isEmpty()


def test_as_of_includes_valid_from_and_excludes_valid_to(history):
    as_of_df = scd2.as_of(
        history.read().filter("id IN (1, 5)"), [at("2023-12-31"), DAY_1, DAY_2]
    )
    assert_rows(
        as_of_df.select("as_of", "id", "status"),
        [(DAY_1, 1, "a"), (DAY_2, 1, "b"), (DAY_2, 5, "a")],
    )


def test_uncommitted_run_is_invisible_and_can_be_retried_with_corrected_source(
    spark, tmp_path
):
    interrupted = History(spark, str(tmp_path), "id", ["status"])
    interrupted.apply(create_df(spark, [(1, "a", "x")], SCHEMA), DAY_1)
    interrupted.prepare(
        create_df(spark, [(1, "wrong", "x"), (None, "wrong", "x")], SCHEMA), DAY_2
    )

    restarted = History(spark, str(tmp_path), "id", ["status"])
    assert_rows(versions(restarted), [(1, "a", "x", DAY_1, None)])
    restarted.apply(create_df(spark, [(1, "b", "x")], SCHEMA), DAY_2)
    assert_rows(
        versions(restarted), [(1, "a", "x", DAY_1, DAY_2), (1, "b", "x", DAY_2, None)]
    )
    assert restarted.quarantine.read().isEmpty()


def test_rejects_source_column_with_reserved_scd2_name(spark, tmp_path):
    source_df = create_df(
        spark, [(1, "a", DAY_1)], "id bigint, status string, updated_at timestamp_ntz"
    )
    with pytest.raises(ValueError, match="updated_at"):
        History(spark, str(tmp_path), "id", ["status"]).apply(source_df, DAY_1)


def test_small_source_updates_large_history_when_key_is_not_first_column(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "SMALL_INPUT_BYTES", 0)
    history = History(
        spark, str(tmp_path), "id", ["status"], Partitioning("coalesce(note, 'none')")
    )
    for run_time, rows in SOURCES.items():
        history.apply(
            create_df(spark, rows, SCHEMA).select("note", "id", "status"), run_time
        )
    assert_rows(
        history.read().select("id", "status", "note", "valid_from", "valid_to"),
        VERSIONS,
    )


@pytest.mark.parametrize(
    "job", [snapshot_order_status, orders_upsert, fct_pedidos_incremental]
)
def test_restarted_job_matches_uninterrupted_run(spark, odd_dir, tmp_path, job):
    with stopping(
        Table,
        "replace_partitions",
        lambda *_, **kwargs: EXTRACT_TIMES[2].isoformat() in kwargs.values(),
    ):
        job(spark, odd_dir, str(tmp_path))
    job(spark, odd_dir, str(tmp_path))
    commits = Table(spark, str(tmp_path)).log()
    assert_matches_sql(job(spark, odd_dir, str(tmp_path)), job.__name__, odd_dir)
    assert Table(spark, str(tmp_path)).log() == commits


def test_upserts_are_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    orders = CurrentOrders(spark, str(tmp_path))
    orders.start(read_raw(spark, odd_dir, "orders"))
    extracts_df = read_order_extracts(spark, odd_dir)
    orders.merge(extracts_df.filter(f"{EXTRACTED_AT} = '{EXTRACT_TIMES[2]}'"))
    orders.merge(extracts_df)
    assert_matches_sql(orders.table.read(), "orders_upsert", odd_dir)
    assert_matches_sql(
        orders.quarantine.read().dropna(subset=EXTRACTED_AT),
        "extract_quarantine",
        odd_dir,
    )


@pytest.mark.parametrize("large", [False, True])
def test_partition_change_keeps_one_current_row_and_rewrites_only_affected_partitions(
    spark, request, tmp_path, large
):
    if large:
        request.getfixturevalue("as_if_large")
    january, february, march = (at(f"2020-0{month}-01") for month in (1, 2, 3))
    initial = {
        "unseen": january,
        "moved": february,
        "undated": march,
        "dated": None,
        "same": DAY_1,
    }
    updates = {
        "moved": DAY_1,
        "undated": None,
        "dated": DAY_1,
        "same": DAY_1,
        "late": DAY_1,
    }

    def make_orders(purchases, status):
        return create_df(
            spark,
            [(key, "c", status, ts) for key, ts in purchases.items()],
            FEEDS["orders"].ddl,
        )

    current = CurrentOrders(spark, str(tmp_path / "orders"))
    fact = IncrementalItemFact(spark, str(tmp_path / "fact"))
    history = snapshot_orders(
        make_orders(initial, "created"), str(tmp_path / "history"), DAY_1
    )
    current.start(make_orders(initial, "created"))
    fact.start(
        create_df(spark, zip(initial | updates), FEEDS["order_items"].ddl),
        make_orders(initial, "created"),
    )
    extract_df = make_orders(updates, "shipped").selectExpr(
        "*", f"TIMESTAMP_NTZ '{DAY_2}' AS {EXTRACTED_AT}"
    )
    for table, merge, date_expr, current_filter in [
        (current.table, current.merge, "DATE(order_purchase_timestamp)", "true"),
        (fact.table, fact.merge, "order_date", "true"),
        (
            history.versions,
            history.catch_up,
            "DATE(order_purchase_timestamp)",
            "valid_to IS NULL",
        ),
    ]:
        files_before = set(table.read().inputFiles())
        merge(extract_df)
        expected = [
            (order_id, ts and ts.date()) for order_id, ts in (initial | updates).items()
        ]
        assert_rows(
            table.read().filter(current_filter).selectExpr("order_id", date_expr),
            expected,
        )
        untouched_df = spark.read.parquet(
            *files_before.intersection(table.read().inputFiles())
        )
        assert_rows(untouched_df.select("order_id"), [("unseen",)])
