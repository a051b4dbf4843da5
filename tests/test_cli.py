"""End-to-end CLI tests, from loading synthetic CSV files to querying the marts with SQL."""

import pytest

from starmart import cli
from starmart.catalog import get_named_queries
from starmart.cli import DATA_FAULT, JOB_FAILED
from starmart.sources.feeds import FEEDS
from starmart.sources.tables import Table
from tests.helpers import assert_rows
from tests.marketplace import write_feed


@pytest.fixture
def starmart(spark, monkeypatch):
    """Provide a function that runs a CLI command in the test SparkSession and returns its exit code."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_end_to_end_from_flat_folder_to_sql(spark, starmart, tmp_path):
    for feed in FEEDS:
        write_feed(tmp_path / "export" / f"shop_{feed}.csv", feed)
    raw_args = ("--raw", tmp_path / "raw")
    target_args = ("--target", tmp_path / "warehouse")
    assert (
        starmart(
            "load-folder",
            tmp_path / "export",
            *raw_args,
            "--run-time",
            "2024-01-08T00:00-03:00",
        )
        == 0
    )
    assert (
        starmart(
            "refresh",
            *raw_args,
            *target_args,
            "--namespaces",
            "cli_staging,cli_marts,cli_snapshots,cli_raw",
        )
        == 0
    )
    assert (
        spark.newSession()
        .sql("FROM cli_staging.stg_orders NATURAL JOIN cli_marts.fct_pedidos")
        .count()
        == 1
    )
    assert starmart("freshness", *raw_args, "--run-time", "2024-01-11T03:00") == 0
    assert (
        starmart(
            "freshness",
            *raw_args,
            "--run-time",
            "2024-01-11T03:00",
            "--error-after",
            "71.5",
        )
        == DATA_FAULT
    )

    query = """
        SELECT product_category_name_english, total_item_value, review_comment_message
        FROM fct_pedidos JOIN dim_produtos USING (product_id) JOIN stg_order_reviews USING (order_id)
    """
    assert (
        starmart("sql", query, *raw_args, *target_args, "--output", tmp_path / "answer")
        == 0
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "answer")),
        [("home", 12.5, "bom,\nmuito bom")],
    )


def test_incomplete_delivery_fails_daily_job_and_builds_no_marts(starmart, tmp_path):
    write_feed(
        tmp_path / "landing" / "delivery=20240108T030000" / "feed=orders" / "1.csv",
        "orders",
    )
    assert (
        starmart(
            "daily",
            "--landing",
            tmp_path / "landing",
            "--target",
            tmp_path / "warehouse",
        )
        == DATA_FAULT
    )
    assert [folder.name for folder in (tmp_path / "warehouse").iterdir()] == ["raw"]


def test_data_quality_failures_set_exit_code(starmart, odd_dir, tmp_path):
    assert starmart("check", "--raw", odd_dir) == DATA_FAULT
    (tmp_path / "a.csv").write_text("id\n1\n2,3\n")
    assert (
        starmart(
            "load-csv",
            tmp_path / "a.csv",
            "--table",
            tmp_path / "table",
            "--max-bad-records",
            0,
        )
        == DATA_FAULT
    )
    assert starmart("load-csv", tmp_path / "a.csv", "--table", tmp_path / "table") == 0


def test_loads_csv_columns_by_position(spark, starmart, tmp_path):
    (tmp_path / "a.csv").write_text("id,id\n1,2\n")
    assert (
        starmart(
            "load-csv",
            tmp_path / "a.csv",
            "--table",
            tmp_path / "asked",
            "--by-position",
        )
        == 0
    )
    assert (
        starmart("load-upload", tmp_path / "a.csv", "--table", tmp_path / "unusable")
        == 0
    )
    for name in ("asked", "unusable"):
        assert_rows(
            Table(spark, str(tmp_path / name))
            .read()
            .select("string_field_0", "string_field_1"),
            [("1", "2")],
        )


def test_missing_input_folder_fails_job(starmart, tmp_path):
    assert (
        starmart("ingest", "--landing", tmp_path / "absent", "--raw", tmp_path / "raw")
        == JOB_FAILED
    )
    assert (
        starmart("load-folder", tmp_path / "absent", "--raw", tmp_path / "raw")
        == JOB_FAILED
    )
    assert not list(tmp_path.iterdir())


def test_named_queries_can_be_listed_and_run(starmart, odd_dir, capsys):
    assert starmart("list") == 0
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(get_named_queries())
    assert starmart("run", "check_accepted_values", "--data", odd_dir) == 0
    assert "Credit_Card" in capsys.readouterr().out
