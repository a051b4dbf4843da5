"""Check that every query with a SQL equivalent matches its reference SQL run in DuckDB."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from starmart.catalog import get_named_queries, sql_statements
from tests.helpers import assert_matches_sql, executed_plan, run_tests_concurrently

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql_statements()]

# One query for each execution strategy that is selected by input size or skew.
SIZE_DEPENDENT_QUERIES = [
    "star_join",
    "fct_pagamentos",
    "quality_report",
    "check_relationships",
    "certified_warehouse",
    "check_not_null",
    "check_accepted_range",
    "check_unique_combination",
    "items_status_at_deadline",
    "payment_allocation_to_sellers",
    "route_delivery_performance",
    "shipping_distance_bands",
    "fct_pedidos_incremental",
    "snapshot_order_status",
    "extract_quarantine",
    "reload_diff",
    "stream_daily_seller_sales",
]


@pytest.fixture(scope="module")
def sql_mismatches(request, spark, sample_dir, odd_dir, empty_dir):
    """Collect failures by query. Each run gets its own session to isolate views and config; writes check plans first."""
    original_write = DataFrameWriter.parquet

    def assert_scalable(df):
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", executed_plan(df)
        )

    def checked_write(writer, *args, **options):
        assert_scalable(writer._df)
        original_write(writer, *args, **options)

    def check_query(name):
        for data_dir in (sample_dir, odd_dir, empty_dir):
            result_df = QUERIES[name](spark.newSession(), data_dir)
            assert_matches_sql(result_df, name, data_dir)
            assert_scalable(result_df)

    with mock.patch.object(DataFrameWriter, "parquet", checked_write):
        return run_tests_concurrently(request, spark, check_query)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_its_sql(sql_mismatches, name):
    if name in sql_mismatches:
        raise sql_mismatches[name]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_input_plans_match_sql(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), name, odd_dir)


@pytest.mark.parametrize(
    "name",
    sorted(QUERIES.keys() - {*QUERIES_WITH_SQL, "staging_views", "warehouse_catalog"}),
)
def test_queries_without_sql_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
