"""Tests that data quality and freshness checks detect injected violations and pass valid rows."""

import math
from datetime import timedelta

import pytest

from starmart.operators import checks
from starmart.quality.freshness import check_freshness, source_freshness
from tests.helpers import assert_rows, at, create_df

SCHEMA = "id string, part string, amount double"
INVALID_ROWS = [
    ("a", None, -0.01),
    ("a", None, 0),
    (None, "x", None),
    (None, "x", math.nan),
    ("A", "", 5),
    ("", "A", 9),
]
VALID_ROWS = [("a", "x", 1.0), ("b", "x", 2.0)]

EXPECTED_FAILURE_COUNTS = {
    checks.not_null("rows", "id"): 2,
    checks.unique("rows", "id"): 1,
    checks.unique_combination("rows", "id", "part"): 2,
    checks.relationships("rows", "id", "parents", "key"): 2,
    checks.accepted_values("rows", "part", ["x", "it's"]): 2,
    checks.accepted_range("rows", "amount", min_value=0): 2,
    checks.accepted_range(
        "rows", "amount", 0, 5, inclusive=False, name="open_range"
    ): 5,
}


def tables(spark, rows):
    parents_df = create_df(spark, [("a",), ("a",), ("b",), (None,)], "key string")
    return {"rows": create_df(spark, rows, SCHEMA), "parents": parents_df}


@pytest.mark.parametrize("check", EXPECTED_FAILURE_COUNTS, ids=lambda check: check.name)
def test_check_returns_one_row_per_violation(spark, check):
    assert (
        check.violations(tables(spark, INVALID_ROWS)).count()
        == EXPECTED_FAILURE_COUNTS[check]
    )
    assert check.violations(tables(spark, VALID_ROWS)).isEmpty()


def test_report_failure_counts_match_violations(spark):
    report_df = checks.run_checks(
        tables(spark, INVALID_ROWS), list(EXPECTED_FAILURE_COUNTS)
    ).select("check_name", "failures", "status")
    assert_rows(
        report_df,
        [
            (check.name, failures, "fail")
            for check, failures in EXPECTED_FAILURE_COUNTS.items()
        ],
    )


def test_valid_rows_pass_every_check(spark):
    report_df = checks.run_checks(
        tables(spark, VALID_ROWS), list(EXPECTED_FAILURE_COUNTS)
    ).select("failures", "status")
    assert_rows(report_df, [(0, "pass")] * len(EXPECTED_FAILURE_COUNTS))


def test_freshness_thresholds_are_exclusive(spark):
    now = at("2024-12-04 03:00")
    epsilon = timedelta(microseconds=1)
    cases = {
        "future": (timedelta(hours=-1), "pass"),
        "one_day": (timedelta(hours=24), "pass"),
        "over_one_day": (timedelta(hours=24) + epsilon, "warn"),
        "three_days": (timedelta(hours=72), "warn"),
        "over_three_days": (timedelta(hours=72) + epsilon, "error"),
    }
    load_times = {
        name: [(now - age,), (at("2020-01-01"),), (None,)]
        for name, (age, _) in cases.items()
    }
    raw_tables = {
        name: create_df(spark, rows, "_loaded_at timestamp_ntz")
        for name, rows in {**load_times, "empty": []}.items()
    }
    report_df = check_freshness(
        {**raw_tables, "unstamped": spark.range(1)}, now
    ).select("table_name", "status")
    expected = [(name, status) for name, (_, status) in cases.items()]
    assert_rows(report_df, [*expected, ("empty", "error"), ("unstamped", "error")])


def test_tables_that_were_never_loaded_are_stale(spark, tmp_path):
    assert_rows(
        source_freshness(spark, str(tmp_path)).select("status"), [("error",)] * 9
    )
