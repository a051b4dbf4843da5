"""Test helpers for comparing Spark results with expected rows."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.catalog import load_expected_sql
from starmart.session import run_concurrently, session_settings
from starmart.sources import scratch
from starmart.sources.feeds import FEEDS

EXPORTS = [*(f"raw_{feed}" for feed in FEEDS), "order_extracts", "landing_lines"]

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}

at = datetime.fromisoformat


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each export."""
    connection = duckdb.connect()
    connection.execute("SET threads = 2")
    for name in EXPORTS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def select(data_dir: str | Path, statement: str, *dependencies: str) -> list[tuple]:
    """Run a DuckDB statement against the exports and the library SQL queries named in ``dependencies``."""
    connection = connect_duckdb(data_dir)
    for name in dependencies:
        connection.execute(f"CREATE TABLE {name} AS {load_expected_sql(name)}")
    return connection.execute(statement).fetchall()


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra, missing = (
        sorted(rows.elements(), key=_sort_key)
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert len(extra) == len(
        missing
    ), f"{actual_rows.total()} rows, not {expected_rows.total()}: {extra[:3]} for {missing[:3]}"
    for a, b in zip(extra, missing, strict=True):
        assert len(a) == len(b) and all(map(_values_match, a, b)), f"{a} is not {b}"


def assert_matches_sql(result: DataFrame, name: str, data_dir: str | Path) -> None:
    """Assert that ``result`` has the same schema and rows as the reference SQL query ``name``."""
    expected = connect_duckdb(data_dir).sql(load_expected_sql(name))
    assert result.dtypes == [
        (n, SPARK_TYPES[str(t)])
        for n, t in zip(expected.columns, expected.types, strict=True)
    ]
    try:
        assert_rows(result, expected.fetchall())
    except AssertionError as error:
        error.add_note(f"{name} on {data_dir}")
        raise


def run_tests_concurrently(
    request: pytest.FixtureRequest, spark: SparkSession, test: Callable[[str], None]
) -> dict:
    """Run ``test`` concurrently for the ``name`` of each selected test using this fixture; return errors by name."""

    def run_test(name: str) -> tuple[str, Exception | None]:
        try:
            return name, test(name)
        except Exception as error:
            return name, error

    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    results = run_concurrently(
        spark, (partial(run_test, item.callspec.params["name"]) for item in test_items)
    )
    return {name: error for name, error in results if error}


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping(
    target_class: type, method: str, should_fail: Callable[..., bool]
) -> Iterator[None]:
    """Inject a crash at the first ``method`` call whose arguments satisfy ``should_fail``, and assert the job fails."""
    original = getattr(target_class, method)

    def wrapper(*args, **kwargs):
        if should_fail(*args, **kwargs):
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with mock.patch.object(target_class, method, wrapper), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow so that no Python workers are needed."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``df.collect()``, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""
    return _get_shuffle_metric(df, "shuffleRecordsWritten")


def total_shuffle_metric(job: Callable[[], DataFrame], metric: str) -> int:
    """Sum a shuffle ``metric`` over the result of ``job`` and every intermediate DataFrame it materializes."""
    metric_values = []
    original_write = scratch.write_measured

    def measure_and_write(df: DataFrame, *args, **metrics):
        metric_values.append(_get_shuffle_metric(df.select("*"), metric))
        return original_write(df, *args, **metrics)

    with mock.patch.object(scratch, "write_measured", measure_and_write):
        result = job()
    return sum(metric_values) + _get_shuffle_metric(result, metric)


def _get_shuffle_metric(df: DataFrame, metric: str) -> int:
    def sum_subtree(node) -> int:
        is_shuffle = node.metrics().contains("shuffleRecordsWritten")
        children = (node.children().apply(i) for i in range(node.children().size()))
        return (node.metrics().apply(metric).value() if is_shuffle else 0) + sum(
            map(sum_subtree, children)
        )

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())
