"""Spark session configuration and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 9

# If unset, this depends on the number of live executors, so two scans of a file could produce different splits.
MIN_SCAN_PARTITIONS = "spark.sql.files.minPartitionNum"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults. Master, memory and parallelism come from the deployment."""
    merged_settings = {**DEFAULT_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("starmart")
        .config(map=merged_settings)
        .getOrCreate()
    )
    if spark.conf.get(MIN_SCAN_PARTITIONS, None) is None:
        spark.conf.set(MIN_SCAN_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Use it to repartition before a step that multiplies rows, which Spark would otherwise size by its input.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently, so that small jobs can use the cores a large job leaves idle.

    All actions run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
