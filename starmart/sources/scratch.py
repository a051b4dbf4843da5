"""Scratch storage in the shared checkpoint directory, where intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from starmart.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A directory is only exposed to readers after its write returns, so no _SUCCESS marker is needed.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_scope: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starmart-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty shared directory, deleted when the enclosing :func:`scratch_scope` or the application exits."""
    scratch_dir = TemporaryFolder(spark, get_scratch_root(spark))
    _scope.get([]).append(scratch_dir)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch directories on exit, so that they do not accumulate in a long-running job.

    Results must be written to tables, because DataFrames backed by these directories are unreadable afterwards.
    """
    scratch_dirs: list[TemporaryFolder] = []
    token = _scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def write_measured(
    rows: DataFrame, path: str, partition_by: str | None = None, **metrics: Column
) -> dict[str, Any]:
    """Write ``rows`` to a new Parquet directory and return the aggregate ``metrics`` collected during the write.

    Metrics are observed in the write stage, where Spark counts each task once regardless of retries.
    """
    observation = Observation()
    if metrics:
        rows = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    rows.write.options(**WRITE_OPTIONS).parquet(path, partitionBy=partition_by)
    return observation.get if metrics else {}


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute ``rows`` once by writing them to shared Parquet storage and reading them back.

    This truncates the lineage like ``checkpoint()``. It also enables column pruning on later reads, and gives the
    optimizer the actual size instead of an estimate that grows with every join.
    """
    return materialize_with_metrics(rows, partition_by)[0]


def materialize_with_metrics(
    rows: DataFrame, partition_by: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the aggregate ``metrics`` collected during the write."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    metric_values = write_measured(rows, path, partition_by, **metrics)
    materialized = spark.read.schema(rows.schema).parquet(path)
    return (
        materialized.select(rows.columns) if partition_by else materialized
    ), metric_values
