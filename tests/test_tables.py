"""Tests for table storage, journals and the shared scratch directory."""

import re
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count, udf

from starmart.session import run_concurrently
from starmart.sources.journal import Journal
from starmart.sources.scratch import (
    materialize,
    create_scratch_dir,
    scratch_scope,
    get_scratch_root,
)
from starmart.sources.tables import Partitioning, Table
from tests.helpers import assert_rows, executed_plan, create_df

SCHEMA = "id string, value bigint"
VALUE_PARTITIONING = Partitioning("coalesce(STRING(value), 'none')", follows_key=False)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), key=["id"])


def test_reading_missing_table_raises_unless_schema_is_given(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read(if_absent=SCHEMA).dtypes == [
        ("id", "string"),
        ("value", "bigint"),
    ]
    assert not table.exists()


def test_overwriting_table_from_itself_preserves_earlier_snapshot(spark, table):
    table.replace(create_df(spark, [("a", 1)], SCHEMA))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id", "value + 1 AS value"), run="second")
    assert_rows(snapshot_df, [("a", 1)])
    assert_rows(table.read(), [("a", 2)])
    assert table.log() == [{}, {"run": "second"}]


def test_failed_and_uncommitted_writes_stay_invisible(spark, table):
    table.replace(create_df(spark, [("a", 1)], SCHEMA))
    staged = table.stage(create_df(spark, [("b", 2)], SCHEMA))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).selectExpr("STRING(id) AS id", "1 DIV (id - 7) AS value")
        )
    assert_rows(table.read(), [("a", 1)])
    assert table.path_of(staged) in table.unused_folders()


@pytest.mark.parametrize("large", [False, True])
@pytest.mark.parametrize("partitioning", [Partitioning(), VALUE_PARTITIONING])
def test_merge_replaces_all_rows_for_key_across_partitions(
    spark, request, tmp_path, partitioning, large
):
    if large:
        request.getfixturevalue("as_if_large")
    table = Table(spark, str(tmp_path), ["id"], partitioning)
    table.merge(
        create_df(spark, [("a", 1), ("a", None), ("b", 1), ("c", 1), (None, 1)], SCHEMA)
    )
    table.merge(create_df(spark, [("a", 2), ("a", 3), (None, 2), (None, 2)], SCHEMA))
    assert_rows(
        table.read(), [("a", 2), ("a", 3), ("b", 1), ("c", 1), (None, 2), (None, 2)]
    )

    table.merge(
        create_df(spark, [("c", 4)], SCHEMA),
        replacing=create_df(spark, [("a",), ("b",)], "id string"),
    )
    table.merge(create_df(spark, [], SCHEMA))
    assert_rows(table.read(), [("c", 1), ("c", 4), (None, 2), (None, 2)])
    assert not re.search("Join|Exchange", executed_plan(table.read()))


def test_merge_rewrites_only_affected_partitions_and_updates_catalog(spark, tmp_path):
    table = Table(spark, str(tmp_path / "a table"), ["id"], VALUE_PARTITIONING)
    table.register("following", "rows")
    table.replace(create_df(spark, [], SCHEMA), run_time="first")
    assert spark.newSession().table("following.rows").dtypes == table.read().dtypes
    table.merge(create_df(spark, [("a", 1), ("b", 2)], SCHEMA), run_time="second")
    unchanged_files, stale_files = (
        table.read(partitions=[name]).inputFiles() for name in "12"
    )

    Table(spark, table.location, ["id"], VALUE_PARTITIONING).merge(
        create_df(spark, [("b", 3)], SCHEMA), run_time="third"
    )
    assert (
        table.partitions() == {"1", "3"}
        and table.read(partitions=["1"]).inputFiles() == unchanged_files
    )
    unused_dirs = [path.split("/")[-2:] for path in table.unused_folders()]
    assert (
        stale_files[0].split("/")[-3:-1] in unused_dirs
        and unchanged_files[0].split("/")[-3:-1] not in unused_dirs
    )
    assert_rows(spark.newSession().table("following.rows"), [("a", 1), ("b", 3)])
    assert [table.has_run(run) for run in ("first", "second", "third", "fourth")] == [
        True,
        True,
        True,
        False,
    ]


def test_task_retries_do_not_duplicate_rows_or_inflate_metrics(spark, table):
    @udf("bigint")
    def flaky_udf(value):
        if value % 5000 == 4999 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")
        return value

    df = spark.range(20_000, numPartitions=4).select(
        col("id").cast("string"), flaky_udf("id").alias("value")
    )
    staged = table.stage(df, n=count("*"))
    table.replace(staged)
    assert (
        staged.metrics["n"]
        == table.read().count()
        == table.read().distinct().count()
        == 20_000
    )


def test_merge_rejects_schema_mismatch(spark, table):
    table.replace(create_df(spark, [("a", 1)], SCHEMA))
    with pytest.raises(ValueError, match="columns"):
        table.merge(create_df(spark, [("a", "1")], "id string, value string"))


def test_journal_preserves_order_and_rejects_duplicate_sequence_number(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "odd [name]"))
    assert journal.last() is None
    for number in range(11):
        journal.append({"n": number})
    with pytest.raises(FileExistsError):
        journal.append({"n": -1}, number=11)
    assert journal.entries() == [{"n": number} for number in range(11)]
    assert journal.last() == {"n": 10}


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())
        for file in files
    )


def test_scratch_scope_removes_only_its_own_directories(spark):
    outer_dir = create_scratch_dir(spark)
    with scratch_scope():
        inner_dirs = [
            create_scratch_dir(spark),
            *run_concurrently(spark, [lambda: create_scratch_dir(spark)]),
        ]
    assert [Path(path).exists() for path in (outer_dir, *inner_dirs)] == [
        True,
        False,
        False,
    ]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)
