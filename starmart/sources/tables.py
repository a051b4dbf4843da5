"""Parquet tables with atomic commits and snapshot isolation for readers.

Plain Parquet cannot be replaced atomically or overwritten while it is being read. Each write therefore goes to a
new directory, and a small commit file then maps each partition to its directory. Updates rewrite only the affected
partitions (copy-on-write), so a read is always a plain scan. A job that fails before committing leaves the table
unchanged. Each table supports one writer at a time.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr
from pyspark.sql.types import StructType

from starmart.functions.sql import identifier, format_identifiers, text_literal
from starmart.operators.joins import skew_join
from starmart.operators.skew import hint_by_size, estimate_row_bytes
from starmart.sources.filesystem import Location, escape_glob
from starmart.sources.journal import Journal, entries_to_df
from starmart.sources.scratch import (
    materialize_with_metrics,
    scratch_scope,
    write_measured,
)

PARTITION = "_partition"

# The partition name used for unpartitioned tables.
DEFAULT_PARTITION = "whole"

# If a task writes to more partitions than this, avoiding small files is worth a shuffle.
FEW_PARTITIONS = 8


@dataclass(frozen=True)
class Partitioning:
    """A table's partitioning scheme.

    Attributes:
        name: A SQL expression for a row's partition name, which must consist of letters, digits and hyphens.
        follows_key: Whether the expression uses only key columns, so that a key never moves between partitions.
    """

    name: str = f"'{DEFAULT_PARTITION}'"
    follows_key: bool = True


def partition_by_month(column: str, follows_key: bool = False) -> Partitioning:
    """Partition by the year and month of a date or timestamp column, with a separate partition for nulls."""
    return Partitioning(
        f"coalesce(year({column}) || '-' || month({column}), 'undated')", follows_key
    )


@dataclass(frozen=True)
class StagedWrite:
    """Data written under a table's location but not yet committed."""

    folder: str
    schema: StructType
    metrics: dict[str, Any] = field(default_factory=dict)

    @property
    def partitions(self) -> dict[str, str]:
        """A mapping from each written partition to its directory."""
        if PARTITION not in self.metrics:
            return {DEFAULT_PARTITION: self.folder}
        return {
            name: f"{self.folder}/{PARTITION}={name}"
            for name in self.metrics[PARTITION]
        }


class Table:
    """A versioned table that supports full overwrites, partition overwrites and, given a ``key``, upserts.

    Each write may include commit metadata as ``notes``, such as a ``run_time`` or batch ID. Notes are committed
    atomically with the data, so a restarted job can tell which work has already completed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: Sequence[str] = (),
        partitioning: Partitioning = Partitioning(),
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.key = list(key)
        self.partitioning = partitioning
        self._data = f"{self.location}/data"
        self._commits = Journal(spark, f"{self.location}/commits")
        self._catalog_names = Journal(spark, f"{self.location}/names")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() > 0

    def version(self) -> int:
        """Return the current version, which is the number of commits."""
        return self._head()["version"]

    def notes(self) -> dict[str, Any]:
        """Return the notes of the latest commit, or an empty dict if there are no commits."""
        return self._head()["notes"]

    def log(self) -> list[dict[str, Any]]:
        """Return the notes of every commit, oldest first."""
        return [commit["notes"] for commit in self._commits.entries()]

    def has_run(self, run_time: str) -> bool:
        """Return whether any commit recorded this ``run_time``, without scanning the commit log."""
        return (
            self.notes().get("run_time") == run_time
            or self._run_mark(run_time).exists()
        )

    def partitions(self) -> set[str]:
        """Return the names of the current partitions."""
        return set(self._head()["partitions"])

    def read(
        self,
        if_absent: str | None = None,
        partitions: Collection[str] | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table or selected ``partitions`` at ``version``, which defaults to the latest.

        Later writes do not affect the snapshot. If the table has no commits, return an empty DataFrame with the DDL
        schema ``if_absent``, or raise ``FileNotFoundError`` if none is given.
        """
        commit = self._commits.entry(version) if version else self._head()
        if not commit["version"] and if_absent is None:
            raise FileNotFoundError(f"no table has been published at {self.location}")
        schema = commit.get("schema", if_absent)
        folders = [
            folder
            for name, folder in commit["partitions"].items()
            if partitions is None or name in partitions
        ]
        if not folders:
            return entries_to_df(self.spark, [], schema).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{self._data}/{folder}" for folder in folders)
        )

    def stage(
        self,
        rows: DataFrame,
        split_by: str | None = None,
        partitions: Collection[str] = (),
        **metrics: Column,
    ) -> StagedWrite:
        """Write rows without committing them, in one subdirectory per partition or per value of ``split_by``.

        ``metrics`` are aggregates to collect during the write. Partitioned writes are rebalanced unless they are
        known to target only a few ``partitions``. Rebalancing writes a small partition as one file and spreads a
        large one across many tasks.
        """
        folder = f"_write={uuid.uuid4().hex}"
        schema = rows.schema
        if self.partitioning != Partitioning():
            rows = rows.withColumn(PARTITION, expr(self.partitioning.name))
            rows = (
                rows
                if 0 < len(partitions) <= FEW_PARTITIONS
                else rows.hint("rebalance", PARTITION)
            )
            split_by = PARTITION
            metrics = {**metrics, PARTITION: collect_set(PARTITION)}
        return StagedWrite(
            folder,
            schema,
            write_measured(rows, f"{self._data}/{folder}", split_by, **metrics),
        )

    def path_of(self, staged: StagedWrite) -> str:
        """Return the Parquet directory of a staged write."""
        return f"{self._data}/{staged.folder}"

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        """Read staged rows, whether or not they have been committed."""
        return (
            self.spark.read.schema(staged.schema)
            .parquet(self.path_of(staged))
            .drop(PARTITION)
        )

    def replace(self, rows: DataFrame | StagedWrite, **notes: Any) -> None:
        """Overwrite the table with ``rows``, creating the table and its namespace if needed."""
        staged = rows if isinstance(rows, StagedWrite) else self.stage(rows)
        self._commit(self._head(), staged.partitions, staged.schema, notes)

    def replace_partitions(
        self,
        rows: DataFrame | StagedWrite,
        partitions: Collection[str] = (),
        **notes: Any,
    ) -> None:
        """Overwrite the partitions present in ``rows``, and drop any others listed in ``partitions``."""
        staged = (
            rows
            if isinstance(rows, StagedWrite)
            else self.stage(rows, partitions=partitions)
        )
        head = self._head()
        self._require_columns(head, staged.schema)
        retained = {
            name: folder
            for name, folder in head["partitions"].items()
            if name not in partitions
        }
        self._commit(head, retained | staged.partitions, staged.schema, notes)

    @scratch_scope()
    def merge(
        self, rows: DataFrame, replacing: DataFrame | None = None, **notes: Any
    ) -> None:
        """Upsert ``rows``, replacing all existing rows with the same key using null-safe equality.

        If given, ``replacing`` supplies the keys to delete instead. It should be cheap to read and have a broadcast
        hint if it is known to be small; only the keys of ``rows`` get an automatic size-based join hint.
        """
        self._require_columns(self._head(), rows.schema)
        names = collect_set(expr(self.partitioning.name))
        rows, metrics = materialize_with_metrics(
            rows,
            partitions=names,
            bytes=F.sum(estimate_row_bytes(rows.select(self.key))),
        )
        keys = (
            hint_by_size(rows.select(self.key), metrics["bytes"])
            if replacing is None
            else replacing
        )
        affected_partitions = {DEFAULT_PARTITION, *metrics["partitions"]}
        if replacing is not None or not self.partitioning.follows_key:
            affected_partitions |= self.partitions_with(
                keys, self.partitions() - affected_partitions
            )
        existing_rows = self.read(rows.schema.toDDL(), affected_partitions)
        retained_rows = skew_join(
            existing_rows, keys, self.key, "left_anti", nulls_match=True
        )
        self.replace_partitions(retained_rows.union(rows), affected_partitions, **notes)

    def partitions_with(self, keys: DataFrame, candidates: Collection[str]) -> set[str]:
        """Return the candidate partitions containing any of ``keys``. Only key and partitioning columns are read."""
        if not candidates:
            return set()
        matched_rows = skew_join(
            self.read(partitions=candidates),
            keys,
            self.key,
            "left_semi",
            nulls_match=True,
        )
        return set(
            matched_rows.select(collect_set(expr(self.partitioning.name))).first()[0]
        )

    def register(self, database: str, name: str) -> None:
        """Create a persistent catalog entry for external SQL tools. Every later commit updates the entry.

        A partitioned table is registered as a view over its directories, and an unpartitioned one as an external table.
        """
        entry = {"database": database, "name": name}
        if entry not in self._catalog_names.entries():
            self._catalog_names.append(entry)
        self._point_names([entry], self._head())

    def unused_folders(self) -> list[str]:
        """List directories of superseded or uncommitted writes, for retention cleanup while no job is running."""
        referenced, folders = set(self._head()["partitions"].values()), []
        for write_dir in Location(self.spark, self._data).names():
            partition_dirs = [
                name
                for name in Location(self.spark, f"{self._data}/{write_dir}").names()
                if "=" in name
            ]
            folders += [
                f"{write_dir}/{partition_dir}" for partition_dir in partition_dirs
            ] or [write_dir]
        return [
            f"{self._data}/{folder}" for folder in folders if folder not in referenced
        ]

    def _head(self) -> dict[str, Any]:
        return self._commits.last() or {"version": 0, "partitions": {}, "notes": {}}

    def _run_mark(self, run_time: str) -> Location:
        return Location(
            self.spark,
            f"{self.location}/done/{hashlib.sha256(run_time.encode()).hexdigest()}",
        )

    def _require_columns(self, head: dict[str, Any], schema: StructType) -> None:
        if head["version"] and head["schema"] != _ddl(schema):
            raise ValueError(f"the new rows do not have the columns of {self.location}")

    def _commit(
        self,
        head: dict[str, Any],
        partitions: dict[str, str],
        schema: StructType,
        notes: dict,
    ) -> None:
        # Write the previous run's marker now: after its commit has succeeded, but before that commit is superseded.
        if (run_time := head["notes"].get("run_time")) and not (
            marker := self._run_mark(run_time)
        ).exists():
            marker.create_text(run_time)
        commit = {
            "version": head["version"] + 1,
            "partitions": partitions,
            "schema": _ddl(schema),
            "notes": notes,
        }
        self._commits.append(commit, commit["version"])
        self._point_names(self._catalog_names.entries(), commit)

    def _point_names(
        self, entries: Iterable[dict[str, str]], commit: dict[str, Any]
    ) -> None:
        for entry in entries if commit["version"] else ():
            name = f"{identifier(entry['database'])}.{identifier(entry['name'])}"
            data_dir = Location(self.spark, self._data).address()
            folders = commit["partitions"]
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {identifier(entry['database'])}"
            )
            if DEFAULT_PARTITION in folders:
                _register_external_table(
                    self.spark,
                    name,
                    commit["schema"],
                    f"{data_dir}/{folders[DEFAULT_PARTITION]}",
                )
            else:
                _register_view(
                    self.spark,
                    name,
                    commit["schema"],
                    data_dir,
                    sorted(folders.values()),
                )


def _ddl(schema: StructType) -> str:
    return ", ".join(
        f"{identifier(column.name)} {column.dataType.simpleString()}"
        for column in schema
    )


def _register_external_table(
    spark: SparkSession, name: str, schema: str, folder: str
) -> None:
    """Create an external table or update its location.

    A schema change requires dropping and recreating the table, which affects only the catalog and deletes no files.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"the catalog name {name} is taken by something that is not an external table"
            )
        if _ddl(spark.table(name).schema) == schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {text_literal(folder)}")
            return
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} ({schema}) USING parquet LOCATION {text_literal(folder)}"
    )


def _register_view(
    spark: SparkSession, name: str, schema: str, data_dir: str, folders: Sequence[str]
) -> None:
    glob = identifier(f"{escape_glob(data_dir)}/{{{','.join(folders)}}}")
    empty_table = f"inline(CAST(array() AS array<struct<{schema}>>))"
    columns = format_identifiers(StructType.fromDDL(schema).names)
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {f'parquet.{glob}' if folders else empty_table}"
    )
