"""Prepare extracts for merging by key: deduplicate identical rows and quarantine invalid ones.

All extracts are read and deduplicated once, together. Each merge then reads only its own extract.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnull, when

from starmart.functions.dates import moment
from starmart.operators.dedup import validate_keys
from starmart.operators.joins import skew_join
from starmart.operators.skew import hint_by_size, estimate_row_bytes
from starmart.sources.extracts import EXTRACTED_AT, extract_times
from starmart.sources.scratch import materialize
from starmart.sources.tables import Partitioning, Table


class StaleRunError(ValueError):
    """Raised when a pending run is older than a completed run."""


@dataclass(frozen=True)
class Extract:
    """An extract's valid ``rows`` (one per key), their target ``partitions``, and validation statistics."""

    time: datetime | None
    rows: DataFrame
    source_rows: int = 0
    rows_set_aside: int = 0
    usable_keys: int = 0
    usable_bytes: int = 0
    unusable_bytes: int = 0
    key_bytes: int = 0
    partitions: Sequence[str] = ()

    def keys(self, table: Table) -> DataFrame:
        """Return the extract's keys, with a broadcast hint if their estimated size is small enough."""
        return hint_by_size(self.rows.select(table.key), self.key_bytes)

    def touched(
        self, table: Table, candidates: Iterable[str] | None = None
    ) -> set[str]:
        """Return the extract's target partitions, plus any ``candidates`` that currently contain one of its keys."""
        other_partitions = set(
            table.partitions() if candidates is None else candidates
        ).difference(self.partitions)
        return table.partitions_with(self.keys(table), other_partitions).union(
            self.partitions
        )


class ValidatedExtracts:
    """Rows validated by ``key`` and split by ``extracted_at`` into ``extracts``, oldest first."""

    def __init__(
        self, rows: DataFrame, key: str, partitioning: Partitioning = Partitioning()
    ):
        self._rows = rows
        self._key = key
        self._judged = materialize(
            validate_keys(rows, key, within=[EXTRACTED_AT]), partition_by=EXTRACTED_AT
        )
        is_valid = isnull("set_aside_for").cast("int")
        stats_df = self._judged.groupBy(EXTRACTED_AT).agg(
            F.sum("_copies"),
            F.sum((1 - is_valid) * col("_copies")),
            F.sum(is_valid),
            F.sum(is_valid * estimate_row_bytes(rows)),
            F.sum((1 - is_valid) * estimate_row_bytes(rows)),
            F.sum(is_valid * estimate_row_bytes(rows.select(key))),
            collect_set(when(is_valid == 1, expr(partitioning.name))),
        )
        self.extracts = [
            Extract(time, self._usable(time), *stats)
            for time, *stats in sorted(stats_df.collect())
        ]

    @classmethod
    def of_one(
        cls,
        source_df: DataFrame,
        key: str,
        time: datetime | None,
        partitioning: Partitioning = Partitioning(),
    ) -> ValidatedExtracts:
        """Validate ``source_df`` as a single extract. Empty input still produces one extract."""
        validated = cls(
            source_df.withColumn(EXTRACTED_AT, moment(time)), key, partitioning
        )
        validated.extracts = validated.extracts or [
            Extract(time, validated._usable(time))
        ]
        return validated

    def set_aside(self) -> DataFrame:
        """Return all rows with a null key or conflicting values for a key, with the reason in ``set_aside_for``."""
        join_keys = [EXTRACTED_AT, self._key]
        invalid_keys_df = self._judged.filter("set_aside_for IS NOT NULL").select(
            *join_keys, "set_aside_for"
        )
        invalid_bytes = sum(extract.unusable_bytes for extract in self.extracts)
        return skew_join(
            self._rows,
            hint_by_size(invalid_keys_df, invalid_bytes),
            join_keys,
            "inner",
            nulls_match=True,
        )

    def fill_quarantine(self, quarantine: Table) -> None:
        """Write rejected rows to ``quarantine``, overwriting any from a previous attempt at these extracts."""
        if self.extracts:
            quarantine.replace_partitions(
                self.set_aside(),
                [_quarantine_partition_name(extract.time) for extract in self.extracts],
            )

    def _usable(self, time: datetime | None) -> DataFrame:
        valid_df = self._judged.filter(
            col(EXTRACTED_AT).eqNullSafe(moment(time)) & isnull("set_aside_for")
        )
        return valid_df.drop(EXTRACTED_AT, "_copies", "set_aside_for")


def exclude_extracts(rows: DataFrame, times: Iterable[datetime]) -> DataFrame:
    """Filter out rows extracted at any of the given times."""
    excluded_times = list(map(moment, times))
    return (
        rows.filter(~col(EXTRACTED_AT).isin(excluded_times)) if excluded_times else rows
    )


def pending_extracts(rows: DataFrame, table: Table) -> DataFrame:
    """Return rows from extracts that have not yet been merged into ``table``."""
    times = extract_times(rows) if table.notes() else []
    return exclude_extracts(
        rows, (time for time in times if table.has_run(time.isoformat()))
    )


def quarantine_table(spark: SparkSession, location: str) -> Table:
    """Return the table of rows rejected by the job at ``location``, partitioned by extract."""
    partition_expr = f"coalesce(rpad(translate(STRING({EXTRACTED_AT}), '-: .', ''), 20, '0'), 'start')"
    return Table(
        spark, f"{location}/quarantine", partitioning=Partitioning(partition_expr)
    )


def _quarantine_partition_name(time: datetime | None) -> str:
    """Return the quarantine partition name for an extract timestamp."""
    return f"{time.year:04}{time:%m%d%H%M%S%f}" if time else "start"
