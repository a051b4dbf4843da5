"""An SCD Type 2 table that is updated one run at a time and can be safely interrupted at any point."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from starmart.functions.dates import moment
from starmart.operators import scd2
from starmart.plans.screening import (
    Extract,
    ValidatedExtracts,
    StaleRunError,
    pending_extracts,
    quarantine_table,
)
from starmart.session import run_concurrently
from starmart.sources.scratch import scratch_scope
from starmart.sources.tables import Partitioning, StagedWrite, Table

OPEN_PARTITION_PREFIX = "open-"


@dataclass(frozen=True)
class Run:
    """Row and key counts for one run. Absent keys have an open version but are not in the source."""

    run_time: str
    source_rows: int
    rows_set_aside: int
    new_keys: int
    changed_keys: int
    unchanged_keys: int
    absent_keys: int
    total_keys: int
    total_versions: int


@dataclass(frozen=True)
class PreparedRun:
    """A staged, uncommitted run. On commit, its versions replace the affected ``partitions``."""

    run: Run
    versions: StagedWrite
    partitions: set[str]


class History:
    """The SCD Type 2 history of a source by ``key``.

    A change in any of the ``tracked_columns`` closes the current version and opens a new one.

    Open versions use the source's ``partitioning``, and a run rewrites only the partitions that contain its
    keys. The versions that it closes go to a separate partition, which no later run reads or writes.
    All versions are committed atomically with the run's statistics.

    Identical source rows are deduplicated and invalid rows are quarantined. Repeating a completed run is a
    no-op, and a new run that is older than the latest one raises :class:`StaleRunError`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: str,
        tracked_columns: Sequence[str],
        partitioning: Partitioning = Partitioning(),
    ):
        self.key = key
        self.tracked = list(tracked_columns)
        self._while_open = Partitioning(
            f"'{OPEN_PARTITION_PREFIX}' || {partitioning.name}"
        )
        closed_partition_expr = "'closed-' || translate(STRING(valid_to), '-: .', '')"
        self.versions = Table(
            spark,
            location,
            [key],
            Partitioning(
                f"coalesce({closed_partition_expr}, {self._while_open.name})",
                follows_key=False,
            ),
        )
        self.quarantine = quarantine_table(spark, location)

    def read(self, source_schema: str | None = None) -> DataFrame:
        """Read the history as of the last completed run.

        Before the first run, returns an empty DataFrame if the DDL ``source_schema`` is given.
        """
        return self.versions.read(
            if_absent=source_schema and f"{source_schema}, {scd2.VERSION_DDL}"
        )

    def runs(self) -> list[Run]:
        """Return the statistics of the completed runs, oldest first."""
        return [Run(**metadata) for metadata in self.versions.log()]

    @scratch_scope()
    def apply(self, source: DataFrame, run_time: datetime) -> None:
        """Merge ``source`` into the history as a single run."""
        self.commit(self.prepare(source, run_time))

    @scratch_scope()
    def catch_up(self, extracts: DataFrame) -> None:
        """Apply one run for each unprocessed ``extracted_at``, oldest first."""
        for prepared in self.prepare_each(extracts):
            self.commit(prepared)

    def prepare(self, source: DataFrame, run_time: datetime) -> PreparedRun | None:
        """Stage a run without committing it. Returns None if the run has already completed."""
        if self.versions.has_run(run_time.isoformat()):
            return None
        return next(
            self._prepare_screened(
                ValidatedExtracts.of_one(source, self.key, run_time, self._while_open)
            )
        )

    def prepare_each(self, extracts: DataFrame) -> Iterator[PreparedRun]:
        """Yield a staged run for each new extract, as in :meth:`prepare`. Commit each before requesting the next."""
        return self._prepare_screened(
            ValidatedExtracts(
                pending_extracts(extracts, self.versions), self.key, self._while_open
            )
        )

    def commit(self, prepared: PreparedRun | None) -> None:
        """Commit a prepared run, making it visible to readers."""
        if prepared:
            self.versions.replace_partitions(
                prepared.versions, prepared.partitions, **asdict(prepared.run)
            )

    def _has_reached(self, run_time: datetime) -> bool:
        last_run_time = self.versions.notes().get("run_time")
        return (
            last_run_time is not None
            and datetime.fromisoformat(last_run_time) >= run_time
        )

    def _prepare_screened(self, validated: ValidatedExtracts) -> Iterator[PreparedRun]:
        if not validated.extracts:
            return
        first, *remaining = validated.extracts
        if conflicting_columns := set(first.rows.columns).intersection(
            scd2.VERSION_COLUMNS
        ):
            raise ValueError(
                f"rename the source's columns {sorted(conflicting_columns)}, which the history needs for itself"
            )
        if self._has_reached(first.time):
            raise StaleRunError(
                f"{self.versions.location} already holds a later run than {first.time}"
            )
        writes = [
            partial(self._prepare_run, first),
            partial(validated.fill_quarantine, self.quarantine),
        ]
        yield run_concurrently(self.versions.spark, writes)[0]
        yield from map(self._prepare_run, remaining)

    def _prepare_run(self, extract: Extract) -> PreparedRun:
        affected_partitions = extract.touched(
            self.versions,
            (
                name
                for name in self.versions.partitions()
                if name.startswith(OPEN_PARTITION_PREFIX)
            ),
        )
        existing = self.versions.read(
            f"{extract.rows.schema.toDDL()}, {scd2.VERSION_DDL}", affected_partitions
        )
        changes = scd2.detect_changes(existing, extract.rows, self.key, self.tracked)
        staged = self.versions.stage(
            scd2.apply_changes(changes, self.key, extract.time),
            partitions=affected_partitions,
            opened=count_if(col("valid_from") == moment(extract.time)),
            closed=count("valid_to"),
        )
        opened_count = staged.metrics["opened"]
        closed_count = staged.metrics["closed"]
        previous_stats = self.versions.notes()
        total_keys = previous_stats.get("total_keys", 0) + opened_count - closed_count
        stats = Run(
            run_time=extract.time.isoformat(),
            source_rows=extract.source_rows,
            rows_set_aside=extract.rows_set_aside,
            new_keys=opened_count - closed_count,
            changed_keys=closed_count,
            unchanged_keys=extract.usable_keys - opened_count,
            absent_keys=total_keys - extract.usable_keys,
            total_keys=total_keys,
            total_versions=previous_stats.get("total_versions", 0) + opened_count,
        )
        return PreparedRun(stats, staged, affected_partitions)
