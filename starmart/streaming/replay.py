"""Replay stored data through a streaming job to backfill its table or test restart behaviour."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from starmart.functions.dates import moment
from starmart.sources.extracts import EXTRACTED_AT, extract_times
from starmart.sources.filesystem import Location
from starmart.sources.scratch import create_scratch_dir

NUM_ARRIVALS = 3


class Replay:
    """Stages a copy of stored data and moves it into a new ``inbox`` directory one batch at a time.

    ``write_batches`` receives the staging path and writes one subdirectory per batch. They are released in name order.
    """

    def __init__(self, spark: SparkSession, write_batches: Callable[[str], None]):
        self._spark = spark
        self._held = f"{create_scratch_dir(spark)}/held"
        write_batches(self._held)
        self.waiting = [
            name
            for name in Location(spark, self._held).names()
            if not name.startswith("_")
        ]
        self.inbox = create_scratch_dir(spark)

    @classmethod
    def of_rows(cls, df: DataFrame, batch_index: Column | None = None) -> Replay:
        """Create a replay ordered by a single-digit ``batch_index``. By default, rows are assigned round-robin."""
        batch_index = (
            monotonically_increasing_id() % NUM_ARRIVALS
            if batch_index is None
            else batch_index
        )
        return cls(
            df.sparkSession,
            df.withColumn("arrival", batch_index).write.partitionBy("arrival").parquet,
        )

    @classmethod
    def of_extracts(cls, extracts: DataFrame) -> Replay:
        """Create a replay that delivers complete extracts in chronological batches."""
        timestamps = extract_times(extracts)
        boundaries = {
            timestamps[len(timestamps) * i // NUM_ARRIVALS]
            for i in range(1, NUM_ARRIVALS)
            if timestamps
        }
        boundary_flags = (
            (col(EXTRACTED_AT) >= moment(boundary)).cast("int")
            for boundary in sorted(boundaries)
        )
        return cls.of_rows(extracts, sum(boundary_flags, lit(0)))

    def release_next(self) -> None:
        """Move the next pending batch, if any, into the inbox."""
        if self.waiting:
            batch_name = self.waiting.pop(0)
            Location(self._spark, f"{self._held}/{batch_name}").move_to(
                f"{self.inbox}/{batch_name}"
            )


def run_with_replays(
    job: Callable[..., DataFrame], spark: SparkSession, *replays: Replay
) -> DataFrame:
    """Restart ``job(spark, *inboxes, target)`` after each round of released batches and return the final table."""
    target = create_scratch_dir(spark)
    while True:
        for replay in replays:
            replay.release_next()
        result = job(spark, *(replay.inbox for replay in replays), target)
        if not any(replay.waiting for replay in replays):
            return result
