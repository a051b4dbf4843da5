"""Shared streaming utilities: file ingestion, checkpointing and exactly-once batch processing.

Producers move complete directories of Parquet files into an inbox, so all files of a delivery or extract
appear together. Each job stores its checkpoint next to its target table; the two must be kept together.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart.session import session_settings
from starmart.sources.scratch import scratch_scope
from starmart.sources.tables import Table

# Use RocksDB because state never expires and may outgrow the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# With the default maxFileAge, Spark would skip files moved in more than a week after they were written.
INBOX_OPTIONS = {"maxFileAge": "36500d"}


def read_inbox(spark: SparkSession, inbox: str, schema: str) -> DataFrame:
    """Read the Parquet files under ``inbox`` as a stream. Each micro-batch includes all new files."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **INBOX_OPTIONS)
        .parquet(inbox)
    )


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the batch is already committed to ``table``. Spark may redeliver a batch after a restart."""
    return table.notes().get("batch_id", -1) >= batch_id


def run_stream(
    stream: DataFrame,
    target: str,
    on_batch: Callable[[DataFrame, int], None],
    poll_interval: str | None = None,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
) -> None:
    """Call ``on_batch`` for each new micro-batch, resuming from the checkpoint in ``target``.

    Returns once all available data is processed, or keeps running if given a ``poll_interval`` such as ``"1 minute"``.
    The streaming query retains ``settings`` in its cloned session.
    """
    writer = stream.writeStream.foreachBatch(scratch_scope()(on_batch)).outputMode(
        output_mode
    )
    writer = (
        writer.trigger(processingTime=poll_interval)
        if poll_interval
        else writer.trigger(availableNow=True)
    )
    with session_settings(stream.sparkSession, settings or {}):
        query = writer.start(checkpointLocation=f"{target}/progress")
    query.awaitTermination()


def upsert_aggregate(
    aggregate: DataFrame,
    table: Table,
    poll_interval: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Upsert a streaming aggregate into a keyed table, writing only the groups updated by each micro-batch.

    ``state_partitions`` is fixed on the first run and defaults to the session's shuffle partition count.
    Each partition opens and commits a state store in every micro-batch, however few rows it receives.
    """

    def upsert(updates: DataFrame, batch_id: int) -> None:
        # A replayed batch must be recomputed so that its state is saved; the merge is idempotent.
        table.merge(updates, batch_id=batch_id)

    settings = {
        name: table.spark.conf.get(name, default)
        for name, default in STATE_DEFAULTS.items()
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    run_stream(aggregate, table.location, upsert, poll_interval, "update", settings)
    return table.read(if_absent=aggregate.schema.toDDL())
