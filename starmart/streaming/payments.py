"""Build the payment fact table from payment and order streams, handling late and out-of-order data.

A stream-stream outer join requires a watermark, which would drop late rows, and cannot retract a payment already
emitted as unmatched. Instead, both sides are stored in a state table and joined incrementally in each micro-batch.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when

from starmart.catalog import query
from starmart.models.marts import payment_fact
from starmart.operators.joins import skew_join, union_all
from starmart.operators.skew import (
    hint_by_size,
    select_keys_with_join_hint,
    estimate_row_bytes,
)
from starmart.session import run_concurrently
from starmart.sources.feeds import FEEDS, read_raw
from starmart.sources.scratch import materialize_with_metrics
from starmart.sources.tables import Partitioning, Table, partition_by_month
from starmart.streaming.replay import Replay, run_with_replays
from starmart.streaming.runner import is_batch_committed, read_inbox, run_stream

FACT_SCHEMA = """
    order_id string, payment_sequential bigint, payment_type string,
    payment_installments bigint, order_date date, payment_value double
"""

ORDER_DATE_COLUMNS = ["order_id", "order_purchase_timestamp"]

# Compact this many batches into each partition, so that a long-running stream does not accumulate small files.
BATCHES_PER_PARTITION = 8


class StreamedPaymentFact:
    """The payment fact table, partitioned by month, and a state table of all payment and order rows received."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = Table(
            spark, location, ["order_id"], partition_by_month("order_date")
        )
        batch_partitioning = Partitioning(
            f"STRING(batch_id DIV {BATCHES_PER_PARTITION})"
        )
        self._seen = Table(spark, f"{location}/seen", partitioning=batch_partitioning)

    def add_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Insert new payments joined to the orders received so far, and rebuild the fact rows of this batch's orders."""
        if is_batch_committed(self.table, batch_id):
            return
        if not is_batch_committed(self._seen, batch_id):
            new_rows = batch.withColumn("batch_id", lit(batch_id).cast("long"))
            partition_rows = self._seen.read(
                new_rows.schema.toDDL(), [str(batch_id // BATCHES_PER_PARTITION)]
            )
            self._seen.replace_partitions(
                partition_rows.union(new_rows), batch_id=batch_id
            )

        is_new_order = expr(
            f"batch_id = {batch_id} AND NOT is_payment AND order_id IS NOT NULL"
        )
        id_bytes = F.sum(
            when(is_new_order, estimate_row_bytes(batch.select("order_id")))
        )
        related, metrics = materialize_with_metrics(
            self.related_rows(batch_id), id_bytes=id_bytes
        )
        new_order_ids = hint_by_size(
            related.filter(is_new_order).select("order_id"), metrics["id_bytes"]
        )
        payments = related.filter("is_payment")
        to_reprocess = skew_join(
            payments.filter(f"batch_id < {batch_id}"),
            new_order_ids,
            "order_id",
            "left_semi",
        )
        to_merge = payments.filter(f"batch_id = {batch_id}").union(to_reprocess)
        self.table.merge(
            payment_fact(to_merge, related.filter("NOT is_payment")),
            new_order_ids,
            batch_id=batch_id,
        )

    def related_rows(self, batch_id: int) -> DataFrame:
        """Return a batch's rows plus earlier rows with the same order IDs.

        The IDs are broadcast to avoid a shuffle unless their estimated size is too large.
        """
        batch = self._seen.read(
            partitions=[str(batch_id // BATCHES_PER_PARTITION)]
        ).filter(f"batch_id = {batch_id}")
        history = self._seen.read().filter(f"batch_id < {batch_id}")
        return batch.union(
            skew_join(
                history,
                select_keys_with_join_hint(batch, "order_id"),
                "order_id",
                "left_semi",
            )
        )


def keep_payment_fact(
    spark: SparkSession,
    payments_inbox: str,
    orders_inbox: str,
    target: str,
    poll_interval: str | None = None,
) -> DataFrame:
    """Incrementally update and return the payment fact in ``target``, matching a full rebuild of all data received."""
    fact = StreamedPaymentFact(spark, target)
    streams = [
        read_inbox(spark, payments_inbox, FEEDS["order_payments"].ddl).selectExpr(
            "*", "true AS is_payment"
        ),
        read_inbox(spark, orders_inbox, FEEDS["orders"].ddl).selectExpr(
            *ORDER_DATE_COLUMNS, "false AS is_payment"
        ),
    ]
    run_stream(union_all(streams), target, fact.add_batch, poll_interval)
    return fact.table.read(if_absent=FACT_SCHEMA)


@query
def stream_fct_pagamentos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay payments and orders as two streams into the payment fact table.

    The result matches the batch fact table regardless of whether a payment or its order arrives first.
    """
    replay_factories = [
        partial(Replay.of_rows, read_raw(spark, data_dir, feed))
        for feed in ("order_payments", "orders")
    ]
    return run_with_replays(
        keep_payment_fact, spark, *run_concurrently(spark, replay_factories)
    )
