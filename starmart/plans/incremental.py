"""Incremental updates of the current orders and item fact tables from extracts.

Both tables are partitioned by purchase month. A merge rewrites only the partitions that contain the extract's orders;
from the others it reads only the IDs, to find orders whose date has changed. Each commit records the extract's time,
so both jobs can be safely rerun with all extracts after an interruption.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from starmart.catalog import query
from starmart.functions.dates import moment
from starmart.models.marts import (
    ITEM_FACT_COLUMNS,
    ORDER_ATTRIBUTES,
    select_order_attributes,
)
from starmart.models.staging import stage_order_items, stage_orders
from starmart.operators.dedup import get_unambiguous_rows
from starmart.operators.joins import salted_join, skew_join
from starmart.operators.ranking import top_per_group
from starmart.operators.skew import hint_by_size
from starmart.plans.screening import (
    ValidatedExtracts,
    StaleRunError,
    pending_extracts,
    quarantine_table,
)
from starmart.sources.extracts import PURCHASE_MONTH_PARTITIONING, read_order_extracts
from starmart.sources.feeds import ORDER_COLUMNS, read_raw
from starmart.sources.scratch import create_scratch_dir, scratch_scope
from starmart.sources.tables import Table, partition_by_month


class CurrentOrders:
    """A table with each order's row from its latest extract. Extracts may arrive out of order."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = Table(spark, location, ["order_id"], PURCHASE_MONTH_PARTITIONING)
        self.quarantine = quarantine_table(spark, location)

    @scratch_scope()
    def start(self, orders: DataFrame) -> None:
        """Run the initial load from a full export, unless the table already exists."""
        if not self.table.exists():
            validated = ValidatedExtracts.of_one(
                orders.select(ORDER_COLUMNS), "order_id", None
            )
            validated.fill_quarantine(self.quarantine)
            self.table.replace(
                validated.extracts[0].rows.withColumn("last_extracted_at", moment(None))
            )

    @scratch_scope()
    def merge(self, extracts: DataFrame) -> None:
        """Upsert the orders of each new extract, except those already loaded from a later extract."""
        validated = ValidatedExtracts(
            pending_extracts(extracts, self.table),
            "order_id",
            PURCHASE_MONTH_PARTITIONING,
        )
        validated.fill_quarantine(self.quarantine)
        for extract in validated.extracts:
            updates = extract.rows.withColumn("last_extracted_at", moment(extract.time))
            affected_partitions = extract.touched(self.table)
            candidates = self.table.read(
                updates.schema.toDDL(), affected_partitions
            ).union(updates)
            latest = top_per_group(
                candidates, ["order_id"], "last_extracted_at DESC NULLS LAST", 1
            )
            self.table.replace_partitions(
                latest.select(updates.columns),
                affected_partitions,
                run_time=extract.time.isoformat(),
            )


class IncrementalItemFact:
    """A fact table with one row per source item row, whose order attributes are updated from extracts in time order."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = Table(
            spark, location, ["order_id"], partition_by_month("order_date")
        )

    def start(self, items: DataFrame, orders: DataFrame) -> None:
        """Run the initial load from the raw tables, unless the fact table already exists."""
        if not self.table.exists():
            attributes = select_order_attributes(
                stage_orders(
                    get_unambiguous_rows(orders.select(ORDER_COLUMNS), "order_id")
                )
            )
            self.table.replace(
                salted_join(stage_order_items(items), attributes, "order_id").select(
                    ITEM_FACT_COLUMNS
                )
            )

    @scratch_scope()
    def merge(self, extracts: DataFrame) -> None:
        """Update items with the changed or late-arriving order attributes from each new extract."""
        update_exprs = {
            name: expr(f"IF(latest IS NULL, {name}, latest.{name})")
            for name in ORDER_ATTRIBUTES
        }
        for extract in ValidatedExtracts(
            pending_extracts(extracts, self.table),
            "order_id",
            PURCHASE_MONTH_PARTITIONING,
        ).extracts:
            if extract.time.isoformat() < self.table.notes().get("run_time", ""):
                raise StaleRunError(
                    f"{self.table.location} already holds a later extract than {extract.time}"
                )
            orders = select_order_attributes(stage_orders(extract.rows))
            affected_partitions = extract.touched(self.table)
            latest = orders.select(
                "order_id", struct(*ORDER_ATTRIBUTES).alias("latest")
            )
            existing = self.table.read(partitions=affected_partitions)
            joined = skew_join(
                existing, hint_by_size(latest, extract.usable_bytes), "order_id"
            )
            updated_items = joined.withColumns(update_exprs).drop("latest")
            self.table.replace_partitions(
                updated_items, affected_partitions, run_time=extract.time.isoformat()
            )


@query
def orders_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain a current orders table by loading the raw orders and upserting each daily extract.

    An order's latest row overwrites every column, and nothing is deleted. ``last_extracted_at`` is null for an
    order that has not appeared in any extract.
    """
    orders = CurrentOrders(spark, target or create_scratch_dir(spark))
    orders.start(read_raw(spark, data_dir, "orders"))
    orders.merge(read_order_extracts(spark, data_dir))
    return orders.table.read()


@query
def fct_pedidos_incremental(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the item fact table incrementally as orders change or arrive late.

    There is exactly one row per source item row, and the table matches a full rebuild from the current orders.
    """
    fact = IncrementalItemFact(spark, target or create_scratch_dir(spark))
    fact.start(
        read_raw(spark, data_dir, "order_items"), read_raw(spark, data_dir, "orders")
    )
    fact.merge(read_order_extracts(spark, data_dir))
    return fact.table.read()
