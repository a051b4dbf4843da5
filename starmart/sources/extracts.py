"""Daily extracts of recent orders. Each extract is identified by its ``extracted_at`` timestamp."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.dedup import get_unambiguous_rows
from starmart.sources.feeds import ORDER_COLUMNS, read_export
from starmart.sources.tables import partition_by_month

EXTRACTED_AT = "extracted_at"

# An extract covers the last few weeks of orders, so it affects only a few monthly partitions.
PURCHASE_MONTH_PARTITIONING = partition_by_month("order_purchase_timestamp")


def read_order_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "order_extracts").select(
        *ORDER_COLUMNS, EXTRACTED_AT
    )


def deduplicate_order_extracts(extracts: DataFrame) -> DataFrame:
    """Return one row per order and extract, dropping an order from any extract in which its rows conflict."""
    return get_unambiguous_rows(extracts, "order_id", within=[EXTRACTED_AT])


def extract_times(extracts: DataFrame) -> list[datetime]:
    """Return the distinct extract timestamps, oldest first."""
    return sorted(row[0] for row in extracts.select(EXTRACTED_AT).distinct().collect())
