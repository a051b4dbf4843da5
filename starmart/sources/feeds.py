"""Schemas of the nine marketplace feeds, and readers for their raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.csv_format import CsvFormat
from starmart.sources.filesystem import Location
from starmart.sources.tables import Table

LOADED_AT = "_loaded_at"

# Column names and types as the source system exports them, including its spelling of "lenght".
FEEDS = {
    "orders": CsvFormat(
        {
            "order_id": "string",
            "customer_id": "string",
            "order_status": "string",
            "order_purchase_timestamp": "timestamp",
            "order_approved_at": "timestamp",
            "order_delivered_carrier_date": "timestamp",
            "order_delivered_customer_date": "timestamp",
            "order_estimated_delivery_date": "timestamp",
        }
    ),
    "customers": CsvFormat(
        {
            "customer_id": "string",
            "customer_unique_id": "string",
            "customer_zip_code_prefix": "bigint",
            "customer_city": "string",
            "customer_state": "string",
        }
    ),
    "order_items": CsvFormat(
        {
            "order_id": "string",
            "order_item_id": "bigint",
            "product_id": "string",
            "seller_id": "string",
            "shipping_limit_date": "timestamp",
            "price": "double",
            "freight_value": "double",
        }
    ),
    "products": CsvFormat(
        {
            "product_id": "string",
            "product_category_name": "string",
            "product_name_lenght": "bigint",
            "product_description_lenght": "bigint",
            "product_photos_qty": "bigint",
            "product_weight_g": "double",
            "product_length_cm": "bigint",
            "product_height_cm": "bigint",
            "product_width_cm": "bigint",
        }
    ),
    "sellers": CsvFormat(
        {
            "seller_id": "string",
            "seller_zip_code_prefix": "bigint",
            "seller_city": "string",
            "seller_state": "string",
        }
    ),
    "order_payments": CsvFormat(
        {
            "order_id": "string",
            "payment_sequential": "bigint",
            "payment_type": "string",
            "payment_installments": "bigint",
            "payment_value": "double",
        }
    ),
    "order_reviews": CsvFormat(
        {
            "review_id": "string",
            "order_id": "string",
            "review_score": "bigint",
            "review_comment_title": "string",
            "review_comment_message": "string",
            "review_creation_date": "timestamp",
            "review_answer_timestamp": "timestamp",
        },
        record_start="[0-9a-f]{32},",
    ),
    "geolocation": CsvFormat(
        {
            "geolocation_zip_code_prefix": "bigint",
            "geolocation_lat": "double",
            "geolocation_lng": "double",
            "geolocation_city": "string",
            "geolocation_state": "string",
        }
    ),
    "product_category_translation": CsvFormat.positional(2),
}

ORDER_COLUMNS = FEEDS["orders"].names


def export_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in a directory of Parquet exports."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a directory of Parquet exports."""
    return spark.read.parquet(export_path(data_dir, name))


def read_raw(spark: SparkSession, location: str, feed: str) -> DataFrame:
    """Read a feed's raw table from its ``raw_<feed>.parquet`` export, falling back to an ingested namespace."""
    if Location(spark, export_path(location, f"raw_{feed}")).exists():
        return read_export(spark, location, f"raw_{feed}")
    return Table(spark, f"{location}/{feed}").read()
