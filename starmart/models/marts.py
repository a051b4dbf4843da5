"""Functions that build the star schema from the staging views.

Items and payments are separate facts, because joining them would count a payment once per item. Keys are
tested after the build rather than enforced: nothing is filtered, and duplicate lookup keys cause join fan-out.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmart.functions import dates, rules
from starmart.operators.calendar import date_bounds, date_spine
from starmart.operators.frequent import most_frequent
from starmart.operators.joins import many_to_many_left_join, skew_join
from starmart.sources.feeds import FEEDS

# Order columns denormalized into the item fact, followed by the fact's full column list.
ORDER_ATTRIBUTES = [
    "customer_id",
    "order_date",
    "order_status",
    "delivery_days",
    "is_late_delivery",
]
ITEM_FACT_COLUMNS = [
    *("order_id", "order_item_id", "product_id", "seller_id"),
    *ORDER_ATTRIBUTES,
    *("price", "freight_value", "total_item_value"),
]

POSTAL_MEANS = {"latitude": "geolocation_lat", "longitude": "geolocation_lng"}


def select_order_attributes(orders: DataFrame) -> DataFrame:
    """Select the staged order attributes used by the item fact."""
    orders_with_date = orders.withColumn(
        "order_date", dates.day_of("order_purchase_timestamp")
    )
    return orders_with_date.select("order_id", *ORDER_ATTRIBUTES)


def item_fact(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per unit sold. All order attributes, including the late flag, are null if no order matches."""
    return many_to_many_left_join(
        items, select_order_attributes(orders), "order_id"
    ).select(ITEM_FACT_COLUMNS)


def payment_fact(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per payment, with its order's purchase date."""
    order_dates = orders.select(
        "order_id", dates.day_of("order_purchase_timestamp").alias("order_date")
    )
    return many_to_many_left_join(payments, order_dates, "order_id").select(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "order_date",
        "payment_value",
    )


def customer_dimension(customers: DataFrame) -> DataFrame:
    """Return all customers. A ``customer_id`` is issued per order; ``customer_unique_id`` identifies the buyer."""
    return customers.select(FEEDS["customers"].names)


def seller_dimension(sellers: DataFrame) -> DataFrame:
    """Return all sellers, including those with no sales."""
    return sellers.select(FEEDS["sellers"].names)


def product_dimension(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Return products with their English category name, falling back to the original name if untranslated."""
    product_id, category, *measures = products.columns
    english_category = expr(rules.ENGLISH_CATEGORY).alias(
        "product_category_name_english"
    )
    return skew_join(products, translations, category).select(
        product_id, category, english_category, *measures
    )


def calendar_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per day from the first purchase date to the last."""
    return date_spine(date_bounds(orders, "order_purchase_timestamp")).withColumns(
        {
            **dates.date_parts("date_day", "year", "month", "day", "quarter"),
            "day_of_week": dates.day_of_week("date_day"),
            **dates.date_names("date_day"),
            "is_weekend": dates.is_weekend("date_day"),
        }
    )


def postal_dimension(points: DataFrame) -> DataFrame:
    """Return one row per postal prefix to avoid join fan-out. The city and state modes are computed independently."""
    return most_frequent(
        points.withColumnRenamed("geolocation_zip_code_prefix", "zip_code_prefix"),
        ["zip_code_prefix"],
        modes={"city": "geolocation_city", "state": "geolocation_state"},
        means=POSTAL_MEANS,
    )


class Mart(NamedTuple):
    """A mart table's build function and its input staging views, with the primary input first."""

    build: Callable[..., DataFrame]
    inputs: list[str]


MARTS = {
    "fct_pedidos": Mart(item_fact, ["stg_order_items", "stg_orders"]),
    "fct_pagamentos": Mart(payment_fact, ["stg_order_payments", "stg_orders"]),
    "dim_clientes": Mart(customer_dimension, ["stg_customers"]),
    "dim_vendedores": Mart(seller_dimension, ["stg_sellers"]),
    "dim_produtos": Mart(
        product_dimension, ["stg_products", "stg_product_category_translation"]
    ),
    "dim_data": Mart(calendar_dimension, ["stg_orders"]),
    "dim_geolocalizacao": Mart(postal_dimension, ["stg_geolocation"]),
}
