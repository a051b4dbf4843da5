"""Queries for individual models. :mod:`starmart.plans.refresh` builds all of them into a persistent target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.catalog import query
from starmart.models.warehouse import Warehouse
from starmart.operators.profile import profile_columns
from starmart.sources.scratch import create_scratch_dir
from starmart.sources.tables import Table


def publish_mart(
    spark: SparkSession, raw_location: str, name: str, target: str | None = None
) -> DataFrame:
    """Fully rebuild a mart at ``<target>/marts/<name>`` and read it back. The default target is a scratch directory."""
    table = Table(spark, f"{target or create_scratch_dir(spark)}/marts/{name}")
    table.replace(Warehouse.at(spark, raw_location)[name])
    return table.read()


@query
def staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the nine staging views and count the rows, nulls and distinct values of every column."""
    views = Warehouse.at(spark, data_dir).publish_staging_views()
    return profile_columns(views).withColumnRenamed("table_name", "view_name")


@query
def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with their delivery time in days and a late-delivery flag."""
    return Warehouse.at(spark, data_dir)["stg_orders"]


@query
def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with their buyer id and address."""
    return Warehouse.at(spark, data_dir)["stg_customers"]


@query
def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold with their total value (price plus freight)."""
    return Warehouse.at(spark, data_dir)["stg_order_items"]


@query
def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with the misspelled source column names corrected."""
    return Warehouse.at(spark, data_dir)["stg_products"]


@query
def stg_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers with their address."""
    return Warehouse.at(spark, data_dir)["stg_sellers"]


@query
def stg_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with their type, installments and value."""
    return Warehouse.at(spark, data_dir)["stg_order_payments"]


@query
def stg_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with their full text and a negative-review flag."""
    return Warehouse.at(spark, data_dir)["stg_order_reviews"]


@query
def stg_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return geolocation points with exact duplicates removed."""
    return Warehouse.at(spark, data_dir)["stg_geolocation"]


@query
def stg_product_category_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category translations with canonical column names."""
    return Warehouse.at(spark, data_dir)["stg_product_category_translation"]


@query
def fct_pedidos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the item fact: every unit sold with its order's date, status and delivery measures.

    Nothing is filtered. Items with no matching order are kept, and a duplicate order id in the source
    duplicates that order's items.
    """
    return publish_mart(spark, data_dir, "fct_pedidos")


@query
def fct_pagamentos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the payment fact: every payment with its order's date.

    It is separate from the item fact to avoid counting an order's payments once per item.
    """
    return publish_mart(spark, data_dir, "fct_pagamentos")


@query
def dim_clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension.

    The grain is one row per customer id, so a returning buyer has multiple rows.
    """
    return publish_mart(spark, data_dir, "dim_clientes")


@query
def dim_vendedores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seller dimension."""
    return publish_mart(spark, data_dir, "dim_vendedores")


@query
def dim_produtos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the product dimension with English category names.

    An untranslated category keeps its original name. A category with two translations duplicates its products,
    which is left for the data quality checks to detect.
    """
    return publish_mart(spark, data_dir, "dim_produtos")


@query
def dim_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the calendar dimension, which spans all purchase dates without gaps."""
    return publish_mart(spark, data_dir, "dim_data")


@query
def dim_geolocalizacao(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the postal dimension: each prefix's mean coordinates and most frequent city and state.

    Joining to the raw points would cause fan-out. Duplicate points count once, and a null prefix forms its own
    group.
    """
    return publish_mart(spark, data_dir, "dim_geolocalizacao")
