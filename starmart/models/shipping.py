"""Shipping distances between the centroids of seller and customer postal areas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from starmart.functions.geo import haversine_km
from starmart.models.warehouse import Warehouse
from starmart.operators.joins import salted_join, skew_join
from starmart.operators.skew import broadcast_if_small


class ShippingEndpoints:
    """Shipment origin and destination lookups. Both are geocoded before the join to the much larger items table."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._centres = broadcast_if_small(warehouse.postal_centres())

    def destinations(
        self, order_columns: Sequence[str], customer_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return one row per order, with ``customer_lat`` and ``customer_lng``."""
        customers = self._located(
            self._warehouse.customers("customer_zip_code_prefix", *customer_columns),
            "customer",
        )
        orders = self._warehouse.orders("customer_id", *order_columns)
        return salted_join(
            orders, customers, "customer_id", sample=self._warehouse["stg_orders"]
        )

    def with_origin(
        self, shipments: DataFrame, seller_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``seller_lat`` and ``seller_lng`` by joining on each item's ``seller_id``."""
        sellers = self._located(
            self._warehouse.sellers("seller_zip_code_prefix", *seller_columns), "seller"
        )
        return salted_join(
            shipments, sellers, "seller_id", sample=self._warehouse["stg_order_items"]
        )

    def _located(self, df: DataFrame, entity: str) -> DataFrame:
        join_key = f"{entity}_zip_code_prefix"
        return skew_join(
            df, self._centres.toDF(join_key, f"{entity}_lat", f"{entity}_lng"), join_key
        )


def shipping_km() -> Column:
    """Return the seller-to-customer haversine distance, or null if either is unknown or has no postal centroid."""
    return haversine_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")
