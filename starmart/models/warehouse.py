"""Access to warehouse models by name, plus the lookups shared by reports."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.numbers import is_finite
from starmart.models.marts import MARTS, POSTAL_MEANS
from starmart.models.staging import STAGING_VIEWS
from starmart.operators.dedup import deduplicate_by_key
from starmart.operators.frequent import group_mean
from starmart.operators.joins import salted_join, skew_join
from starmart.operators.skew import broadcast_if_small, is_small_input
from starmart.session import run_concurrently
from starmart.sources.feeds import read_raw
from starmart.sources.scratch import materialize


class Warehouse(Mapping[str, DataFrame]):
    """The staging views and marts over one set of raw tables, as lazy DataFrames: ``warehouse["fct_pedidos"]``.

    The models retain duplicate ids so the data tests can detect them. To avoid join fan-out in reports,
    :meth:`orders`, :meth:`customers`, :meth:`sellers` and :meth:`products` deduplicate by id, returning the id
    and the requested columns from the row that sorts first for each non-null id.
    """

    def __init__(self, spark: SparkSession, raw: Callable[[str], DataFrame]):
        self.spark = spark
        self.raw = cache(raw)
        self._models: dict[str, DataFrame] = {}

    @classmethod
    def at(cls, spark: SparkSession, raw_location: str) -> Warehouse:
        """Create a warehouse from a directory of ``raw_<feed>.parquet`` exports or a namespace loaded by ingestion."""
        return cls(spark, partial(read_raw, spark, raw_location))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._models:
            self._models[name] = self._build(name)
        return self._models[name]

    def __iter__(self) -> Iterator[str]:
        return iter([*STAGING_VIEWS, *MARTS])

    def __len__(self) -> int:
        return len(STAGING_VIEWS) + len(MARTS)

    def orders(self, *columns: str) -> DataFrame:
        """Return one row per ``order_id``."""
        return deduplicate_by_key(self["stg_orders"], "order_id", columns)

    def customers(self, *columns: str) -> DataFrame:
        """Return one row per ``customer_id``."""
        return deduplicate_by_key(self["dim_clientes"], "customer_id", columns)

    def sellers(self, *columns: str) -> DataFrame:
        """Return one row per ``seller_id``."""
        return deduplicate_by_key(self["dim_vendedores"], "seller_id", columns)

    def products(self, *columns: str) -> DataFrame:
        """Return one row per ``product_id``."""
        return deduplicate_by_key(self["dim_produtos"], "product_id", columns)

    def product_categories(self) -> DataFrame:
        """Return each ``product_id`` with its English ``category``."""
        return self.products("product_category_name_english").toDF(
            "product_id", "category"
        )

    def orders_with_customer(
        self, order_columns: Sequence[str], customer_columns: Sequence[str]
    ) -> DataFrame:
        """Return one row per order with its customer columns, which are null if no customer matches."""
        orders = self.orders("customer_id", *order_columns)
        customers = self.customers(*customer_columns)
        return salted_join(orders, customers, "customer_id", sample=self["stg_orders"])

    def buyer_orders(self, *customer_columns: str) -> DataFrame:
        """Return orders whose purchase timestamp and buyer id (``customer_unique_id``) are both non-null."""
        orders = self.orders_with_customer(
            ["order_purchase_timestamp"], ["customer_unique_id", *customer_columns]
        )
        return orders.filter(
            "order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL"
        )

    def postal_centres(self) -> DataFrame:
        """Return the mean ``latitude`` and ``longitude`` of each non-null ``zip_code_prefix`` where both are finite."""
        points = self["stg_geolocation"].withColumnRenamed(
            "geolocation_zip_code_prefix", "zip_code_prefix"
        )
        centroids = group_mean(
            points.filter("zip_code_prefix IS NOT NULL"),
            ["zip_code_prefix"],
            POSTAL_MEANS,
        )
        return centroids.filter(is_finite("latitude") & is_finite("longitude"))

    def fact_rows(self, fact: str, lines: DataFrame | str) -> DataFrame:
        """Build fact rows for a small subset of staged items or payments, given as a DataFrame or a SQL predicate.

        Only the matching orders are joined, whereas filtering the full fact would still shuffle all orders.
        """
        build, views = MARTS[fact]
        lines = self[views[0]].filter(lines) if isinstance(lines, str) else lines
        orders = self[views[1]]
        if not is_small_input(orders):
            lines = materialize(lines)
            order_ids = broadcast_if_small(lines.select("order_id").distinct())
            orders = materialize(skew_join(orders, order_ids, "order_id", "left_semi"))
        return build(lines, orders)

    def publish_staging_views(self) -> dict[str, DataFrame]:
        """Register the nine staging models as temporary views, which store no data, and return them by name."""

        def register_view(name: str) -> tuple[str, DataFrame]:
            self[name].createOrReplaceTempView(name)
            return name, self.spark.table(name)

        return dict(
            run_concurrently(
                self.spark, (partial(register_view, name) for name in STAGING_VIEWS)
            )
        )

    def _build(self, name: str) -> DataFrame:
        if name in STAGING_VIEWS:
            return STAGING_VIEWS[name](self.raw(name.removeprefix("stg_")))
        build, inputs = MARTS[name]
        return build(*(self[view] for view in inputs))
