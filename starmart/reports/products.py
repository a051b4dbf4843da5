"""Market basket analysis. A basket is the set of distinct products in one order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from starmart.catalog import query
from starmart.operators.baskets import Baskets, deduplicate_basket_items
from starmart.operators.graph import basket_page_rank, connected_components
from starmart.operators.joins import skew_join
from starmart.sources.feeds import read_raw

MIN_SHARED_ORDERS = 2
MIN_LINK_PERCENT = 5
PAGE_RANK_ITERATIONS = 15
DAMPING = 0.85


@query
def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with confidence in both directions and lift.

    ``confidence_a`` is the share of orders containing ``product_a`` that also contain ``product_b``. Lift is the
    ratio of observed co-occurrences to those expected if the products were independent.
    """
    baskets = Baskets(
        read_raw(spark, data_dir, "order_items"), "order_id", "product_id"
    )
    return baskets.pairs(MIN_SHARED_ORDERS).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "shared AS n_orders",
        "shared / baskets_a AS confidence_a",
        "shared / baskets_b AS confidence_b",
        f"shared * {baskets.count}D / (DOUBLE(baskets_a) * baskets_b) AS lift",
    )


@query
def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families using the connected components of the co-purchase graph.

    Two products are linked if they share at least two orders and at least 5% of each product's orders. The family
    id is the smallest product id in the component. An unlinked product forms its own family.
    """
    items, baskets = deduplicate_basket_items(
        read_raw(spark, data_dir, "order_items"),
        "order_id",
        "product_id",
        MIN_SHARED_ORDERS,
    )
    is_edge = f"100 * shared >= {MIN_LINK_PERCENT} * greatest(baskets_a, baskets_b)"
    components = connected_components(
        baskets.pairs(MIN_SHARED_ORDERS).filter(is_edge)
    ).toDF("leader", "root")
    # Products with identical order sets are linked only if they have at least MIN_SHARED_ORDERS orders.
    family_id = f"IF(n_baskets >= {MIN_SHARED_ORDERS}, coalesce(root, leader), item) AS family_id"
    families = skew_join(items, components, "leader").selectExpr(
        "item AS product_id", family_id
    )
    return skew_join(
        families,
        families.groupBy("family_id").agg(expr("count(*) AS family_size")),
        "family_id",
    )


@query
def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's weighted PageRank and neighbour count in the co-purchase graph.

    Scores sum to 1. Products that are never bought with another product are omitted.
    """
    items, baskets = deduplicate_basket_items(
        read_raw(spark, data_dir, "order_items"), "order_id", "product_id"
    )
    ranked = basket_page_rank(baskets, PAGE_RANK_ITERATIONS, DAMPING).join(
        baskets.partner_counts(), "item"
    )
    products = skew_join(
        items, ranked.withColumnRenamed("item", "leader"), "leader", "inner"
    )
    return products.selectExpr(
        "item AS product_id", "n_partners AS n_neighbours", "score"
    )
