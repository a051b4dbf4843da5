"""Product recommendations based only on purchase history (implicit feedback).

Products are grouped into clusters. A buyer's next purchase is modelled as a popularity-weighted draw from
one of the clusters they have bought from, or from the whole catalogue. All buyers therefore share the same
product ranking within a cluster, so a buyer's exact top-k products can be read from the top of a few
ranked lists. This avoids both a buyer-product cross join and pairwise product comparisons.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, monotonically_increasing_id

from starmart.catalog import query
from starmart.functions.dates import moment
from starmart.models.warehouse import Warehouse
from starmart.operators.joins import salted_join, skew_join, union_all
from starmart.operators.ranking import running_totals, top_per_group
from starmart.operators.skew import broadcast_if_small
from starmart.session import shuffle_partitions
from starmart.sources.scratch import materialize, materialize_with_metrics

TRAIN_CUTOFF = datetime(2024, 9, 1)
PROPAGATION_STEPS = 2

# Number of purchased products at which a buyer's history has the same weight as global popularity.
SMOOTHING_PURCHASES = 10

# ID of the ranked list containing all products. Each cluster uses the numeric ID of its seed product.
CATALOGUE_GROUP_ID = -1
PLACES_PER_PAGE = 1000

# To limit skew, a buyer's candidates are ranked in buckets, one for every this many purchased products.
PURCHASES_PER_PART = 10_000
CANDIDATES_PER_TASK = 1_000_000


def cluster_products(purchases: DataFrame) -> DataFrame:
    """Assign a cluster label (``taste``) to each ``product`` that shares a buyer with another product.

    Uses label propagation. Each product starts with its own label, so even small, isolated niches form clusters.
    In each iteration, a buyer takes the most common label among their products, and a product takes the most
    common label among its buyers. The votes expected by chance for a cluster of that size are subtracted so that
    the best sellers' cluster does not absorb all others. Ties go to the label of the more popular product.
    """
    edges, metrics = materialize_with_metrics(
        purchases.filter("n_bought > 1").select("buyer", "product"), n=count("*")
    )
    labels = edges.selectExpr("product", "product AS taste").distinct()
    for src_col, dst_col in [
        ("product", "buyer"),
        ("buyer", "product"),
    ] * PROPAGATION_STEPS:
        votes = materialize(
            salted_join(edges, labels, src_col).groupBy(dst_col, "taste").count()
        )
        label_shares = votes.groupBy("taste").agg(
            expr(f"sum(count) / {metrics['n']} AS share")
        )
        vote_totals = votes.groupBy(dst_col).agg(expr("sum(count) AS turnout"))
        best_label = expr(
            "min(struct(floor(share * turnout) - count, taste)).taste AS taste"
        )
        vote_stats = salted_join(
            skew_join(votes, label_shares, "taste"), vote_totals, dst_col, sample=votes
        )
        labels = vote_stats.groupBy(dst_col).agg(best_label)
    return labels


def _generate_candidates(
    buyer_lists: DataFrame, ranked_products: DataFrame
) -> DataFrame:
    """Expand each buyer-list row into the list's top ``depth`` entries, adding ``product`` and ``n_buyers``.

    Lists are joined as pages of entries, so rows are exploded per product only after the join.
    """
    page = expr(f"(place - 1) DIV {PLACES_PER_PAGE} AS page")
    pages = ranked_products.groupBy("list", page).agg(
        expr("sort_array(collect_list(struct(product, n_buyers))) AS entries")
    )
    required_pages = buyer_lists.selectExpr(
        "*", f"explode(sequence(0L, (depth - 1) DIV {PLACES_PER_PAGE})) AS page"
    )
    slice_expr = f"slice(entries, 1, INT(least(depth - page * {PLACES_PER_PAGE}, {PLACES_PER_PAGE}))) AS entries"
    joined = salted_join(required_pages, pages, ["list", "page"], "inner").selectExpr(
        *buyer_lists.columns, slice_expr
    )
    return joined.selectExpr(*buyer_lists.columns, "inline(entries)")


def _top_k_unpurchased(
    offers: DataFrame, purchases: DataFrame, k: int, num_partitions: int
) -> DataFrame:
    """Return each buyer's top ``k`` unpurchased candidates from ``offers``, with ``position_no`` and ``score``.

    A single shuffle is used to exclude purchased products, deduplicate candidates and rank the rest. It carries the
    score's two factors, which repeat and so compress well. Only buyers with multiple buckets are ranked a second time.
    """
    num_buckets = f"ceil(n_bought / {PURCHASES_PER_PART})"
    partition_cols = ["buyer", "parts", "part"]
    order_by = "score DESC, product"
    unpurchased = (
        union_all([offers, purchases])
        .selectExpr(
            "buyer",
            f"{num_buckets} AS parts",
            f"product % {num_buckets} AS part",
            "pull",
            "product",
            "n_buyers",
        )
        .repartition(num_partitions, *partition_cols)
        .groupBy(*partition_cols, "product")
        .agg(
            expr("max(pull * n_buyers) AS score"),
            expr("bool_or(pull IS NULL) AS owned"),
        )
        .filter("NOT owned")
    )
    top_k = materialize(
        top_per_group(unpurchased, partition_cols, order_by, k, "position_no").drop(
            "part", "owned"
        )
    )
    reranked = top_per_group(
        top_k.filter("parts > 1").drop("position_no"),
        ["buyer"],
        order_by,
        k,
        "position_no",
    )
    return top_k.filter("parts = 1").unionByName(reranked).drop("parts")


def recommend(interactions: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` highest-scoring unpurchased products for each buyer, with ``position_no`` and ``score``.

    To reduce shuffle size, intermediate steps identify buyers by a numeric key and products by popularity rank.

    Args:
        interactions: Non-null ``buyer`` and ``product_id`` pairs; duplicates are ignored.
    """
    pairs, pair_metrics = materialize_with_metrics(
        interactions.withColumnRenamed("buyer", "buyer_id").distinct(), n=count("*")
    )
    popularity = pairs.groupBy("product_id").agg(expr("count(*) AS n_buyers"))
    popularity = materialize(
        running_totals(popularity, [desc("n_buyers"), "product_id"], {"product": "1"})
    )
    product_lookup = popularity.select("product_id", "product")
    purchase_counts = pairs.groupBy("buyer_id").agg(expr("count(*) AS n_bought"))
    buyers = materialize(
        purchase_counts.withColumn("buyer", monotonically_increasing_id())
    )
    indexed_pairs = salted_join(pairs, buyers, "buyer_id").drop("buyer_id")
    purchases = materialize(
        salted_join(indexed_pairs, product_lookup, "product_id", sample=pairs).drop(
            "product_id"
        )
    )
    products = materialize(
        popularity.join(cluster_products(purchases), "product", "left")
    )

    list_id_expr = f"explode(array_compact(array({CATALOGUE_GROUP_ID}, taste))) AS list"
    entries = products.selectExpr("product", "n_buyers", list_id_expr)
    ranked_products = materialize(
        running_totals(entries, ["product"], {"place": "1"}, within=["list"])
    )
    list_sales = entries.groupBy("list").agg(expr("sum(n_buyers) AS list_sales"))

    buyer_list_counts = (
        skew_join(purchases, products.select("product", "taste"), "product")
        .selectExpr("buyer", "n_bought", list_id_expr)
        .groupBy("buyer", "n_bought", "list")
        .count()
    )
    cluster_affinity = f"IF(list = {CATALOGUE_GROUP_ID}, 0, count / list_sales)"
    popularity_prior = f"{SMOOTHING_PURCHASES / max(pair_metrics['n'], 1)!r}D"
    weight = f"({cluster_affinity} + {popularity_prior}) / (n_bought + {SMOOTHING_PURCHASES})"
    # Fetch one extra candidate per product already purchased from a list, so excluding those still leaves k.
    buyer_lists = skew_join(buyer_list_counts, broadcast_if_small(list_sales), "list")
    buyer_lists = buyer_lists.selectExpr(
        "buyer", "n_bought", "list", f"{weight} AS pull", f"count + {k} AS depth"
    )
    buyer_lists, candidate_metrics = materialize_with_metrics(
        buyer_lists, offers=F.sum("depth")
    )
    num_partitions = max(
        shuffle_partitions(interactions.sparkSession),
        (candidate_metrics["offers"] or 0) // CANDIDATES_PER_TASK,
    )
    top_k = _top_k_unpurchased(
        _generate_candidates(buyer_lists, ranked_products), purchases, k, num_partitions
    )
    recommendations = salted_join(top_k, product_lookup, "product").join(
        buyers, "buyer"
    )
    return recommendations.selectExpr(
        "buyer_id AS buyer", "position_no", "product_id", "score"
    )


@query
def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = TRAIN_CUTOFF,
    k: int = 10,
) -> DataFrame:
    """Recommend ``k`` unpurchased products for each buyer, based on purchases before ``train_before``."""
    warehouse = Warehouse.at(spark, data_dir)
    orders = warehouse.buyer_orders().filter(
        col("order_purchase_timestamp") < moment(train_before)
    )
    items = warehouse["stg_order_items"].filter("product_id IS NOT NULL")
    interactions = salted_join(items, orders, "order_id", "inner").selectExpr(
        "customer_unique_id AS buyer", "product_id"
    )
    return recommend(interactions, k).withColumnRenamed("buyer", "customer_unique_id")
