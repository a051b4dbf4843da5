"""Connected components and PageRank. Iterations are materialized to shared storage to keep query plans small."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from starmart.operators.baskets import Baskets
from starmart.operators.joins import salted_join, skew_join
from starmart.sources.scratch import materialize, materialize_with_metrics

CHECKPOINT_INTERVAL = 3
FLOWS_PER_TASK = 250_000

# The flows of a hot key (a best seller or a bulk order) are split across tasks in salt buckets of about this size.
FLOWS_PER_PIECE = 25_000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``a``-``b`` to its ``root``, the smallest node in its component. Roots are omitted.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which shorten chains geometrically.
    Each step is a min aggregation and a join, so no node's adjacency list is ever collected in one task.
    """
    edges = materialize(
        input_edges.filter("a != b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS root"
        )
    )
    while not _are_stars(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(expr("min(root) AS smallest"))
        .withColumnRenamed("node", "root")
    )
    return skew_join(edges, min_neighbours, "root").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(expr("min(root) AS smallest"))
    joined = skew_join(edges, min_neighbours, "node")
    return joined.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Return whether every component is a star, meaning each non-root node has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(has_root) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )


def basket_page_rank(baskets: Baskets, iterations: int, damping: float) -> DataFrame:
    """Return the PageRank ``score`` of each ``item`` that shares a basket, weighting edges by shared basket count.

    Item-to-item edges are never enumerated. Scores flow from items to baskets and back to all their members, which
    is linear in the number of memberships regardless of basket size. This also sends each item its own contribution
    once per basket, so every item has a virtual basket with a negative ID that subtracts it again.
    Merged duplicates have the same score, so their representative contributes for all of them.

    The flows are partitioned once by item and once by basket, so an iteration shuffles only the contributions.
    """
    members = baskets.members.filter("load > 1")
    items = members.groupBy("item", "twins").agg(
        expr("count(*) AS n_baskets"), expr("sum(load - 1) AS weight")
    )
    items = items.selectExpr("*", f"ceil(n_baskets / {FLOWS_PER_PIECE}) AS item_pieces")
    items, metrics = materialize_with_metrics(
        items, n=F.sum("twins"), flows=expr("sum(n_baskets + 1)")
    )
    shared = salted_join(members, items.drop("twins"), "item").selectExpr(
        "item",
        "item_pieces",
        "basket",
        f"ceil(size / {FLOWS_PER_PIECE})",
        "twins / weight",
        "1D",
    )
    virtual = items.selectExpr(
        "item", "item_pieces", "-1 - item", "1L", "1 / weight", "DOUBLE(-n_baskets)"
    )
    flows = materialize(
        shared.union(virtual).toDF(
            "item", "item_pieces", "basket", "basket_pieces", "offer", "intake"
        )
    )

    num_partitions = 2 + (metrics["flows"] or 0) // FLOWS_PER_TASK
    has_hot_baskets = baskets.largest > FLOWS_PER_PIECE
    item_keys = ["item", "piece"]
    basket_keys = ["basket", "piece"] if has_hot_baskets else ["basket"]
    outflows = flows.selectExpr(
        "* EXCEPT (item_pieces, intake)", "pmod(xxhash64(basket), item_pieces) AS piece"
    )
    inflows = flows.selectExpr(
        "* EXCEPT (basket_pieces, offer)",
        "pmod(xxhash64(item), basket_pieces) AS piece",
    )
    outflows = outflows.repartition(num_partitions, *item_keys)
    inflows = inflows.repartition(num_partitions, *basket_keys)

    initial_score = 1 / (metrics["n"] or 1)
    scores = items.select("item", "item_pieces", lit(initial_score).alias("score"))
    total = expr("sum(amount) AS pool")
    new_score = (
        (1 - damping) * initial_score + damping * expr("sum(intake * pool)")
    ).alias("score")
    with _cached(outflows), _cached(inflows):
        for iteration in range(1, iterations + 1):
            contribs = outflows.join(
                _replicate_totals(scores, "item", num_partitions).hint("shuffle_hash"),
                item_keys,
            )
            contribs = contribs.selectExpr(
                "basket", "basket_pieces", "offer * score AS amount"
            )
            if has_hot_baskets:
                totals = _replicate_totals(
                    contribs.groupBy("basket", "basket_pieces").agg(total),
                    "basket",
                    num_partitions,
                )
            else:
                totals = (
                    contribs.repartition(num_partitions, "basket")
                    .groupBy("basket")
                    .agg(total)
                )
            scores = (
                inflows.join(totals.hint("shuffle_hash"), basket_keys)
                .groupBy("item", "item_pieces")
                .agg(new_score)
            )
            if iteration % CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores)
    return baskets.named(scores.select("item", "score"))


def _replicate_totals(totals: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Replicate the total of each ``key`` to all its salt buckets (``piece``), co-partitioned with its flows."""
    replicated = totals.selectExpr(
        f"* EXCEPT ({key}_pieces)", f"explode(sequence(0L, {key}_pieces - 1)) AS piece"
    )
    return replicated.repartition(num_partitions, key, "piece")


@contextmanager
def _cached(rows: DataFrame) -> Iterator[None]:
    """Eagerly cache ``rows`` within the context. Joins reuse a cache's partitioning only once it is materialized."""
    rows.persist()
    try:
        rows.count()
        yield
    finally:
        rows.unpersist()
