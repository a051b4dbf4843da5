"""Brute-force Python reference implementations of operators that SQL cannot express. For small inputs only."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import permutations
from statistics import fmean


def count_shared_baskets(basket_items: Iterable[tuple]) -> Counter:
    """Count the baskets in which each ordered pair of distinct items co-occurs."""
    baskets = defaultdict(set)
    for basket, item in basket_items:
        if basket is not None and item is not None:
            baskets[basket].add(item)
    return Counter(
        pair for items in baskets.values() for pair in permutations(items, 2)
    )


def smallest_relatives(nodes: Iterable, edges: Sequence[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def page_rank(edge_weights: Counter, iterations: int, damping: float) -> dict:
    """Compute PageRank scores from weighted directed edges."""
    out_weights = Counter()
    for (src, _), weight in edge_weights.items():
        out_weights[src] += weight
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(iterations):
        contributions = Counter()
        for (src, dst), weight in edge_weights.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: (1 - damping) / len(out_weights) + damping * contributions[node]
            for node in out_weights
        }
    return scores


def k_means(
    points: Sequence[tuple], centroids: Sequence[tuple], iterations: int
) -> list[tuple]:
    """Run k-means and return each final centroid with its cluster size from the last assignment step."""
    for _ in range(iterations):
        clusters = [[] for _ in centroids]
        for x, y in points:
            distances = [(x - cx) ** 2 + (y - cy) ** 2 for cx, cy in centroids]
            clusters[distances.index(min(distances))].append((x, y))
        means = [tuple(map(fmean, zip(*cluster, strict=True))) for cluster in clusters]
        centroids = [
            mean or centroid for mean, centroid in zip(means, centroids, strict=True)
        ]
    return [
        (*centroid, len(cluster))
        for centroid, cluster in zip(centroids, clusters, strict=True)
    ]


def great_circle_km(a: Sequence[float], b: Sequence[float]) -> float:
    """Return the haversine distance in kilometres between two (latitude, longitude) points."""
    lat_a, lng_a, lat_b, lng_b = map(math.radians, (*a, *b))
    lng_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lng_b - lng_a) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(math.sqrt(min(1, math.sin((lat_b - lat_a) / 2) ** 2 + lng_term)))
    )


def area_under_roc(predictions: Sequence[tuple[bool, float]]) -> float:
    """Return ROC AUC: the probability that a positive scores above a negative, with ties counted as half."""
    positives, negatives = (
        Counter(score for label, score in predictions if label is target)
        for target in (True, False)
    )
    concordant_pairs = negatives_below = 0
    for score in sorted(positives | negatives):
        concordant_pairs += positives[score] * (negatives_below + negatives[score] / 2)
        negatives_below += negatives[score]
    return concordant_pairs / (positives.total() * negatives.total())
