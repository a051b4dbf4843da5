"""Weighted 2D k-means with explicit initial centroids, which MLlib's estimator does not accept."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col


@dataclass(frozen=True)
class Centroid:
    """A cluster centre and the total weight of the points last assigned to it."""

    x: float
    y: float
    weight: int = 0


def weighted_kmeans(
    points: DataFrame, initial_centroids: Sequence[Centroid], iterations: int
) -> list[Centroid]:
    """Return the centroids after up to ``iterations`` steps over points with ``x``, ``y`` and a positive ``weight``.

    Each step assigns points to the nearest centroid, breaking ties by lowest index, and moves each centroid to its
    cluster's weighted mean; an empty cluster keeps its position. A step is one scan that collects a row per centroid.
    """
    x = col("x")
    y = col("y")
    weight = col("weight")
    total = F.sum("weight")
    centroids = list(initial_centroids)
    for _ in range(iterations if centroids else 0):
        distances = array(
            *((x - centroid.x) ** 2 + (y - centroid.y) ** 2 for centroid in centroids)
        )
        nearest = array_position(distances, array_min(distances)) - 1
        means = points.groupBy(nearest).agg(
            F.sum(x * weight) / total, F.sum(y * weight) / total, total
        )
        recomputed = {index: Centroid(*mean) for index, *mean in means.collect()}
        updated = [
            recomputed.get(index, replace(centroid, weight=0))
            for index, centroid in enumerate(centroids)
        ]
        if updated == centroids:
            break
        centroids = updated
    return centroids
