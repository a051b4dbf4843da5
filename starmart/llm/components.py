"""Connected components for operators whose edge count can be quadratic in the component size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from starmart.operators.graph import connected_components
from starmart.operators.joins import skew_join
from starmart.sources.scratch import materialize

MAX_PENDING_LINKS = 1 << 20


class UnionFind:
    """Task-local union-find over ``size`` nodes, with memory usage bounded by the node count.

    Lets a task emit one edge per node instead of every edge it found, without changing the connected components.
    """

    def __init__(self, size: int):
        self._roots = np.arange(size)
        self._pending: list[tuple[np.ndarray, np.ndarray]] = []
        self._n_pending = 0

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        """Union each node in ``src`` with the node at the same index in ``dst``."""
        self._pending.append((src, dst))
        self._n_pending += len(src)
        if self._n_pending > MAX_PENDING_LINKS:
            self._settle()

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-root nodes and their roots. A root is the smallest node in its component."""
        self._settle()
        nodes = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        return nodes, self._roots[nodes]

    def _settle(self) -> None:
        src, dst = (
            np.concatenate([self._roots[:0], *(pair[side] for pair in self._pending)])
            for side in (0, 1)
        )
        self._pending, self._n_pending = [], 0
        while (roots_differ := self._roots[src] != self._roots[dst]).any():
            src = self._roots[src[roots_differ]]
            dst = self._roots[dst[roots_differ]]
            np.minimum.at(self._roots, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected component's ``root`` and ``component_id`` to materialized ``nodes``, given edges ``a``-``b``.

    Each ``node`` represents rows whose minimum id is ``first_id``. ``component_id`` is the minimum ``first_id`` in
    the component.
    """
    with_roots = nodes.join(connected_components(edges), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    with_roots = materialize(with_roots)
    return skew_join(
        with_roots,
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "root",
    )
