"""An inverted multi-index: one codebook per half of a vector, whose Cartesian product forms a fine grid of cells."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from starmart.llm.arrays import lengths_to_offsets

KMEANS_ITERATIONS = 8
MAX_DISTANCES_PER_CHUNK = 1 << 21
CALIBRATION_PAIRS = 8192


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and a probe margin: the squared distance a vector searches beyond that to its nearest cell."""

    codebooks: tuple[np.ndarray, np.ndarray]
    margin: float = 0.0

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_centroids: int, threshold: float, recall: float
    ) -> MultiIndex:
        """Fit codebooks of ``n_centroids`` centroids to sampled unit vectors and calibrate the margin for ``recall``.

        A quarter of the sample is held out for calibration, because training vectors lie closer to their centroids
        than unseen ones. Held-out vectors get a synthetic neighbour in a random direction with a cosine similarity
        of exactly ``threshold``, which is the worst case. The margin is the smallest at which, in a ``recall``
        fraction of these pairs, at least one vector probes the other's cell.
        """
        rng = np.random.default_rng(0)
        n_holdout = len(sample) // 4
        index = cls(
            tuple(
                _fit_kmeans(half, n_centroids, rng)
                for half in np.array_split(sample[n_holdout:], 2, axis=1)
            )
        )
        vectors = sample[rng.integers(max(n_holdout, 1), size=CALIBRATION_PAIRS)]
        orthogonal = rng.normal(size=vectors.shape)
        orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(1e-12)
        neighbours = threshold * vectors + np.sqrt(1 - threshold**2) * orthogonal
        required_margins = np.minimum(
            index._detours(vectors, neighbours), index._detours(neighbours, vectors)
        )
        return replace(
            index, margin=float(np.quantile(required_margins, recall, method="higher"))
        )

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells to probe as a flat array, and each vector's offsets into it.

        Each vector's cells are ordered by distance, starting with its own. Vectors are truncated or zero-padded to
        the codebooks' dimension, which never increases the distance between two of them.
        """
        dim = sum(codebook.shape[1] for codebook in self.codebooks)
        resized = np.pad(
            vectors[:, :dim], [(0, 0), (0, max(0, dim - vectors.shape[1]))]
        )
        cells, counts = zip(
            *map(self._traverse, _chunk_points(resized, max(map(len, self.codebooks)))),
            strict=True,
        )
        return np.concatenate(cells), lengths_to_offsets(np.concatenate(counts))

    def _traverse(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run the multi-sequence algorithm on all vectors at once, returning probed cells and per-vector counts.

        With both codebooks sorted by distance, each grid row has one next candidate cell, and the nearest unvisited
        cell is the nearest of these candidates. After n steps, it can only be in the first n + 1 rows.
        """
        distances = list(
            map(_centroid_distances, np.array_split(vectors, 2, axis=1), self.codebooks)
        )
        row_codes, column_codes = (half.argsort(axis=1) for half in distances)
        row_dists, column_dists = (
            np.sort(half, axis=1) - half.min(axis=1, keepdims=True)
            for half in distances
        )
        column_dists = np.pad(column_dists, [(0, 0), (0, 1)], constant_values=np.inf)
        next_column = np.zeros(row_dists.shape, np.int64)
        active = np.arange(len(vectors))
        active_by_step = []
        cells = []
        while len(active):
            top_rows = slice(len(cells) + 1)
            frontier = (
                row_dists[active, top_rows]
                + column_dists[active[:, None], next_column[active, top_rows]]
            )
            within_margin = frontier.min(axis=1) <= self.margin
            active = active[within_margin]
            row = frontier.argmin(axis=1)[within_margin]
            active_by_step.append(active)
            column = column_codes[active, next_column[active, row]]
            cells.append(row_codes[active, row] * column_codes.shape[1] + column)
            next_column[active, row] += 1
        vector_indices = np.concatenate(active_by_step)
        return np.concatenate(cells)[
            np.argsort(vector_indices, kind="stable")
        ], np.bincount(vector_indices)

    def _detours(self, vectors: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """Return each vector's squared distance to its neighbour's cell minus that to its own cell."""
        total = np.zeros(len(vectors))
        halves = (np.array_split(side, 2, axis=1) for side in (vectors, neighbours))
        for vector_half, neighbour_half, codebook in zip(
            *halves, self.codebooks, strict=True
        ):
            total += np.square(
                vector_half - codebook[_nearest_centroids(neighbour_half, codebook)]
            ).sum(axis=1)
            total -= np.square(
                vector_half - codebook[_nearest_centroids(vector_half, codebook)]
            ).sum(axis=1)
        return total.clip(0)


def _fit_kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = points[rng.permutation(len(points))[:k]]
    for _ in range(KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _centroid_distances(chunk, centroids).argmin(axis=1)
            for chunk in _chunk_points(points, len(centroids))
        ]
    )


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared point-to-centroid distances, omitting each point's squared norm."""
    return np.square(centroids).sum(axis=1) - 2 * points @ centroids.T


def _chunk_points(points: np.ndarray, n_centroids: int) -> list[np.ndarray]:
    return np.array_split(
        points, len(points) * n_centroids // MAX_DISTANCES_PER_CHUNK + 1
    )
