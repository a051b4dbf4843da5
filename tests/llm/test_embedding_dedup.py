"""Tests that the multi-index meets its target recall against brute-force search, with no false positives."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starmart.llm import embedding_dedup
from starmart.llm.embedding_dedup import find_near_duplicate_vectors
from starmart.llm.multi_index import MultiIndex
from tests.helpers import assert_rows, create_df
from tests.llm import brute_force
from tests.llm.corpus import CLASHING_NAMES

make_rng = np.random.default_rng


def embeddings(spark, rows):
    df = create_df(spark, rows, "vec_id bigint, embedding array<double>, label int")
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalise(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_traversal_visits_all_cells_within_margin_in_distance_order():
    sample, vectors = normalise(make_rng(0).normal(size=(2, 400, 9)))
    index = MultiIndex.fit(sample, 7, threshold=0.9, recall=0.99)
    centroids = np.array(
        [
            [*first, *second]
            for first in index.codebooks[0]
            for second in index.codebooks[1]
        ]
    )
    cells, offsets = index.visits(vectors)
    for vector, visited in zip(vectors, np.split(cells, offsets[1:-1]), strict=True):
        distances = np.square(centroids - vector).sum(axis=1)
        assert visited.tolist() == [
            i
            for i in distances.argsort()
            if distances[i] <= distances.min() + index.margin
        ]
    assert len(vectors) < len(cells) < len(vectors) * len(centroids) / 3


def test_matches_pairs_just_above_threshold_but_not_below(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 2)
    rng = make_rng(1)
    originals = normalise(rng.normal(size=(1500, 64)))
    vectors = [
        *originals,
        *make_vectors_at_cosine(originals[:1000], 0.9801, rng),
        *make_vectors_at_cosine(originals[1000:], 0.9799, rng),
    ]
    rows = [
        (i, (vector * rng.uniform(0.1, 9)).tolist(), 0)
        for i, vector in enumerate(vectors)
    ]
    matches = (
        find_near_duplicate_vectors(embeddings(spark, rows), sample_values=64_000)
        .filter("n_links > 0")
        .collect()
    )
    assert all(
        n_links == 1 and component_id == vec_id % 1500 < 1000
        for vec_id, n_links, component_id in matches
    )
    assert len(matches) / 2000 >= 0.97


@pytest.mark.parametrize("block_rows", [2048, 16])
def test_dense_cluster_links_are_counted_once_across_cells_and_tiles(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 10)
    rng = make_rng(2)
    centres = normalise(rng.normal(size=(150, 16)))
    cluster = make_vectors_at_cosine(np.repeat(centres[:1], 150, axis=0), 0.987, rng)
    vectors = np.concatenate([centres, cluster, cluster[rng.integers(5, size=100)]])
    labels = rng.integers(2, size=len(vectors))
    adjacency = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    df = embeddings(spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    expected = zip(
        range(len(vectors)),
        (adjacency.sum(axis=1) - 1).tolist(),
        brute_force.connected_components(adjacency).tolist(),
    )
    assert_rows(
        find_near_duplicate_vectors(df, recall=1, block_rows=block_rows), expected
    )


def test_handles_edge_case_vectors(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    singletons = [
        *((vector, 0) for vector in invalid * 2),
        *[([1.0, 2.0], None)] * 2,
        ([1.0, 2.0], 1),
        ([1, 2, 0], 0),
    ]
    rows = [(100 + i, *row) for i, row in enumerate(singletons)]
    expected = [(vec_id, 0, vec_id) for vec_id, *_ in rows]
    rows += [
        (3, [1, 2], 0),
        (3, [1, 2], 0),
        (2, [1e200, 2e200], 0),
        (None, [1e-200, 2e-200], 0),
    ]
    rows += [(8, [5], 0), (7, [1], 0)]
    expected += [(3, 3, 2), (3, 3, 2), (2, 3, 2), (None, 3, 2), (8, 1, 7), (7, 1, 7)]
    assert_rows(find_near_duplicate_vectors(embeddings(spark, rows)), expected)
    assert_rows(find_near_duplicate_vectors(embeddings(spark, rows[:1])), expected[:1])
