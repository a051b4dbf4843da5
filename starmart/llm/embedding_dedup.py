"""Near-duplicate detection for embeddings using an inverted multi-index.

Each vector is indexed in one grid cell and probes as many of the nearest cells as the target recall requires.
Within a cell, query vectors (visitors) are verified against indexed vectors (members) by exact cosine similarity.
Each task emits counts and a spanning forest, so the pairs in a large near-duplicate cluster are never materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, shiftrightunsigned, xxhash64

from starmart.llm.arrays import concat_ranges, align_batches_to_groups
from starmart.llm.components import UnionFind, assign_component_ids
from starmart.llm.multi_index import MultiIndex
from starmart.llm.tasks import Batches, Columns, map_partitions
from starmart.operators.joins import skew_join
from starmart.operators.skew import materialize_with_join_hint
from starmart.session import shuffle_partitions
from starmart.sources.scratch import materialize, materialize_with_metrics

SIMILARITY_THRESHOLD = 0.98
TARGET_RECALL = 0.99
SAMPLE_VALUES = 1 << 22

CELL_ROWS = 64
SAMPLE_ROWS_PER_CODE = 8
BLOCK_ROWS = 2048

TILE = ["space", "cell", "member_block", "visitor_block"]


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    recall: float = TARGET_RECALL,
    sample_values: int = SAMPLE_VALUES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``vec_id``, ``n_links`` and ``component_id`` for each row of ``vec_id``, ``embedding`` and ``label``.

    Two rows match if they have the same label and dimension and their cosine similarity, in double precision, is at
    least ``threshold``. There are no false positives. ``recall`` is the expected recall for pairs exactly at the
    threshold; it is higher for more similar pairs, and identical vectors always match. ``n_links`` counts a row's
    matches, and ``component_id`` is the minimum id in its connected component. A row has no matches if its label is
    null, or its vector is null, empty, all zeros or has a null or non-finite element. Duplicate rows count as
    separate vectors. Other columns are ignored.

    The codebooks are fitted on a sample of at most ``sample_values`` elements. All rows are indexed and searched.
    """
    if not (-1 <= threshold <= 1 and 0 < recall <= 1):
        raise ValueError(
            "the threshold must be a cosine, and the recall a share above zero"
        )
    rows = embeddings.select("vec_id", "embedding", "label").withColumn(
        "key", _vector_key()
    )
    nodes, metrics = materialize_with_metrics(
        _deduplicate_vectors(rows), n=count("*"), longest=F.max(F.size("embedding"))
    )
    if not metrics["n"]:
        return rows.selectExpr("vec_id", "0L AS n_links", "vec_id AS component_id")

    sample = _sample_vectors(nodes, max(1, sample_values // metrics["longest"]))
    n_codes = min(
        math.ceil(math.sqrt(metrics["n"] / CELL_ROWS)),
        math.ceil(len(sample) / SAMPLE_ROWS_PER_CODE),
    )
    indexed_df = materialize(
        _assign_cells(nodes, MultiIndex.fit(sample, n_codes, threshold, recall))
    )
    matches = materialize(
        _verify_candidates(_assign_tiles(indexed_df, block_rows), threshold)
    )

    edges = matches.filter("root IS NOT NULL").selectExpr("node AS a", "root AS b")
    components = assign_component_ids(
        nodes.select("node", "key", "first_id", "copies"), edges
    )
    with_counts = components.join(
        matches.groupBy("node").agg(F.sum("partners").alias("partners")), "node", "left"
    )
    return skew_join(rows.select("vec_id", "key"), with_counts, "key").selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )


def _vector_key() -> Column:
    """Return a 128-bit hash of the label and vector, or null if the row is not eligible for matching."""
    all_finite = "forall(embedding, x -> coalesce(abs(x) < DOUBLE('inf'), false))"
    digest = "concat_ws(' ', hex(xxhash64(1, label, embedding)), hex(xxhash64(2, label, embedding)))"
    return expr(
        f"IF(label IS NOT NULL AND {all_finite} AND exists(embedding, x -> x != 0), {digest}, NULL)"
    )


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    """Collapse exact duplicates into one ``node`` with a ``copies`` count. Nodes are compared only within a ``space``."""
    aggregations = F.min("vec_id").alias("first_id"), count("*").alias("copies")
    distinct_df = (
        rows.filter("key IS NOT NULL")
        .groupBy("key", "label", "embedding")
        .agg(*aggregations)
    )
    space_expr = "concat(size(embedding), ' ', STRING(label)) AS space"
    return distinct_df.selectExpr(
        "monotonically_increasing_id() AS node",
        "key",
        "first_id",
        "copies",
        space_expr,
        "embedding",
    )


def _sample_vectors(nodes: DataFrame, size: int) -> np.ndarray:
    """Sample up to ``size`` vectors across the table and return those of the most common dimension, normalized."""
    fraction = min(1.0, 2 * (size + 16) / nodes.count())
    sample_df = (
        nodes.select("key", "embedding")
        .sample(fraction, seed=0)
        .orderBy("key")
        .limit(size)
    )
    vectors = sample_df.toArrow()["embedding"].combine_chunks()
    dims = vectors.value_lengths().to_numpy()
    return _normalize_vectors(vectors.filter(dims == np.bincount(dims).argmax()))


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension into matrix rows. They are scaled first to avoid overflow when squared."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_cells(nodes: DataFrame, index: MultiIndex) -> DataFrame:
    """Add the ``cells`` that each node probes, starting with the primary cell in which it is indexed."""
    passthrough_cols = ["node", "copies", "space", "embedding"]
    broadcast_index = nodes.sparkSession.sparkContext.broadcast(index)

    def assign(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            dims = batch["embedding"].value_lengths().to_numpy()
            for same_dim_batch in (
                batch.filter(dims == dim) for dim in np.unique(dims)
            ):
                cells, offsets = broadcast_index.value.visits(
                    _normalize_vectors(same_dim_batch["embedding"])
                )
                yield [
                    *same_dim_batch.columns,
                    pa.ListArray.from_arrays(offsets, cells),
                ]

    return map_partitions(
        nodes.select(passthrough_cols), assign, "cells array<long>", passthrough_cols
    )


def _assign_tiles(indexed_df: DataFrame, block_rows: int) -> DataFrame:
    """Explode nodes into one row per probe and tile, splitting large cells into (member block, visitor block) tiles.

    Members also probe their own cell, so a row may be both a member and a visitor in a tile.
    """
    probes = indexed_df.selectExpr("*", "posexplode(cells) AS (step, cell)")
    block_count_exprs = (
        f"ceil(count_if(step = 0) / {block_rows}) AS down",
        f"ceil(count(*) / {block_rows}) AS across",
    )
    large_cells = (
        probes.groupBy("space", "cell")
        .agg(*map(expr, block_count_exprs))
        .filter("across > 1")
    )
    visitor_tiles = "transform(sequence(0, down - 1), n -> struct(n AS member_block, lot % across AS visitor_block))"
    member_tiles = "transform(sequence(0, across - 1), n -> struct(lot % down AS member_block, n AS visitor_block))"
    return (
        probes.join(materialize_with_join_hint(large_cells), ["space", "cell"], "left")
        .fillna(1, ["down", "across"])
        .filter("down > 0")
        .withColumn("lot", shiftrightunsigned(xxhash64("node"), 1))
        .selectExpr(
            "*",
            f"inline(IF(step = 0, array_union({visitor_tiles}, {member_tiles}), {visitor_tiles}))",
        )
        .withColumn("is_member", expr("step = 0 AND member_block = lot % down"))
        .withColumn("is_visitor", expr("visitor_block = lot % across"))
        .select(
            *TILE, "is_member", "is_visitor", "node", "copies", "cells", "embedding"
        )
    )


def _verify_candidates(probes: DataFrame, threshold: float) -> DataFrame:
    """Return rows of a matched ``node``, a partial match count (``partners``) and its local ``root``, if any."""

    def verify_partition(batches: Batches) -> Iterator[Columns]:
        for batch, offsets in align_batches_to_groups(batches, TILE):
            node_ids, node_idx = np.unique(
                batch["node"].to_numpy(), return_inverse=True
            )
            copies = batch["copies"].to_numpy()
            n_matches = np.zeros(len(node_ids), np.int64)
            forest = UnionFind(len(node_ids))
            for src, dst in _find_similar_pairs(batch, offsets, threshold):
                np.add.at(n_matches, node_idx[src], copies[dst])
                np.add.at(n_matches, node_idx[dst], copies[src])
                forest.link(node_idx[src], node_idx[dst])
            roots = np.full(len(node_ids), -1)
            child_idx, root_idx = forest.links()
            roots[child_idx] = node_ids[root_idx]
            has_match = n_matches > 0
            yield node_ids[has_match], n_matches[has_match], pa.array(
                roots[has_match], mask=roots[has_match] < 0
            )

    tiles = probes.repartition(
        shuffle_partitions(probes.sparkSession), *TILE
    ).sortWithinPartitions(*TILE)
    return map_partitions(
        tiles, verify_partition, "node long, partners long, root long"
    )


def _find_similar_pairs(
    batch: pa.RecordBatch, offsets: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices of the matching (visitor, member) pairs in each tile.

    To avoid double counting, two nodes that probe each other's cell match only where the visitor has the smaller id.
    """
    is_member = np.asarray(batch["is_member"])
    is_visitor = np.asarray(batch["is_visitor"])
    vectors = batch["embedding"]
    nodes = batch["node"].to_numpy()
    cells = batch["cells"].values.to_numpy()
    cell_offsets = batch["cells"].offsets.to_numpy()
    n_cells = np.diff(cell_offsets)
    for start, end in pairwise(offsets.tolist()):
        if end - start < 2 or not len(members := np.flatnonzero(is_member[start:end])):
            continue
        unit_vectors = _normalize_vectors(vectors[start:end])
        visitors = np.flatnonzero(is_visitor[start:end])
        is_similar = (unit_vectors[visitors] @ unit_vectors[members].T >= threshold) & (
            visitors[:, None] != members
        )
        if not is_similar.any():
            continue
        visitors = visitors + start
        members = members + start
        primary_cells, primary_cell_idx = np.unique(
            cells[cell_offsets[visitors]], return_inverse=True
        )
        probed_cells = cells[concat_ranges(cell_offsets[members], n_cells[members])]
        member_idx = np.repeat(np.arange(len(members)), n_cells[members])
        in_primary = np.isin(probed_cells, primary_cells)
        is_mutual = np.zeros((len(primary_cells), len(members)), bool)
        is_mutual[
            np.searchsorted(primary_cells, probed_cells[in_primary]),
            member_idx[in_primary],
        ] = True
        src, dst = np.nonzero(
            is_similar
            & (~is_mutual[primary_cell_idx] | (nodes[visitors, None] < nodes[members]))
        )
        yield visitors[src], members[dst]
