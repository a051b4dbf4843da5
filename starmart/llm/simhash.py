"""SimHash near-duplicate detection using a byte-position inverted index with count filtering.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their 8 byte positions. The index maps
(position, byte) keys to posting lists of fingerprints. Pairs that share a posting list are candidates; those with
the guaranteed minimum of matching bytes are then verified by exact Hamming distance.

A single-byte posting list holds 1/256 of the corpus, far too much for pairwise comparison, so lists are intersected
first: Spark groups by two byte positions at once, and each task splits any list that is still long by further
positions. This causes no false negatives, since a pair with enough matching bytes always shares the posting list
of its first matching positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, isnull, struct
from xxhash import xxh64_intdigest

from starmart.llm.arrays import run_offsets, align_batches_to_groups
from starmart.llm.components import UnionFind, assign_component_ids
from starmart.llm.documents import (
    join_on_doc_key,
    text_hash,
    sanitized_text,
    exclude_documents,
)
from starmart.llm.tasks import Batches, Columns, map_partitions, map_texts
from starmart.operators.joins import skew_join
from starmart.operators.skew import materialize_with_join_hint
from starmart.session import shuffle_partitions
from starmart.sources.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
SEED = 42
POSITIONS = 8

SHINGLE_BATCH_SIZE = 1 << 16
SHORT_LIST_THRESHOLD = 16
BLOCK_ROWS = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes, counting duplicates.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words is
    treated as one shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    hashes = map(
        xxh64_intdigest,
        map(b" ".join, zip(*(islice(words, i, None) for i in range(width)))),
        repeat(SEED),
    )
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(batch)
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), "little")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``fingerprint`` (as a long), ``root`` and ``component_id``.

    Groups are connected components, with edges between fingerprints at most ``max_distance`` bits apart.
    ``component_id`` is the group's smallest id (null only if all its ids are null), and ``root`` is its smallest
    fingerprint. Null, empty and blank texts have fingerprint zero and are matched like any other. Fingerprints are
    deduplicated before indexing, so exact duplicates add no pairwise comparisons.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        values = [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return [np.array(values, np.uint64).view(np.int64)]

    hashed = materialize(
        map_texts(
            docs.select("doc_id", text_hash(), sanitized_text()),
            compute_fingerprints,
            "node long",
        )
    )
    nodes = materialize(hashed.groupBy("node").agg(F.min("doc_id").alias("first_id")))
    edges = link_fingerprints(nodes.selectExpr("node AS fingerprint"), max_distance)
    grouped = skew_join(hashed, assign_component_ids(nodes, edges), "node")
    return grouped.selectExpr(
        "doc_id", "text_hash", "node AS fingerprint", "root", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Deduplicate to exactly one row per group, keeping the smallest id (nulls last) and all input columns."""
    groups = materialize(
        find_near_duplicate_groups(docs, shingle_words, max_distance).select(
            "root", "doc_id", "text_hash"
        )
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    key_counts = groups.groupBy("root", "doc_id", "text_hash").count()
    ranked = skew_join(
        key_counts, groups.groupBy("root").agg(F.min(sort_key).alias("best")), "root"
    )
    duplicates = ranked.withColumn("stays", sort_key == col("best")).filter(
        "NOT stays OR count > 1"
    )
    duplicates, metrics = materialize_with_metrics(
        duplicates.select("doc_id", "text_hash", "stays"), repeats=count_if("stays")
    )
    unique_docs = exclude_documents(docs, duplicates)
    if not metrics["repeats"]:
        return unique_docs
    canonical_copies = join_on_doc_key(
        docs, materialize_with_join_hint(duplicates.filter("stays")), "left_semi"
    )
    return unique_docs.union(canonical_copies.dropDuplicates(["doc_id", "text"]))


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges ``a``-``b`` that give the same connected components as all pairs within ``max_distance``.

    The input must be materialized, with distinct ``fingerprint`` values. No task holds more than about
    ``2 * block_rows`` rows of a posting list.
    """
    if not 0 <= max_distance < POSITIONS:
        raise ValueError(
            f"a shared byte is guaranteed only for distances from 0 to {POSITIONS - 1}"
        )
    min_matches = POSITIONS - max_distance
    depth, n_fingerprints = min(2, min_matches), fingerprints.count()
    while depth < min_matches and n_fingerprints > block_rows * 256**depth // 2:
        depth += 1

    def find_edges(batches: Batches) -> Iterator[Columns]:
        for batch, offsets in align_batches_to_groups(batches, ["list", "tile"]):
            hashes = batch["fingerprint"].to_numpy()
            position_masks = (batch["list"].to_numpy() & 0xFF).astype(np.uint8)
            unique_hashes, nodes = np.unique(hashes, return_inverse=True)
            union_find = UnionFind(len(unique_hashes))
            for a, b in _find_similar_pairs(
                hashes.view(np.uint64), position_masks, offsets, depth, max_distance
            ):
                union_find.link(nodes[a], nodes[b])
            yield [unique_hashes[endpoints] for endpoints in union_find.links()]

    postings = _assign_tiles(
        _build_postings(fingerprints, depth, max_distance), block_rows
    )
    partitioned = postings.repartition(
        shuffle_partitions(fingerprints.sparkSession), "list", "tile"
    )
    return map_partitions(
        partitioned.sortWithinPartitions("list", "tile"), find_edges, "a long, b long"
    )


def _build_postings(
    fingerprints: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Index each fingerprint under every set of positions that could be a similar pair's first ``depth`` matches.

    The ``list`` key holds a bitmask of those positions in its low byte, and their values in the higher bytes.
    """

    def build_key_expr(positions: tuple[int, ...]) -> str:
        terms = (
            f"shiftleft(shiftright(fingerprint, {8 * p}) & 255, {8 * n})"
            for n, p in enumerate(positions, 1)
        )
        return " | ".join([str(sum(1 << p for p in positions)), *terms])

    key_exprs = ", ".join(
        map(build_key_expr, combinations(range(max_distance + depth), depth))
    )
    return fingerprints.selectExpr(
        "fingerprint", f"explode(array({key_exprs})) AS list"
    )


def _assign_tiles(postings: DataFrame, block_rows: int) -> DataFrame:
    """Split oversized posting lists into blocks, with one ``tile`` per pair of blocks so every row pair is covered."""
    block_counts = (
        postings.groupBy("list")
        .agg(ceil(count("*") / block_rows).alias("blocks"))
        .filter("blocks > 2")
    )
    return (
        postings.join(materialize_with_join_hint(block_counts), "list", "left")
        .fillna(2, "blocks")
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), blocks) AS own",
            "explode(sequence(1, blocks - 1)) AS step",
        )
        .selectExpr("*", "(own + step) % blocks AS other")
        .selectExpr(
            "fingerprint",
            "list",
            "least(own, other) * blocks + greatest(own, other) AS tile",
        )
    )


def _find_similar_pairs(
    hashes: np.ndarray,
    position_masks: np.ndarray,
    offsets: np.ndarray,
    depth: int,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row pairs in each posting list that pass the count filter and the Hamming distance check.

    A pair is emitted only from the list of its first matching positions.
    """
    list_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    last_pos = np.log2(position_masks, dtype=np.float64).astype(np.int64)
    for rows, refined_ids in _refine_posting_lists(
        hashes, np.arange(len(hashes)), list_ids, last_pos, depth, max_distance
    ):
        for a, b in _pairs(rows, refined_ids):
            diff_bits = hashes[a] ^ hashes[b]
            match_masks = np.packbits(
                diff_bits.astype("<u8").view(np.uint8) == 0, bitorder="little"
            )
            candidates = np.flatnonzero(
                np.bitwise_count(match_masks) >= POSITIONS - max_distance
            )
            a, b = a[candidates], b[candidates]
            is_match = np.bitwise_count(diff_bits[candidates]) <= max_distance
            is_match &= (
                match_masks[candidates] & ((2 << last_pos[a]) - 1) == position_masks[a]
            )
            yield a[is_match], b[is_match]


def _refine_posting_lists(
    hashes: np.ndarray,
    rows: np.ndarray,
    list_ids: np.ndarray,
    last_pos: np.ndarray,
    depth: int,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Recursively split long posting lists by each byte position after ``last_pos``.

    Splitting stops once a list is short or ``depth`` reaches the guaranteed minimum of matching bytes.
    """
    sizes = np.diff(run_offsets(list_ids))
    needs_split = np.repeat(sizes > SHORT_LIST_THRESHOLD, sizes) & (
        depth < POSITIONS - max_distance
    )
    yield rows[~needs_split], list_ids[~needs_split]
    for position in range(depth, depth + max_distance + 1):
        if len(selected := np.flatnonzero(needs_split & (last_pos < position))):
            byte_values = (hashes[rows[selected]] >> np.uint64(8 * position)).astype(
                np.uint8
            )
            refined_ids = np.unique(
                list_ids[selected] << 8 | byte_values, return_inverse=True
            )[1]
            order = np.argsort(refined_ids)
            new_last_pos = np.full(len(selected), position)
            yield from _refine_posting_lists(
                hashes,
                rows[selected][order],
                refined_ids[order],
                new_last_pos,
                depth + 1,
                max_distance,
            )


def _pairs(
    rows: np.ndarray, list_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all row pairs within each posting list: adjacent rows first, then rows two apart, and so on."""
    offsets = run_offsets(list_ids)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    indices = np.arange(len(rows))
    gap = 1
    while len(indices := indices[indices + gap < ends[indices]]):
        yield rows[indices], rows[indices + gap]
        gap += 1
