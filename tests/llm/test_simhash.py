"""Tests that SimHash groups match a brute-force pairwise comparison."""

import random

import numpy as np
import pytest

from starmart.llm import components
from starmart.llm.components import UnionFind
from starmart.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.helpers import assert_rows, create_df
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose


def within_hamming_distance(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.bitwise_count(values[:, None] ^ values) <= max_distance


def test_fingerprint_zeroes_tied_bits_and_lowercases_only_ascii():
    assert fingerprint(b"a b c d e") == fingerprint(b"a b c d") & fingerprint(
        b"b c d e"
    )
    assert fingerprint(b"ONE\t\ntwo ") == fingerprint(b"one two")
    assert fingerprint("É".encode()) != fingerprint("é".encode())


def test_union_find_preserves_connected_components(monkeypatch):
    monkeypatch.setattr(components, "MAX_PENDING_LINKS", 20)
    rng = np.random.default_rng(1)
    union_find = UnionFind(300)
    adjacency = np.zeros((300, 300), bool)
    for a, b in rng.integers(300, size=(25, 2, 8)):
        union_find.link(a, b)
        adjacency[a, b] = adjacency[b, a] = True
    node_roots = enumerate(brute_force.connected_components(adjacency))
    assert list(zip(*union_find.links(), strict=True)) == [
        (node, root) for node, root in node_roots if node != root
    ]


@pytest.mark.parametrize(
    ("distance", "block_rows"), [(4, 1 << 15), (4, 12), (0, 12), (2, 12), (7, 40)]
)
def test_index_components_match_pairwise_comparison(spark, distance, block_rows):
    rng = random.Random(distance)

    def flip_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    def flip_bits_in_distinct_bytes(value, n_bits):
        return flip_bits(
            value, n_bits, [8 * byte + rng.randrange(8) for byte in range(8)]
        )

    base_values = [rng.getrandbits(64) & rng.choice([-1, -1 << 24]) for _ in range(300)]
    boundary_values = [
        flip_bits_in_distinct_bytes(value, distance + n % 2)
        for n, value in enumerate(base_values)
    ]
    dense_cluster = [
        flip_bits(2**64 - 1, rng.randrange(9), range(0, 64, 3)) for _ in range(300)
    ]
    fingerprints = sorted({*base_values, *boundary_values, *dense_cluster})
    signed_values = np.array(fingerprints, np.uint64).view(np.int64).tolist()

    adjacency = np.zeros((len(fingerprints),) * 2, bool)
    for link in link_fingerprints(
        create_df(spark, zip(signed_values), "fingerprint bigint"), distance, block_rows
    ).collect():
        a, b = map(signed_values.index, link)
        adjacency[a, b] = adjacency[b, a] = True
    assert (
        brute_force.connected_components(adjacency)
        == brute_force.connected_components(
            within_hamming_distance(fingerprints, distance)
        )
    ).all()


def test_groups_edge_cases_and_near_duplicates(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + n, prose(n % 3, 600) + f" variant {n}" * (n // 3)) for n in range(30)),
    ]
    fingerprints = [brute_force.simhash(text) for _, text in rows]
    groups = brute_force.connected_components(within_hamming_distance(fingerprints, 4))
    component_ids = {
        group: doc_id
        for (doc_id, _), group in reversed(list(zip(rows, groups)))
        if doc_id is not None
    }
    actual = (
        find_near_duplicate_groups(documents(spark, rows))
        .select("doc_id", "fingerprint", "component_id")
        .collect()
    )
    assert_rows(
        [
            (doc_id, value % 2**64, component_id)
            for doc_id, value, component_id in actual
        ],
        [
            (row[0], value, component_ids.get(group))
            for row, value, group in zip(rows, fingerprints, groups, strict=True)
        ],
    )
    assert len(set(fingerprints[-30:])) > len(set(groups[-30:]))


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c = (prose(seed, 30) for seed in range(3))
    rows = [
        (2, a),
        (1, a.upper().replace("É", "é")),
        (None, a),
        (3, b),
        (3, b),
        (3, b + " "),
        (None, c),
        (None, c),
    ]
    docs_df = documents(
        spark, [*rows, (5, None), (4, ""), (1, "another text with the same id")]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df.select("doc_id"), zip([1, 3, None, 4, 1]))
