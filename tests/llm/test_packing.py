"""Tests that sequence packing preserves all tokens, leaves no gaps and picks the best-fit open bin."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm.packing import (
    OpenBins,
    assemble_sequences,
    split_documents,
    pack_pieces,
)
from tests.helpers import assert_rows, create_df
from tests.llm.corpus import BYTE_TOKENIZER, EDGE_CASE_ROWS, documents

REFERENCE_TOKENIZER = Tokenizer.from_file(BYTE_TOKENIZER)


def expected_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = np.array([*REFERENCE_TOKENIZER.encode(text or "").ids, 0], "<u4")
        ends = range(len(ids), 0, -capacity)[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def group_chunks_by_sequence(packed, capacity):
    """Group chunks by sequence in offset order, asserting that they are contiguous and within ``capacity``."""
    sequences = defaultdict(list)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == sum(chunk.length for chunk in sequences[row.sequence_id])
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_bitset_lookup_matches_linear_scan_of_open_bins(limit):
    rng, bins, free_spaces = random.Random(limit), OpenBins(20, limit), []
    for chunk_id in range(2000):
        length = rng.randint(1, 20)
        space = min((space for space in free_spaces if space >= length), default=20)
        if space < 20 or (len(free_spaces) == limit and length < 20):
            free_spaces.remove(space if space < 20 else min(free_spaces))
        free_spaces += [space - length] * (space > length)
        assert bins.place(length, chunk_id)[1] == 20 - space


def test_closes_fullest_bin_first():
    bins = OpenBins(10, 2)
    assert [bins.place(*chunk) for chunk in [(6, 1), (9, 2), (7, 3), (1, 4)]] == [
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 7),
    ]
    with pytest.raises(ValueError, match="no place"):
        bins.place(11, 5)


def test_splits_packs_and_assembles_edge_case_rows_without_token_loss(spark):
    rows = [*EDGE_CASE_ROWS, *((100 + n, " a" * n) for n in (62, 63, 64, 127, 128))]
    packed = pack_pieces(
        split_documents(documents(spark, rows), BYTE_TOKENIZER, 64), 64, open_bins=4
    )
    chunks = packed.collect()
    assert_rows((row[:5] for row in chunks), expected_chunks(rows, 64))
    expected = [
        (seq_id, b"".join(row.ids for row in group))
        for seq_id, group in group_chunks_by_sequence(chunks, 64).items()
    ]
    assert_rows(assemble_sequences(packed).select("sequence_id", "ids"), expected)


def test_packing_is_near_optimal_on_sorted_input_and_order_independent(spark):
    rng = random.Random(1)
    lengths = sorted(
        min(math.ceil(rng.lognormvariate(6.3, 0.9)), 2048) for _ in range(6000)
    )
    rows = [(doc_id, 0, length, "stale") for doc_id, length in enumerate(lengths)]
    schema = "doc_id int, piece int, length bigint, offset string"
    packed = pack_pieces(create_df(spark, rows, schema)).collect()
    assert len(group_chunks_by_sequence(packed, 2048)) <= 1.002 * sum(lengths) / 2048
    assert_rows(
        pack_pieces(create_df(spark, rows[::-1], schema).repartition(5)), packed
    )
