"""Tests that forced-boundary BPE encoding and decoding exactly match the tokenizers library."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import bpe
from starmart.llm.bpe import ByteBpe, decode_ids, encode_texts
from starmart.llm.vocabulary import tokenizer_path
from tests.helpers import assert_rows, executed_plan, create_df
from tests.llm.corpus import BYTE_TOKENIZER, EDGE_CASE_ROWS, documents, prose

REFERENCE_TOKENIZER = Tokenizer.from_file(BYTE_TOKENIZER)
CODEC = ByteBpe(Path(BYTE_TOKENIZER).read_bytes())

EDGE_CASE_FRAGMENTS = [
    *"'stmd \n\t\x85\xa0\u3000é中😀²1.-",
    "'ll",
    "re",
    "ve",
    "  ",
    "the",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)
HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


def encoded(texts):
    ids, offsets = CODEC.encode(pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@HYPOTHESIS_SETTINGS
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_batch_encoding_matches_per_text_reference(texts):
    assert encoded(texts) == [
        REFERENCE_TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300), max_size=12))
def test_decoding_arbitrary_ids_matches_reference(ids):
    decoded = CODEC.decode(np.array(ids, np.int64), np.array([0, len(ids)]))
    assert decoded == [REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False)]


def test_splits_words_at_unmergeable_byte_pairs():
    assert not any("qz" in token for token in REFERENCE_TOKENIZER.get_vocab())
    assert CODEC.fragments(pa.array(["the iraqzone"]))[0].to_pylist() == [
        b"the",
        b" iraq",
        b"zone",
    ]


@pytest.mark.parametrize("short_bytes", [0, 5, 1000])
def test_vectorized_and_sequential_merges_produce_same_ids(monkeypatch, short_bytes):
    monkeypatch.setattr(bpe, "SHORT_FRAGMENT_BYTES", short_bytes)
    texts = [prose(1, 500), *(char * n for char in "a-0" for n in range(1, 70))]
    assert encoded(texts) == [REFERENCE_TOKENIZER.encode(text).ids for text in texts]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(Path(tokenizer_path("word_bpe_49k.json")).read_bytes())


def test_edge_case_rows_round_trip_without_shuffle(spark):
    result = encode_texts(
        documents(spark, EDGE_CASE_ROWS), BYTE_TOKENIZER, decoded=True
    )
    expected = [
        (doc_id, tuple(REFERENCE_TOKENIZER.encode(text or "").ids), text or "")
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows(
        [(doc_id, tuple(ids), text) for doc_id, ids, text in result.collect()], expected
    )
    assert_rows(decode_ids(result, BYTE_TOKENIZER), [row[::2] for row in expected])
    assert "Exchange" not in executed_plan(result)


def test_handles_invalid_utf8_and_unknown_ids(spark):
    invalid_utf8 = spark.sql("SELECT 1 AS doc_id, STRING(X'61FF') AS text")
    assert (
        encode_texts(invalid_utf8, BYTE_TOKENIZER, decoded=True).first().decoded
        == "a\ufffd"
    )
    ids = create_df(
        spark,
        [(1, None), (2, [64, None, -5, 99_999, 65])],
        "doc_id int, ids array<int>",
    )
    assert_rows(decode_ids(ids, BYTE_TOKENIZER), [(1, ""), (2, "ab")])
