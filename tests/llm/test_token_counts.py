"""Tests that cached token counts match the reference tokenizers and that no text is encoded twice."""

import pytest
import sentencepiece
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from starmart.llm import arrays
from starmart.llm.token_counts import count_tokens
from starmart.llm.vocabulary import tokenizer_path
from tests.helpers import assert_rows
from tests.llm.corpus import BYTE_TOKENIZER, EDGE_CASE_ROWS, documents

WORD_TOKENIZER = tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def shared_cache(tmp_path_factory):
    return str(tmp_path_factory.mktemp("counts") / "cache")


@pytest.mark.parametrize(
    "path", [WORD_TOKENIZER, BYTE_TOKENIZER, tokenizer_path("piece_bpe_32k.model")]
)
def test_edge_case_counts_match_reference_tokenizer_with_shared_cache(
    spark, shared_cache, path
):
    tokenizer = (
        Tokenizer.from_file(path)
        if path.endswith(".json")
        else sentencepiece.SentencePieceProcessor(path)
    )
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a b"),
        (21, "a \n\n b "),
        (22, "ΟΔΟΣ \u0301e\u0301 J\u030c"),
    ]
    expected = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]
    assert_rows(count_tokens(documents(spark, rows), path, shared_cache), expected)


@pytest.mark.usefixtures("as_if_large")
def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    initial_cache = str(tmp_path / "first")
    sentinel_cache = str(tmp_path / "marked")
    count_tokens(
        documents(spark, [(1, "a b"), (2, " a\n\nb"), (3, "a b")]),
        WORD_TOKENIZER,
        initial_cache,
    )
    assert spark.read.parquet(initial_cache).count() == 1

    # Identify cache hits with a sentinel count that no tokenizer would produce for this text.
    spark.read.parquet(initial_cache).withColumn(
        "n_tokens", lit(99).cast("long")
    ).write.parquet(sentinel_cache, partitionBy="tokenizer_digest")
    docs_df = documents(spark, [(4, "a\tb"), (5, "new"), (6, "new")])
    for _ in range(2):
        assert_rows(
            count_tokens(docs_df, WORD_TOKENIZER, sentinel_cache),
            [(4, 3, 99), (5, 3, 1), (6, 3, 1)],
        )
        assert spark.read.parquet(sentinel_cache).count() == 2


def test_fragment_cache_respects_size_limit():
    cache = arrays.FragmentMemo(bytes.upper, 10 * arrays.CACHE_ENTRY_BYTES)
    words = [b"word%d" % (n % 50) for n in range(200)]
    assert [cache[word] for word in words] == [word.upper() for word in words]
    assert len(cache) <= 10
