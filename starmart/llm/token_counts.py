"""Token counting with a digest-keyed cache, so each distinct text is encoded only once, even across runs."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    trim,
    unhex,
)

from starmart.llm.arrays import FragmentMemo, map_and_concat_fragments
from starmart.llm.documents import join_on_doc_key, text_hash, sanitized_text
from starmart.llm.tasks import map_texts
from starmart.llm.vocabulary import TokenizerFile
from starmart.operators.joins import skew_join
from starmart.sources.filesystem import Location
from starmart.sources.scratch import materialize, materialize_with_metrics

TokenCounter = Callable[[pa.Array], np.ndarray | list[int]]

CACHE_SCHEMA = "content_digest binary, n_tokens long, tokenizer_digest string"

# A varied sample of words, used to check whether a tokenizer is sensitive to the whitespace between them.
PROBE_WORDS = ["A", "word's", "12", "3.5", "...", "(é)", "́", "中文", "end."]


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` in UTF-8 and ``n_tokens``, excluding BOS, EOS and padding tokens.

    ``tokenizer_path`` is a tokenizers ``.json`` file or a sentencepiece ``.model`` file. ``cache_path`` is a Parquet
    directory, created if missing, that supports one writer at a time. Counts are keyed by digests of the normalised
    text and of the tokenizer's file and library version, so tokenizers can share a cache and a changed tokenizer
    never reads stale counts.

    Lookups use only the digests. Cache misses are deduplicated and encoded, and their counts appended to the cache.
    A null or empty text has 0 bytes and 0 tokens. Duplicate rows are preserved, each with its count.
    """
    spark = docs.sparkSession
    tokenizer_file = TokenizerFile(spark, tokenizer_path)
    counter_factory, library_version = _get_counter_factory(tokenizer_path)
    tokenizer_digest = hashlib.sha256(
        f"{tokenizer_file.digest} {library_version} {counter_factory.__name__}".encode()
    ).hexdigest()
    content_digest = unhex(
        sha2(
            (
                _normalize_whitespace(sanitized_text())
                if counter_factory is _by_word
                else sanitized_text()
            ),
            256,
        )
    )
    n_bytes = octet_length(sanitized_text()).cast("long")
    doc_digests = materialize(
        docs.select(
            "doc_id",
            text_hash(),
            content_digest.alias("content_digest"),
            n_bytes.alias("n_bytes"),
        )
    )

    unique_docs = doc_digests.groupBy("content_digest").agg(
        F.min(struct("doc_id", "text_hash")).alias("first")
    )
    misses = unique_docs.join(
        _read_cached_counts(spark, cache_path, tokenizer_digest),
        "content_digest",
        "left_anti",
    )
    misses, metrics = materialize_with_metrics(
        misses.select("content_digest", "first.*"), n=count("*")
    )
    if metrics["n"]:
        texts = join_on_doc_key(docs.select("doc_id", "text"), misses, "inner").select(
            "content_digest", sanitized_text()
        )
        counts = map_texts(
            texts,
            lambda batch: [tokenizer_file.parsed(counter_factory)(batch)],
            "n_tokens long",
        ).distinct()
        counts.withColumn("tokenizer_digest", lit(tokenizer_digest)).write.parquet(
            cache_path, "append", "tokenizer_digest"
        )

    doc_counts = skew_join(
        doc_digests,
        _read_cached_counts(spark, cache_path, tokenizer_digest).distinct(),
        "content_digest",
    )
    return doc_counts.select("doc_id", "n_bytes", "n_tokens")


def _read_cached_counts(
    spark: SparkSession, cache_path: str, tokenizer_digest: str
) -> DataFrame:
    cached_counts = spark.read.schema(CACHE_SCHEMA).parquet(
        *([cache_path] if Location(spark, cache_path).exists() else [])
    )
    return cached_counts.filter(col("tokenizer_digest") == tokenizer_digest).drop(
        "tokenizer_digest"
    )


def _normalize_whitespace(text: Column) -> Column:
    """Trim and collapse whitespace to single spaces. Case is preserved because special tokens are case-sensitive."""
    return trim(regexp_replace(text, r"\s{2,}|[\t-\r]", " "))


def _get_counter_factory(path: str) -> tuple[Callable[[bytes], TokenCounter], str]:
    """Return the token counter factory for a tokenizer file, along with its library's name and version."""
    if path.endswith(".model"):
        return _by_piece, f"sentencepiece {sentencepiece.__version__}"
    with open(path, "rb") as file:
        tokenizer = _load_tokenizer(file.read())
    return (
        _by_word if _is_whitespace_invariant(tokenizer) else _by_text
    ), f"tokenizers {tokenizers.__version__}"


def _is_whitespace_invariant(tokenizer: tokenizers.Tokenizer) -> bool:
    """Check whether a text's token ids equal the concatenated ids of its words, regardless of whitespace."""
    expected_ids = [id_ for word in PROBE_WORDS for id_ in _encode(tokenizer, word).ids]
    probes = (
        separator.join(["", *PROBE_WORDS, ""])
        for separator in [*" \t\n\v\f\r", "  ", " \n\n"]
    )
    added_tokens_are_words = all(
        t.content.split() == [t.content]
        for t in tokenizer.get_added_tokens_decoder().values()
    )
    return added_tokens_are_words and all(
        _encode(tokenizer, probe).ids == expected_ids for probe in probes
    )


def _load_tokenizer(content: bytes) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: tokenizers.Tokenizer, text: str) -> tokenizers.Encoding:
    return tokenizer.encode(text, add_special_tokens=False)


def _by_word(content: bytes) -> TokenCounter:
    """Build a counter that encodes each distinct word once and caches one placeholder byte per token."""
    tokenizer = _load_tokenizer(content)
    word_cache = FragmentMemo(
        lambda word: bytes(len(_encode(tokenizer, word.decode())))
    )

    def count_batch(texts: pa.Array) -> np.ndarray:
        words = pc.ascii_split_whitespace(texts)
        return pc.binary_length(
            map_and_concat_fragments(word_cache, words.values, words.offsets.to_numpy())
        ).to_numpy()

    return count_batch


def _by_text(content: bytes) -> TokenCounter:
    tokenizer = _load_tokenizer(content)
    return lambda texts: [len(_encode(tokenizer, text)) for text in texts.to_pylist()]


def _by_piece(content: bytes) -> TokenCounter:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: [len(processor.encode(text)) for text in texts.to_pylist()]
