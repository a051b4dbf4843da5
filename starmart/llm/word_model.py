"""A word-level unigram model with add-one smoothing, used as a baseline for trained language models."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    xxhash64,
)

from starmart.llm.arrays import lengths_to_offsets
from starmart.llm.documents import text_hash, sanitized_text
from starmart.llm.tasks import (
    Batches,
    Columns,
    map_partitions,
    map_texts,
    slice_batches,
)
from starmart.operators.joins import skew_join
from starmart.sources.scratch import materialize, materialize_with_metrics

MAX_FREQUENT_WORDS = 200_000
MAX_FREQUENT_WORD_BYTES = 40

# Use large slices: words need little memory, and a larger slice contains more repeated words.
SLICE_BYTES = 4 << 20

# Each task buffers slice counts up to this size and pre-aggregates them, so far fewer rows are returned to Spark.
PENDING_COUNT_BYTES = 24 << 20


def score_by_word_counts(
    docs: DataFrame, train_docs: DataFrame, max_frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_tokens``, ``n_known``, ``train_tokens`` and log10 ``base_score`` per row.

    Texts are split on ASCII whitespace, with A-Z lower-cased and one end token appended, so a null or empty text
    has one token. A token seen ``c`` times among the ``N`` tokens of ``train_docs``, with vocabulary size ``V``,
    has probability ``(c + 1) / (N + V + 1)``. Without training rows every score is 0.

    The counts of the most frequent short words, at most ``max_frequent_words``, are broadcast so that hot keys are
    resolved without a shuffle. The remaining words, which are unbounded in number, are joined to their counts.
    """
    counts, metrics = materialize_with_metrics(
        _count_words(train_docs), tokens=F.sum("count"), distinct=count("*")
    )
    frequent_counts = docs.sparkSession.sparkContext.broadcast(
        _most_frequent_words(counts, max_frequent_words).toArrow()
    )

    def score_frequent_words(texts: pa.Array) -> Columns:
        tokens = _tokens(texts)
        words = tokens.values
        start_offsets = tokens.offsets.to_numpy()[:-1]
        word_counts = (
            frequent_counts.value["count"]
            .take(pc.index_in(words, frequent_counts.value["word"]))
            .fill_null(0)
            .to_numpy()
        )
        n_tokens = tokens.value_lengths().to_numpy()
        n_known = np.add.reduceat(word_counts > 0, start_offsets)
        unmatched_words = pa.ListArray.from_arrays(
            lengths_to_offsets(n_tokens - n_known), words.filter(word_counts == 0)
        )
        return (
            n_tokens,
            n_known,
            np.add.reduceat(np.log10(word_counts + 1), start_offsets),
            unmatched_words,
        )

    schema = "n_tokens long, n_known long, log_counts double, others array<string>"
    partial_scores = map_texts(
        docs.select("doc_id", text_hash(), sanitized_text()),
        score_frequent_words,
        schema,
        SLICE_BYTES,
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    remaining_counts = _join_word_counts(
        partial_scores.select("row", explode("others").alias("other")), counts
    )
    remaining_scores = remaining_counts.groupBy("row").agg(
        expr("count(*) AS more_known"), expr("sum(log10(count + 1)) AS more_logs")
    )
    train_tokens = metrics["tokens"] or 0
    log_denominator = math.log10(train_tokens + metrics["distinct"] + 1)
    return partial_scores.join(remaining_scores, "row", "left").select(
        "doc_id",
        "text_hash",
        "n_tokens",
        expr("n_known + coalesce(more_known, 0) AS n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            expr("log_counts + coalesce(more_logs, 0)")
            - col("n_tokens") * log_denominator
        ).alias("base_score"),
    )


def _count_words(docs: DataFrame) -> DataFrame:
    def count_partition(batches: Batches) -> Iterator[Columns]:
        pending = []
        for batch in slice_batches(batches, SLICE_BYTES):
            if sum(counts.nbytes for counts in pending) > PENDING_COUNT_BYTES:
                yield _merge_value_counts(pending)
                pending = []
            pending.append(pc.value_counts(_tokens(batch["text"]).values))
        if pending:
            yield _merge_value_counts(pending)

    partial_counts = map_partitions(
        docs.select(sanitized_text()), count_partition, "word string, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _merge_value_counts(value_counts: list[pa.StructArray]) -> Columns:
    words, counts = pa.concat_arrays(value_counts).flatten()
    encoded = words.dictionary_encode()
    return encoded.dictionary, np.bincount(encoded.indices, counts).astype(np.int64)


def _join_word_counts(df: DataFrame, counts: DataFrame) -> DataFrame:
    """Inner-join the words in column ``other`` to their counts.

    The join key is a hash, which sorts much faster, and the words are then compared to rule out collisions.
    The comparison uses ``BETWEEN`` because Spark would turn an equality into a second join key.
    """
    left = df.withColumn("digest", xxhash64("other"))
    right = counts.withColumn("digest", xxhash64("word"))
    return skew_join(
        left, right, "digest", "inner", where="other BETWEEN word AND word"
    )


def _most_frequent_words(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` of the most frequent short words.

    The cutoff comes from a histogram, because a sort would send every partition's top rows to a single task.
    """
    short_words = counts.filter(octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
    bucket = floor(8 * log2("count"))
    for bucket_id, n_words in sorted(
        short_words.groupBy(bucket).count().collect(), reverse=True
    ):
        if (limit := limit - n_words) < 0:
            return short_words.filter(bucket > bucket_id)
    return short_words


def _tokens(texts: pa.Array) -> pa.ListArray:
    """Split texts into tokens. A trailing space yields an empty string as the end token, which no word can equal."""
    padded_texts = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded_texts))
