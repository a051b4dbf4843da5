"""Lexicon for the toxicity grammar: classifies words and learns additional insults from labelled examples."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, log

from starmart.llm.arrays import FragmentMemo, map_and_concat_fragments
from starmart.llm.grammar import SEED_WORDS, WordClass
from starmart.llm.tasks import Columns, map_partitions, map_texts, slice_batches
from starmart.sources.scratch import materialize_with_metrics

# (stem, word class) pairs. A stem with a trailing space matches only the whole word.
Lexicon = tuple[tuple[str, WordClass], ...]

STEM_LENGTHS = range(4, 9)
MAX_WORD_LENGTH = 40

# The maximum number of candidate stems, and the minimum toxic document count and log likelihood ratio for each.
MAX_STEMS = 20_000
MIN_DOCUMENTS = 3
MIN_LOG_LIKELIHOOD_RATIO = 9.0

# Minimum fraction of a stem's occurrences that must be in toxic examples to qualify for each class.
RUDE_PRECISION = 0.55
INSULT_PRECISION = 0.95

# Per-document cap on both the distinct words counted towards a stem and the words selected to explain the label.
WORDS_PER_DOCUMENT = 3

# Keep the cache small: words are cheap to reclassify, and a worker retains its cache across subsequent jobs.
CACHE_MAX_BYTES = 16 << 20

# Sentinel that preserves line breaks when a text is split on ASCII whitespace.
_LINE_END = "\N{LINE SEPARATOR}"
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_TOKEN = re.compile(rf"{_WORD.pattern}|[.!?;…\"“”«»{_LINE_END}]")
_SEED_WORD_CLASSES = {
    word: word_class
    for word_class, words in SEED_WORDS.items()
    for word in words.split()
} | {_LINE_END: WordClass.LINE_END}


def classify_words(texts: pa.Array, lexicon: Lexicon) -> list[bytes]:
    """Encode each text as the classes of its words and punctuation, one byte per token."""
    chunks = pc.ascii_split_whitespace(
        pc.replace_substring(texts, "\n", f" {_LINE_END} ")
    )
    return map_and_concat_fragments(
        _build_word_classifier(lexicon), chunks.values, chunks.offsets.to_numpy()
    ).to_pylist()


def learn_lexicon(examples: DataFrame) -> Lexicon:
    """Learn the stems that correlate with ``label`` 1 in materialized ``text`` examples and are needed to explain it.

    The second condition excludes ordinary words from heavily duplicated toxic texts: each toxic example
    contributes only its top few candidate words.
    """
    candidates = _find_toxic_stems(examples)
    ranks = {stem: rank for rank, stem in enumerate(candidates)}

    def get_top_ranks(texts: pa.Array) -> Columns:
        return [[_top_stem_ranks(text, ranks) for text in texts.to_pylist()]]

    top_ranks_df = map_texts(
        examples.filter("label = 1").select("text"), get_top_ranks, "ranks array<int>"
    )
    selected_ranks = {
        rank for (rank,) in top_ranks_df.select(explode("ranks")).distinct().collect()
    }
    return tuple(
        (stem, word_class)
        for stem, word_class in candidates.items()
        if ranks[stem] in selected_ranks
    )


@lru_cache(maxsize=1)
def _build_word_classifier(lexicon: Lexicon) -> FragmentMemo:
    """Build a cached classifier for whitespace-delimited chunks. Learned stems never override a function word's class."""
    stem_classes = dict(lexicon)
    prefixes = {stem[: STEM_LENGTHS.start] for stem in stem_classes}

    def classify(token: str) -> WordClass:
        seed_class = _SEED_WORD_CLASSES.get(token, WordClass.OTHER)
        if (
            f"{token} "[: STEM_LENGTHS.start] not in prefixes
            or WordClass.OTHER < seed_class < WordClass.RUDE
        ):
            return seed_class
        return max(
            [
                seed_class,
                *(
                    stem_classes.get(stem, seed_class)
                    for stem in _candidate_stems(token)
                ),
            ]
        )

    return FragmentMemo(
        lambda chunk: bytes(
            map(classify, _TOKEN.findall(_normalize_text(chunk.decode())))
        ),
        CACHE_MAX_BYTES,
    )


def _normalize_text(text: str) -> str:
    return text.casefold().replace("’", "'")


def _candidate_stems(word: str) -> list[str]:
    whole_word = [f"{word} "] if len(word) <= MAX_WORD_LENGTH else []
    return whole_word + [
        word[:length] for length in STEM_LENGTHS if length <= len(word)
    ]


def _top_stem_ranks(text: str, ranks: Mapping[str, int]) -> list[int]:
    """Return the ranks of a text's top candidate words, ranking each word by its best stem."""
    word_ranks: list[int] = []
    for word, count in Counter(_WORD.findall(_normalize_text(text))).items():
        if stem_ranks := [
            ranks[stem] for stem in _candidate_stems(word) if stem in ranks
        ]:
            word_ranks += [min(stem_ranks)] * min(count, WORDS_PER_DOCUMENT)
    return sorted(word_ranks)[:WORDS_PER_DOCUMENT]


def _find_toxic_stems(examples: DataFrame) -> dict[str, WordClass]:
    """Return the stems found mostly in toxic examples, by descending log likelihood ratio against the base rate."""
    schema = "stem string, uses double, toxic double, documents double"
    partial_counts = map_partitions(
        examples, lambda batches: map(_count_stems, slice_batches(batches)), schema
    )
    totals = partial_counts.groupBy("stem").agg(
        *(F.sum(name).alias(name) for name in partial_counts.columns[1:])
    )
    stems, metrics = materialize_with_metrics(
        totals, share=expr("coalesce((sum(toxic) + 1) / (sum(uses) + 2), 0.5)")
    )
    n_toxic = col("toxic")
    n_clean = expr("uses - toxic")
    precision = expr("toxic / (uses + 0.5)")
    llr = n_toxic * log(precision / metrics["share"]) + n_clean * log(
        (1 - precision) / (1 - metrics["share"])
    )
    is_candidate = (precision >= max(RUDE_PRECISION, metrics["share"])) & (
        col("documents") >= MIN_DOCUMENTS
    )
    ranked_df = stems.filter(is_candidate & (llr >= MIN_LOG_LIKELIHOOD_RATIO)).orderBy(
        -llr, -F.length("stem"), "stem"
    )
    top_stems = (
        ranked_df.limit(MAX_STEMS)
        .select("stem", precision >= INSULT_PRECISION)
        .collect()
    )
    return {
        stem: WordClass.INSULT if is_insult else WordClass.RUDE
        for stem, is_insult in top_stems
    }


def _count_stems(examples: pa.RecordBatch) -> Columns:
    """Return each stem with its occurrence count, toxic occurrence count and toxic document count."""
    list_type = pa.list_(pa.string())
    words = pa.array(
        [
            list(set(_WORD.findall(_normalize_text(text))))
            for text in examples["text"].to_pylist()
        ],
        list_type,
    )
    encoded_words = words.values.dictionary_encode()
    stems = pa.array(
        list(map(_candidate_stems, encoded_words.dictionary.to_pylist())), list_type
    )
    encoded_stems = stems.values.dictionary_encode()

    stems_per_word = pa.ListArray.from_arrays(
        stems.offsets, encoded_stems.indices
    ).take(encoded_words.indices)
    parent_rows = (
        words.value_parent_indices()
        .take(stems_per_word.value_parent_indices())
        .to_numpy()
    )
    pair_keys = (
        stems_per_word.values.to_numpy().astype(np.int64) * len(examples) + parent_rows
    )
    pair_keys, n_words = np.unique(pair_keys, return_counts=True)
    stem_idx, row_idx = np.divmod(pair_keys, len(examples))
    counts = n_words.clip(max=WORDS_PER_DOCUMENT)
    is_toxic = examples["label"].to_numpy()[row_idx]
    return encoded_stems.dictionary, *(
        np.bincount(stem_idx, weights)
        for weights in (counts, counts * is_toxic, is_toxic)
    )
