"""Per-document text statistics, computed with built-in Spark expressions to avoid shuffles and Python UDFs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    replace,
    right,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starmart.llm.documents import text_hash, sanitized_text

REPEAT_WINDOW = 8
HALF_WINDOWS = (1, 2, 4)

# Maps each output column to the regex whose matches it counts. In Java regexes, \s is exactly ASCII whitespace.
COUNTED_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_capitals": r"\p{Lu}",
    "n_mark_runs": r"\p{Punct}\p{Punct}+",
    "n_short_words": r"\s\p{L}{1,3}+(?!\S)",
    "n_letterless_words": r"\s[^\s\p{L}]++(?!\S)",
}
SENTENCE_END = r"[.!?…。！？][\"'”’)]?\s*$"


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and the counts below, all 0 for a null, empty or blank text.

    - ``n_words`` (split on ASCII whitespace), ``n_distinct_words``, and ``word_chars`` (code points in all words)
    - ``n_short_words`` (up to three letters) and ``n_letterless_words``
    - ``n_repeat_words``: words in 8-word windows that occur more than once, including the first occurrence
    - ``n_lines`` (non-blank), ``n_dup_lines`` (repeats of an earlier line), ``n_ended_lines`` (terminal punctuation)
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals``, and ``n_mark_runs`` (runs of two or more punctuation marks)
    """
    text = col("text")
    padded_text = concat(lit(" "), "text")
    word_stats = _evaluate_once(_split_words(text), _word_counts)
    line_stats = _evaluate_once(
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")), _line_counts
    )
    pattern_counts = {
        name: regexp_count(padded_text, lit(pattern))
        for name, pattern in COUNTED_PATTERNS.items()
    }
    # A generator is evaluated once, whereas each field of a plain struct would be recomputed from the text.
    df = docs.select(
        "doc_id", text_hash(), explode(array(sanitized_text())).alias("text")
    )
    df = (
        df.select("*", inline(array(word_stats)))
        .select("*", inline(array(line_stats)))
        .withColumns(pattern_counts)
    )
    return df.select(
        "doc_id", "text_hash", *(col(name).cast("long") for name in df.columns[3:])
    )


def share(numerator: str, denominator: str) -> Column:
    """Return the ratio of two count columns, or 0 when both are 0."""
    return col(numerator) / greatest(denominator, lit(1))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it for every array element."""
    return transform(array(value), lambda x: func(x))[0]


def _split_words(text: Column) -> Column:
    """Split on ASCII whitespace. Splitting on a single character takes half the time of a regex split."""
    for whitespace_char in "\t\n\v\f\r":
        text = replace(text, lit(whitespace_char), lit(" "))
    return array_remove(split(text, " "), "")


def _word_counts(words: Column) -> Column:
    return struct(
        size(words).alias("n_words"),
        size(array_distinct(words)).alias("n_distinct_words"),
        length(concat_ws("", words)).alias("word_chars"),
        when(size(words) > REPEAT_WINDOW, _count_repeated_words(words))
        .otherwise(0)
        .alias("n_repeat_words"),
    )


def _line_counts(lines: Column) -> Column:
    terminated_lines = F.filter(
        lines, lambda line: right(rtrim(line), lit(3)).rlike(SENTENCE_END)
    )
    return struct(
        size(lines).alias("n_lines"),
        (size(lines) - size(array_distinct(lines))).alias("n_dup_lines"),
        size(terminated_lines).alias("n_ended_lines"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Windows are compared by a 64-bit hash of their two halves' hashes. The sort only runs for texts with repeats.
    """

    def combine_half_windows(half_windows: Column, width: int) -> Column:
        n = size(half_windows) - width
        return zip_with(
            F.slice(half_windows, 1, n),
            F.slice(half_windows, width + 1, n),
            lambda a, b: xxhash64(a, b),
        )

    windows = words
    for width in HALF_WINDOWS:
        windows = _evaluate_once(windows, partial(combine_half_windows, width=width))

    def count_from_hashes(window_hashes: Column) -> Column:
        sorted_windows = sort_array(
            transform(
                window_hashes, lambda w, i: struct(w.alias("window"), i.alias("at"))
            )
        )
        has_repeats = size(array_distinct(window_hashes)) < size(window_hashes)
        return when(
            has_repeats,
            _evaluate_once(
                _evaluate_once(sorted_windows, _repeated_window_starts),
                _count_covered_words,
            ),
        ).otherwise(0)

    return _evaluate_once(windows, count_from_hashes)


def _repeated_window_starts(sorted_windows: Column) -> Column:
    """Return the start positions, in ascending order, of windows that equal an adjacent entry in the sorted array."""

    def is_repeated(entry: Column, i: Column) -> Column:
        return entry["window"].isin(
            get(sorted_windows, i - 1)["window"], get(sorted_windows, i + 1)["window"]
        )

    return sort_array(F.filter(sorted_windows, is_repeated)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ``starts``, counting overlaps once."""
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, words: acc + words)
