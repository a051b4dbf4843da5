"""Brute-force Python reference implementations of the corpus operators. For small inputs only."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def simhash(text: str | None) -> int:
    tokens = lower_words(text)
    shingles = (
        [tokens[i : i + 4] for i in range(max(len(tokens) - 3, 1))] if tokens else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1), labels
    ):
        labels = new_labels
    return labels


def text_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words covered by repeated 8-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    covered = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def word_count_scores(
    texts: Iterable[str | None], training_texts: Sequence[str | None]
) -> list[tuple]:
    """Return (token count, in-vocabulary count, training token count, unigram log10 probability) for each text."""
    counts = Counter(
        token for text in training_texts for token in [*lower_words(text), None]
    )
    total = counts.total()
    freqs_per_text = (
        [counts[token] for token in [*lower_words(text), None]] for text in texts
    )
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            total,
            sum(math.log10((n + 1) / (total + len(counts) + 1)) for n in freqs),
        )
        for freqs in freqs_per_text
    ]
