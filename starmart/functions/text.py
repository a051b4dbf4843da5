"""Text normalization and tokenization."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    split,
    translate,
    trim,
    when,
)

# No character beyond the third Unicode plane has a canonical decomposition.
DECOMPOSABLE_CODEPOINT_LIMIT = 0x30000


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return all precomposed characters and their base characters without combining marks, as parallel strings."""
    base_chars = {}
    for char in filter(
        unicodedata.decomposition, map(chr, range(DECOMPOSABLE_CODEPOINT_LIMIT))
    ):
        parts = [
            c
            for c in unicodedata.normalize("NFD", char)
            if not unicodedata.category(c).startswith("M")
        ]
        if len(parts) == 1 and parts[0] != char:
            base_chars[char] = parts[0]
    return "".join(base_chars), "".join(base_chars.values())


def fold_spelling(text: Column | str) -> Column:
    """Lowercase and trim text and strip its accents, whether precomposed or decomposed."""
    unaccented = regexp_replace(
        translate(text, *_build_accent_mapping()), r"\p{M}+", ""
    )
    is_ascii = length(text) == octet_length(text)
    return trim(lower(when(~is_ascii, unaccented).otherwise(concat(text))))


def words(text: Column | str) -> Column:
    """Tokenize text into normalized words and emoji, preserving their order."""
    return regexp_extract_all(fold_spelling(text), lit(r"[\p{L}\p{N}]+|\p{So}"), 0)


def split_clauses(text: Column | str) -> Column:
    """Split text on line breaks, spaced dashes, and punctuation that is not inside a word or number."""
    return split(text, r"[\r\n]+|[.,;:!?]+(?:\s+|\z)|\s-\s")
