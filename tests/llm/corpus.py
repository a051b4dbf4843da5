"""Small synthetic test corpora, including deliberate edge cases."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart.llm.vocabulary import tokenizer_path
from tests.helpers import create_df

BYTE_TOKENIZER = tokenizer_path("byte_bpe_50k.json")

SYLLABLES = ["ka", "lo", "mi", "ren", "tas", "vu", "dor", "é", "shi", "pa", "ne", "gul"]
FUNCTION_WORDS = ["the", "of", "and", "a", "to", "in"]

# Column names that the operators use internally.
CLASHING_NAMES = [
    "score",
    "ids",
    "length",
    "node",
    "root",
    "text_hash",
    "n_tokens",
    "n_words",
    "count",
    "key",
    "host",
]


def prose(seed: int, n_words: int) -> str:
    """Generate deterministic multi-line text in a synthetic language."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        )
        for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[i : i + 9]).capitalize() + rng.choice([". ", ".\n"])
        for i in range(0, n_words, 9)
    )
    return "".join(sentences).strip()


# Null, empty, blank and very long texts; null and duplicate ids; duplicate rows.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "one"),
    (5, "Ünï 中文 😀 no\u00a0break\u2003wide\x1cmark \x00"),
    (6, "It's <|endoftext|>'s   <|ENDOFTEXT|>\n\n1234"),
    (7, prose(7, 70_000)),
    (8, "x" * 50_000),
    (9, prose(9, 40)),
    (9, prose(9, 40)),
    (9, prose(10, 40)),
    (None, prose(11, 40)),
    (None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a (doc_id, text) DataFrame in a few partitions, with extra columns to test for name collisions."""
    docs = create_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    return docs.withColumns({name: lit("extra") for name in [*CLASHING_NAMES, "label"]})


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, "doc_id bigint, label int")
