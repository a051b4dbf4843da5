"""Tests for the toxicity grammar and model training. The insults and threats are synthetic test data."""

import random

import pytest

from starmart.llm.grammar import CASCADE, WordClass, grammar
from starmart.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.helpers import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, SYLLABLES, documents, labels, prose

TOXIC = [
    "You are an idiot.",
    "what a pathetic LOSER",
    "I’ll kill you",
    "That is not true, but you are a moron",
    'She said "hello". You idiot!',
]
HARMLESS = [
    "You are not an idiot.",
    "I would never hurt you",
    'He said "Go away. You are an idiot" and left.',
    "Please take out the trash.",
    "The frost killed the roses.",
    "An idiotproof design",
]


def generate_toxic_prose(seed, n_words):
    """Generate prose containing three synthetic insults that share a stem."""
    rng = random.Random(seed)
    words = prose(seed, n_words).split(" ")
    for _ in range(3):
        words.insert(
            rng.randrange(len(words)), "zorb" + "".join(rng.choices(SYLLABLES, k=2))
        )
    return " ".join(words)


def test_composed_table_matches_sequential_transducers():
    rng, table = random.Random(7), grammar()
    for _ in range(300):
        word_classes = rng.choices(list(WordClass), k=40)
        symbols = [*word_classes, WordClass.LINE_END]
        for state, transition in CASCADE:
            for i, symbol in enumerate(symbols):
                state, symbols[i] = transition(state, symbol)
        assert table.count_matches(bytes(word_classes)) == [
            symbols.count(match) for match in table.matches
        ]


def test_scores_depend_on_clauses_not_individual_words(spark):
    texts = [*TOXIC, *HARMLESS]
    scored_df = score_toxicity(documents(spark, enumerate(texts)), ToxicityModel())
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert [text for doc_id, text in enumerate(texts) if scores[doc_id] >= 0.5] == TOXIC
    assert scores[0] > scores[1]


def test_edge_cases_get_lowest_score_and_long_text_is_not_truncated(spark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (20, prose(1, 70_000) + " You idiot")])
    model = fit_toxicity_model(
        docs_df, labels(spark, [(None, 1), (1, None), (2, 0), (2, 1), (999, 1)])
    )
    assert model == ToxicityModel()
    *clean_rows, toxic_row = sorted(
        score_toxicity(docs_df, model).select("score", "n_clauses").collect()
    )
    assert clean_rows == [(clean_rows[0].score, 0)] * len(EDGE_CASE_ROWS)
    assert toxic_row.n_clauses == 1 and 0 < clean_rows[0].score < toxic_row.score


@pytest.mark.usefixtures("as_if_large")
def test_learned_stems_detect_unseen_insults_without_overfitting_to_duplicates(spark):
    duplicated_text = generate_toxic_prose(0, 40) + " Quaint harbour."
    toxic_rows = [(n, generate_toxic_prose(n, 80)) for n in range(60)] + [
        (n, duplicated_text) for n in range(60, 100)
    ]
    clean_rows = [(n, prose(n, 80)) for n in range(100, 500)] + [
        (501, "Quaint harbour. Quaint harbour.")
    ]
    docs_df = documents(spark, toxic_rows + clean_rows)
    model = fit_toxicity_model(
        docs_df,
        labels(spark, [(n, int(n < 100)) for n in range(0, 500, 2)]),
        max_examples=200,
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id", "text"), clean_rows)
