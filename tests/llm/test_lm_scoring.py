"""Tests that the attention model is normalised and causal, has correct gradients, and learns from its corpus."""

import math

import numpy as np
import pytest

from starmart.llm import attention
from starmart.llm.attention import STRIDE, AttentionModel, SoftmaxTree
from starmart.llm.lm_scoring import (
    score_documents,
    materialize_subwords,
    train_language_model,
)
from starmart.llm.word_model import score_by_word_counts
from tests.helpers import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import BYTE_TOKENIZER, EDGE_CASE_ROWS, documents, prose

N_TOKENS = 90


def flatten_token_ids(*texts):
    return np.array([id_ for text in texts for id_ in text], np.uint32), np.cumsum(
        [0, *map(len, texts)]
    )


@pytest.fixture
def draw():
    return np.random.default_rng(3)


@pytest.fixture
def model(draw):
    """Return an attention model with random double-precision weights."""
    tree = SoftmaxTree(draw.integers(50, size=N_TOKENS) ** 2.0)
    initial_state = AttentionModel(tree).state
    return AttentionModel(tree, initial_state + draw.normal(0, 0.2, len(initial_state)))


def test_next_token_probabilities_sum_to_one(model, draw):
    context = draw.integers(N_TOKENS - 1, size=40).tolist()
    log_probs = [
        model.token_log_probabilities(*flatten_token_ids([*context, token]))[40]
        for token in range(N_TOKENS)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_attention_is_causal_and_limited_to_context_window(model, draw):
    text = draw.integers(1, N_TOKENS - 1, size=5 * STRIDE).tolist()
    position = STRIDE + 3
    perturbed = [*text[:position], 0, *text[position + 1 :]]
    changed = (
        np.abs(
            model.token_log_probabilities(*flatten_token_ids(text))
            - model.token_log_probabilities(*flatten_token_ids(perturbed))
        )
        > 1e-12
    )
    assert np.flatnonzero(changed).tolist() == list(range(position, 3 * STRIDE))


def test_each_token_is_scored_once_regardless_of_batching(model, draw, monkeypatch):
    texts = [
        draw.integers(N_TOKENS - 1, size=n).tolist()
        for n in (0, STRIDE - 1, STRIDE, 200, 0, 1)
    ]
    unbatched = [
        model.token_log_probabilities(*flatten_token_ids(text)) for text in texts
    ]
    assert list(map(len, unbatched)) == [len(text) + 1 for text in texts]
    monkeypatch.setattr(attention, "BATCH_BLOCKS", 3)
    assert model.score(*flatten_token_ids(*texts)) == pytest.approx(
        [log_probs.sum() / math.log(10) for log_probs in unbatched]
    )


def test_gradients_match_finite_differences(model, draw):
    (blocks,) = model.batches(
        *flatten_token_ids(*(draw.integers(N_TOKENS - 1, size=n) for n in (45, 3)))
    )
    for name, (rows, gradient) in model.evaluate(blocks, with_gradients=True)[
        1
    ].items():
        perturbation = draw.normal(0, 1e-6, gradient.shape)
        losses = []
        for step in (1, -2, 1):
            model.weights[name][rows] += step * perturbation
            losses.append(-model.evaluate(blocks)[0].sum())
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        ), name


def test_gradients_are_independent_of_matmul_chunk_size(model, draw, monkeypatch):
    (blocks,) = model.batches(
        *flatten_token_ids(*(draw.integers(N_TOKENS - 1, size=n) for n in (300, 3)))
    )
    expected = model.evaluate(blocks, with_gradients=True)[1]
    monkeypatch.setattr(attention, "PRODUCT_ROWS", 16)
    for name, (rows, gradient) in model.evaluate(blocks, with_gradients=True)[
        1
    ].items():
        assert np.array_equal(rows, expected[name][0]) and np.allclose(
            gradient, expected[name][1]
        ), name


def test_scores_stay_finite_with_extreme_weights(model, draw):
    extreme_model = AttentionModel(model.tree, (model.state * 8).astype(np.float32))
    extreme_model.weights["output"] *= 50
    log_probs = extreme_model.token_log_probabilities(
        *flatten_token_ids(draw.integers(N_TOKENS - 1, size=500))
    )
    assert np.isfinite(log_probs).all() and log_probs.max() <= 0


def test_attention_learns_dependencies_beyond_previous_token(draw, monkeypatch):
    monkeypatch.setattr(attention, "BATCH_BLOCKS", 32)

    def make_copy_task(n_texts):
        return flatten_token_ids(
            *([token, 8, 8, token] for token in draw.integers(8, size=n_texts))
        )

    attention_model = AttentionModel(SoftmaxTree(np.ones(10)))
    attention_model.learn(*make_copy_task(8000))
    assert (
        np.exp(
            attention_model.token_log_probabilities(*make_copy_task(100))[3::5]
        ).min()
        > 0.8
    )


def test_trained_model_ranks_held_out_text_above_reversed_and_scores_edge_cases(spark):
    held_out = prose(0, 200)
    rows = [*EDGE_CASE_ROWS, (20, held_out), (21, " ".join(held_out.split(" ")[::-1]))]
    subwords = materialize_subwords(
        documents(spark, [*rows, *((n, prose(n, 600)) for n in range(100, 300))]),
        BYTE_TOKENIZER,
    )
    trained = train_language_model(subwords.filter("doc_id >= 100"), BYTE_TOKENIZER)
    scored = (
        score_documents(subwords.filter("doc_id IS NULL OR doc_id < 100"), trained)
        .drop("text_hash")
        .collect()
    )
    assert_rows((row[:1] for row in scored), (row[:1] for row in rows))
    assert all(-math.inf < score < 0 for _, score in scored)
    scores = dict(scored)
    assert scores[1] == pytest.approx(scores[2])
    assert scores[7] / 70_000 == pytest.approx(scores[20] / 200, rel=0.1)
    assert scores[20] > 1.03 * scores[20] > scores[21]


def test_empty_training_set_produces_uniform_model(spark):
    subwords = materialize_subwords(documents(spark, [(1, "a b")]), BYTE_TOKENIZER)
    (row,) = score_documents(
        subwords, train_language_model(subwords.limit(0), BYTE_TOKENIZER)
    ).collect()
    assert row.score == pytest.approx(-3 * math.log10(50_258))


@pytest.mark.parametrize(
    ("n_training", "frequent_words"), [(10, 20), (10, 10_000), (0, 20)]
)
def test_word_count_scores_match_reference_for_any_frequent_word_limit(
    spark, n_training, frequent_words
):
    training_rows = EDGE_CASE_ROWS[:n_training]
    scored = score_by_word_counts(
        documents(spark, EDGE_CASE_ROWS),
        documents(spark, training_rows),
        frequent_words,
    )
    expected = brute_force.word_count_scores(
        (text for _, text in EDGE_CASE_ROWS), [text for _, text in training_rows]
    )
    assert_rows(
        scored.drop("text_hash"),
        [(row[0], *stats) for row, stats in zip(EDGE_CASE_ROWS, expected, strict=True)],
    )
