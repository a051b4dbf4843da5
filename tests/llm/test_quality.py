"""Tests for text statistics, weakly supervised rules and the quality classifier. Some texts are deliberately corrupted."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from starmart.llm import quality_classifier as classifier
from starmart.llm.quality_rules import (
    RULES,
    Rule,
    drop_low_quality,
    fit_label_model,
    evaluate_quality,
)
from starmart.llm.text_statistics import compute_text_statistics
from tests.helpers import assert_rows, executed_plan
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, labels, prose

CORRUPTIONS = [
    lambda text: text.replace(" ", "### "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: " | ".join(word for word in text.split() if len(word) > 3),
    lambda text: " ".join(word for word in text.split()[:5] for _ in range(20)),
]
CLEAN_DOCS = [(n, prose(n, 30 + n % 200)) for n in range(100, 340)]
CORRUPTED_DOCS = [
    (n, CORRUPTIONS[n % 4](prose(n, 60 + n % 200))) for n in range(1000, 1080)
]


def test_counts_match_brute_force_without_udfs_or_shuffle(spark):
    rng = random.Random(4)
    noise = [
        "".join(
            rng.choices(["a ", "a ", "b\t", "\n", "a\r\n", "#😀 "], k=rng.randrange(90))
        )
        for _ in range(150)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(noise),
        *((n, "a " * n) for n in (7, 8, 9)),
        (0, prose(1, 9000) * 3),
    ]
    stats_df = compute_text_statistics(documents(spark, rows))
    assert_rows(
        stats_df.select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        [(doc_id, *brute_force.text_counts(text)) for doc_id, text in rows],
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", executed_plan(stats_df))


def test_remaining_statistics_match_worked_example(spark):
    stats_df = compute_text_statistics(
        documents(spark, [(1, 'Él said: "GO now!!"\r\n\n12 | of of'), (2, None)])
    )
    columns = [
        "n_distinct_words",
        "n_short_words",
        "n_letterless_words",
        "n_capitals",
        "n_mark_runs",
        "n_lines",
    ]
    assert_rows(
        stats_df.select(*columns, "n_ended_lines"), [(7, 3, 2, 3, 1, 2, 1), (0,) * 7]
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = random.Random(5)
    accuracies = (0.95, 0.85, 0.75, 0.6, 0.5)
    true_labels = (1 if rng.random() < 0.7 else -1 for _ in range(30_000))
    votes = (
        tuple(rng.choices([0, label, -label], [0.5, p, 1 - p])[0] for p in accuracies)
        for label in true_labels
    )
    model = fit_label_model(list(Counter(votes).items()), len(accuracies))
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.02
    )


def test_filter_keeps_prose_failing_one_rule_and_drops_corrupted_docs(spark):
    repeated_line_doc = (500, "\n".join(f"{prose(n, 9)}\nKa lo." for n in range(12)))
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, *CLEAN_DOCS, *CORRUPTED_DOCS, repeated_line_doc]
    )
    assert evaluate_quality(docs_df).where("doc_id = 500").first().votes.count(-1) == 1
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_rows(
        filtered_df.select("doc_id"), zip([7, 9, 9, 9, None, 500, *dict(CLEAN_DOCS)])
    )


def test_uninformative_rule_drops_nothing_from_clean_corpus(spark):
    rules = {**RULES, "coin": Rule("n_words % 2 = 0", "true")}
    assert evaluate_quality(documents(spark, CLEAN_DOCS), rules).where(
        "kept"
    ).count() == len(CLEAN_DOCS)


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(6).normal(0, 3, (30, 4))
    features = classifier.FourierFeatures.draw(np.zeros(4), np.ones(4), 20_000)(points)
    kernel = np.exp(
        -np.square(points[:, None] - points).sum(axis=2) / (2 * classifier.BANDWIDTH**2)
    )
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_pools_adjacent_violators():
    scores, positive_rates = classifier.fit_isotonic_regression(
        [(0.0, 4, 0), (0.2, 2, 2), (0.4, 2, 1), (0.6, 4, 1), (0.9, 1, 1)]
    )
    assert (scores.tolist(), positive_rates.tolist()) == (
        [0.0, 0.2, 0.6, 0.9],
        [0.0, 0.5, 0.5, 1.0],
    )


def test_classifier_predicts_held_out_rows_and_scores_edge_cases(spark):
    stats_df = classifier.materialize_statistics(
        documents(spark, [*EDGE_CASE_ROWS, *CLEAN_DOCS, *CORRUPTED_DOCS])
    )
    train_labels = [
        (doc_id, int(doc_id < 1000))
        for doc_id, _ in [*CLEAN_DOCS, *CORRUPTED_DOCS]
        if doc_id % 3
    ]
    invalid_labels = [(None, 1), (1, None), (2, 7), (3, 0), (3, 1), (5000, 1)]
    model = classifier.fit_quality_model(
        stats_df, labels(spark, [*train_labels, *train_labels[:9], *invalid_labels])
    )
    scored_rows = classifier.score_quality(stats_df, model).drop("text_hash").collect()
    assert len(scored_rows) == len(
        [*EDGE_CASE_ROWS, *CLEAN_DOCS, *CORRUPTED_DOCS]
    ) and all(0 <= score <= 1 for _, score in scored_rows)
    assert all(
        (score >= 0.5) == (doc_id < 1000)
        for doc_id, score in scored_rows
        if doc_id and doc_id >= 100
    )

    single_partition_model = classifier.fit_quality_model(
        stats_df.coalesce(1), labels(spark, train_labels)
    )
    assert model.weights == pytest.approx(single_partition_model.weights)


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(9, 1)], 1.0)])
def test_classifier_handles_zero_or_one_label(spark, known, score):
    stats_df = classifier.materialize_statistics(documents(spark, EDGE_CASE_ROWS[8:]))
    model = classifier.fit_quality_model(stats_df, labels(spark, known))
    assert_rows(
        classifier.score_quality(stats_df, model).select("score").distinct(), [(score,)]
    )
