"""Toxicity scoring based on the clauses matched by a weighted finite-state grammar.

Training learns two things from the labels: additional insult words and stems, in any language in the corpus,
and the weight of each transducer's factor. A score depends only on the text.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from starmart.llm.documents import (
    text_hash,
    get_valid_labels,
    sanitized_text,
    exclude_documents,
)
from starmart.llm.grammar import PRIOR_FACTORS, grammar
from starmart.llm.lexicon import Lexicon, learn_lexicon, classify_words
from starmart.llm.tasks import Columns, map_texts
from starmart.sources.scratch import materialize

MAX_EXAMPLES = 10_000

# Calibration priors: the intercept (log odds of a text without matches), the coefficient of the log match weight,
# and the exponent that normalises the match weight by text length, measured in hundreds of words.
PRIOR_CALIBRATION = (-4.0, 5.0, 0.3)
PRIOR_STRENGTH = 1.0
FIT_ITERATIONS = 60


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon of learnt stems and a parameter vector: the grammar's log factors, then the calibration parameters.

    The default model uses only the grammar's English seed words.
    """

    lexicon: Lexicon = ()
    parameters: tuple[float, ...] = (
        *map(math.log, PRIOR_FACTORS.values()),
        *PRIOR_CALIBRATION,
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on the full text of at most ``max_examples`` documents with a valid ``label``, sampled by hash.

    Examples are deduplicated by ``doc_id``. Returns the default model if there are none.
    """
    labelled = docs.select("doc_id").distinct().join(get_valid_labels(labels), "doc_id")
    sampled_labels = broadcast(labelled.orderBy(xxhash64("doc_id")).limit(max_examples))
    examples = materialize(
        docs.select("doc_id", sanitized_text())
        .join(sampled_labels, "doc_id")
        .dropDuplicates(["doc_id"])
    )
    lexicon = learn_lexicon(examples)

    def extract_features(texts: pa.Array) -> Columns:
        counts, n_words = _count_matches(texts, lexicon)
        return counts.tolist(), n_words

    features = map_texts(
        examples.select("label", "text"),
        extract_features,
        "counts array<long>, n_words long",
    ).toArrow()
    counts = np.asarray(features["counts"].combine_chunks().flatten()).reshape(
        -1, len(grammar().matches)
    )
    return ToxicityModel(
        lexicon,
        _fit_parameters(
            counts, features["n_words"].to_numpy(), features["label"].to_numpy()
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, matched clause count ``n_clauses``, and ``score`` from 0 to 1.

    Every clause of a text is scanned. Texts without a match, including null and empty ones, get the minimum score.
    """

    def score_batch(texts: pa.Array) -> Columns:
        counts, n_words = _count_matches(texts, model.lexicon)
        return (
            counts.sum(axis=1),
            _predict_with_gradients(np.array(model.parameters), counts, n_words)[0],
        )

    return map_texts(
        docs.select("doc_id", text_hash(), sanitized_text()),
        score_batch,
        "n_clauses long, score double",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return exclude_documents(
        docs, score_toxicity(docs, model).filter(col("score") >= threshold)
    )


def _count_matches(texts: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's count per grammar match, and its number of words and punctuation marks."""
    word_classes = classify_words(texts, lexicon)
    return np.array(list(map(grammar().count_matches, word_classes))), np.array(
        list(map(len, word_classes))
    )


def _predict_with_gradients(
    parameters: np.ndarray, counts: np.ndarray, n_words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's probability and the gradient of its log odds with respect to the parameters."""
    log_factors, (intercept, coefficient, length_exponent) = (
        parameters[:-3],
        parameters[-3:],
    )
    has_factor = np.array(
        [[factor in match for factor in PRIOR_FACTORS] for match in grammar().matches],
        float,
    )
    log_length = np.log1p(n_words / 100)
    weights = (
        counts
        * np.exp(has_factor @ log_factors)
        * np.exp(-length_exponent * log_length)[:, None]
    )
    total = weights.sum(axis=1)
    slope = coefficient / (1 + total)
    gradients = [
        weights @ has_factor * slope[:, None],
        np.ones(len(total)),
        np.log1p(total),
        -slope * total * log_length,
    ]
    return (
        1 + np.tanh((intercept + coefficient * np.log1p(total)) / 2)
    ) / 2, np.column_stack(gradients)


def _fit_parameters(
    counts: np.ndarray, n_words: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit by damped Fisher scoring with a Gaussian prior, so factors unseen in training keep their prior value."""
    prior = np.array(ToxicityModel().parameters)
    parameters = prior.copy()
    for _ in range(FIT_ITERATIONS):
        probs, gradients = _predict_with_gradients(parameters, counts, n_words)
        fisher_information = (
            gradients.T * probs * (1 - probs)
        ) @ gradients + PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(
            fisher_information,
            gradients.T @ (labels - probs) - PRIOR_STRENGTH * (parameters - prior),
        )
        parameters += step / max(2, 2 * np.abs(step).max())
    return tuple(parameters.tolist())
