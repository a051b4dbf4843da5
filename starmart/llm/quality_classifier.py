"""A calibrated quality classifier on document statistics, using kernel ridge regression with random Fourier features.

Cosines of random projections approximate a Gaussian kernel, so the model is linear and its normal equations are
sums over rows. Each partition computes partial sums, and the driver solves one small system. Isotonic regression
then calibrates ridge scores into probabilities. Training uses every labelled row, and the amount of data collected
to the driver does not grow with the row count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    expr,
    lit,
    log1p,
    stddev_pop,
)

from starmart.llm.documents import get_valid_labels
from starmart.llm.tasks import Batches, Columns, map_partitions, sum_partitions
from starmart.llm.text_statistics import share, compute_text_statistics
from starmart.operators.joins import skew_join
from starmart.sources.scratch import materialize, materialize_with_metrics

FOURIER_FEATURES = 256
L2_PENALTY = 0.1

# Kernel bandwidth, in standard deviations of each statistic.
BANDWIDTH = 4.0
MIN_STDDEV = 0.02

# Ridge scores fall roughly in [0, 1]. Calibration clips them to [-1, 2] and rounds to this many steps per unit.
GRID_STEPS = 512

# (numerator, denominator) count columns for every statistic except document length.
RATIO_FEATURES = (
    ("word_chars", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_short_words", "n_words"),
    ("n_letterless_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_mark_runs", "n_words"),
    ("n_symbols", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_dup_lines", "n_lines"),
    ("n_ended_lines", "n_lines"),
)
N_STATISTICS = len(RATIO_FEATURES) + 1


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose dot product approximates the Gaussian kernel between standardised statistics."""

    means: np.ndarray
    directions: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, means: np.ndarray, stddevs: np.ndarray, n_features: int
    ) -> FourierFeatures:
        """Sample ``n_features`` random features, using a fixed seed for reproducibility."""
        rng = np.random.default_rng(0)
        directions = (
            rng.normal(size=(len(means), n_features))
            / (BANDWIDTH * stddevs.clip(MIN_STDDEV))[:, None]
        )
        return cls(means, directions, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            (statistics - self.means) @ self.directions + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights and the isotonic calibration curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray


def materialize_statistics(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id``, ``text_hash`` and ``statistics`` for reuse in training and scoring.

    The statistics depend only on the text, and are all zero if it is null or empty.
    """
    values = array(
        log1p("n_words"), *(log1p(share(num, denom)) for num, denom in RATIO_FEATURES)
    )
    return materialize(
        compute_text_statistics(docs).select(
            "doc_id", "text_hash", values.alias("statistics")
        )
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    n_features: int = FOURIER_FEATURES,
    l2_penalty: float = L2_PENALTY,
) -> QualityModel:
    """Train on all rows whose ``doc_id`` has a valid ``label``. If there are none, the model always predicts 0.5.

    There is no intercept, so scores for out-of-distribution texts tend towards that of label 0.
    """
    stat_cols = [F.col("statistics")[i] for i in range(N_STATISTICS)]
    examples, moments = materialize_with_metrics(
        skew_join(statistics, get_valid_labels(labels), "doc_id", "inner").select(
            "statistics", "label"
        ),
        means=array(*(coalesce(avg(col), lit(0.0)) for col in stat_cols)),
        deviations=array(*(coalesce(stddev_pop(col), lit(1.0)) for col in stat_cols)),
    )
    feature_map = FourierFeatures.draw(
        np.array(moments["means"]), np.array(moments["deviations"]), n_features
    )

    def accumulate_normal_equations(batches: Batches) -> np.ndarray:
        sums = np.zeros((n_features, n_features + 1))
        for batch in batches:
            features = feature_map(_to_feature_matrix(batch))
            sums += features.T @ np.column_stack([features, batch["label"].to_numpy()])
        return sums

    sums = sum_partitions(
        examples, accumulate_normal_equations, n_features * (n_features + 1)
    ).reshape(n_features, -1)
    # Avoid linalg.inv: OpenBLAS's threaded LU can deadlock after a fork, and this process forked to launch the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(sums[:, :-1])
    inverse = (eigenvectors / (eigenvalues + l2_penalty)) @ eigenvectors.T
    weights = inverse @ sums[:, -1]

    def compute_loo_scores(batches: Batches) -> Iterator[Columns]:
        """Yield each row's label and leave-one-out score, which has a closed form for ridge regression."""
        for batch in batches:
            features = feature_map(_to_feature_matrix(batch))
            label = batch["label"].to_numpy()
            leverage = ((features @ inverse) * features).sum(axis=1)
            yield label, (features @ weights - leverage * label) / (1 - leverage)

    score_bin = expr(
        f"round(greatest(-1, least(2, score)) * {GRID_STEPS}) / {GRID_STEPS}"
    )
    bins = (
        map_partitions(examples, compute_loo_scores, "label int, score double")
        .groupBy(score_bin)
        .agg(count("*"), F.sum("label"))
    )
    return QualityModel(
        feature_map,
        weights,
        *fit_isotonic_regression(sorted(bins.collect()) or [(0.0, 2, 1)]),
    )


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and ``score``, the predicted probability of label 1.

    Identical texts get the same score.
    """

    def score_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            ridge_scores = model.features(_to_feature_matrix(batch)) @ model.weights
            yield batch["doc_id"], batch["text_hash"], np.interp(
                ridge_scores, model.scores, model.probabilities
            )

    return map_partitions(
        statistics, score_partition, "score double", keep=["doc_id", "text_hash"]
    )


def fit_isotonic_regression(
    bins: list[tuple[float, int, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on (score, row count, positive count) bins in ascending score order.

    Returns the minimum and maximum score of each pool, and the pool's positive rate at both.
    """
    pools: list[tuple[float, float, int, int]] = []
    for score, n_rows, n_positive in bins:
        min_score = score
        while pools and pools[-1][3] * n_rows >= n_positive * pools[-1][2]:
            min_score, _, prev_rows, prev_positive = pools.pop()
            n_rows, n_positive = n_rows + prev_rows, n_positive + prev_positive
        pools.append((min_score, score, n_rows, n_positive))
    curve = {
        score: n_positive / n_rows
        for *bounds, n_rows, n_positive in pools
        for score in bounds
    }
    return np.array(list(curve)), np.array(list(curve.values()))


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(-1, N_STATISTICS)
