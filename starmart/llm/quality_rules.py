"""Quality rules under weak supervision, in DataFrame functions only.

Each rule votes for a document, against it, or abstains. No labels are needed: expectation-maximisation estimates
every rule's accuracy from how the rules agree over the whole corpus. A document's posterior probability of being
good then decides, so one failed rule no longer sinks it, and a rule that is often wrong counts for little.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, tanh

from starmart.llm.documents import exclude_documents
from starmart.llm.text_statistics import compute_text_statistics
from starmart.sources.scratch import materialize


class Rule(NamedTuple):
    """SQL conditions on the text statistics under which a rule votes each way. It abstains if neither holds."""

    against: str
    in_favour: str = "false"


RULES = {
    "symbols": Rule("n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    "letterless_words": Rule("n_letterless_words > 0.25 * n_words"),
    "mark_runs": Rule("n_mark_runs > 0.2 * n_words"),
    "shouting": Rule("n_capitals > 0.5 * word_chars"),
    "word_length": Rule("word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words"),
    "function_words": Rule(
        "n_short_words < 0.05 * n_words",
        "n_short_words BETWEEN 0.15 * n_words AND 0.7 * n_words",
    ),
    "variety": Rule("n_distinct_words < 2 * sqrt(n_words)"),
    "repeated_lines": Rule("n_dup_lines > 0.3 * n_lines"),
    "repeated_passages": Rule("n_repeat_words > 0.2 * n_words"),
    "sentences": Rule(
        "n_ended_lines < 0.2 * n_lines",
        "n_ended_lines > 0.7 * n_lines AND n_mark_runs < 0.05 * n_words",
    ),
}

# Too short or too repetitive to keep, whatever the votes.
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Bounds the distinct patterns of votes, which are all that leaves the cluster.
MAX_VOTE_PATTERNS = 3**11

PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 10
EM_MAX_ITERATIONS = 200
EM_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and for each rule the probability that a vote of it is right."""

    good_share: float
    accuracies: tuple[float, ...]

    def probability(self, votes: Sequence[int]) -> float:
        """That a document with these votes of 1, -1 and 0 is good, if rules err independently."""
        evidence = sum(
            vote * _logit(accuracy)
            for vote, accuracy in zip(votes, self.accuracies, strict=True)
        )
        return (1 + math.tanh((_logit(self.good_share) + evidence) / 2)) / 2

    def posterior(self, votes: Column) -> Column:
        """:meth:`probability` for a column of votes."""
        evidence = sum(
            (votes[n] * _logit(accuracy) for n, accuracy in enumerate(self.accuracies)),
            lit(0.0),
        )
        return (1 + tanh((_logit(self.good_share) + evidence) / 2)) / 2


def evaluate_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Each row's :func:`text_statistics`, its ``votes``, ``base_failed``, ``probability`` and whether it is ``kept``.

    A row is kept if it has not failed the base test and its probability is at least ``min_probability``. Null and
    empty texts fail the base test. Repeated rows get the same verdict, and each counts in the estimate.
    """
    if (
        math.prod(2 if rule.in_favour == "false" else 3 for rule in rules.values())
        > MAX_VOTE_PATTERNS
    ):
        raise ValueError(
            f"the rules could vote in more than {MAX_VOTE_PATTERNS} patterns"
        )
    votes = (
        f"CASE WHEN {rule.against} THEN -1 WHEN {rule.in_favour} THEN 1 ELSE 0 END"
        for rule in rules.values()
    )
    voted = materialize(compute_text_statistics(docs)).withColumn(
        "votes", array(*map(expr, votes))
    )
    model = fit_label_model(
        sorted(voted.groupBy("votes").count().collect()), len(rules)
    )
    judged = voted.withColumns(
        {
            "base_failed": expr(BASE_FAILURE_CONDITION),
            "probability": model.posterior(col("votes")),
        }
    )
    return judged.withColumn(
        "kept", ~col("base_failed") & (col("probability") >= min_probability)
    )


def drop_low_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, with all their columns."""
    return exclude_documents(
        docs, evaluate_quality(docs, rules, min_probability).filter("NOT kept")
    )


def fit_label_model(
    patterns: Sequence[tuple[Sequence[int], int]], n_rules: int
) -> LabelModel:
    """Expectation-maximisation on the number of documents with each pattern of votes.

    Every rule starts out right more often than not, which settles which of the two classes is the good one. A
    rule that turns out no better than chance loses its say, but its votes are never reversed.
    """
    model = LabelModel(0.5, (PRIOR_ACCURACY,) * n_rules)
    for _ in range(EM_MAX_ITERATIONS):
        expected = [
            (votes, count, model.probability(votes)) for votes, count in patterns
        ]
        good_share = (sum(n * good for _, n, good in expected) + 1) / (
            sum(n for _, n in patterns) + 2
        )
        before, model = model, LabelModel(
            good_share,
            tuple(_estimate_rule_accuracy(expected, rule) for rule in range(n_rules)),
        )
        if (
            math.dist(
                (before.good_share, *before.accuracies), (good_share, *model.accuracies)
            )
            < EM_TOLERANCE
        ):
            break
    return model


def _estimate_rule_accuracy(
    expected: Sequence[tuple[Sequence[int], int, float]], rule: int
) -> float:
    cast = [
        (count, good if votes[rule] > 0 else 1 - good)
        for votes, count, good in expected
        if votes[rule]
    ]
    right = sum(count * chance for count, chance in cast) + PRIOR_ACCURACY * PRIOR_VOTES
    return max(0.5, right / (sum(count for count, _ in cast) + PRIOR_VOTES))


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
