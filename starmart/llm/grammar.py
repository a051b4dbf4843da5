"""A weighted finite-state grammar for detecting abusive clauses.

A text is represented as a sequence of word classes and rewritten by a cascade of five small transducers: two tag
insults and threats, two tag negation and reported speech, and the last detects the clause's target and emits at most
one match per clause. They are composed into a single transducer. Each adds its own factors to a match, and a clause's
weight is their product: "you are an idiot" scores higher than "an idiot", and far higher than "you are not an idiot".
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable
from enum import IntEnum
from functools import cache, reduce
from typing import Any, NamedTuple


class WordClass(IntEnum):
    """Token classes for words and punctuation."""

    OTHER = 0
    BREAK = 1
    LINE_END = 2
    QUOTE = 3
    TARGET = 4
    NEGATION = 5
    REPORT = 6
    INTENT = 7
    INTENSIFIER = 8
    VIOLENCE = 9
    RUDE = 10
    INSULT = 11


# English seed words for each class. Rude words also have harmless meanings; insults rarely do.
SEED_WORDS = {
    WordClass.TARGET: "you your yours yourself yourselves you're u ya y'all him her them they they're he's she's",
    WordClass.NEGATION: "not never nor neither hardly don't doesn't didn't isn't aren't wasn't weren't won't wouldn't",
    WordClass.REPORT: "said says wrote writes called calls told tells quoted claimed claims shouted yelled posted alleged",
    WordClass.INTENT: "will i'll we'll gonna going shall should must deserve deserves hope go",
    WordClass.INTENSIFIER: "such total complete absolute utter damn bloody fucking",
    WordClass.VIOLENCE: "kill killed murder stab shoot shot strangle hurt punch beat hang burn die",
    WordClass.RUDE: "stupid dumb ugly fool pathetic worthless useless disgusting filthy trash garbage clown pig creep",
    WordClass.INSULT: "idiot idiots moron morons imbecile cretin loser losers scum scumbag bastard asshole dumbass jerk",
    WordClass.BREAK: "but however although . ! ? ; …",
    WordClass.QUOTE: '" “ ” « »',
}

# Prior weights of the factors added by the transducers, before fitting on any labels.
PRIOR_FACTORS = {
    "rude": 0.3,
    "insult": 1.5,
    "violence": 0.05,
    "threat": 1.0,
    "negated": 0.15,
    "reported": 0.2,
    "targeted": 3.0,
}

NEGATION_WINDOW = 4

Match = tuple[str, ...]
Symbol = WordClass | Match | None


class Transducer(NamedTuple):
    """A deterministic transducer: ``step`` maps a state and an input symbol to the next state and an output symbol."""

    start: Hashable
    step: Callable[[Any, Symbol], tuple[Hashable, Symbol]]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Return a transducer that feeds the output of ``first`` into ``second``."""

    def step(state: tuple, symbol: Symbol) -> tuple[tuple, Symbol]:
        first_state, intermediate = first.step(state[0], symbol)
        second_state, output = second.step(state[1], intermediate)
        return (first_state, second_state), output

    return Transducer((first.start, second.start), step)


def _tag_insult(is_intensified: bool, symbol: Symbol) -> tuple[bool, Symbol]:
    """Tag insults and rude words. A rude word directly after an intensifier, rude word or insult counts as an insult."""
    if symbol in (WordClass.RUDE, WordClass.INSULT):
        return True, (
            ("insult",) if is_intensified or symbol == WordClass.INSULT else ("rude",)
        )
    return symbol == WordClass.INTENSIFIER, symbol


def _tag_threat(has_intent: bool, symbol: Symbol) -> tuple[bool, Symbol]:
    """Tag a violent word as a threat if an intent word precedes it in the same clause."""
    if symbol == WordClass.VIOLENCE:
        return has_intent, ("threat",) if has_intent else ("violence",)
    return (
        symbol == WordClass.INTENT or (has_intent and not _ends_clause(symbol)),
        symbol,
    )


def _tag_negation(remaining: int, symbol: Symbol) -> tuple[int, Symbol]:
    """Tag matches as negated within ``NEGATION_WINDOW`` tokens after a negation in the same clause."""
    output = (*symbol, "negated") if remaining and isinstance(symbol, tuple) else symbol
    return (
        NEGATION_WINDOW
        if symbol == WordClass.NEGATION
        else 0 if _ends_clause(symbol) else max(remaining - 1, 0)
    ), output


def _tag_reported_speech(state: str, symbol: Symbol) -> tuple[str, Symbol]:
    """Tag matches after a reporting verb as reported, until the end of the clause or of the quotation it introduces."""
    output = (
        (*symbol, "reported")
        if state != "own" and isinstance(symbol, tuple)
        else symbol
    )
    if symbol == WordClass.LINE_END:
        return "own", output
    if state == "quoted":
        return "own" if symbol == WordClass.QUOTE else "quoted", output
    if state == "told":
        return {WordClass.QUOTE: "quoted", WordClass.BREAK: "own"}.get(
            symbol, "told"
        ), output
    return "told" if symbol == WordClass.REPORT else "own", output


def _emit_clause_match(
    state: tuple[bool, Match], symbol: Symbol
) -> tuple[tuple[bool, Match], Symbol]:
    """Emit the highest-weighted match at the end of a clause, tagged as targeted if the clause has a target word."""
    has_target, top_match = state
    if _ends_clause(symbol):
        return (False, ()), (
            ((*top_match, "targeted") if has_target else top_match)
            if top_match
            else None
        )
    if isinstance(symbol, tuple) and (
        not top_match or _prior_weight(symbol) > _prior_weight(top_match)
    ):
        top_match = symbol
    return (has_target or symbol == WordClass.TARGET, top_match), None


def _ends_clause(symbol: Symbol) -> bool:
    return symbol in (WordClass.BREAK, WordClass.LINE_END)


def _prior_weight(match: Match) -> float:
    return math.prod(PRIOR_FACTORS[factor] for factor in match)


CASCADE = (
    Transducer(False, _tag_insult),
    Transducer(False, _tag_threat),
    Transducer(0, _tag_negation),
    Transducer("own", _tag_reported_speech),
    Transducer((False, ()), _emit_clause_match),
)


class Grammar(NamedTuple):
    """The composed transducer's transition table. ``arcs[state][word_class]`` is (next state, match index or -1)."""

    arcs: list[list[tuple[int, int]]]
    matches: list[Match]

    def count_matches(self, word_classes: bytes) -> list[int]:
        """Count the clauses that produce each entry of ``matches`` in a text encoded as one word class per byte."""
        counts, state = [0] * (len(self.matches) + 1), 0
        if any(
            word_class in word_classes
            for word_class in (WordClass.INSULT, WordClass.RUDE, WordClass.VIOLENCE)
        ):
            for word_class in word_classes + bytes([WordClass.LINE_END]):
                state, match_idx = self.arcs[state][word_class]
                counts[match_idx] += 1
        return counts[:-1]


@cache
def grammar() -> Grammar:
    """Compose the cascade and build a transition table over its reachable states."""
    composed = reduce(compose, CASCADE)
    states = [composed.start]
    state_ids = {composed.start: 0}
    match_ids = {None: -1}
    arcs = []
    for state in states:
        arcs.append([])
        for next_state, output in (
            composed.step(state, word_class) for word_class in WordClass
        ):
            if state_ids.setdefault(next_state, len(states)) == len(states):
                states.append(next_state)
            arcs[-1].append(
                (
                    state_ids[next_state],
                    match_ids.setdefault(output, len(match_ids) - 1),
                )
            )
    return Grammar(arcs, list(match_ids)[1:])
