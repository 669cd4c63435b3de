"""A weighted finite-state grammar for scoring abusive clauses.

Five small deterministic transducers each rewrite a clause's symbols and assign a weight to every transition. They are
composed into one transition table, where each arc's weight is the product of the five. A clause's score is the sum of
its arc weights, so "you are an idiot" scores higher than "what an idiot", which scores higher than "he said you are an
idiot" and "you are not an idiot".
"""

from collections.abc import Callable, Hashable, Iterable
from functools import reduce
from typing import NamedTuple

# Input symbols, followed by those emitted only by the target transducer.
SYMBOLS = range(15)
OTHER, INSULT, THREAT, TARGET, THIRD_PARTY, SPEAKER, COPULA = SYMBOLS[:7]
NEGATOR, LIMITER, REPORTER, QUOTE, PAUSE, CONTRAST = SYMBOLS[7:13]
AIMED_INSULT, VICTIM = SYMBOLS[13:]

# The scope of each cue in words, and the weight multiplier for abuse within that scope.
_NEGATION_REACH, _NEGATED = 3, 0.1
_TARGET_REACH, _AIMED = 4, 2.5
_THREAT_REACH, _THREATENED = 2, 3.0
_PREDICATE_WINDOW = 3
_INTENT_WINDOW = 4
_REPORTED_SPEECH_WEIGHT = 0.2


class Transducer(NamedTuple):
    """A weighted transducer whose ``step`` maps (state, input symbol) to (next state, output symbol, weight)."""

    start: Hashable
    step: Callable[[Hashable, int], tuple[Hashable, int, float]]


def _negation_step(reach: int, symbol: int) -> tuple[int, int, float]:
    """Down-weight the few words after a negator, stopping at a pause or contrast.

    A negated verb of harm is not a threat. A limiter directly after the negator, as in "not only", cancels negation.
    """
    if symbol == NEGATOR:
        return _NEGATION_REACH, symbol, 1.0
    if symbol in (PAUSE, CONTRAST) or (symbol == LIMITER and reach == _NEGATION_REACH):
        return 0, symbol, 1.0
    return (
        max(reach - 1, 0),
        OTHER if reach and symbol == THREAT else symbol,
        _NEGATED if reach else 1.0,
    )


def _reported_speech_step(
    state: tuple[bool, bool, bool], symbol: int
) -> tuple[tuple[bool, bool, bool], int, float]:
    """Down-weight quoted words, and words after a reporting verb whose subject is not the speaker.

    A closing quotation mark or a contrast ends the reported speech.
    """
    is_quoted, is_reported, follows_speaker = state
    if symbol == QUOTE:
        return (not is_quoted, False, False), OTHER, 1.0
    next_is_reported = (is_reported and symbol != CONTRAST) or (
        symbol == REPORTER and not follows_speaker
    )
    return (
        (is_quoted, next_is_reported, symbol == SPEAKER),
        symbol,
        _REPORTED_SPEECH_WEIGHT if is_quoted or is_reported else 1.0,
    )


def _target_step(
    state: tuple[int, bool], symbol: int
) -> tuple[tuple[int, bool], int, float]:
    """Tag an addressee as the potential victim of a preceding verb, and mark insults shortly after it as targeted.

    An insult targets a third party only when a copula links them, as in "he is an idiot".
    """
    reach, follows_third_party = state
    if symbol == TARGET:
        return (_TARGET_REACH, False), VICTIM, 1.0
    if symbol == COPULA and follows_third_party:
        return (_PREDICATE_WINDOW, False), symbol, 1.0
    next_reach = reach if symbol in (PAUSE, NEGATOR, LIMITER) else max(reach - 1, 0)
    return (
        (next_reach, symbol == THIRD_PARTY),
        AIMED_INSULT if reach and symbol == INSULT else symbol,
        1.0,
    )


def _threat_step(
    state: tuple[int, int, bool], symbol: int
) -> tuple[tuple[int, int, bool], int, float]:
    """Emit a threat only when a victim follows a verb of harm without a pause, so "kill a process" does not count.

    Harm to a third party counts as a threat only if the speaker is the subject.
    """
    intent_reach, reach, has_intent = state
    if reach and (symbol == VICTIM or (symbol == THIRD_PARTY and has_intent)):
        return (0, 0, False), THREAT, _THREATENED
    if symbol == THREAT:
        return (0, _THREAT_REACH, intent_reach > 0), OTHER, 1.0
    if symbol in (SPEAKER, PAUSE, CONTRAST):
        return (_INTENT_WINDOW if symbol == SPEAKER else 0, 0, False), symbol, 1.0
    return (
        (max(intent_reach - 1, 0), max(reach - 1, 0), has_intent and reach > 1),
        symbol,
        1.0,
    )


def _insult_step(state: None, symbol: int) -> tuple[None, int, float]:
    """Assign weights to insults and completed threats, and zero to all other symbols."""
    return (
        state,
        symbol,
        {INSULT: 1.0, AIMED_INSULT: _AIMED, THREAT: 1.0}.get(symbol, 0.0),
    )


ABUSE_TRANSDUCERS = (
    Transducer((False, False, False), _reported_speech_step),
    Transducer(0, _negation_step),
    Transducer((0, False), _target_step),
    Transducer((0, 0, False), _threat_step),
    Transducer(None, _insult_step),
)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers, feeding the output of ``first`` into ``second``."""

    def step(state: tuple, symbol: int) -> tuple[tuple, int, float]:
        first_state, intermediate, first_weight = first.step(state[0], symbol)
        second_state, output, second_weight = second.step(state[1], intermediate)
        return (first_state, second_state), output, first_weight * second_weight

    return Transducer((first.start, second.start), step)


class Grammar:
    """Composed transducers compiled to a transition table: (reachable state, symbol) to (next state, weight)."""

    def __init__(self, transducers: Iterable[Transducer] = ABUSE_TRANSDUCERS):
        composed = reduce(compose, transducers)
        states = [composed.start]
        state_ids = {composed.start: 0}
        self.arcs = []
        for state in states:
            transitions = [composed.step(state, symbol) for symbol in SYMBOLS]
            for next_state, _, _ in transitions:
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
            self.arcs.append(
                [
                    (state_ids[next_state], weight)
                    for next_state, _, weight in transitions
                ]
            )

    def weigh(self, clause: Iterable[int]) -> float:
        """Score a clause by summing its arc weights."""
        state, total = 0, 0.0
        for symbol in clause:
            state, weight = self.arcs[state][symbol]
            total += weight
        return total
