"""Compile regular expressions into a single minimal deterministic finite automaton (DFA) over bytes.

Patterns are parsed by Python's regex parser and may use literals, character classes, groups, alternation, quantifiers
and the ``i`` and ``s`` flags. Character classes and case folding are ASCII-only. Anchors, lookarounds and
backreferences are rejected.
"""

import re
from collections.abc import Iterator, Sequence
from re import _parser as syntax
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can delimit the texts in a batch.
SEPARATOR = b"\xff"
MAX_STATES = 50_000

_TEXT_BYTES = frozenset(range(255))
_LANE_BYTES = 512
_CATEGORIES = {
    str(parsed[1][0][1]): frozenset(
        b"".join(re.findall(escape.encode(), bytes(_TEXT_BYTES)))
    )
    for escape, parsed in syntax.CATEGORIES.items()
    if parsed[0] is syntax.IN
}


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1


def _get_accepted_bytes(opcode, value, flags: int) -> frozenset[int]:
    """Return the bytes matched by a single-character pattern item."""
    if opcode is syntax.NOT_LITERAL:
        return _TEXT_BYTES - _get_accepted_bytes(syntax.LITERAL, value, flags)
    if opcode is syntax.ANY:
        return _TEXT_BYTES if flags & re.DOTALL else _TEXT_BYTES - set(b"\n")
    if opcode is syntax.CATEGORY:
        return _CATEGORIES[str(value)]
    if opcode is syntax.IN:
        charset = frozenset().union(
            *(
                _get_accepted_bytes(*item, flags)
                for item in value
                if item[0] is not syntax.NEGATE
            )
        )
        return _TEXT_BYTES - charset if value[0][0] is syntax.NEGATE else charset
    if opcode is syntax.LITERAL or opcode is syntax.RANGE:
        charset = bytes(
            [value] if opcode is syntax.LITERAL else range(value[0], value[1] + 1)
        )
        return _TEXT_BYTES & frozenset(
            charset + charset.swapcase() if flags & re.IGNORECASE else charset
        )
    raise ValueError(f"A finite automaton cannot express {str(opcode).lower()}.")


class _Fragment(NamedTuple):
    """A subexpression: whether it can match the empty string, and bitmasks of its first and last positions."""

    optional: bool = True
    first: int = 0
    last: int = 0


class _GlushkovAutomaton:
    """A Glushkov NFA, with one state per character position in the patterns. Position 0 is the start state."""

    def __init__(self):
        self.accepts, self.follows = [frozenset()], [0]

    def _link(self, sources: int, targets: int) -> None:
        for position in _iter_set_bits(sources):
            self.follows[position] |= targets

    def _chain(self, fragments: list[_Fragment]) -> _Fragment:
        result = _Fragment()
        for fragment in fragments:
            self._link(result.last, fragment.first)
            first = result.first | fragment.first * result.optional
            last = fragment.last | result.last * fragment.optional
            result = _Fragment(result.optional and fragment.optional, first, last)
        return result

    def _sequence(self, items, flags: int, direction: int) -> _Fragment:
        return self._chain(
            [self._item(opcode, value, flags, direction) for opcode, value in items][
                ::direction
            ]
        )

    def _item(self, opcode, value, flags: int, direction: int) -> _Fragment:
        if opcode is syntax.SUBPATTERN:
            _, add_flags, del_flags, items = value
            return self._sequence(items, (flags | add_flags) & ~del_flags, direction)
        if opcode is syntax.BRANCH:
            optional, first, last = zip(
                *(self._sequence(items, flags, direction) for items in value[1])
            )
            return _Fragment(any(optional), sum(first), sum(last))
        if opcode is syntax.MAX_REPEAT:
            min_count, max_count, items = value
            is_unbounded = max_count is syntax.MAXREPEAT
            copies = [
                self._sequence(items, flags, direction)
                for _ in range(max(min_count, 1) if is_unbounded else max_count)
            ]
            if is_unbounded:
                self._link(copies[-1].last, copies[-1].first)
            return self._chain(
                copies[:min_count]
                + [copy._replace(optional=True) for copy in copies[min_count:]]
            )
        position_mask = 1 << len(self.accepts)
        self.accepts.append(_get_accepted_bytes(opcode, value, flags))
        self.follows.append(0)
        return _Fragment(False, position_mask, position_mask)

    def add(self, pattern: str, direction: int) -> int:
        """Add a pattern in forward (1) or reverse (-1) direction and return a bitmask of its accepting positions."""
        parsed = syntax.parse(pattern.encode())
        return self._chain(
            [
                _Fragment(False, 1, 1),
                self._sequence(parsed, parsed.state.flags, direction),
            ]
        ).last


class Automaton(NamedTuple):
    """A DFA stored as lookup tables. State 0 is the start state."""

    classes: np.ndarray
    """The equivalence class of each byte. Bytes in the same class have the same transitions."""
    moves: np.ndarray
    """The transition table, indexed by state and byte class."""
    complete: np.ndarray
    """Accepting-state flags, indexed by state and pattern."""

    def minimal(self) -> "Automaton":
        """Return the minimal DFA, merging equivalent states with Moore's partition refinement algorithm."""
        blocks = np.unique(self.complete, axis=0, return_inverse=True)[1].ravel()
        n_blocks = 0
        while blocks.max() + 1 > n_blocks:
            n_blocks = blocks.max() + 1
            blocks = np.unique(
                np.column_stack([blocks, blocks[self.moves]]),
                axis=0,
                return_inverse=True,
            )[1].ravel()
        representatives = np.sort(np.unique(blocks, return_index=True)[1])
        state_ids = np.argsort(blocks[representatives]).astype(np.int32)
        return Automaton(
            self.classes,
            state_ids[blocks[self.moves[representatives]]],
            self.complete[representatives],
        )

    def run(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into lanes that run speculatively in lockstep, each from the start state. A sequential pass
        then propagates the actual state into each lane until it converges with the speculative state.
        """
        n_classes = self.moves.shape[1]
        n_lanes = -(-len(data) // _LANE_BYTES)
        symbols = data.ljust(n_lanes * _LANE_BYTES, SEPARATOR).translate(
            self.classes.tobytes()
        )
        steps = np.frombuffer(symbols, np.uint8).reshape(n_lanes, _LANE_BYTES).T.copy()
        speculative = np.empty(steps.shape, np.uint16)
        current = np.zeros(n_lanes, np.int32)
        for step, column in enumerate(steps):
            speculative[step] = current = self.moves.take(current * n_classes + column)

        states = speculative.T.flatten()
        states_view = memoryview(states)
        transitions = memoryview(self.moves.ravel())
        position = 0
        for start in range(_LANE_BYTES, len(data), _LANE_BYTES):
            position = max(position, start)
            while position < len(data):
                state = transitions[
                    states_view[position - 1] * n_classes + symbols[position]
                ]
                if state == states_view[position]:
                    break
                states_view[position] = state
                position += 1
        return states[: len(data)]


def compile_patterns(
    patterns: Sequence[str], searching_backwards: bool = False
) -> Automaton:
    """Compile all patterns into a single minimal DFA using subset construction.

    By default, matches are anchored at the first byte read. With ``searching_backwards``, the DFA instead scans a
    whole text in reverse and accepts at every position where a match starts.
    """
    nfa = _GlushkovAutomaton()
    accept_masks = [
        nfa.add(pattern, -1 if searching_backwards else 1) for pattern in patterns
    ]
    byte_masks = [
        sum(1 << i for i, charset in enumerate(nfa.accepts) if byte in charset)
        for byte in range(256)
    ]
    class_masks = list(dict.fromkeys(byte_masks))

    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        reachable = 0
        for position in _iter_set_bits(subset):
            reachable |= nfa.follows[position]
        targets = [reachable & mask | searching_backwards for mask in class_masks]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need over {MAX_STATES} states. Use fewer counted repeats."
            )

    classes = np.array([class_masks.index(mask) for mask in byte_masks], np.uint8)
    accepting = np.array(
        [[bool(subset & mask) for mask in accept_masks] for subset in subsets]
    )
    return Automaton(classes, np.array(transitions, np.int32), accepting).minimal()


class Matcher:
    """Finds matches of a single pattern anchored at a given byte offset."""

    def __init__(self, pattern: str):
        classes, transitions, accepting = compile_patterns([pattern])
        self._moves = transitions[:, classes].tolist()
        self._complete = accepting[:, 0].tolist()
        self._dead = self._moves[0][SEPARATOR[0]]

    def ends(self, data: bytes, position: int) -> list[int]:
        """Return the ascending end offsets of matches starting at ``position``. ``data`` must end with ``SEPARATOR``."""
        end_offsets, state = [], 0
        while state != self._dead:
            if self._complete[state]:
                end_offsets.append(position)
            state = self._moves[state][data[position]]
            position += 1
        return end_offsets
