"""Compile multiple regular expressions into one minimal deterministic finite automaton (DFA) over bytes.

Patterns are parsed by Python's regex parser. Glushkov's construction builds an NFA, subset
construction converts it to a DFA, and Moore's algorithm minimises it.
"""

from collections.abc import Iterable, Sequence
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

MAX_PATTERNS = 63
MAX_STATES = 100_000
# Delimiter between texts. UTF-8 never uses this byte, and no pattern matches it.
SEPARATOR = 0xFF
LANE_BYTES = 512
LANES = 2_048


class Automaton(NamedTuple):
    """DFA transition tables. State 0 is the initial state, and bit i of `accepts` marks a match of pattern i."""

    symbol_of_byte: np.ndarray
    moves: np.ndarray
    accepts: np.ndarray

    def scan(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets of bytes that lead to an accepting state, and the bitmask of patterns matched at each."""
        offsets = [np.empty(0, np.int64)]
        match_masks = [np.empty(0, np.int64)]
        state = 0
        for start in range(0, len(data), LANES * LANE_BYTES):
            states = self._run(
                self.symbol_of_byte.take(data[start : start + LANES * LANE_BYTES]),
                state,
            )
            match_indices = np.flatnonzero((self.accepts != 0).take(states))
            offsets.append(start + match_indices)
            match_masks.append(self.accepts[states[match_indices]])
            state = states[-1]
        return np.concatenate(offsets), np.concatenate(match_masks)

    def _run(self, symbols: np.ndarray, initial_state: int) -> np.ndarray:
        """Return the state after each symbol.

        The input is split into lanes that run in lockstep, all but the first speculatively from state 0.
        Mispredicted lanes are then rerun until both runs converge, usually within a few bytes.
        """
        lanes = (
            np.pad(symbols, (0, -len(symbols) % LANE_BYTES))
            .reshape(-1, LANE_BYTES)
            .T.copy()
        )
        states = np.empty(lanes.shape, np.int32)
        current = np.zeros(lanes.shape[1], np.int32)
        current[0] = initial_state
        for step, step_symbols in enumerate(lanes):
            current = states[step] = self.moves.take(
                current * self.moves.shape[1] + step_symbols
            )
        states = states.T.ravel()[: len(symbols)]

        transitions = memoryview(self.moves)
        state_view = memoryview(states)
        symbol_view = memoryview(symbols)
        for i in range(LANE_BYTES, len(symbol_view), LANE_BYTES):
            while (
                i < len(symbol_view)
                and (state := transitions[state_view[i - 1], symbol_view[i]])
                != state_view[i]
            ):
                state_view[i] = state
                i += 1
        return states


class Matcher:
    """Finds the lengths of matches anchored at a known start offset."""

    def __init__(self, patterns: Sequence[str]) -> None:
        symbol_of_byte, transitions, accepts = compile_patterns(patterns)
        self._n_patterns = len(patterns)
        self._symbols = symbol_of_byte.tolist()
        self._moves = transitions.tolist()
        self._accepts = accepts.tolist()
        self._dead = self._moves[0][self._symbols[SEPARATOR]]

    def longest(self, data: memoryview) -> list[int]:
        """Return the length of each pattern's longest match at the start of `data`, or 0 if there is none."""
        length_by_mask, state = {}, 0
        for length, byte in enumerate(data, 1):
            state = self._moves[state][self._symbols[byte]]
            if state == self._dead:
                break
            length_by_mask[self._accepts[state]] = length
        return [
            max(
                (
                    length
                    for mask, length in length_by_mask.items()
                    if mask >> pattern_id & 1
                ),
                default=0,
            )
            for pattern_id in range(self._n_patterns)
        ]


def compile_patterns(
    patterns: Sequence[str], *, search_backwards: bool = False
) -> Automaton:
    """Build the minimal DFA that matches each pattern at the start of its input.

    With `search_backwards` it reads a text in reverse and accepts wherever a match starts.
    Patterns may use character classes, groups, alternation, greedy quantifiers and flags such as `(?i)`.
    Anchors, lookarounds, backreferences and lazy quantifiers raise `ValueError`, as does exceeding `MAX_STATES`.
    """
    if not 0 < len(patterns) <= MAX_PATTERNS:
        raise ValueError(f"An automaton takes 1 to {MAX_PATTERNS} patterns.")
    nfa = _Positions(search_backwards)
    parsed = (_parser.parse(pattern.encode()) for pattern in patterns)
    last_sets = [nfa.add_sequence(nodes, nodes.state.flags, {0}) for nodes in parsed]
    # Bytes that match the same positions form an equivalence class and share one symbol.
    byte_classes, symbol_of_byte = np.unique(
        np.array(nfa.reads).T, axis=0, return_inverse=True
    )
    positions_by_symbol = [
        frozenset(np.flatnonzero(byte_class).tolist()) for byte_class in byte_classes
    ]
    restart = frozenset({0} if search_backwards else ())

    subsets = [frozenset({0})]
    state_ids = {frozenset({0}): 0}
    transitions = []
    for subset in subsets:
        follow_set = frozenset().union(*(nfa.follows[position] for position in subset))
        targets = [
            follow_set & positions | restart for positions in positions_by_symbol
        ]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need over {MAX_STATES} states. Replace counted repeats by `+`."
            )
    accepts = [
        sum(
            1 << pattern_id
            for pattern_id, last in enumerate(last_sets)
            if subset & last
        )
        for subset in subsets
    ]
    return Automaton(
        symbol_of_byte.astype(np.uint8),
        *_minimise_dfa(np.array(transitions), np.array(accepts)),
    )


def _minimise_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group equivalent states by partition refinement and keep one representative per group."""
    groups, n_groups = accepts, 0
    while True:
        group_ids = {}
        signatures = np.column_stack([groups, groups[transitions]])
        groups = np.array(
            [group_ids.setdefault(row.tobytes(), len(group_ids)) for row in signatures],
            np.int32,
        )
        if len(group_ids) == n_groups:
            representatives = np.unique(groups, return_index=True)[1]
            return groups[transitions[representatives]], accepts[representatives]
        n_groups = len(group_ids)


class _Positions:
    """Glushkov NFA that stores the matching bytes and the follow set of each pattern position.

    Position 0 is the initial state. The `add_` methods take the positions that can be active before
    a subexpression and return those that can be active after it.
    """

    def __init__(self, backwards: bool) -> None:
        self.reads = [[False] * 256]
        self.follows = [set()]
        self._direction = -1 if backwards else 1

    def add_sequence(self, nodes: Iterable, flags: int, last: set[int]) -> set[int]:
        for kind, value in list(nodes)[:: self._direction]:
            if kind is _parser.SUBPATTERN:
                _, add_flags, del_flags, subpattern = value
                last = self.add_sequence(
                    subpattern, (flags | add_flags) & ~del_flags, last
                )
            elif kind is _parser.BRANCH:
                last = set().union(
                    *(self.add_sequence(branch, flags, last) for branch in value[1])
                )
            elif kind is _parser.MAX_REPEAT:
                last = self.add_repeat(*value, flags, last)
            elif kind in (
                _parser.LITERAL,
                _parser.NOT_LITERAL,
                _parser.IN,
                _parser.ANY,
            ):
                last = self.add_byte((kind, value), flags, last)
            else:
                raise ValueError(f"An automaton cannot match the construct {kind}.")
        return last

    def add_repeat(
        self, min_count: int, max_count: int, body: Iterable, flags: int, last: set[int]
    ) -> set[int]:
        for _ in range(min_count):
            last = self.add_sequence(body, flags, last)
        if max_count is _parser.MAXREPEAT:
            # A placeholder that matches no byte collects the body's first set, which its last positions loop back to.
            entry = self._new_position([False] * 256)
            last = last | self.add_sequence(body, flags, {entry})
            for position in last:
                self.follows[position] |= self.follows[entry]
            return last
        reachable = set(last)
        for _ in range(max_count - min_count):
            last = self.add_sequence(body, flags, last)
            reachable |= last
        return reachable

    def add_byte(self, node: tuple, flags: int, last: set[int]) -> set[int]:
        regex = _compiler.compile(_parser.SubPattern(_parser.State(), [node]), flags)
        new_position = self._new_position(
            [
                byte != SEPARATOR and bool(regex.match(bytes([byte])))
                for byte in range(256)
            ]
        )
        for position in last:
            self.follows[position].add(new_position)
        return {new_position}

    def _new_position(self, byte_mask: list[bool]) -> int:
        self.reads.append(byte_mask)
        self.follows.append(set())
        return len(self.reads) - 1
