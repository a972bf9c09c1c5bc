"""A generalised suffix automaton over integer sequences (Blumer et al., 1985)."""

from collections.abc import Iterable

import numpy as np

from roadflow.functions.segments import (
    lengths_to_offsets,
    get_segment_ids,
    get_segment_positions,
)
from roadflow.llm.text import find_true_runs

ROOT = 0

_MIN_LANE_LENGTH = 256


class SuffixAutomaton:
    """Recognises every substring of the input sequences, with at most two states per symbol.

    A state represents the substrings that share the same set of end positions. ``depth`` is the
    length of the longest one, and ``link`` is the suffix link to the next shorter suffix's state.
    """

    def __init__(self, sequences: Iterable[list[int]], alphabet_size: int):
        builder = _AutomatonBuilder()
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = builder.extend(state, symbol)
        self.depth = np.array(builder.depth, np.int32)
        self.link = np.array(builder.link, np.int32).clip(ROOT)
        self._alphabet_size = np.int64(alphabet_size)
        sources = get_segment_ids(
            lengths_to_offsets([len(edges) for edges in builder.moves])
        )
        symbols = np.fromiter(
            (symbol for edges in builder.moves for symbol in edges), np.int64
        )
        targets = np.fromiter(
            (dst for edges in builder.moves for dst in edges.values()), np.int32
        )
        keys = sources * self._alphabet_size + symbols
        order = np.argsort(keys)
        self._keys = keys[order]
        self._targets = targets[order]

    @property
    def nbytes(self) -> int:
        return sum(
            array.nbytes for array in (self.depth, self.link, self._keys, self._targets)
        )

    def longest_matches(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state and length of the longest matching substring ending at each position.

        ``offsets`` delimit the texts, and negative symbols are out of vocabulary. Matching is
        vectorised over chunks of text (lanes): in each iteration, a lane either consumes its next
        symbol or follows one suffix link.
        """
        states, lengths = np.zeros((2, len(symbols)), np.int32)
        pos, emit_start, end = self._lanes(symbols, offsets)
        state, length = np.zeros((2, len(pos)), np.int32)
        while len(pos):
            key = state * self._alphabet_size + symbols[pos]
            transition = np.searchsorted(self._keys, key).clip(max=len(self._keys) - 1)
            matched = self._keys[transition] == key
            state = np.where(matched, self._targets[transition], self.link[state])
            length = np.where(matched, length + 1, self.depth[state])
            emit_idx = np.flatnonzero(matched & (pos >= emit_start))
            states[pos[emit_idx]], lengths[pos[emit_idx]] = (
                state[emit_idx],
                length[emit_idx],
            )
            pos += matched
            active_idx = np.flatnonzero(pos < end)
            pos, emit_start, end, state, length = (
                array[active_idx] for array in (pos, emit_start, end, state, length)
            )
        return states, lengths

    def nearest_marked(self, marked: np.ndarray) -> np.ndarray:
        """Return each state's nearest marked suffix-link ancestor (including itself), or ROOT."""
        nearest = np.where(marked, np.arange(len(marked), dtype=np.int32), self.link)
        while not np.array_equal(ancestors := nearest[nearest], nearest):
            nearest = ancestors
        return nearest

    def _lanes(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the positions where each lane starts reading, starts emitting matches, and ends.

        Matches cannot contain unknown symbols, so runs of known symbols are independent. Long runs
        are split into lanes that overlap by the maximum match length.
        """
        starts, ends = find_true_runs(symbols >= 0, offsets)
        overlap = int(self.depth.max())
        lane_size = max(_MIN_LANE_LENGTH, 4 * overlap)
        lane_offsets = lengths_to_offsets(-(-(ends - starts) // lane_size))
        run = get_segment_ids(lane_offsets)
        emit_start = starts[run] + get_segment_positions(lane_offsets) * lane_size
        return (
            np.maximum(emit_start - overlap, starts[run]),
            emit_start,
            np.minimum(emit_start + lane_size, ends[run]),
        )


class _AutomatonBuilder:
    """Builds a suffix automaton online, one symbol at a time."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.depth = [0]
        self.link = [-1]

    def extend(self, last_state: int, symbol: int) -> int:
        """Append ``symbol`` to ``last_state``'s longest substring and return the state reached."""
        if symbol in self.moves[last_state]:
            return self._solid_target(last_state, symbol)
        new_state = self._add({}, self.depth[last_state] + 1, ROOT)
        state = last_state
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._solid_target(state, symbol)
        return new_state

    def _solid_target(self, state: int, symbol: int) -> int:
        """Return a transition's target, cloning it if it also represents longer substrings."""
        target = self.moves[state][symbol]
        if self.depth[target] == self.depth[state] + 1:
            return target
        clone = self._add(
            dict(self.moves[target]), self.depth[state] + 1, self.link[target]
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add(self, transitions: dict[int, int], depth: int, suffix_link: int) -> int:
        self.moves.append(transitions)
        self.depth.append(depth)
        self.link.append(suffix_link)
        return len(self.moves) - 1
