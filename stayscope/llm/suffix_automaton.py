"""Greedy parsing of texts into the longest phrases that occur in a reference text."""

from dataclasses import dataclass

import numpy as np

from stayscope.llm.ragged import Ragged

# Texts are split into lanes of this many bytes so that NumPy can vectorize across them. A phrase
# never crosses a lane boundary, regardless of the reference it is matched against.
LANE_BYTES = 512

# Pads the last lane of each text. Must not occur in texts or references.
PADDING = 0


@dataclass(frozen=True)
class Lanes:
    """``steps[i, j]`` is byte ``i`` of lane ``j``; ``per_text`` is the lane count of each text."""

    steps: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> "Lanes":
        n_lanes = -(-texts.lengths // LANE_BYTES)
        padded = np.full(n_lanes.sum() * LANE_BYTES, PADDING, np.uint8)
        for start, text in zip(
            ((np.cumsum(n_lanes) - n_lanes) * LANE_BYTES).tolist(), texts
        ):
            padded[start : start + len(text)] = text
        return cls(np.ascontiguousarray(padded.reshape(-1, LANE_BYTES).T), n_lanes)


@dataclass(frozen=True)
class SuffixAutomaton:
    """The minimal automaton whose paths from state 0 match the substrings of a reference.

    ``edges`` has one (state, byte, next state) row per transition, with at most three transitions
    per byte of the reference.
    """

    edges: np.ndarray

    @classmethod
    def of(cls, reference: bytes) -> "SuffixAutomaton":
        """Build the automaton with the online algorithm of Blumer et al. (1985)."""
        transitions: list[dict[int, int]] = [{}]
        suffix_link, max_len, last = [-1], [0], 0

        def add_state(length: int, link: int, outgoing: dict[int, int]) -> int:
            transitions.append(outgoing)
            suffix_link.append(link)
            max_len.append(length)
            return len(transitions) - 1

        for byte in reference:
            state, last = last, add_state(max_len[last] + 1, 0, {})
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_link[state]
            if state < 0:
                continue
            target = suffix_link[last] = transitions[state][byte]
            if max_len[target] > max_len[state] + 1:
                clone = add_state(
                    max_len[state] + 1, suffix_link[target], dict(transitions[target])
                )
                suffix_link[target] = suffix_link[last] = clone
                while state >= 0 and transitions[state].get(byte) == target:
                    transitions[state][byte] = clone
                    state = suffix_link[state]
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        return cls(np.array(edges, np.int32).reshape(-1, 3))

    def count_phrases(self, lanes: Lanes) -> np.ndarray:
        """Count the longest-match phrases in each text. An unknown byte counts as one phrase."""
        table, byte_to_column, start_offset = self._parsing_table()
        row_offsets = np.full(lanes.steps.shape[1], start_offset, np.int32)
        phrase_counts = np.zeros_like(row_offsets)
        for step in lanes.steps:
            entries = table.take(row_offsets + byte_to_column.take(step))
            phrase_counts += entries & 1
            row_offsets = entries >> 1
        return Ragged.of_lengths(phrase_counts, lanes.per_text).sums()

    def _parsing_table(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the flat transition table, the byte-to-column map and the start row's offset.

        The table has one row per state. Each entry is twice the offset of the next row, plus one
        if the byte starts a new phrase. A sentinel state without transitions means that no phrase
        is in progress.
        """
        state, byte, target = self.edges.T
        alphabet = np.sort(byte[state == 0])
        byte_to_column = np.ones(256, np.int32)
        byte_to_column[PADDING] = 0
        byte_to_column[alphabet] = 2 + np.arange(len(alphabet))
        width = len(alphabet) + 2
        sentinel_state = int(target.max(initial=0)) + 1
        restart_row = np.full(width, 2 * sentinel_state * width + 1, np.int32)
        restart_row[0] -= 1
        restart_row[byte_to_column[byte[state == 0]]] = (
            2 * width * target[state == 0] + 1
        )
        table = np.tile(restart_row, sentinel_state + 1)
        table[state * width + byte_to_column[byte]] = 2 * width * target
        return table, byte_to_column, sentinel_state * width
