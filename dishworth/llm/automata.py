"""Byte-level deterministic finite automata, vectorized over every start position in many texts.

State 0 is the start state. No transition leads to it, so `step` returns 0 for a missing transition.
`outputs` holds each state's output value, or -1 for non-accepting states.
"""

from collections.abc import Mapping

import numpy as np
import pandas as pd


class Trie:
    """A trie that maps byte-string keys to integer values."""

    def __init__(self, numbers: Mapping[bytes, int]):
        arcs, outputs = {}, {}
        for key, value in numbers.items():
            state = 0
            for byte in key:
                state = arcs.setdefault(state << 8 | byte, len(arcs) + 1)
            outputs[state] = value
        # Arc i is keyed by its source state and input byte, and leads to state i + 1.
        self.arcs = pd.Index(list(arcs), dtype=np.int64)
        self.outputs = np.full(len(arcs) + 1, -1, np.int32)
        self.outputs[list(outputs)] = list(outputs.values())

    def step(self, states: np.ndarray, input_bytes: np.ndarray) -> np.ndarray:
        return self.arcs.get_indexer(states << 8 | input_bytes) + 1


class DoubleArrayTrie:
    """A double-array trie of 32-bit units, as serialized in model files (Aoe, 1989).

    A unit with its high bit set stores a key's value. Any other unit encodes a state: eight bits
    for the incoming byte label, one leaf flag, one flag that scales the offset by 256, and the
    remaining bits for the offset that locates its transitions and value.
    """

    def __init__(self, content: bytes):
        units = np.frombuffer(content, "<u4").astype(np.int64)
        is_state = units >> 31 == 0
        has_leaf = units >> 8 & 1 == 1
        is_scaled = units >> 9 & 1
        self.labels = np.where(is_state, units & 0xFF, -1).astype(np.int16)
        self.bases = is_state * (np.arange(len(units)) ^ (units >> 10 << 8 * is_scaled))
        values = units[self.bases] & 0x7FFFFFFF
        self.outputs = np.where(is_state & has_leaf, values, -1).astype(np.int32)

    def step(self, states: np.ndarray, input_bytes: np.ndarray) -> np.ndarray:
        targets = self.bases[states] ^ input_bytes
        return targets * (self.labels[targets] == input_bytes)


def find_all_matches(
    trie: Trie | DoubleArrayTrie, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return all matches within each text, shortest first.

    The result has three rows: start offsets, inclusive end offsets and output values.
    """
    text_end = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.arange(len(data), dtype=np.int32)
    ends = starts
    states = np.zeros(len(data), np.int64)
    matches = [np.zeros((3, 0), np.int32)]
    while len(starts):
        states = trie.step(states, data[ends])
        outputs = trie.outputs[states]
        accepting = np.flatnonzero(outputs >= 0)
        matches.append([starts[accepting], ends[accepting], outputs[accepting]])
        active = np.flatnonzero((states > 0) & (ends + 1 < text_end[starts]))
        starts = starts[active]
        ends = ends[active] + 1
        states = states[active]
    return np.concatenate(matches, axis=1)


def select_leftmost_matches(matches: np.ndarray) -> np.ndarray:
    """Select leftmost non-overlapping matches, preferring the last listed at each start offset."""
    matches = matches[:, ::-1]
    matches = matches[:, np.unique(matches[0], return_index=True)[1]]
    starts, ends, _ = matches
    next_match = np.searchsorted(starts, ends, "right")
    # Select matches that overlap no earlier match, then follow `next_match` from each selected one.
    is_selected = np.ones(len(starts) + 1, bool)
    is_selected[1:-1] = starts[1:] > np.maximum.accumulate(ends)[:-1]
    frontier = next_match[is_selected[:-1]]
    while len(frontier := frontier[~is_selected[frontier]]):
        is_selected[frontier] = True
        frontier = next_match[frontier]
    return matches[:, is_selected[:-1]]


def match_continuation_mask(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return a mask over `size` bytes that marks every byte of a match except its first.

    Matches must not overlap, and `ends` are inclusive.
    """
    deltas = np.zeros(size + 1, np.int8)
    deltas[starts + 1] += 1
    deltas[ends + 1] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int8) > 0
