"""A SentencePiece model as a weighted finite-state transducer from bytes to piece ids.

It is a cascade of the normaliser and a lexicon, a trie of the pieces' bytes that emits an id and
returns to the root at each piece's end, with high-cost fallback arcs for single bytes. Composed
with a text it gives a lattice, whose shortest path in the tropical semiring (minimum over paths,
sum along a path) is the encoding.

A unigram model weights each piece by its score. BPE scores are only merge ranks, so per-piece
weights cannot reproduce BPE. However, a piece sequence is a valid BPE tokenization if and only if
every adjacent pair is (Berglund and van der Merwe, 2023). For BPE, the lattice is therefore also
lazily composed with a filter whose state is the last piece and which gives invalid pairs infinite
weight.
"""

import math
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from dishworth.llm.arrays import (
    RaggedArray,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_binaries,
    to_lists,
)
from dishworth.llm.automata import (
    Trie,
    find_all_matches,
    match_continuation_mask,
    select_leftmost_matches,
)
from dishworth.llm.normaliser import Normaliser
from dishworth.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    Piece,
    PieceModel,
)

UNKNOWN_TEXT = " \u2047 "
# Up to this byte depth, arcs are relaxed for all segments at once with vectorized operations.
SWEEP_DEPTH = 255
CACHED_PAIRS = 1 << 18


class PieceTransducer:
    """A compiled SentencePiece model, small enough to be serialized with each task."""

    def __init__(self, model: PieceModel):
        self.normaliser, self.n_ids, pieces = (
            Normaliser(model),
            len(model.pieces),
            model.pieces,
        )
        if all(piece.kind != BYTE for piece in pieces):
            # Out-of-vocabulary byte arcs keep the lattice connected and are emitted as unknown.
            pieces += tuple(Piece(f"<0x{byte:02X}>", kind=BYTE) for byte in range(256))
        self.surfaces = [_surface_form(piece) for piece in pieces]
        self.kinds = np.array([piece.kind for piece in pieces])
        self.is_marked = np.array(
            [piece.text.startswith(SPACE_MARK) for piece in pieces]
        )
        scores = np.array([piece.score for piece in pieces])
        piece_weights = np.zeros(len(scores)) if model.is_bpe else -scores
        self.weights = np.where(
            self.kinds == BYTE, piece_weights.max() + 10, piece_weights
        )
        normal_ids = self._of_kind(NORMAL)
        self.unknown = self._of_kind(UNKNOWN)[0]
        ranks = {self.surfaces[i]: -pieces[i].score for i in normal_ids if model.is_bpe}
        self.pair_weights = _PairFilter(self.surfaces, ranks)

        self.lexicon = Trie(
            {self.surfaces[i]: i for i in self._of_kind(BYTE) + normal_ids}
        )
        self.joins = np.zeros(1 << 16, bool)
        self.joins[
            [a << 8 | b for i in normal_ids for a, b in pairwise(self.surfaces[i])]
        ] = True
        symbol_ids = [
            i for i in self._of_kind(USER_DEFINED) if " " not in pieces[i].text
        ]
        self.symbols = (
            Trie({self.surfaces[i]: i for i in symbol_ids}) if symbol_ids else None
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids.

        Two bytes that are never adjacent within a piece force a token boundary. This splits the
        lattice into roughly word-sized segments, and each distinct segment is solved once. Every
        occurrence of a user-defined piece is its own segment.
        """
        data, offsets = self.normaliser(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joins[data[:-1].astype(np.uint16) << 8 | data[1:]]
        first, last, symbol_ids = np.zeros((3, 0), np.int32)
        if self.symbols:
            first, last, symbol_ids = select_leftmost_matches(
                find_all_matches(self.symbols, data, offsets)
            )
            is_boundary &= ~match_continuation_mask(first, last, len(is_boundary))
        is_boundary[offsets] = is_boundary[first] = is_boundary[last + 1] = True
        boundaries = np.flatnonzero(is_boundary)

        segments = to_binaries(data, boundaries).dictionary_encode()
        segment_paths = to_lists(
            *self._shortest_paths(*flatten_bytes(segments.dictionary))
        )
        symbol_paths = to_lists(symbol_ids, np.arange(len(symbol_ids) + 1))
        path_indices = np.array(segments.indices)
        path_indices[np.searchsorted(boundaries, first)] = len(
            segment_paths
        ) + np.arange(len(symbol_paths))
        paths = pa.concat_arrays([segment_paths, symbol_paths]).take(path_indices)
        id_offsets = paths.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return to_lists(*self._with_unknowns(paths.values.to_numpy(), id_offsets))

    def decode(self, encodings: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, treating null and out-of-vocabulary ids as unknown."""
        ids = encodings.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.n_ids), ids, self.unknown)
        id_offsets = lengths_to_offsets(
            pc.list_value_length(encodings).fill_null(0).to_numpy()
        )
        data, starts = flatten_bytes(pa.array(self.surfaces).take(ids))

        # Strip the first piece's leading space. With trimming, continue until a piece emits text.
        is_marked = self.is_marked[ids]
        trims_spaces = self.normaliser.trims_spaces
        content_offsets = (
            lengths_to_offsets(np.diff(starts) - is_marked) if trims_spaces else starts
        )
        is_leading = content_offsets[:-1] == np.repeat(
            content_offsets[id_offsets[:-1]], np.diff(id_offsets)
        )
        strip_indices = np.flatnonzero(
            is_leading & is_marked & (trims_spaces or self.normaliser.adds_space)
        )
        offsets = starts[id_offsets] - np.searchsorted(strip_indices, id_offsets)
        return to_binaries(np.delete(data, starts[strip_indices]), offsets)

    def _of_kind(self, kind: int) -> list[int]:
        return np.flatnonzero(self.kinds == kind).tolist()

    def _with_unknowns(self, ids: np.ndarray, offsets: np.ndarray) -> RaggedArray:
        """Without byte fallback, collapse each run of unmatched bytes into one unknown piece."""
        is_known = ids < self.n_ids
        if is_known.all():
            return ids, offsets
        keep_mask = np.append(is_known, True) | np.append(True, is_known)
        keep_mask[offsets] = True
        return (
            np.where(is_known, ids, self.unknown)[keep_mask[:-1]],
            lengths_to_offsets(keep_mask)[offsets],
        )

    def _shortest_paths(self, data: np.ndarray, offsets: np.ndarray) -> RaggedArray:
        """Relax the arcs in order of end position, then backtrack from each segment's end.

        One best arc per position is enough, since the filter lets only one path reach each.
        """
        pair_weights = self.pair_weights
        vocab_size = len(self.kinds)
        segment_ids = offsets_to_parent_indices(offsets)
        first, last, pieces = find_all_matches(self.lexicon, data, offsets)
        depth = np.minimum(
            np.arange(len(data)) - offsets[segment_ids], SWEEP_DEPTH
        ).astype(np.uint8)
        arcs_by_depth = np.argsort(depth[last], kind="stable")
        *layers, deep_arcs = np.split(
            arcs_by_depth, np.bincount(depth[last], minlength=256).cumsum()[:-1]
        )

        # Each segment has a state before its first byte, and one after every byte.
        source_states = np.arange(len(data)) + segment_ids
        initial_states = offsets + np.arange(len(offsets))
        distance = np.full(initial_states[-1], np.inf)
        best_piece = np.full(initial_states[-1], -1)
        distance[initial_states[:-1]] = 0
        for layer in filter(len, layers):
            start = source_states[first[layer]]
            end = source_states[last[layer]] + 1
            piece = pieces[layer]
            codes, pairs = pd.factorize(best_piece[start] * vocab_size + piece)
            pair_cost = np.array([pair_weights[pair] for pair in pairs.tolist()])[codes]
            cost = distance[start] + self.weights[piece] + pair_cost
            np.minimum.at(distance, end, cost)
            is_best = cost == distance[end]
            best_piece[end[is_best]] = piece[is_best]
        for arc in deep_arcs[np.argsort(last[deep_arcs], kind="stable")]:
            start = source_states[first[arc]]
            end = source_states[last[arc]] + 1
            piece = pieces.item(arc)
            pair_cost = pair_weights[best_piece.item(start) * vocab_size + piece]
            cost = distance[start] + self.weights[piece] + pair_cost
            if cost <= distance[end]:
                distance[end], best_piece[end] = cost, piece

        lengths = np.fromiter(map(len, self.surfaces), int)
        on_path = np.zeros(len(best_piece), bool)
        state = initial_states[1:] - 1
        while len(state := state[best_piece[state] >= 0]):
            on_path[state] = True
            state -= lengths[best_piece[state]]
        return (
            best_piece[on_path].astype(np.int32),
            lengths_to_offsets(on_path)[initial_states],
        )


def _surface_form(piece: Piece) -> bytes:
    if piece.kind == BYTE:
        return bytes([int(piece.text[1:-1], 16)])
    special_surfaces = {CONTROL: "", UNKNOWN: UNKNOWN_TEXT}
    return special_surfaces.get(
        piece.kind, piece.text.replace(SPACE_MARK, " ")
    ).encode()


class _PairFilter(dict):
    """A lazy cache of weights for adjacent piece pairs, keyed by left * len(surfaces) + right."""

    def __init__(self, surfaces: list[bytes], ranks: dict[bytes, float]):
        self.surfaces = surfaces
        self.ranks = ranks
        self.histories = {}

    def __missing__(self, pair: int) -> float:
        if len(self) >= CACHED_PAIRS:
            self.clear()
        self[pair] = (
            0.0 if self._may_follow(*divmod(pair, len(self.surfaces))) else math.inf
        )
        return self[pair]

    def _may_follow(self, left: int, right: int) -> bool:
        if self.surfaces[right] not in self.ranks:
            return True
        if not self._history(right):
            return False
        if left < 0 or self.surfaces[left] not in self.ranks or not self._history(left):
            return True
        # Replay both merge histories. The pair is valid unless a cross-boundary merge comes first.
        left_steps = iter(self.histories[left])
        right_steps = iter(self.histories[right])
        (_, left_symbol, left_rank), (right_symbol, _, right_rank) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_rank = self.ranks.get(left_symbol + right_symbol, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                _, left_symbol, left_rank = next(left_steps)
            else:
                right_symbol, _, right_rank = next(right_steps)

    def _history(self, piece_id: int) -> list[tuple[bytes, bytes, float]]:
        """Return (first symbol, last symbol, next merge rank) for each merge step of a piece.

        The list is empty if BPE merges cannot produce the piece.
        """
        if piece_id not in self.histories:
            symbols = [char.encode() for char in self.surfaces[piece_id].decode()]
            steps = []
            while not steps or steps[-1][2] < math.inf:
                ranks = [self.ranks.get(a + b, math.inf) for a, b in pairwise(symbols)]
                steps.append(
                    (symbols[0], symbols[-1], rank := min(ranks, default=math.inf))
                )
                if rank < math.inf:
                    index = ranks.index(rank)
                    symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self.histories[piece_id] = steps if len(symbols) == 1 else []
        return self.histories[piece_id]
