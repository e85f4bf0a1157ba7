"""Text normalisation, the first stage of a SentencePiece transducer: produces bytes to segment."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dishworth.llm.arrays import (
    RaggedArray,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_binaries,
)
from dishworth.llm.automata import (
    DoubleArrayTrie,
    Trie,
    find_all_matches,
    match_continuation_mask,
    select_leftmost_matches,
)
from dishworth.llm.piece_model import SPACE_MARK, USER_DEFINED, PieceModel


class Normaliser:
    """Applies a model's character map, such as NFKC, and its whitespace rules."""

    def __init__(self, model: PieceModel):
        self.adds_space = model.adds_space
        self.trims_spaces = model.trims_spaces
        symbols = [
            piece.text.encode() for piece in model.pieces if piece.kind == USER_DEFINED
        ]
        self.rewriter = (
            _Rewriter(model.character_map, symbols) if model.character_map else None
        )

    def __call__(self, texts: pa.Array) -> RaggedArray:
        was_empty = pc.equal(texts, "")
        if self.rewriter:
            texts = self.rewriter(texts)
        if self.trims_spaces:
            texts = pc.replace_substring_regex(pc.ascii_ltrim(texts, " "), "  +", " ")
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self.adds_space:
            texts = pc.if_else(
                was_empty, texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return flatten_bytes(pc.ascii_rtrim(texts, " ") if self.trims_spaces else texts)


class _Rewriter:
    """Applies a character map using leftmost-longest matching, except within the given symbols.

    The serialized map contains the trie size, the trie and the null-terminated replacements. The
    trie maps each key to the offset of its replacement. Symbols are added as identity mappings.
    """

    def __init__(self, character_map: bytes, symbols: list[bytes]):
        trie_end = 4 + int.from_bytes(character_map[:4], "little")
        buffers = [character_map[trie_end:], *(symbol + b"\0" for symbol in symbols)]
        symbol_offsets = lengths_to_offsets(
            np.array([len(buffer) for buffer in buffers])
        )[1:]
        self.machines = DoubleArrayTrie(character_map[4:trie_end]), Trie(
            dict(zip(symbols, symbol_offsets))
        )
        self.replacements = np.frombuffer(b"".join(buffers), np.uint8)
        self.ends = np.flatnonzero(self.replacements == 0)

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        matches = np.hstack(
            [find_all_matches(trie, data, offsets) for trie in self.machines]
        )
        first, last, replacement_offsets = select_leftmost_matches(matches)

        # Copy unmatched bytes. A match's first byte emits the replacement; the rest are dropped.
        source_offsets = np.arange(len(data)) + len(self.replacements)
        lengths = 1 - match_continuation_mask(first, last, len(data))
        source_offsets[first] = replacement_offsets
        lengths[first] = (
            self.ends[np.searchsorted(self.ends, replacement_offsets)]
            - replacement_offsets
        )
        out_offsets = lengths_to_offsets(lengths)
        indices = (
            np.arange(out_offsets[-1])
            + (source_offsets - out_offsets[:-1])[
                offsets_to_parent_indices(out_offsets)
            ]
        )
        rewritten = np.concatenate([self.replacements, data])[indices]
        return to_binaries(rewritten, out_offsets[offsets]).cast(pa.string())
