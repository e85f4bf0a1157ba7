"""Vectorized 64-bit word and shingle hashing, and MinHash signatures, for blocks of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dishworth.llm.arrays import (
    RaggedArray,
    sliding_uint64_view,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

WHITE_SPACE = b" \t\n\v\f\r"


def hash_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> RaggedArray:
    """Hash the words of each text after ASCII lowercasing. `separators` must include a space."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts), after=b" " * 8)
    word_byte_table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Read words in 8-byte chunks and hash each chunk with the word's remaining byte count.
    chunk_offsets = lengths_to_offsets((lengths + 7) // 8)
    word_idx = offsets_to_parent_indices(chunk_offsets)
    bytes_read = 8 * (np.arange(len(word_idx)) - chunk_offsets[word_idx])
    bytes_left = (lengths[word_idx] - bytes_read).astype(np.uint64)
    chunks = sliding_uint64_view(data, "<")[starts[word_idx] + bytes_read] << 8 * (
        8 - np.minimum(bytes_left, 8)
    )
    hashes = sum_lists(mix64(chunks + mix64(bytes_left)), chunk_offsets)
    return hashes, np.searchsorted(starts, offsets)


def sum_lists(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list of 64-bit integers, modulo 2^64."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> RaggedArray:
    """Hash each text's `width`-word shingles in order. Shorter non-empty texts form one shingle."""
    counts = np.diff(offsets)
    shingle_offsets = lengths_to_offsets(
        np.where(counts >= width, counts - width + 1, counts > 0)
    )
    text_idx = offsets_to_parent_indices(shingle_offsets)
    starts = offsets[text_idx] + np.arange(len(text_idx)) - shingle_offsets[text_idx]
    num_words = counts[text_idx]
    hashes = np.zeros(len(text_idx), np.uint64)
    for i, multiplier in enumerate(random_odd_multipliers(width, seed=0)):
        hashes += (
            word_hashes.take(starts + i, mode="clip") * multiplier * (i < num_words)
        )
    return mix64(hashes), shingle_offsets


def shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, deduplicated hashes of each text's `width`-word shingles."""
    hashes, offsets = hash_shingles(*hash_words(texts), width)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]


def random_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate pseudorandom odd integers deterministically from the seed."""
    return mix64(mix64(np.arange(1, count + 1, dtype=np.uint64)) + np.uint64(seed)) | 1


def compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, num_permutations: int, seed: int
) -> np.ndarray:
    """Compute the minimum 32-bit hash per set and permutation. Empty sets get the uint32 maximum.

    Multiplying by an odd number permutes the 64-bit integers, and taking the upper 32 bits gives
    the multiply-shift universal hash family (Dietzfelbinger et al., 1997).
    """
    is_nonempty = np.diff(offsets) > 0
    starts = offsets[:-1][is_nonempty]
    permuted = np.empty_like(shingles)
    minima = np.empty((num_permutations, len(starts)), np.uint64)
    for multiplier, row in zip(random_odd_multipliers(num_permutations, seed), minima):
        np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), starts, out=row
        )
    signatures = np.full(
        (len(is_nonempty), num_permutations), np.iinfo(np.uint32).max, np.uint32
    )
    signatures[is_nonempty] = minima.T >> 32
    return signatures


def band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Compute one LSH key per signature and band. Signatures matching on a band share its key."""
    num_bands = signatures.shape[1] // rows_per_band
    weighted = signatures[:, : num_bands * rows_per_band] * random_odd_multipliers(
        num_bands * rows_per_band, seed=0
    )
    return (
        weighted.reshape(len(signatures), num_bands, rows_per_band)
        .sum(axis=2)
        .view(np.int64)
    )
