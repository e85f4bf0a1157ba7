"""Helpers for vectorized text processing on flat NumPy arrays.

Ragged arrays use Arrow's list layout: a flat array of values and an array of offsets marking the
start of each list. The final offset is the total number of values.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

RaggedArray = tuple[np.ndarray, np.ndarray]

# Small enough for a block's working arrays to fit in the CPU cache.
BLOCK_BYTES = 256 << 10


def map_texts(
    text_col: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to blocks of whole texts in an Arrow UDF, passing nulls as empty strings."""

    @arrow_udf(return_type)
    def map_blocks(texts: pa.Array) -> pa.Array:
        # Workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        blocks = _blocks(texts.fill_null(""), block_bytes)
        return pa.concat_arrays([func(block) for block in blocks])

    return map_blocks(text_col)


def _blocks(texts: pa.Array, block_bytes: int) -> Iterator[pa.Array]:
    block_ids = flatten_bytes(texts)[1][:-1] // block_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(block_ids)) + 1), len(texts)]
    return (texts[start:end] for start, end in zip(boundaries, boundaries[1:]))


def flatten_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> RaggedArray:
    """Flatten non-null strings or binaries to bytes, wrapping each in `before` and `after`."""
    texts = texts.cast(pa.large_binary())
    if before or after:
        before, after, separator = pa.array([before, after, b""], pa.large_binary())
        texts = pc.binary_join_element_wise(before, texts, after, separator)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binaries(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Pack the raw bytes of each list, or each matrix row, into one binary value."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sliding_uint64_view(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Return a view whose element i reads bytes i through i + 7 as a uint64."""
    return np.ndarray(max(len(data) - 7, 0), f"{byte_order}u8", data, strides=(1,))


def lookup_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `queries` found in the sorted `keys`, and their indices in `keys`."""
    if not len(keys):
        return np.zeros(len(queries), bool), np.zeros(0, np.int64)
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    found = keys[indices] == queries
    return found, indices[found]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
