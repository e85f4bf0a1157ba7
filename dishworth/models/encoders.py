"""Batch encoding of texts and pictures into vectors, with pluggable encoders."""

import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from dishworth.imaging import pixels
from dishworth.imaging.pixels import TensorSpec
from dishworth.operators.batches import scatter, to_arrow
from dishworth.operators.pictures import get_decoder

# Both return a matrix with one row per input. Picture tensors have shape (batch, 3, side, side).
TextEncoder = Callable[[Sequence[str]], np.ndarray]
PictureEncoder = Callable[[np.ndarray], np.ndarray]

POOLING_GRID = 4
COLOUR_LEVELS = 6
COLOUR_PROFILE_WIDTH = COLOUR_LEVELS**3 + 3 * POOLING_GRID**2

_VECTORS = pa.list_(pa.float64())


def encode_texts(
    text_col: Column | str, encoder: TextEncoder, batch_size: int = 1024
) -> Column:
    """Encode each text as a vector, treating null as an empty string."""

    def encode_batch(texts: list[str | None]) -> pa.Array:
        return _as_vectors(encoder([text or "" for text in texts]), len(texts))

    return _encode_in_batches(text_col, encode_batch, batch_size)


def encode_pictures(
    content_col: Column | str,
    encoder: PictureEncoder,
    batch_size: int = 32,
    spec: TensorSpec = TensorSpec(),
) -> Column:
    """Encode each picture's normalised tensor as a vector, or null if decoding fails."""
    return encode_pictures_for_all(content_col, [(encoder, spec)], batch_size)[0]


def encode_pictures_for_all(
    content_col: Column | str,
    encoders: Sequence[tuple[PictureEncoder, TensorSpec]],
    batch_size: int = 32,
) -> Column:
    """Return an array of `encode_pictures` results, one per (encoder, spec), decoding only once."""
    decode = get_decoder()
    specs = [spec for _, spec in encoders]

    def encode_batch(files: list[bytes | None]) -> pa.Array:
        batches = [
            np.empty((len(files), 3, spec.size, spec.size), np.float32)
            for spec in specs
        ]
        is_valid = []
        for picture in map(decode, files):
            if picture:
                for tensors, tensor in zip(
                    batches, pixels.normalized_tensors(picture, specs)
                ):
                    tensors[sum(is_valid)] = tensor
            is_valid.append(picture is not None)
        vectors = [pa.nulls(len(files), _VECTORS)] * len(specs)
        if valid_count := sum(is_valid):
            vectors = [
                scatter(
                    _as_vectors(encoder(tensors[:valid_count]), valid_count), is_valid
                )
                for (encoder, _), tensors in zip(encoders, batches)
            ]
        indices_by_file = (
            np.arange(len(specs) * len(files)).reshape(len(specs), -1).T.ravel()
        )
        offsets = np.arange(len(files) + 1, dtype=np.int32) * len(specs)
        return pa.ListArray.from_arrays(
            offsets, pa.concat_arrays(vectors).take(indices_by_file)
        )

    return _encode_in_batches(content_col, encode_batch, batch_size, pa.list_(_VECTORS))


def _encode_in_batches(
    column: Column | str,
    encode_batch: Callable[[list], pa.Array],
    batch_size: int,
    return_type: pa.DataType = _VECTORS,
) -> Column:
    if batch_size < 1:
        raise ValueError(f"the batch size must be at least 1, not {batch_size}")

    @arrow_udf(from_arrow_type(return_type))
    def encoded(values: pa.Array) -> pa.Array:
        batches = [
            encode_batch(values.slice(i, batch_size).to_pylist())
            for i in range(0, len(values), batch_size)
        ]
        return pa.concat_arrays([pa.array([], return_type), *batches])

    return encoded(column)


def _as_vectors(matrix: np.ndarray, expected_rows: int) -> pa.Array:
    matrix = np.asarray(matrix, np.float64)
    if matrix.ndim != 2 or len(matrix) != expected_rows:
        raise ValueError(
            f"the encoder returned shape {matrix.shape} for {expected_rows} inputs"
        )
    return to_arrow(matrix)


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class HashedWordCounts:
    """L2-normalised counts of lower-case words, hashed into `width` buckets with CRC-32."""

    width: int = 300

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        words = pc.ascii_split_whitespace(
            pa.array([text.lower() for text in texts], pa.string())
        )
        is_word = pc.not_equal(words.flatten(), "")
        encoded = words.flatten().filter(is_word).dictionary_encode()
        hashes = np.int64(
            [zlib.crc32(word.encode()) for word in encoded.dictionary.to_pylist()]
        )
        row_indices = words.value_parent_indices().filter(is_word).to_numpy()
        flat_indices = (
            row_indices * self.width + hashes[encoded.indices.to_numpy()] % self.width
        )
        counts = np.bincount(flat_indices, minlength=len(texts) * self.width)
        return l2_normalize_rows(counts.reshape(len(texts), self.width))


def pooled_means(tensors: np.ndarray, grid: int = POOLING_GRID) -> np.ndarray:
    """Average-pool over `grid` x `grid` equal patches, flattened in channel, row, column order."""
    batch_size, channels, side, _ = tensors.shape
    pooled_rows = tensors.reshape(batch_size, channels * grid, -1, side).mean(axis=2)
    return pooled_rows.reshape(batch_size, channels * grid**2, -1).mean(
        axis=2, dtype=np.float64
    )


def colour_profile(tensors: np.ndarray) -> np.ndarray:
    """Concatenate a colour histogram with pooled means that capture the coarse layout.

    The histogram is weighted towards the centre of the picture, where the dish is.
    """
    batch_size, _, side, _ = tensors.shape
    means, stds = np.float32([TensorSpec.mean, TensorSpec.std])[..., None]
    intensities = tensors.reshape(batch_size, 3, -1) * stds + means
    red, green, blue = (
        (intensities * (COLOUR_LEVELS - 0.001)).astype(np.uint8).transpose(1, 0, 2)
    )
    colour_bins = (red * COLOUR_LEVELS + green) * COLOUR_LEVELS + blue
    gaussian = np.exp(-8 * np.linspace(-1, 1, side) ** 2)
    pixel_weights = np.outer(gaussian, gaussian).ravel() / gaussian.sum() ** 2
    histograms = [
        np.bincount(picture, pixel_weights, COLOUR_LEVELS**3) for picture in colour_bins
    ]
    return np.hstack([np.sqrt(histograms), pooled_means(tensors) / POOLING_GRID**2])
