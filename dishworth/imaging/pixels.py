"""Decode image bytes into colours, thumbnails and tensors, detecting the format from the content.

Pixels are decoded in strips and reduced incrementally, so an image of any size fits in task memory.
Truncated or corrupt rows are treated as black and add no processing time.
"""

import io
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, islice
from typing import NamedTuple

import numpy as np

from dishworth.imaging import jpeg, png

_CODECS = {"jpeg": jpeg, "png": png}

STRIP_PIXELS = 1 << 21


@dataclass(frozen=True)
class TensorSpec:
    """A model's input size and per-channel normalization statistics. Defaults to ImageNet's."""

    size: int = 224
    mean: Sequence[float] = (0.485, 0.456, 0.406)
    std: Sequence[float] = (0.229, 0.224, 0.225)


class Header(NamedTuple):
    codec: str
    width: int
    height: int


def read_header(content: bytes | None) -> Header | None:
    """Return the format and dimensions, or None if there is no complete JPEG or PNG header."""
    for name, codec in _CODECS.items():
        if content and content.startswith(codec.SIGNATURE):
            size = codec.read_size(content)
            return (
                Header(name, *size)
                if size and 0 < min(size) <= max(size) < 1 << 31
                else None
            )
    return None


class Picture(NamedTuple):
    """An image whose single-use `strips` iterator yields RGB rows top down and may end early."""

    width: int
    height: int
    strips: Iterator[np.ndarray]

    def placed_strips(self) -> Iterator[tuple[int, np.ndarray]]:
        top = 0
        for strip in self.strips:
            yield top, strip
            top += len(strip)


Decoder = Callable[[bytes | None], Picture | None]


def open_picture(content: bytes | None) -> Picture | None:
    """Open a baseline JPEG or plain 8-bit PNG, tolerating corrupt pixels; otherwise return None."""
    header = read_header(content)
    if header is None:
        return None

    def iter_valid_strips() -> Iterator[np.ndarray]:
        with suppress(ValueError, LookupError, ArithmeticError):
            yield from _CODECS[header.codec].strips(content, STRIP_PIXELS)

    strips = iter_valid_strips()
    try:
        return Picture(
            header.width, header.height, chain(list(islice(strips, 1)), strips)
        )
    except NotImplementedError:
        return None


def open_with_pillow(content: bytes | None) -> Picture | None:
    """Open an image with Pillow, falling back to the built-in decoder.

    Pillow is faster and supports progressive and interlaced files, but loads the whole image into
    memory.
    """
    from PIL import Image, ImageFile

    ImageFile.LOAD_TRUNCATED_IMAGES = True
    if read_header(content):
        with suppress(OSError, SyntaxError, ValueError, Image.DecompressionBombError):
            rgb = np.asarray(Image.open(io.BytesIO(content)).convert("RGB"))
            return Picture(rgb.shape[1], rgb.shape[0], iter([rgb]))
    return open_picture(content)


DECODERS: dict[str, Decoder] = {"builtin": open_picture, "pillow": open_with_pillow}


def mean_colour(picture: Picture) -> np.ndarray:
    sums = (strip.sum(axis=0, dtype=np.uint64).sum(axis=0) for strip in picture.strips)
    return sum(sums, np.zeros(3)) / (picture.width * picture.height)


def resize(picture: Picture, width: int, height: int) -> np.ndarray:
    """Resize using bilinear interpolation with aligned pixel centres, returning floats."""
    return _resize(picture, [(width, height)])[0].transpose(1, 2, 0)


def _resize(picture: Picture, sizes: Sequence[tuple[int, int]]) -> list[np.ndarray]:
    """Resize to each (width, height) in one pass over the strips, returning channel-first arrays."""
    samplers = [_Sampler(picture, *size) for size in sizes]
    for top, strip in picture.placed_strips():
        planes = strip.transpose(2, 0, 1)
        for sampler in samplers:
            sampler.read(top, planes)
    return [sampler.blended() for sampler in samplers]


class _Sampler:
    """Collects the source pixels from each strip that are needed to interpolate one target size."""

    def __init__(self, picture: Picture, width: int, height: int) -> None:
        self.rows, self.down = _interpolation_coords(picture.height, height)
        columns, self.across = _interpolation_coords(picture.width, width)
        # Deduplicate source columns so each is interpolated once, even if output columns share it.
        self.needed, self.places = np.unique(columns, return_inverse=True)
        self.corners = np.zeros((3, 2 * height, len(self.needed)), np.uint8)

    def read(self, top: int, planes: np.ndarray) -> None:
        in_strip = np.flatnonzero(
            (top <= self.rows) & (self.rows < top + planes.shape[1])
        )
        rows, inverse = np.unique(self.rows[in_strip] - top, return_inverse=True)
        lines = planes.take(rows, axis=1)
        if len(self.needed) < planes.shape[2]:
            lines = lines.take(self.needed, axis=2, mode="clip")
        self.corners[:, in_strip] = lines.take(inverse, axis=1)

    def blended(self) -> np.ndarray:
        upper, lower = (
            half.astype(np.float32) for half in np.split(self.corners, 2, axis=1)
        )
        lines = _interpolate(upper, lower, self.down[:, None])
        left, right = (
            lines.take(half, axis=2, mode="clip") for half in np.split(self.places, 2)
        )
        return _interpolate(left, right, self.across)


def _interpolate(start: np.ndarray, end: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Linearly interpolate from `start` to `end` by `weight`, overwriting `end` with the result."""
    end -= start
    end *= weight
    end += start
    return end


def _interpolation_coords(old: int, new: int) -> tuple[np.ndarray, np.ndarray]:
    """Return source indices and weights for resizing an axis from `old` to `new` pixels.

    The indices list all lower neighbours, then all upper neighbours. Weights apply to the latter.
    """
    centres = ((np.arange(new) + 0.5) * old / new - 0.5).clip(0, old - 1)
    lower = centres.astype(np.int64)
    return np.concatenate([lower, np.minimum(lower + 1, old - 1)]), np.float32(
        centres - lower
    )


def thumbnail_size(width: int, height: int, max_side: int) -> tuple[int, int]:
    """Return the size within `max_side` that best preserves the aspect ratio, without upscaling."""
    if max(width, height) <= max_side:
        return width, height
    shorter = max_side * min(width, height) // max(width, height)
    sizes = [
        (max_side, side) if width > height else (side, max_side)
        for side in (shorter, shorter + 1)
    ]
    return min(
        filter(all, sizes),
        key=lambda size: abs(Fraction(*size) - Fraction(width, height)),
    )


def shrink(picture: Picture, width: int, height: int) -> np.ndarray:
    """Downsample with a box filter, averaging the covered source pixels to avoid aliasing."""
    rows = np.arange(height + 1) * picture.height // height
    columns = np.arange(width + 1) * picture.width // width
    sums = np.zeros((height, width, 3), np.float32)
    for top, strip in picture.placed_strips():
        start = rows.searchsorted(top, "right") - 1
        end = rows.searchsorted(top + len(strip))
        bin_edges = (rows[start : end + 1] - top).clip(0, len(strip))
        sums[start:end] += _span_sums(_span_sums(strip, bin_edges, 0), columns, 1)
    sums /= np.outer(np.diff(rows), np.diff(columns)).astype(np.float32)[..., None]
    return (sums + 0.5).astype(np.uint8)


def _span_sums(pixels: np.ndarray, bin_edges: np.ndarray, axis: int) -> np.ndarray:
    spans = np.diff(bin_edges).reshape(-1, *[1] * (2 - axis))
    if spans.max() == 1:
        return pixels
    return sum(
        pixels.take(bin_edges[:-1] + offset, axis, mode="clip")
        * np.float32(offset < spans)
        for offset in range(spans.max())
    )


def normalized_tensor(picture: Picture, spec: TensorSpec = TensorSpec()) -> np.ndarray:
    """Convert the image to a (3, size, size) tensor, normalized per channel."""
    return normalized_tensors(picture, [spec])[0]


def normalized_tensors(
    picture: Picture, specs: Sequence[TensorSpec]
) -> list[np.ndarray]:
    """Return one normalized tensor per spec, decoding the image only once."""
    tensors = _resize(picture, [(spec.size, spec.size) for spec in specs])
    for planes, spec in zip(tensors, specs):
        mean, std = np.float32([spec.mean, spec.std])[..., None, None]
        planes /= 255
        planes -= mean
        planes /= std
    return tensors
