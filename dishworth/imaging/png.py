"""Read dimensions and pixels from 8-bit PNG images and encode RGB pixels as PNG (ISO/IEC 15948)."""

import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from contextlib import suppress

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

_HEADER_END = 33
_RGB, _PALETTE = 2, 3
_CHANNELS = {0: 1, _RGB: 3, _PALETTE: 1, 4: 2, 6: 4}
_FROM_LEFT, _FROM_ABOVE, _FILTERS = 1, 2, 5
_PORTION_BYTES = 1024


def read_size(data: bytes) -> tuple[int, int] | None:
    if len(data) < _HEADER_END or data[12:16] != b"IHDR":
        return None
    return struct.unpack(">II", data[16:24])


def strips(data: bytes, strip_pixels: int) -> Iterator[np.ndarray]:
    """Yield RGB strips top to bottom, dropping alpha and stopping at corrupt or truncated data."""
    width, height, bit_depth, color_type, _, _, interlaced = struct.unpack(
        ">IIBBBBB", data[16:29]
    )
    if bit_depth != 8 or interlaced or color_type not in _CHANNELS:
        raise NotImplementedError("not an 8-bit PNG without interlacing")
    chunks = defaultdict(bytearray)
    offset = _HEADER_END
    while offset + 8 <= len(data):
        length = int.from_bytes(data[offset : offset + 4])
        chunks[data[offset + 4 : offset + 8]] += data[offset + 8 : offset + 8 + length]
        offset += length + 12
    palette = np.frombuffer(chunks[b"PLTE"].ljust(768, b"\0"), np.uint8, 768).reshape(
        -1, 3
    )

    scanline_bytes = 1 + width * _CHANNELS[color_type]
    prev_scanline = b""
    strip_bytes = scanline_bytes * max(strip_pixels // width, 1)
    for inflated in _inflate(chunks[b"IDAT"], strip_bytes, scanline_bytes * height):
        n_rows = len(inflated) // scanline_bytes
        if not n_rows:
            return
        # Prepend the last decoded row as an unfiltered scanline so that filters can reference it.
        scanlines = np.frombuffer(
            prev_scanline + inflated[: n_rows * scanline_bytes], np.uint8
        )
        filters, samples = np.hsplit(scanlines.reshape(-1, scanline_bytes), [1])
        samples = samples.reshape(len(filters), width, -1).copy()
        samples = _unfilter_scanlines(filters[:, 0] % _FILTERS, samples)[-n_rows:]
        prev_scanline = b"\0" + samples[-1].tobytes()
        if color_type == _PALETTE:
            yield palette.take(samples[..., 0], axis=0)
        else:
            yield (
                samples[..., :3]
                if samples.shape[2] >= 3
                else samples[..., :1].repeat(3, axis=2)
            )


def _inflate(
    compressed: bytes, block_bytes: int, remaining_bytes: int
) -> Iterator[bytes]:
    """Yield decompressed blocks, feeding zlib small inputs to limit the output lost on an error."""
    decompressor = zlib.decompressobj()
    buffer = bytearray()
    with suppress(zlib.error):
        for offset in range(0, len(compressed), _PORTION_BYTES):
            pending = compressed[offset : offset + _PORTION_BYTES]
            while read_size := min(block_bytes, remaining_bytes):
                buffer += decompressor.decompress(pending, read_size - len(buffer))
                if len(buffer) < read_size:
                    break
                yield bytes(buffer)
                pending, remaining_bytes = (
                    decompressor.unconsumed_tail,
                    remaining_bytes - read_size,
                )
                buffer.clear()
    yield bytes(buffer)


def _unfilter_scanlines(filters: np.ndarray, samples: np.ndarray) -> np.ndarray:
    if filters.max() <= _FROM_ABOVE:
        samples[filters == _FROM_LEFT] = samples[filters == _FROM_LEFT].cumsum(
            1, np.uint8
        )
        for row in np.flatnonzero(filters[1:] == _FROM_ABOVE):
            samples[row + 1] += samples[row]
        return samples

    # A pixel depends only on those to its left and above, so each anti-diagonal can be vectorized.
    height, width, channels = samples.shape
    recon = np.zeros((height + 1, width + 1, channels), np.int16)
    for diagonal in range(height + width - 1):
        y = np.arange(max(0, diagonal - width + 1), min(height, diagonal + 1))
        x = diagonal - y
        left, up, up_left = neighbors = np.stack(
            [recon[y + 1, x], recon[y, x + 1], recon[y, x]]
        )
        paeth = np.choose(
            np.abs(left + up - up_left - neighbors).argmin(axis=0), neighbors
        )
        predictor = np.choose(filters[y, None], [0, left, up, (left + up) // 2, paeth])
        recon[y + 1, x + 1] = (samples[y, x] + predictor) % 256
    return recon[1:, 1:].astype(np.uint8)


def encode(pixels: np.ndarray) -> bytes:
    height, width, _ = pixels.shape
    row_deltas = np.diff(pixels.reshape(height, -1), axis=0, prepend=np.uint8(0))
    scanlines = np.hstack([np.full((height, 1), _FROM_ABOVE, np.uint8), row_deltas])
    chunks = (
        b"IHDR" + struct.pack(">IIBBBBB", width, height, 8, _RGB, 0, 0, 0),
        b"IDAT" + zlib.compress(scanlines.tobytes(), 1),
        b"IEND",
    )
    framed = [(len(c) - 4).to_bytes(4) + c + zlib.crc32(c).to_bytes(4) for c in chunks]
    return SIGNATURE + b"".join(framed)
