"""Read dimensions and decode pixels of baseline JPEG images, following ITU-T T.81."""

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np

SIGNATURE = b"\xff\xd8"

_FRAMES = set(range(0xC0, 0xD0)) - {0xC4, 0xC8, 0xCC}
_SEQUENTIAL_FRAMES = (0xC0, 0xC1)
_HUFFMAN = 0xC4
_SCAN = 0xDA
_QUANTIZATION = 0xDB
_RESTART_INTERVAL = 0xDD
_YCC_TO_RGB = np.array(
    [[1, 1, 1], [0, -0.344136, 1.772], [1.402, -0.714136, 0]], np.float32
)
# Entropy-coded data is read in chunks. A block's 64 code/value pairs take at most 32 bits each.
_PORTION_BYTES = 1 << 18
_PORTION_BLOCKS = 1 << 16
_MAX_BLOCK_BYTES = 256
_BAND_PIXELS = 1 << 16


def _build_dct_basis() -> np.ndarray:
    """Build the 8 x 8 DCT basis function for each coefficient, in zigzag order."""
    cosines = np.cos(np.outer(np.arange(8), 2 * np.arange(8) + 1) * np.pi / 16) / 2
    cosines[0] /= np.sqrt(2)
    zigzag = sorted(np.ndindex(8, 8), key=lambda pos: (sum(pos), pos[1 - sum(pos) % 2]))
    return np.array(
        [np.outer(cosines[v], cosines[u]).ravel() for v, u in zigzag], np.float32
    )


_DCT_BASIS = _build_dct_basis()


def _iter_segments(data: bytes) -> Iterator[tuple[int, bytes, int]]:
    """Yield the marker, body and end offset of each complete header segment."""
    pos = len(SIGNATURE)
    while pos + 4 <= len(data) and data[pos] == 0xFF:
        if data[pos + 1] == 0xFF:
            pos += 1
            continue
        end = pos + 2 + int.from_bytes(data[pos + 2 : pos + 4])
        if end > len(data):
            return
        yield data[pos + 1], data[pos + 4 : end], end
        pos = end


def read_size(data: bytes) -> tuple[int, int] | None:
    for marker, body, _ in _iter_segments(data):
        if marker in _FRAMES and len(body) >= 6:
            return struct.unpack(">HH", body[1:5])[::-1]
    return None


def strips(data: bytes, strip_pixels: int) -> Iterator[np.ndarray]:
    """Yield strips of RGB rows from top to bottom, stopping at truncated or corrupt data."""
    huffman, quantization, components, restart_interval = {}, {}, [], 0
    for marker, body, end in _iter_segments(data):
        if marker in _SEQUENTIAL_FRAMES and body[0] == 8:
            components = [
                (s >> 4, s & 15, quant_id)
                for s, quant_id in zip(body[7::3], body[8::3])
            ]
        elif marker == _RESTART_INTERVAL:
            restart_interval = int.from_bytes(body)
        elif marker == _HUFFMAN:
            huffman.update(_parse_huffman_tables(bytes(body)))
        elif marker == _QUANTIZATION:
            quantization.update(_parse_quantization_tables(body))
        elif marker == _SCAN:
            if len(components) not in (1, 3) or body[0] != len(components):
                raise NotImplementedError(
                    "not a baseline JPEG in grey or YCbCr with one scan"
                )
            channels = [
                (
                    h,
                    v,
                    quantization[quant_id],
                    (huffman[selector >> 4], huffman[16 + (selector & 15)]),
                )
                for (h, v, quant_id), selector in zip(components, body[2::2])
            ]
            yield from _decode_scan_strips(
                data[end:], read_size(data), channels, restart_interval, strip_pixels
            )
            return


def _parse_quantization_tables(body: bytes) -> Iterator[tuple[int, np.ndarray]]:
    while body:
        table = np.frombuffer(body, ">u2" if body[0] >> 4 else "u1", 64, 1)
        yield body[0] & 15, table.astype(np.float32)
        body = body[1 + table.nbytes :]


@lru_cache(maxsize=16)
def _parse_huffman_tables(body: bytes) -> dict[int, np.ndarray]:
    """Build Huffman lookup tables indexed by the next 16 bits of the stream.

    Each entry holds the bits consumed, the coefficient index increment and the value's bit length.
    """
    tables = {}
    while body:
        lengths = np.arange(1, 17).repeat(list(body[1:17]))
        zero_runs, bits = np.divmod(np.frombuffer(body, np.uint8, len(lengths), 17), 16)
        advance = np.where((bits == 0) & (zero_runs < 15), 64, zero_runs + 1)
        table = np.uint8([lengths + bits, advance, bits]).repeat(
            1 << 16 - lengths, axis=1
        )
        tables[body[0]], body = table, body[17 + len(lengths) :]
    return tables


def _decode_scan_strips(
    scan: bytes,
    size: tuple[int, int],
    channels: list,
    restart_interval: int,
    strip_pixels: int,
) -> Iterator[np.ndarray]:
    if len(channels) == 1:
        channels = [(1, 1, *channels[0][2:])]
    (width, height), (mcu_width, mcu_height) = size, _mcu_size(channels)
    columns = -(-width // mcu_width)
    rows = -(-height // mcu_height)
    channel_ids = np.repeat(range(len(channels)), [h * v for h, v, *_ in channels])
    tables = [
        (channel_id, *channels[channel_id][3]) for channel_id in channel_ids.tolist()
    ]
    mcus_per_strip = columns * max(strip_pixels // (width * mcu_height), 1)

    buffer = np.zeros((0, len(channel_ids), 64), np.float32)
    for mcus in _decode_mcus(
        scan, tables, rows * columns, restart_interval or rows * columns
    ):
        buffer = np.concatenate([buffer, mcus]) if len(buffer) else mcus
        while len(buffer) >= mcus_per_strip:
            strip = _mcus_to_rgb(
                buffer[:mcus_per_strip], channels, channel_ids, columns
            )
            yield strip[:height, :width]
            buffer = buffer[mcus_per_strip:]
            height = height - len(strip)
    if len(buffer) % columns:
        buffer = np.pad(buffer, ((0, -len(buffer) % columns), (0, 0), (0, 0)))
    if len(buffer):
        yield _mcus_to_rgb(buffer, channels, channel_ids, columns)[:height, :width]


def _mcu_size(channels: list) -> tuple[int, int]:
    return 8 * max(channel[0] for channel in channels), 8 * max(
        channel[1] for channel in channels
    )


def _mcus_to_rgb(
    mcus: np.ndarray, channels: list, channel_ids: np.ndarray, columns: int
) -> np.ndarray:
    """Convert complete MCU rows to RGB, in bands small enough to fit in the CPU cache."""
    (mcu_width, mcu_height), rows = _mcu_size(channels), len(mcus) // columns
    rgb = np.empty((3, rows, mcu_height, columns * mcu_width), np.uint8)
    band_rows = max(_BAND_PIXELS // rgb[0, 0].size, 1)
    for top in range(0, rows, band_rows):
        planes = _mcus_to_planes(
            mcus[top * columns : (top + band_rows) * columns],
            channels,
            channel_ids,
            columns,
        )
        band_rgb = _YCC_TO_RGB.T @ planes.reshape(3, -1)
        band_rgb += 128.5
        rgb[:, top : top + band_rows] = band_rgb.clip(0, 255, out=band_rgb).reshape(
            planes.shape
        )
    return rgb.reshape(3, rows * mcu_height, -1).transpose(1, 2, 0)


def _mcus_to_planes(
    mcus: np.ndarray, channels: list, channel_ids: np.ndarray, columns: int
) -> np.ndarray:
    (mcu_width, mcu_height), rows = _mcu_size(channels), len(mcus) // columns
    planes = np.zeros((3, rows * mcu_height, columns * mcu_width), np.float32)
    for index, (h, v, quant_table, _) in enumerate(channels):
        blocks = mcus.compress(channel_ids == index, axis=1).reshape(-1, 64) @ (
            quant_table[:, None] * _DCT_BASIS
        )
        plane = blocks.reshape(rows, columns, v, h, 8, 8).transpose(0, 2, 4, 1, 3, 5)
        plane = plane.reshape(rows * v * 8, -1)
        if plane.shape != planes.shape[1:]:
            plane = np.stack([plane] * (mcu_width // 8 // h), 2).reshape(len(plane), -1)
            plane = plane.repeat(mcu_height // 8 // v, 0)
        planes[index] = plane
    return planes.reshape(3, rows, mcu_height, -1)


def _decode_mcus(
    scan: bytes, tables: list, num_mcus: int, restart_interval: int
) -> Iterator[np.ndarray]:
    """Yield the DCT coefficients of the minimum coded units (MCUs), one chunk at a time.

    Only finding each block's start offset requires reading codes sequentially. Coefficient
    decoding is then vectorized across all blocks in the chunk.
    """
    encoded = re.split(rb"\xff[^\x00\xd0-\xd7\xff]", scan, maxsplit=1)[0]
    segments = [
        seg.replace(b"\xff\x00", b"\xff")
        for seg in re.split(rb"\xff[\xd0-\xd7]", encoded)
    ]
    data = b"".join(segments)
    segment_starts = list(accumulate(map(len, segments), initial=0))
    lookups = [
        (dc[0].tobytes(), ac[0].tobytes(), ac[1].tobytes()) for _, dc, ac in tables
    ]
    mcu, base, pos, dc_predictors = 0, 0, 0, [0, 0, 0]
    while mcu < num_mcus:
        windows = _bit_windows(
            data[base : base + _PORTION_BYTES + _MAX_BLOCK_BYTES * len(tables)]
        )
        lookahead = memoryview(windows[:-32])
        offsets = []
        first_mcu = mcu
        try:
            while (
                mcu < num_mcus
                and 0 <= pos < 8 * _PORTION_BYTES
                and len(offsets) < _PORTION_BLOCKS
            ):
                for dc_lengths, ac_lengths, ac_advance in lookups:
                    offsets.append(pos)
                    pos += dc_lengths[lookahead[pos]]
                    coeff_idx = 0
                    while coeff_idx < 63:
                        pos += ac_lengths[code := lookahead[pos]]
                        coeff_idx += ac_advance[code]
                mcu += 1
                if mcu % restart_interval == 0:
                    pos = 8 * (segment_starts[mcu // restart_interval] - base)
        except IndexError:
            # Truncated data or an invalid Huffman code: keep the MCUs decoded so far.
            num_mcus = mcu
        base, pos = base + pos // 8, pos % 8
        starts = np.fromiter(
            offsets, np.int64, (mcu - first_mcu) * len(tables)
        ).reshape(-1, len(tables))
        blocks = _decode_dc_coefficients(
            windows,
            starts,
            tables,
            np.arange(first_mcu, mcu) % restart_interval,
            dc_predictors,
        )
        yield _decode_block_coefficients(windows, blocks, tables)


def _decode_dc_coefficients(
    windows: np.ndarray,
    starts: np.ndarray,
    tables: list,
    since_restart: np.ndarray,
    dc_predictors: list,
) -> np.ndarray:
    """Return each block's AC bit offset and DC coefficient.

    A DC coefficient is encoded as the difference from the channel's previous one, or from 0 after
    a restart marker. `dc_predictors` holds each channel's last DC value and is updated in place.
    """
    blocks = np.empty((*starts.shape, 2), np.int64)
    for channel, dc in {channel_id: dc for channel_id, dc, _ in tables}.items():
        indices = [
            i for i, (channel_id, _, _) in enumerate(tables) if channel_id == channel
        ]
        lengths, _, bits = dc.take(windows[starts[:, indices]], axis=1).astype(np.int64)
        ends = starts[:, indices] + lengths
        raw = windows[ends - bits] >> 16 - bits
        diffs = np.where(2 * raw >> bits, raw, raw + 1 - (1 << bits))
        prefix_sums = np.concatenate(
            [[0, dc_predictors[channel]], diffs.ravel()]
        ).cumsum()
        restarts = ((np.arange(len(starts)) - since_restart) * len(indices) + 1).clip(0)
        values = prefix_sums[2:].reshape(diffs.shape) - prefix_sums[restarts, None]
        blocks[:, indices, 0], blocks[:, indices, 1] = ends, values
        if len(values):
            dc_predictors[channel] = values[-1, -1]
    return blocks


def _bit_windows(data: bytes) -> np.ndarray:
    """Return the 16-bit window at each bit offset, plus 32 zero-filled windows past the end."""
    octets = np.frombuffer(data + bytes(6), np.uint8).astype(np.uint32)
    triples = octets[:-2] << 16 | octets[1:-1] << 8 | octets[2:]
    return np.stack(
        [(triples >> shift).astype(np.uint16) for shift in range(8, 0, -1)], 1
    ).ravel()


def _decode_block_coefficients(
    windows: np.ndarray, blocks: np.ndarray, tables: list
) -> np.ndarray:
    """Return all 64 coefficients of each block, given its AC bit offset and DC coefficient.

    Each iteration decodes one AC code from every unfinished block.
    """
    ac_tables = {channel_id: ac for channel_id, _, ac in tables}
    sizes = [ac.shape[1] for ac in ac_tables.values()]
    starts = dict(zip(ac_tables, accumulate(sizes, initial=0)))
    table_starts = np.array([starts[channel_id] for channel_id, _, _ in tables])
    lengths, advance, value_bits = np.hstack(list(ac_tables.values()))
    coeffs = np.zeros((len(blocks) * len(tables), 64), np.float32)
    coeffs[:, 0], pos = blocks[..., 1].ravel(), blocks[..., 0].ravel()
    block_idx = np.arange(len(coeffs))
    coeff_idx = np.zeros(len(coeffs), np.int64)
    while len(block_idx):
        code = table_starts[block_idx % len(tables)] + windows[pos]
        pos = pos + lengths[code]
        coeff_idx = coeff_idx + advance[code]
        bits = value_bits[code].astype(np.int64)
        raw = windows[pos - bits] >> 16 - bits
        coeffs[block_idx, np.minimum(coeff_idx, 63)] = np.where(
            2 * raw >> bits, raw, raw + 1 - (1 << bits)
        )
        unfinished = np.flatnonzero(coeff_idx < 63)
        block_idx = block_idx[unfinished]
        pos = pos[unfinished]
        coeff_idx = coeff_idx[unfinished]
    return coeffs.reshape(len(blocks), len(tables), 64)
