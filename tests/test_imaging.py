"""Test the image helpers against JVM codecs and reference implementations."""

import struct
import sys
import zlib
from fractions import Fraction
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dishworth.imaging import jpeg, pixels, png


def generate_photo(width: int, height: int) -> np.ndarray:
    """Generate smooth colour gradients with luminance noise to exercise all JPEG coefficients."""
    y, x = np.mgrid[:height, :width]
    colours = np.stack(
        [128 + 70 * np.sin(x / 29 + c) * np.cos(y / 37 - c) for c in range(3)], axis=2
    )
    noise = np.random.default_rng(0).normal(0, 14, (height, width, 1))
    return (colours + noise).clip(0, 255).astype(np.uint8)


def decode(
    content: bytes, decoder: pixels.Decoder = pixels.open_picture
) -> np.ndarray | None:
    """Return all decodable pixel rows as an RGB array, or None if the image cannot be opened."""
    image = decoder(content)
    return image and np.vstack([np.zeros((0, image.width, 3), np.uint8), *image.strips])


def split_into_strips(rgb: np.ndarray, num_strips: int = 1) -> pixels.Picture:
    return pixels.Picture(
        rgb.shape[1], rgb.shape[0], iter(np.array_split(rgb, num_strips))
    )


@pytest.fixture(params=["whole", "in small parts"])
def any_strips(request, monkeypatch):
    if request.param != "whole":
        monkeypatch.setattr(pixels, "STRIP_PIXELS", 20)
        monkeypatch.setattr(jpeg, "_PORTION_BYTES", 50)
        monkeypatch.setattr(png, "_PORTION_BYTES", 7)


def encode_jpeg(
    spark, content: bytes, restart_interval: int = 0, progressive: bool = False
) -> bytes:
    jvm = spark._jvm
    image_io = jvm.javax.imageio
    image = image_io.ImageIO.read(jvm.java.io.ByteArrayInputStream(content))
    writer = image_io.ImageIO.getImageWritersByFormatName("jpeg").next()
    options = writer.getDefaultWriteParam()
    options.setProgressiveMode(int(progressive))
    metadata = writer.getDefaultImageMetadata(
        image_io.ImageTypeSpecifier(image), options
    )
    if restart_interval:
        tree = metadata.getAsTree("javax_imageio_jpeg_image_1.0")
        marker = image_io.metadata.IIOMetadataNode("dri")
        marker.setAttribute("interval", str(restart_interval))
        tree.getLastChild().appendChild(marker)
        metadata.setFromTree("javax_imageio_jpeg_image_1.0", tree)
    buffer = jvm.java.io.ByteArrayOutputStream()
    stream = image_io.stream.MemoryCacheImageOutputStream(buffer)
    writer.setOutput(stream)
    writer.write(None, image_io.IIOImage(image, None, metadata), options)
    stream.close()
    return bytes(buffer.toByteArray())


def decode_with_spark(
    spark, image_dir, contents: list[bytes]
) -> list[np.ndarray | None]:
    """Decode images to RGB arrays with Spark's image data source, returning None for each failure."""
    for index, content in enumerate(contents):
        (image_dir / str(index)).write_bytes(content)
    decoded = [None] * len(contents)
    for image in (
        spark.read.format("image")
        .load(str(image_dir))
        .select("image.*")
        .toLocalIterator()
    ):
        if image.height > 0:
            samples = np.frombuffer(image.data, np.uint8).reshape(
                image.height, image.width, -1
            )
            channels = [0, 0, 0] if image.nChannels == 1 else [2, 1, 0]
            decoded[int(image.origin.rpartition("/")[2])] = samples[..., channels]
    return decoded


def encode_filtered_png(
    samples: np.ndarray, colour_type: int, filters: list[int], palette: bytes = b""
) -> bytes:
    height, width, channels = samples.shape
    padded = np.pad(samples.astype(int), ((1, 0), (1, 0), (0, 0)))
    scanlines = bytearray()
    for y in range(height):
        scanlines.append(filter_type := filters[y % len(filters)])
        for x, c in np.ndindex(width, channels):
            neighbours = left, up, up_left = (
                padded[y + 1, x, c],
                padded[y, x + 1, c],
                padded[y, x, c],
            )
            paeth = min(neighbours, key=lambda value: abs(left + up - up_left - value))
            scanlines.append(
                (
                    int(samples[y, x, c])
                    - (0, left, up, (left + up) // 2, paeth)[filter_type]
                )
                % 256
            )
    data = zlib.compress(scanlines)
    chunks = [b"IHDR" + struct.pack(">IIBBBBB", width, height, 8, colour_type, 0, 0, 0)]
    chunks += [b"PLTE" + palette] * bool(palette) + [
        b"IDAT" + data[:9],
        b"IDAT" + data[9:],
        b"IEND",
    ]
    return png.SIGNATURE + b"".join(
        (len(chunk) - 4).to_bytes(4) + chunk + zlib.crc32(chunk).to_bytes(4)
        for chunk in chunks
    )


def test_jpeg_decoding_matches_jvm(spark, tmp_path, any_strips):
    sources = [
        png.encode(generate_photo(*size)) for size in ((1, 1), (17, 33), (200, 123))
    ]
    sources.append(encode_filtered_png(generate_photo(45, 20)[..., :1], 0, [0]))
    contents = [
        encode_jpeg(spark, source, interval)
        for source in sources
        for interval in (0, 3)
    ]
    assert b"\xff\xd0" in contents[5]
    for content, expected in zip(
        contents, decode_with_spark(spark, tmp_path, contents)
    ):
        error = decode(content).astype(int) - expected
        assert np.abs(error).mean() < 1.2 and np.abs(error.mean(axis=(0, 1))).max() <= 1


@pytest.mark.parametrize("filters", [[0], [2, 1, 2, 0], [4, 3, 2, 1, 0], [3]])
@pytest.mark.parametrize("colour, channels", [(0, 1), (2, 3), (3, 1), (4, 2), (6, 4)])
def test_png_decoding_is_pixel_exact(colour, channels, filters, any_strips):
    rng = np.random.default_rng(1)
    samples = rng.integers(0, 256, (11, 7, channels), np.uint8)
    palette = rng.integers(0, 256, (256, 3), np.uint8)
    expected = samples[..., [0, 1, 2] if channels > 2 else [0, 0, 0]]
    decoded = decode(encode_filtered_png(samples, colour, filters, palette.tobytes()))
    assert np.array_equal(
        decoded, palette[samples[..., 0]] if colour == 3 else expected
    )


def test_truncated_image_decodes_iff_header_is_complete(spark):
    source = png.encode(generate_photo(24, 40))
    for content in (source, encode_jpeg(spark, source), encode_jpeg(spark, source, 1)):
        for length in range(len(content)):
            truncated = content[:length]
            header = pixels.read_header(truncated)
            image = pixels.open_picture(truncated)
            assert (header is None) == (image is None)
            if image:
                assert header[1:] == (24, 40)
                assert pixels.shrink(image, 24, 40).shape == (40, 24, 3)
        assert np.array_equal(decode(content[:-60])[:16], decode(content)[:16])


def test_corrupted_bytes_do_not_raise(spark):
    # Simulate corruption by overwriting one byte of a valid file at a time with a random value.
    rng = np.random.default_rng(2)
    source = png.encode(generate_photo(20, 20))
    for content in (source, encode_jpeg(spark, source, 2)):
        for offset in range(len(content)):
            corrupted = content[:offset] + rng.bytes(1) + content[offset + 1 :]
            image = pixels.open_picture(corrupted)
            assert image is None or np.isfinite(pixels.resize(image, 8, 8)).all()


def test_progressive_jpeg_requires_pillow(spark, monkeypatch):
    content = encode_jpeg(spark, png.encode(generate_photo(9, 8)), progressive=True)
    monkeypatch.setitem(sys.modules, "PIL", None)
    assert pixels.read_header(content) == ("jpeg", 9, 8) and decode(content) is None
    with pytest.raises(ImportError):
        pixels.open_with_pillow(content)

    image_stub = SimpleNamespace(convert=lambda mode: generate_photo(9, 8))
    module_stub = SimpleNamespace(
        open=lambda file: image_stub, DecompressionBombError=OverflowError
    )
    monkeypatch.setitem(
        sys.modules, "PIL", SimpleNamespace(Image=module_stub, ImageFile=image_stub)
    )
    assert np.array_equal(
        decode(content, pixels.open_with_pillow), generate_photo(9, 8)
    )
    assert decode(content) is None


@settings(deadline=None, database=None)
@given(st.integers(1, 3000), st.integers(1, 3000))
def test_thumbnail_size_has_closest_aspect_ratio(width, height):
    sizes = [(450, side) if width > height else (side, 450) for side in range(1, 451)]
    nearest = min(
        sizes, key=lambda size: abs(Fraction(*size) - Fraction(width, height))
    )
    expected = nearest if max(width, height) > 450 else (width, height)
    assert pixels.thumbnail_size(width, height, 450) == expected


def test_thumbnail_size_rounds_down_on_ties():
    assert pixels.thumbnail_size(301, 900, 450) == (150, 450)
    assert pixels.thumbnail_size(1350, 4, 450) == (450, 1)


def test_resize_aligns_pixel_centres_and_shrink_averages_pixels():
    ramp = np.array([[0, 100]], np.uint8)[..., None]
    assert (
        pixels.resize(split_into_strips(ramp), 4, 2)[..., 0].tolist()
        == [[0, 25, 75, 100]] * 2
    )
    assert pixels.resize(split_into_strips(ramp[:, ::-1]), 1, 1).tolist() == [
        [[50] * 3]
    ]
    stripes = np.tile(np.array([0, 0, 255], np.uint8), (6, 4))[..., None]
    assert np.array_equal(
        pixels.shrink(split_into_strips(stripes), 4, 2), np.full((2, 4, 3), 85)
    )


@pytest.mark.parametrize("reduce", [pixels.resize, pixels.shrink])
@pytest.mark.parametrize("size", [(50, 61), (17, 9), (1, 1)])
def test_resampling_is_independent_of_strip_count(reduce, size):
    expected, *results = (
        reduce(split_into_strips(generate_photo(50, 61), count), *size)
        for count in (1, 7, 61)
    )
    assert all(np.array_equal(expected, result) for result in results)
