"""Columns derived from image bytes. Decoded pixels never leave the task that produced them."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from dishworth.imaging import pixels, png
from dishworth.operators.evaluation import compute_once, estimate_partition_count
from dishworth.operators.skew import skew_join, can_broadcast
from dishworth.storage.workspace import materialize

THUMBNAIL_BOX = 450
IMAGES_PER_TASK = 2048
DECODER_CONF_KEY = "spark.dishworth.pictureDecoder"


def get_decoder() -> pixels.Decoder:
    """Return the decoder set in the session config, so all executors decode images consistently."""
    name = SparkSession.active().conf.get(DECODER_CONF_KEY, "builtin")
    if name not in pixels.DECODERS:
        raise ValueError(
            f"{DECODER_CONF_KEY} must be one of {list(pixels.DECODERS)}, not {name!r}"
        )
    return pixels.DECODERS[name]


def _map_images(
    content: Column | str, func: Callable[[bytes | None], dict | None], schema_ddl: str
) -> Column:
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def process_images(contents: pa.Array) -> pa.Array:
        # Many dishes may share a placeholder image, so decode each distinct image once per batch.
        encoded = contents.dictionary_encode(null_encoding="encode")
        results = [func(content.as_py()) for content in encoded.dictionary]
        return pa.array(results, arrow_type).take(encoded.indices)

    return process_images(content)


def header(content: Column | str) -> Column:
    """Return a struct of `codec`, `width` and `height` without decoding pixel data."""

    def parse_header(data: bytes | None) -> dict | None:
        metadata = pixels.read_header(data)
        return metadata and metadata._asdict()

    return _map_images(content, parse_header, "codec string, width int, height int")


def summarize_colours(content: Column | str) -> Column:
    """Return a struct of the header fields and the mean of each RGB channel."""
    names = ("mean_red", "mean_green", "mean_blue")
    decode = get_decoder()

    def summarize_image(data: bytes | None) -> dict | None:
        metadata = pixels.read_header(data)
        image = decode(data)
        means = dict(zip(names, pixels.mean_colour(image))) if image else {}
        return metadata and metadata._asdict() | means

    means_ddl = ", ".join(f"{name} double" for name in names)
    return _map_images(
        content, summarize_image, f"codec string, width int, height int, {means_ddl}"
    )


def select_thumbnail_sources(
    dataset: DataFrame, files: DataFrame, max_size: int
) -> DataFrame:
    """Return each item id's maximum image path and a `stamp` hash of its mtime and `max_size`."""
    sources = dataset.groupBy("item_id").agg(F.max("img_path").alias("img_path"))
    mtimes = files.select(col("path").alias("img_path"), "modified_at")
    fingerprint = xxhash64("modified_at", lit(max_size)).alias("stamp")
    return skew_join(sources, mtimes, ["img_path"], "left").select(
        "item_id", "img_path", fingerprint
    )


def thumbnails(
    items: DataFrame, files: DataFrame, max_size: int = THUMBNAIL_BOX
) -> DataFrame:
    """Add the thumbnail `status`, dimensions and `content` for each row's `img_path`.

    The content is an RGB PNG of at most `max_size` pixels per side, the original bytes if decoding
    `failed`, or null if the image is `missing`.
    """
    decode = get_decoder()

    def make_thumbnail(data: bytes) -> dict:
        image = decode(data)
        if image is None:
            return {"status": "failed", "content": data}
        width, height = pixels.thumbnail_size(image.width, image.height, max_size)
        return {
            "status": "kept" if (width, height) == image[:2] else "shrunk",
            "width": width,
            "height": height,
            "content": png.encode(pixels.shrink(image, width, height)),
        }

    resized = _map_images(
        "content",
        make_thumbnail,
        "status string, width int, height int, content binary",
    )
    resized = materialize(
        describe_referenced_images(items, files, resized.alias("thumbnail"))
    )
    joined = skew_join(items, resized, ["img_path"], "left")
    return joined.select(*items.columns, "thumbnail.*").fillna({"status": "missing"})


def with_image_bytes(df: DataFrame, files: DataFrame) -> DataFrame:
    """Add a `picture` column with the file bytes for `img_path`, or null if it wasn't fetched."""
    images = files.select(
        col("path").alias("img_path"), col("content").alias("picture")
    )
    return skew_join(df, images, ["img_path"], "left")


def repartition_images(files: DataFrame) -> DataFrame:
    """Repartition stored image files as needed to use all cores and limit the images per task."""
    num_partitions = estimate_partition_count(files, IMAGES_PER_TASK)
    return files.repartition(num_partitions) if num_partitions else files


def describe_referenced_images(
    df: DataFrame, files: DataFrame, content_expr: Column
) -> DataFrame:
    """Evaluate the aliased `content_expr` once per distinct `img_path` in `df` that has a file.

    Large images are decoded in the scan stage, before any shuffle. If the referenced paths can be
    broadcast, unreferenced images are skipped; otherwise their small results are dropped later.
    If the scan has too few partitions, the referenced images are repartitioned by row count first.
    """
    images = files.select(col("path").alias("img_path"), "content")
    fetched = (
        df.select("img_path").distinct().join(images.hint("merge"), "img_path", "semi")
    )
    paths = materialize(fetched)
    num_partitions = estimate_partition_count(images, IMAGES_PER_TASK)
    use_broadcast = can_broadcast(paths)
    if not (use_broadcast or num_partitions):
        results = compute_once(images, content_expr).drop("content")
        return results.join(paths.hint("merge"), "img_path")
    matched = images.join(
        paths.hint("broadcast" if use_broadcast else "merge"), "img_path", "semi"
    )
    return (matched.repartition(num_partitions) if num_partitions else matched).select(
        "img_path", content_expr
    )
