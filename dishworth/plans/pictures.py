"""Image processing jobs: thumbnails, RGB decoding and tensor normalization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dishworth.imaging.pixels import TensorSpec
from dishworth.models.encoders import PictureEncoder, encode_pictures, pooled_means
from dishworth.operators import pictures
from dishworth.operators.evaluation import compute_once
from dishworth.plans.steps import store_thumbnails
from dishworth.sources.inputs import read_input
from dishworth.storage.workspace import resolve_output_folder


def make_thumbnails(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_size: int = pictures.THUMBNAIL_BOX,
) -> DataFrame:
    """Store an RGB thumbnail for every dataset item without failing on corrupt images."""
    dataset = read_input(spark, data_dir, "dataset_rows")
    files = read_input(spark, data_dir, "image_files")
    output = resolve_output_folder(spark, output_dir, "thumbnails")
    return (
        store_thumbnails(dataset, files, output, max_size)
        .read()
        .drop("stamp", "content")
    )


def decode_images_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each downloaded image to RGB and return its format, dimensions and mean colour."""
    files = pictures.repartition_images(read_input(spark, data_dir, "image_files"))
    summaries = files.select(
        "path", pictures.summarize_colours("content").alias("summary")
    )
    return summaries.select("path", "summary.*")


def normalize_image_tensors(
    spark: SparkSession,
    data_dir: str,
    encoder: PictureEncoder = pooled_means,
    batch_size: int = 32,
    tensor_spec: TensorSpec = TensorSpec(),
) -> DataFrame:
    """Convert each readable image to a normalized vision model input tensor and encode it."""
    files = pictures.repartition_images(read_input(spark, data_dir, "image_files"))
    vector = encode_pictures("content", encoder, batch_size, tensor_spec)
    encoded_df = compute_once(files, vector.alias("pooled"))
    tensor_size = lit(3 * tensor_spec.size**2).alias("tensor_size")
    return encoded_df.filter(col("pooled").isNotNull()).select(
        "path", tensor_size, "pooled"
    )
