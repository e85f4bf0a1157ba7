"""Object store inventory reports: folder sizes, pending conversions and best checkpoints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dishworth.models.trainer import CHECKPOINT_EXTENSION, CHECKPOINT_METRIC
from dishworth.operators import inventory
from dishworth.sources.inputs import read_input
from dishworth.sources.layout import IMPORTABLE_EXTENSIONS


def folder_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the object count and total bytes under each folder to show which tables have data."""
    return inventory.compute_folder_totals(
        read_input(spark, data_dir, "bucket_objects")
    )


def filter_allowed_extensions(
    spark: SparkSession,
    data_dir: str,
    extensions: Sequence[str] = IMPORTABLE_EXTENSIONS,
) -> DataFrame:
    """Select the objects whose extension is allowed for import."""
    return inventory.filter_by_extension(
        read_input(spark, data_dir, "bucket_objects"), extensions
    )


def plan_document_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each document's CSV paths and identify pending conversions."""
    return inventory.build_conversion_plan(
        read_input(spark, data_dir, "bucket_objects")
    )


def best_checkpoints(
    spark: SparkSession,
    data_dir: str,
    metric: str = CHECKPOINT_METRIC,
    extension: str = CHECKPOINT_EXTENSION,
    lowest: bool = True,
) -> DataFrame:
    """Select the best checkpoint in each model folder using the scores in the file names."""
    listing = read_input(spark, data_dir, "bucket_objects")
    return inventory.get_best_checkpoint_per_folder(listing, metric, extension, lowest)
