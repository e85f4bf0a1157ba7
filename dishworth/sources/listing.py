"""Extract image metadata from the object listing. Each image path identifies a menu item."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, left, lit, octet_length, substring_index

from dishworth.functions import paths
from dishworth.operators.evaluation import compute_once
from dishworth.sources import layout
from dishworth.sources.inputs import ITEM_KEY


def parse_image_paths(objects_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse valid image paths into `img_path`, the item key and `format`, keeping `extra_cols`."""
    file_name = paths.file_name("path")
    suffix = substring_index(file_name, "-", -1)
    images_df = compute_once(
        objects_df.filter(col("path").rlike(layout.IMAGE_PATH_PATTERN)),
        *layout.zone_columns("path"),
        left(file_name, octet_length(file_name) - octet_length(suffix) - 1).alias(
            "store"
        ),
        substring_index(suffix, ".", 1).try_cast("bigint").alias("menu_row"),
    )
    file_format = concat(lit("."), substring_index("path", ".", -1)).alias("format")
    return images_df.select(
        col("path").alias("img_path"), *ITEM_KEY, file_format, *extra_cols
    )


def get_distinct_images(listing_df: DataFrame) -> DataFrame:
    """Deduplicate the listing by path and return one row per image."""
    return parse_image_paths(listing_df.select("path").distinct())


def find_invalid_image_paths(listing_df: DataFrame) -> DataFrame:
    """Return the distinct paths in the images folder that don't match the image path pattern."""
    is_invalid = layout.is_in_area("path", "images") & ~col("path").rlike(
        layout.IMAGE_PATH_PATTERN
    )
    return listing_df.filter(is_invalid).select("path").distinct()
