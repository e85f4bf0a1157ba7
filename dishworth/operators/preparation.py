"""Model dataset preparation from items, coordinates and images."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dishworth.functions.text import item_id, item_text
from dishworth.operators.joins import JoinSide, left_join_all
from dishworth.sources.inputs import ITEM_KEY, ZONE_KEY

ITEM_FIELDS = ("name", "description", "price_fractional")
FULL_COLUMNS = (*ITEM_KEY, *ITEM_FIELDS, "lat", "lon", "img_path")


@dataclass(frozen=True)
class PreparationSettings:
    """Settings for filtering dataset items and building their text."""

    drop_unpictured: bool = True
    drop_undescribed: bool = False
    missing_description: str = ""
    replace_line_feeds: bool = True


def build_full_table(
    items: DataFrame, coordinates: DataFrame, images: DataFrame
) -> DataFrame:
    """Left-join items to zone coordinates and images: one row per image, or one if none match."""
    sides = [
        JoinSide(items, (*ITEM_KEY, *ITEM_FIELDS), ITEM_KEY),
        JoinSide(coordinates, (*ZONE_KEY, "lat", "lon"), ZONE_KEY, repeats=False),
        JoinSide(images, (*ITEM_KEY, "img_path"), ITEM_KEY),
    ]
    return left_join_all(sides).select(*FULL_COLUMNS)


def dataset_rows(
    full_df: DataFrame, settings: PreparationSettings = PreparationSettings()
) -> DataFrame:
    """Build dataset rows from the full table, keeping the item key. Splits are not yet assigned."""
    if settings.drop_unpictured:
        full_df = full_df.filter(col("img_path").isNotNull())
    if settings.drop_undescribed:
        full_df = full_df.filter(col("description").isNotNull())
    text = item_text(settings.missing_description, settings.replace_line_feeds)
    passthrough = ("img_path", "price_fractional", "lat", "lon")
    return full_df.select(
        *ITEM_KEY, item_id().alias("item_id"), *passthrough, text.alias("txt")
    )
