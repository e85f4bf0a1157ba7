"""Latest-crawl selection and change detection for stores that are crawled repeatedly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    floor,
    lit,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from dishworth.functions.numbers import is_finite
from dishworth.functions.text import item_id, item_text
from dishworth.operators import series
from dishworth.operators.keys import get_max_row_per_key
from dishworth.operators.preparation import FULL_COLUMNS, ITEM_FIELDS
from dishworth.operators.skew import skew_join
from dishworth.operators.splitting import TRAIN
from dishworth.sources import layout
from dishworth.sources.inputs import ITEM_KEY, STORE_KEY, ZONE_KEY
from dishworth.storage.workspace import materialize

MENU_COLUMNS = (*ITEM_KEY, "file_path", *ITEM_FIELDS)
CRAWLED_ITEM_KEY = (*ITEM_KEY, "crawl_job", "crawl_time")

KEPT = "kept"
REPLACED = "replaced"
UPDATED = "updated"
INSERTED = "inserted"

_WEEK_SECONDS = 7 * 24 * 3600


def build_latest_crawl_table(
    items: DataFrame, coordinates: DataFrame, images: DataFrame
) -> DataFrame:
    """Build the full table from each store's latest file, with one same-crawl image per item."""
    order_by = ["crawled_at", "file_path"]
    files = get_max_row_per_key(
        items.select(*STORE_KEY, *order_by).distinct(), STORE_KEY, order_by
    )
    latest_items = select_menu_lines(items, files)
    images = images.select(*ITEM_KEY, *layout.crawl_columns("img_path"), "img_path")
    items_with_images = latest_items.select(
        "*", *layout.crawl_columns("file_path")
    ).join(
        get_max_row_per_key(images, CRAWLED_ITEM_KEY, ["img_path"]),
        list(CRAWLED_ITEM_KEY),
    )
    return skew_join(items_with_images, coordinates, ZONE_KEY, "left").select(
        *FULL_COLUMNS
    )


def get_latest_files(items: DataFrame) -> DataFrame:
    """Return each store's latest file by the crawl time in its path, breaking ties by path."""
    files = items.select(*STORE_KEY, "file_path").distinct()
    files = files.withColumn("crawl_time", layout.crawl_time("file_path"))
    return get_max_row_per_key(files, STORE_KEY, ["crawl_time", "file_path"])


def select_menu_lines(items: DataFrame, files: DataFrame) -> DataFrame:
    """Return the deduplicated menu lines from the given files."""
    join_keys = [*STORE_KEY, "file_path"]
    lines = skew_join(
        items.select(*MENU_COLUMNS), files.select(*join_keys), join_keys, "semi"
    )
    return lines.select(*MENU_COLUMNS).distinct()


def detect_menu_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the `file_path` and `action` for stores that are new or have a newer incoming menu."""

    def build_version(name: str) -> Column:
        return struct("crawl_time", "file_path").alias(name)

    existing_versions = get_latest_files(existing).select(
        *STORE_KEY, build_version("held")
    )
    incoming_versions = get_latest_files(incoming).select(
        *STORE_KEY, build_version("offered")
    )
    is_new = col("held").isNull()
    changed = incoming_versions.join(existing_versions, list(STORE_KEY), "left").filter(
        is_new | (col("offered") > col("held"))
    )
    action = when(is_new, INSERTED).otherwise(REPLACED)
    return changed.select(*STORE_KEY, "offered.file_path", action.alias("action"))


def apply_menu_changes(
    existing: DataFrame, incoming: DataFrame, changes: DataFrame
) -> DataFrame:
    """Upsert the incoming menus of the stores in `changes`, replacing all their existing lines."""
    unchanged = skew_join(existing, changes.select(*STORE_KEY), STORE_KEY, "anti")
    return select_menu_lines(incoming, changes).unionByName(unchanged)


def refresh_release(
    release: DataFrame, items: DataFrame, images: DataFrame
) -> DataFrame:
    """Upsert the latest items that have images into a release, with one row and `action` per id.

    Existing items keep their split and coordinates. New items are assigned to train so that dev
    and test scores stay comparable between releases.
    """
    update_columns = ("img_path", "price_fractional", "txt")
    existing = get_max_row_per_key(
        release, ["item_id"], ["img_path", "split", "price_fractional", "txt"]
    )
    latest_items = get_max_row_per_key(
        items.select(*MENU_COLUMNS, "crawled_at"), ITEM_KEY, ["crawled_at", "file_path"]
    )
    item_images = get_max_row_per_key(
        images.select(*ITEM_KEY, "img_path"), ITEM_KEY, ["img_path"]
    )
    updates = (
        latest_items.join(item_images, list(ITEM_KEY))
        .withColumn("txt", item_text())
        .select(item_id().alias("item_id"), struct(*update_columns).alias("fresh"))
    )
    is_stale = col("fresh").isNull()
    is_new = col("split").isNull()
    values = {
        n: when(is_stale, col(n)).otherwise(col(f"fresh.{n}")) for n in update_columns
    }
    values["split"] = coalesce("split", lit(TRAIN))
    values["action"] = when(is_stale, KEPT).when(is_new, INSERTED).otherwise(UPDATED)
    return existing.join(updates, "item_id", "full").withColumns(values).drop("fresh")


def find_duplicate_item_keys(items: DataFrame) -> DataFrame:
    """Return duplicate item keys with their distinct file, name and price counts.

    Three distinct counts expand each row into four, so keys with a unique hash are dropped first.
    """
    df = items.select(*ITEM_KEY, "file_path", "name", "price_fractional", "crawled_at")
    df = df.withColumn("key_hash", xxhash64(*ITEM_KEY))
    duplicate_hashes = (
        df.groupBy("key_hash").count().filter(col("count") > 1).select("key_hash")
    )
    return (
        skew_join(df, materialize(duplicate_hashes), ["key_hash"], "semi")
        .groupBy(*ITEM_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct("file_path").alias("files"),
            count_distinct("name").alias("names"),
            count_distinct("price_fractional").alias("prices"),
            F.min("crawled_at").alias("first_crawled_at"),
            F.max("crawled_at").alias("last_crawled_at"),
        )
        .filter(col("row_count") > 1)
    )


def detect_price_changes(items: DataFrame) -> DataFrame:
    """Return a row for each crawl in which a dish's price changed since its previous crawl."""
    dish_key = [*STORE_KEY, "id"]
    valid_prices = items.filter(
        col("id").isNotNull() & is_finite("price_fractional")
    ).select(
        *dish_key,
        "crawled_at",
        "file_path",
        bitwise_not("menu_row").alias("nearer_top"),
        col("price_fractional").alias("price"),
    )
    crawl_prices = get_max_row_per_key(
        valid_prices, [*dish_key, "crawled_at"], ["file_path", "nearer_top"]
    )
    history = series.with_running_aggregates(
        crawl_prices.select(*dish_key, "crawled_at", "price"),
        dish_key,
        "crawled_at",
        {"previous": series.running_max(struct("crawled_at", "price"))},
        block=floor(unix_seconds("crawled_at") / _WEEK_SECONDS),
    )
    return history.filter(col("price") != col("previous.price")).select(
        *dish_key,
        "crawled_at",
        col("previous.crawled_at").alias("previous_crawled_at"),
        col("previous.price").alias("previous_price"),
        "price",
        (col("price") - col("previous.price")).alias("price_change"),
    )
