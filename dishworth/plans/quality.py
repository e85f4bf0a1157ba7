"""Data quality profiles of the items table and its joins, to review before using a dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    grouping_id,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
    zeroifnull,
)

from dishworth.functions.numbers import QUANTILE_SKETCH_SIZE, constant_vector, is_finite
from dishworth.operators import recrawls
from dishworth.operators.joins import count_rows_per_key, union_tables, unify_categories
from dishworth.sources.inputs import ITEM_KEY, STORE_KEY, ZONE_KEY, read_input
from dishworth.sources.listing import parse_image_paths, get_distinct_images

ROLLUP_WILDCARD = "*"
PERCENTILES = (1, 25, 50, 75, 99)
# Sketches of 2^15 hashes are exact up to that many keys, and within about 0.6 percent beyond.
SKETCH_BITS = 15


def category_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unify the cities and zones of the three joined tables, and flag which tables contain each."""
    tables = {
        "items": read_input(spark, data_dir, "menu_items"),
        "coordinates": read_input(spark, data_dir, "zone_coordinates"),
        "images": parse_image_paths(read_input(spark, data_dir, "bucket_objects")),
    }
    return unify_categories(tables, ZONE_KEY)


def duplicate_item_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate item keys, distinguishing duplicate loads from conflicting re-crawls."""
    return recrawls.find_duplicate_item_keys(read_input(spark, data_dir, "menu_items"))


def recrawl_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the price changes between a dish's successive crawls, to measure label staleness."""
    return recrawls.detect_price_changes(read_input(spark, data_dir, "menu_items"))


def join_coverage_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the image join's coverage and fan-out per zone, without running that join."""
    tables = {
        "items": read_input(spark, data_dir, "menu_items"),
        "pictures": get_distinct_images(read_input(spark, data_dir, "bucket_objects")),
    }
    item_count = col("items")
    image_count = col("pictures")
    zone_coverage = (
        count_rows_per_key(tables, ITEM_KEY)
        .groupBy(*ZONE_KEY)
        .agg(
            F.sum(item_count).alias("item_rows"),
            count_if(item_count > 0).alias("item_keys"),
            count_if((item_count > 0) & (image_count > 0)).alias("matched_keys"),
            F.sum(when(item_count == 0, image_count).otherwise(0)).alias(
                "orphan_images"
            ),
            F.sum(item_count * image_count).alias("joined_rows"),
        )
    )
    has_coordinates = (is_finite("lat") & is_finite("lon")).alias("has_coordinates")
    coordinates = read_input(spark, data_dir, "zone_coordinates").select(
        *ZONE_KEY, has_coordinates
    )
    return zone_coverage.join(coordinates, list(ZONE_KEY), "left").fillna(
        {"has_coordinates": False}
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the price label per zone, per city and overall.

    Only zone sketches are built from rows; they are merged into the city and overall sketches.
    """
    priced_items = read_input(spark, data_dir, "menu_items").filter(
        is_finite("price_fractional")
    )
    sketch = kll_sketch_agg_double("price_fractional", QUANTILE_SKETCH_SIZE)
    merged_sketch = kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    probabilities = constant_vector([percentile / 100 for percentile in PERCENTILES])
    zone_sketches = priced_items.groupBy(*ZONE_KEY).agg(sketch.alias("sketch"))
    quantiles = zone_sketches.rollup(*ZONE_KEY).agg(
        grouping_id().alias("rolled_up"),
        kll_sketch_get_n_double(merged_sketch).alias("priced_rows"),
        kll_sketch_get_quantile_double(merged_sketch, probabilities).alias("prices"),
    )
    level = when(col("rolled_up") == 0, "zone").when(col("rolled_up") == 1, "city")
    return quantiles.fillna(ROLLUP_WILDCARD, ZONE_KEY).select(
        level.otherwise("all").alias("level"),
        *ZONE_KEY,
        "priced_rows",
        *[
            col("prices")[i].alias(f"p{percentile:02d}")
            for i, percentile in enumerate(PERCENTILES)
        ],
    )


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct stores, item keys and dishes per city and overall, in one pass.

    A theta sketch keeps the smallest hashes, so it is unaffected by row order and duplicates,
    and the city sketches can be merged into the overall sketch.
    """
    keys = {
        "stores": xxhash64(*STORE_KEY),
        "item_keys": xxhash64(*ITEM_KEY),
        "dish_ids": "id",
    }
    items = read_input(spark, data_dir, "menu_items")
    city_sketches = items.groupBy("city").agg(
        count("*").alias("row_count"),
        *[theta_sketch_agg(key, SKETCH_BITS).alias(name) for name, key in keys.items()],
    )
    # Unlike a rollup, a global aggregate returns a row even for an empty table.
    overall_sketches = city_sketches.agg(
        lit(ROLLUP_WILDCARD).alias("city"),
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *[theta_union_agg(name, SKETCH_BITS).alias(name) for name in keys],
    )
    sketches = union_tables({"city": city_sketches, "all": overall_sketches}, "level")
    return sketches.withColumns({name: theta_sketch_estimate(name) for name in keys})
