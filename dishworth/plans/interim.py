"""Build and join the interim tables: items, stores, images and coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from dishworth.operators import geocoding, pictures
from dishworth.operators.evaluation import repartition_if_small
from dishworth.operators.joins import union_tables
from dishworth.operators.keys import compute_missing
from dishworth.operators.preparation import ITEM_FIELDS
from dishworth.plans.steps import (
    join_inputs,
    load_csv_files,
    load_images,
    get_zone_partitioned_table,
)
from dishworth.sources import csv_files, documents, layout
from dishworth.sources.csv_files import MENU_CSV_SPEC, STORE_CSV_SPEC
from dishworth.sources.inputs import ITEM_KEY, ZONE_KEY, geocoder_answers, read_input
from dishworth.sources.listing import parse_image_paths
from dishworth.storage.tables import StoredTable, quarantine
from dishworth.storage.workspace import materialize, resolve_output_folder


def build_items_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all menu CSV files into one typed table, allowing for differing headers."""
    output = resolve_output_folder(spark, output_dir, "items")
    files = read_input(spark, data_dir, "csv_files")
    return load_csv_files(
        files, MENU_CSV_SPEC, get_zone_partitioned_table(spark, output, "items"), output
    )


def build_stores_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all store CSV files into one typed table, allowing for differing headers."""
    output = resolve_output_folder(spark, output_dir, "stores")
    files = read_input(spark, data_dir, "csv_files")
    return load_csv_files(
        files,
        STORE_CSV_SPEC,
        get_zone_partitioned_table(spark, output, "stores"),
        output,
    )


def build_images_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each image in the object listing to a menu item by parsing its path."""
    output = resolve_output_folder(spark, output_dir, "images")
    listing = read_input(spark, data_dir, "bucket_objects")
    return load_images(
        listing, get_zone_partitioned_table(spark, output, "images"), output
    ).read()


def build_image_shapes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    formats: tuple[str, ...] = (".jpeg",),
) -> DataFrame:
    """Build a table of downloaded images, with height and width for those in `formats`."""
    output = resolve_output_folder(spark, output_dir, "image-shapes")
    files = read_input(spark, data_dir, "image_files")
    invalid_paths = files.filter(~col("path").rlike(layout.IMAGE_PATH_PATTERN)).select(
        "path"
    )
    quarantine(spark, output, "picture_files").write(invalid_paths)

    selected_content = when(col("format").isin(*formats), col("content"))
    shapes = parse_image_paths(repartition_if_small(files), "content").withColumn(
        "size", pictures.header(selected_content)
    )
    shapes = shapes.select("img_path", *ITEM_KEY, "format", "size.height", "size.width")
    return (
        get_zone_partitioned_table(spark, output, "image_shapes").write(shapes).read()
    )


def build_coordinates_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join crawled zones to their stored coordinates and record the zones pending geocoding."""
    output = resolve_output_folder(spark, output_dir, "coordinates")
    zones = geocoding.zone_status(
        read_input(spark, data_dir, "menu_items"),
        read_input(spark, data_dir, "zone_coordinates"),
    )
    zones = StoredTable(spark, f"{output}/zone_status").write(zones).read()
    pending_zones = zones.filter(col("status") == geocoding.PENDING).select(*ZONE_KEY)
    StoredTable(spark, f"{output}/pending_zones").write(pending_zones)
    return zones


def geocode_pending_zones(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    geocoder: geocoding.Geocoder | None = None,
) -> DataFrame:
    """Geocode each crawled zone that has no cached result, and store the results.

    Lookups with no match are cached too, so reruns never query a zone again. Returns all results,
    with `is_new` marking those from this run. The default geocoder runs offline against the
    `gazetteer` table. Results stored in the data folder are visible to every job that reads
    coordinates.
    """
    output = resolve_output_folder(spark, output_dir, "geocoding")
    input_coordinates = read_input(spark, data_dir, "zone_coordinates")
    cache_table = geocoder_answers(spark, output)
    cached_results = input_coordinates
    if cache_table.exists():
        cached_results = input_coordinates.union(
            cache_table.read().join(input_coordinates, list(ZONE_KEY), "left_anti")
        )
    zones = read_input(spark, data_dir, "menu_items")
    geocoder = geocoder or geocoding.make_gazetteer_geocoder(
        read_input(spark, data_dir, "gazetteer")
    )
    new_results = materialize(
        compute_missing(zones, cached_results, ZONE_KEY, geocoder)
    )
    results = cached_results.withColumn("is_new", lit(False)).union(
        new_results.withColumn("is_new", lit(True))
    )
    cache_table.write(results.drop("is_new"))
    return results


def join_full_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each item to its zone's coordinates and to all images with the same item key."""
    output = resolve_output_folder(spark, output_dir, "full")
    return (
        get_zone_partitioned_table(spark, output, "full")
        .write(join_inputs(spark, data_dir))
        .read()
    )


def union_item_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the items from the loaded table, the pending CSV files and the raw documents."""
    columns = (*ITEM_KEY, *ITEM_FIELDS)
    path = col("file_path").alias("path")
    loaded_items = read_input(spark, data_dir, "menu_items")
    csv_records = csv_files.parse_records(
        read_input(spark, data_dir, "csv_files"), MENU_CSV_SPEC
    )
    parsed_documents = documents.parse_documents(
        read_input(spark, data_dir, "store_documents")
    )
    sources = {
        "table": loaded_items.select(path, *columns, "crawled_at"),
        "csv": csv_files.filter_valid_records(csv_records).select(path, *columns),
        "json": documents.extract_items(parsed_documents).select("path", *columns),
    }
    return union_tables(sources, "source")
