"""Streaming jobs that ingest the menus, stores, items and images of a running crawl."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    struct,
    when,
    window,
)

from dishworth.functions.text import item_id, item_text
from dishworth.operators.preparation import ITEM_FIELDS
from dishworth.operators.recrawls import MENU_COLUMNS
from dishworth.operators.skew import can_broadcast
from dishworth.sources import csv_files, documents, layout
from dishworth.sources.inputs import (
    ITEM_KEY,
    STORE_KEY,
    ZONE_KEY,
    read_input,
    stream_input,
)
from dishworth.sources.listing import parse_image_paths
from dishworth.storage.tables import KeyedTable, StoredTable, quarantine
from dishworth.storage.workspace import cached, resolve_output_folder, scratch
from dishworth.streaming.runner import (
    process_available_batches,
    deduplicate_stream,
    join_streams_distinct,
    make_table_writer,
)

ZONE_SALT_BUCKETS = 32
LINES_PER_CHUNK = 64


def stream_menu_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest menu CSV files into `streamed_items` as they arrive, each exactly once."""
    output_path = resolve_output_folder(spark, output_dir, "menu-ingest")
    items_table = StoredTable(spark, f"{output_path}/streamed_items", ZONE_KEY)
    quarantine_table = quarantine(spark, output_path, "streamed_menu_records")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            csv_files.parse_records(batch_df, csv_files.MENU_CSV_SPEC)
        ) as records:
            quarantine_table.append(csv_files.bad_records(records), batch_id)
            items_table.append(csv_files.filter_valid_records(records), batch_id)

    file_stream = stream_input(spark, data_dir, "csv_files", files_per_batch)
    process_available_batches(
        file_stream, f"{output_path}/checkpoints/streamed_items", write_batch
    )
    main_fields = ("id", "name", "description", "available", "price_fractional")
    return items_table.read().select(
        "file_path", "menu_row", *STORE_KEY, "modified_at", *main_fields
    )


def stream_store_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate store documents as they arrive and upsert each store's latest details.

    Documents are ordered by the crawl time in their path, so a late-arriving older crawl never
    overwrites a newer one. Each store's entry is held in streaming state, so a batch needs no
    table lookup and its cost depends only on its own size.
    """
    output_path = resolve_output_folder(spark, output_dir, "store-registry")
    registry_table = KeyedTable(spark, f"{output_path}/store_registry", key=STORE_KEY)
    quarantine_table = quarantine(spark, output_path, "streamed_documents")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch(batch_df.sparkSession) as materialize:
            entries = materialize(batch_df)
            quarantine_table.append(
                documents.filter_invalid_documents(entries), batch_id
            )
            registry_table.upsert(
                documents.filter_valid_documents(entries).drop("verdict", "reason"),
                batch_id,
            )

    document_stream = stream_input(spark, data_dir, "store_documents", files_per_batch)
    entries = _get_latest_entries(documents.parse_documents(document_stream))
    process_available_batches(
        entries, f"{output_path}/checkpoints/store_registry", write_batch, "update"
    )
    return registry_table.read()


def _get_latest_entries(parsed_docs: DataFrame) -> DataFrame:
    """One entry for all valid documents of a store, and one for each invalid document."""
    details = struct(
        layout.crawl_time("path").alias("time"),
        "path",
        "verdict",
        "reason",
        col("restaurant.id").alias("restaurant_id"),
        "restaurant.name",
        col("restaurant.menuDisabled").alias("menu_disabled"),
        "item_count",
    )
    rejected_path = when(col("verdict") != documents.VALID, col("path"))
    entries = parsed_docs.groupBy(*STORE_KEY, rejected_path.alias("rejected_path")).agg(
        count("*").alias("documents"), F.max(details).alias("latest")
    )
    return entries.select(*STORE_KEY, "documents", "latest.*").drop("time")


def stream_latest_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest row per item key, handling re-crawls, duplicate loads and late data."""
    output_path = resolve_output_folder(spark, output_dir, "latest-items")
    table = KeyedTable(spark, f"{output_path}/latest_items", key=ITEM_KEY)
    aggregated_items = (
        stream_input(spark, data_dir, "menu_items", files_per_batch)
        .groupBy(*ITEM_KEY)
        .agg(
            F.max(struct("crawled_at", "file_path", *ITEM_FIELDS)).alias("latest"),
            F.min("crawled_at").alias("first_crawled_at"),
        )
        .select(*ITEM_KEY, "latest.*", "first_crawled_at")
    )
    latest_items = aggregated_items.select(
        *ITEM_KEY, "file_path", "crawled_at", "first_crawled_at", *ITEM_FIELDS
    )
    process_available_batches(
        latest_items,
        f"{output_path}/checkpoints/latest_items",
        make_table_writer(table),
        "update",
    )
    return table.read()


def stream_item_image_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join items to images from the same crawl, regardless of arrival order or delay."""
    output_path = resolve_output_folder(spark, output_dir, "item-pictures")
    table = StoredTable(spark, f"{output_path}/pictured_items")
    items = stream_input(spark, data_dir, "menu_items", files_per_batch).select(
        *MENU_COLUMNS
    )
    item_struct = struct(
        "menu_row", "file_path", item_text().alias("txt"), "price_fractional"
    )
    images = parse_image_paths(
        stream_input(spark, data_dir, "bucket_objects", files_per_batch)
    )
    joined_df = join_streams_distinct(
        items.select(*_build_menu_chunk_key("file_path"), item_struct.alias("row")),
        images.select(
            *_build_menu_chunk_key("img_path"),
            struct("menu_row", "img_path").alias("row"),
        ),
        on="menu_row",
    )
    dataset_columns = ("img_path", "item_id", "txt", "price_fractional", "lat", "lon")
    joined_df = joined_df.select(*STORE_KEY, "left.*", "right.img_path").withColumn(
        "item_id", item_id()
    )
    joined_df = _join_coordinates(
        joined_df, read_input(spark, data_dir, "zone_coordinates")
    )
    joined_df = joined_df.select("file_path", "menu_row", *dataset_columns)
    process_available_batches(
        joined_df,
        f"{output_path}/checkpoints/pictured_items",
        make_table_writer(table, rebalance=False),
        "update",
    )
    return table.read()


def _build_menu_chunk_key(path_column: str) -> list[Column]:
    """Build the join key shared by items and images: store, crawl and chunk of menu rows."""
    chunk_index = expr(f"menu_row div {LINES_PER_CHUNK}").alias("part")
    return [*map(col, STORE_KEY), *layout.crawl_columns(path_column), chunk_index]


def _join_coordinates(items: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Left-join zone coordinates, using a broadcast join if possible and a salted join otherwise.

    Hot keys can't be counted in advance on a stream, so the salted join salts every zone.
    """
    if can_broadcast(coordinates):
        return items.join(broadcast(coordinates), list(ZONE_KEY), "left")
    salted_items = items.withColumn(
        "salt", pmod(F.hash("item_id"), lit(ZONE_SALT_BUCKETS))
    )
    replicated_coords = coordinates.withColumn(
        "salt", explode(lit(list(range(ZONE_SALT_BUCKETS))))
    )
    return salted_items.join(
        replicated_coords.hint("merge"), [*ZONE_KEY, "salt"], "left"
    ).drop("salt")


def stream_image_arrivals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track crawl progress by aggregating image counts and bytes per city and UTC hour."""
    output_path = resolve_output_folder(spark, output_dir, "picture-arrivals")
    table = KeyedTable(
        spark, f"{output_path}/picture_arrivals", key=("city", "hour_start")
    )
    listing = stream_input(spark, data_dir, "bucket_objects", files_per_batch)
    metadata_columns = ("size_bytes", "modified_at")
    images = parse_image_paths(listing, *metadata_columns).select(
        "img_path", "city", *metadata_columns
    )
    hourly_stats = (
        deduplicate_stream(images, ["img_path"])
        .groupBy("city", window("modified_at", "1 hour").start.alias("hour_start"))
        .agg(
            count("*").alias("images"),
            count_if(col("size_bytes") == 0).alias("empty_images"),
            F.sum("size_bytes").alias("total_bytes"),
        )
    )
    process_available_batches(
        hourly_stats,
        f"{output_path}/checkpoints/picture_arrivals",
        make_table_writer(table),
        "update",
    )
    return table.read()
