"""Jobs that upsert re-crawled data into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from dishworth.operators import recrawls
from dishworth.operators.skew import skew_join
from dishworth.plans.steps import (
    upsert_menus,
    get_split_partitioned_table,
    get_zone_partitioned_table,
)
from dishworth.sources import csv_files
from dishworth.sources.inputs import STORE_KEY, read_input
from dishworth.sources.listing import parse_image_paths
from dishworth.storage.tables import quarantine
from dishworth.storage.workspace import materialize, resolve_output_folder


def upsert_recrawled_menus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new menu files into `current_menus`, replacing a store's menu only with a newer crawl.

    The table is initialized from each store's latest loaded file. Returns the table with the merge
    `action` applied to each row's store.
    """
    output = resolve_output_folder(spark, output_dir, "menus")
    table = get_zone_partitioned_table(spark, output, "current_menus")
    if not table.exists():
        loaded_items = read_input(spark, data_dir, "menu_items")
        table.write(
            recrawls.select_menu_lines(
                loaded_items, recrawls.get_latest_files(loaded_items)
            )
        )

    files = read_input(spark, data_dir, "csv_files")
    records = csv_files.parse_records(files, csv_files.MENU_CSV_SPEC)
    records = materialize(records.select(*recrawls.MENU_COLUMNS, "reason"))
    quarantine(spark, output, "menu_records").write(csv_files.bad_records(records))
    actions = upsert_menus(table, csv_files.filter_valid_records(records)).drop(
        "file_path"
    )
    return skew_join(table.read(), actions, STORE_KEY, "left").fillna(
        {"action": recrawls.KEPT}
    )


def refresh_dataset_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert current items into `release`: existing items keep their split, new ones go to train.

    The table is initialized from the released dataset. Returns it with each item's merge `action`.
    """
    table = get_split_partitioned_table(
        spark, resolve_output_folder(spark, output_dir, "release"), "release"
    )
    table_exists = table.exists()
    release = (
        table.read() if table_exists else read_input(spark, data_dir, "dataset_rows")
    )
    items = read_input(spark, data_dir, "menu_items")
    images = parse_image_paths(read_input(spark, data_dir, "bucket_objects"))
    merged_df = materialize(recrawls.refresh_release(release, items, images))
    updated_release = merged_df.select(*release.columns)
    if not table_exists or not updated_release.exceptAll(release).isEmpty():
        table.write(updated_release, rebalance=False)
    return merged_df.select(
        "item_id", "img_path", "price_fractional", "txt", "split", "action"
    )
