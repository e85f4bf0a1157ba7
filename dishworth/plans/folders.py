"""Jobs that ingest the directory trees written by the crawler and the converters."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    regexp_replace,
    split,
)

from dishworth.functions import paths
from dishworth.operators.batches import create_local_dataframe
from dishworth.plans.crawl import convert_menus_to_csv
from dishworth.plans.steps import load_csv_files, get_zone_partitioned_table
from dishworth.session import apply_defaults, run_concurrently
from dishworth.sources import archives, folders, layout
from dishworth.sources.csv_files import MENU_CSV_SPEC
from dishworth.sources.inputs import read_input
from dishworth.storage import filesystem
from dishworth.storage.workspace import materialize, resolve_output_folder


def import_crawl(spark: SparkSession, crawl_dir: str, output_dir: str) -> DataFrame:
    """Ingest crawled files into the input tables used by other jobs and return their row counts.

    `crawl_dir` is the folder containing the buckets. Only files not already in a table are read
    and appended, so the import is idempotent. The streaming jobs pick up the appended rows.
    """
    objects = folders.list_objects(apply_defaults(spark), crawl_dir)
    text = folders.decode_utf8("content")
    table_specs = {
        "bucket_objects": (None, None),
        "location_pages": ("response", text.alias("html")),
        "store_documents": ("content", text.alias("content")),
        "csv_files": ("processed", text.alias("content")),
        "image_files": ("images", col("content")),
    }

    def append_new_files(table_name: str) -> tuple[str, int]:
        (area, content), path = (
            table_specs[table_name],
            f"{output_dir}/{table_name}.parquet",
        )
        new_files = objects.filter(layout.is_in_area("path", area)) if area else objects
        if filesystem.exists(spark, path):
            new_files = materialize(
                new_files.join(
                    read_input(spark, output_dir, table_name), "path", "anti"
                )
            )
        if area:
            new_files = folders.with_content(new_files, crawl_dir).select(
                "path", "modified_at", content
            )
        new_files.write.mode("append").parquet(path)
        return table_name, read_input(spark, output_dir, table_name).count()

    row_counts = run_concurrently(
        spark, [partial(append_new_files, table_name) for table_name in table_specs]
    )
    return create_local_dataframe(
        spark, row_counts, "table_name string, row_count bigint"
    )


def unpack_archives(
    spark: SparkSession,
    archives_path: str,
    output_dir: str | None = None,
    bucket: str = "imported",
    root_depth: int = 4,
    extensions: Sequence[str] = layout.IMPORTABLE_EXTENSIONS,
) -> DataFrame:
    """Extract a zip archive, or a folder of them, into the directory tree `import_crawl` reads.

    The first `root_depth` folders of each entry's path are replaced by `bucket`. Entries with an
    allowed extension are extracted under `files/` and flagged as `written`. If several map to the
    same path, the last by archive and entry name is kept. Returns all entries, with the size and
    SHA-256 of those written.
    """
    output = resolve_output_folder(apply_defaults(spark), output_dir, "unpacked")
    entries = archives.list_entries(spark, archives_path)
    relative_path = get(split("entry", "/", root_depth + 1), root_depth)
    entries = entries.withColumn("out_path", concat_ws("/", lit(bucket), relative_path))
    is_allowed = coalesce(paths.extension("out_path").isin(*extensions), lit(False))
    entries = entries.withColumn("written", is_allowed)
    extracted_entries = archives.extract_entries(
        entries.filter("written"), f"{output}/files"
    )
    all_entries = extracted_entries.unionByName(
        entries.filter("NOT written"), allowMissingColumns=True
    )
    return all_entries.select(
        "archive", "entry", "out_path", "written", "size_bytes", "sha256"
    )


def load_converted_menus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the store documents to menu CSV files and load them into an items table.

    Runs end to end from crawl to table, demonstrating that the loader can read the converter's
    output. `file_path` is the path the loader expects, under `data`.
    """
    output = resolve_output_folder(spark, output_dir, "converted-items")
    convert_menus_to_csv(spark, data_dir, output)
    # If a name contains `.jsonlines` twice, the converter replaces the first one, not the suffix.
    corrected_path = regexp_replace(
        "path", r"-menu\.csv(.*)\.jsonlines\z", ".jsonlines$1-menu.csv"
    )
    csv_input_path = paths.rewrite_path(corrected_path, {"/data-interim/": "/data/"})
    files = folders.with_content(
        folders.list_objects(spark, f"{output}/files"), f"{output}/files"
    )
    files = files.withColumns(
        {"path": csv_input_path, "content": folders.decode_utf8("content")}
    )
    return load_csv_files(
        files, MENU_CSV_SPEC, get_zone_partitioned_table(spark, output, "items"), output
    )
