"""Jobs that extract page data from raw crawl output, and validate and flatten store documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit, replace

from dishworth.functions import json_values
from dishworth.functions.html import extract_script_content
from dishworth.functions.paths import literal_pattern
from dishworth.operators.evaluation import repartition_if_small
from dishworth.sources import documents, layout
from dishworth.sources.csv_files import MENU_CSV_SPEC, STORE_CSV_SPEC, audit_files
from dishworth.sources.inputs import STORE_KEY, read_input
from dishworth.storage.exports import export_json_lines
from dishworth.storage.files import write_files
from dishworth.storage.tables import quarantine
from dishworth.storage.workspace import materialize, resolve_output_folder

# The id of the script element in which a page embeds its data.
PAGE_DATA_ID = "__NEXT_DATA__"


def extract_page_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the JSON embedded in each location page to a file under `files/`.

    A page without embedded JSON produces an empty file. A page whose output path has no supported
    extension is returned with `written` set to false.
    """
    output_path = resolve_output_folder(spark, output_dir, "page-data")
    pages_df = read_input(spark, data_dir, "location_pages")
    pages_df = repartition_if_small(
        pages_df.filter(col("path").rlike(layout.PAGE_PATH_PATTERN))
    )
    extension_pattern = "|".join(map(literal_pattern, layout.STORABLE_EXTENSIONS))
    extracted_df = materialize(
        pages_df.select(
            "path",
            layout.page_data_path("path").alias("out_path"),
            extract_script_content("html", PAGE_DATA_ID).alias("data"),
        ).withColumn("written", col("out_path").rlike(rf"(?:{extension_pattern})\z"))
    )
    write_files(
        extracted_df.filter("written"),
        f"{output_path}/files",
        col("out_path"),
        col("data"),
    )
    return extracted_df


def load_document_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the JSON Lines files, exporting valid objects and quarantining all other lines."""
    output_path = resolve_output_folder(spark, output_dir, "document-lines")
    items = json_values.list_at("record", f"{documents.MENU_JSON_PATH}.items")
    lines_df = materialize(
        documents.parse_lines(read_input(spark, data_dir, "store_documents")).select(
            "path",
            "line_no",
            col("record").isNotNull().alias("parsed"),
            json_values.string_at("record", "$.data.page").alias("page"),
            json_values.string_at("record", "$.data.buildId").alias("build_id"),
            array_size(items).cast("bigint").alias("item_count"),
            "line",
        )
    )
    # In valid JSON a carriage return can only be whitespace, but readers treat it as a line ending.
    record = replace("line", lit("\r"), lit(""))
    export_json_lines(
        lines_df.filter("parsed"), f"{output_path}/records.jsonlines", record
    )
    malformed_df = lines_df.filter(~col("parsed")).select("path", "line_no", "line")
    quarantine(spark, output_path, "lines").write(malformed_df)
    return lines_df.drop("line")


def validate_store_documents(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate each store document against the schema; if `strict`, raise on any invalid one."""
    parsed_df = documents.parse_documents(
        read_input(spark, data_dir, "store_documents")
    )
    if strict and (
        invalid_row := documents.filter_invalid_documents(parsed_df).first()
    ):
        raise ValueError(f"invalid document {invalid_row.path}: {invalid_row.reason}")
    return parsed_df.select(
        "path", "verdict", "item_count", "bad_items", "first_bad_row"
    )


def convert_menus_to_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each valid document's menu as a flat CSV file under `files/`, and return its items."""
    parsed_df = _convert_documents_to_csv(
        spark, data_dir, output_dir, "menu", "items", documents.menu_csv
    )
    items_df = documents.extract_items(parsed_df).drop(*STORE_KEY)
    csv_path = layout.csv_output_path("path", "menu").alias("out_path")
    return items_df.select(
        "path", "menu_row", csv_path, *items_df.drop("path", "menu_row").columns
    )


def convert_stores_to_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each valid document's restaurant as a flat CSV file under `files/`, and return it."""
    parsed_df = _convert_documents_to_csv(
        spark, data_dir, output_dir, "store", "restaurant", documents.store_csv
    )
    stores_df = documents.extract_stores(parsed_df).drop(*STORE_KEY)
    csv_path = layout.csv_output_path("path", "store").alias("out_path")
    return stores_df.select("path", csv_path, *stores_df.drop("path").columns)


def _convert_documents_to_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    record_type: str,
    payload_col: str,
    format_csv: Callable[[], Column],
) -> DataFrame:
    output_path = resolve_output_folder(spark, output_dir, f"{record_type}-files")
    parsed_df = documents.parse_documents(
        read_input(spark, data_dir, "store_documents")
    )
    parsed_df = materialize(
        parsed_df.select("path", *STORE_KEY, "verdict", "reason", payload_col)
    )
    quarantine(spark, output_path, "documents").write(
        documents.filter_invalid_documents(parsed_df)
    )
    csv_path = layout.csv_output_path("path", record_type)
    write_files(
        documents.filter_valid_documents(parsed_df),
        f"{output_path}/files",
        csv_path,
        format_csv(),
    )
    return parsed_df


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema violations in the header and cells of each menu and store CSV file."""
    files_df = read_input(spark, data_dir, "csv_files")
    return audit_files(files_df, MENU_CSV_SPEC).union(
        audit_files(files_df, STORE_CSV_SPEC)
    )
