"""Parsing of menu and store CSV files, mapping columns to the schema by each file's own header."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_remove,
    coalesce,
    col,
    count_if,
    element_at,
    expr,
    get,
    isnull,
    lit,
    octet_length,
    posexplode_outer,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from dishworth.functions import csv_text
from dishworth.functions.structs import column_name
from dishworth.operators.evaluation import compute_once, repartition_if_small
from dishworth.sources import layout


@dataclass(frozen=True)
class CsvFileSpec:
    """A CSV file type and its schema, as data types keyed by header name."""

    name: str
    fields: Mapping[str, str]

    @property
    def ending(self) -> str:
        return f"-{self.name}.csv"

    @property
    def columns(self) -> list[str]:
        return [column_name(field) for field in self.fields]


# The schemas of the two CSV file types.
MENU_CSV_SPEC = CsvFileSpec(
    "menu",
    {
        "id": "bigint",
        "name": "string",
        "description": "string",
        "categoryId": "bigint",
        "popular": "boolean",
        "available": "boolean",
        "isSignatureExclusive": "boolean",
        "modifierGroupIds": "string",
        "productInformation": "string",
        "nutritionalInfo": "string",
        "maxSelection": "string",
        "percentageDiscounted": "string",
        "price_code": "string",
        "price_fractional": "double",
        "price_formatted": "string",
        "priceDiscounted": "string",
        "priceDiscounted_code": "string",
        "priceDiscounted_fractional": "double",
        "priceDiscounted_formatted": "string",
        "image": "string",
        "image_typeName": "string",
        "image_altText": "string",
        "image_url": "string",
        "image_type": "string",
    },
)

STORE_CSV_SPEC = CsvFileSpec(
    "store",
    {
        "id": "bigint",
        "name": "string",
        "hasOrderNotes": "boolean",
        "tipMessage": "string",
        "menuDisabled": "boolean",
        "deliversToCustomerLocation": "boolean",
        "menuId": "bigint",
        "drnId": "string",
        "currencyCode": "string",
        "currencySymbol": "string",
        "location_cityId": "bigint",
        "location_zoneId": "bigint",
        "location_address_address1": "string",
        "location_address_postCode": "string",
        "location_address_neighborhood": "string",
        "location_address_city": "string",
        "location_address_country": "string",
    },
)

# Records of larger files are repartitioned across all cores before their cells are split and cast.
LARGE_FILE_BYTES = 4 << 20

_HEADER_ROW = -1


def parse_records(files: DataFrame, spec: CsvFileSpec) -> DataFrame:
    """Parse files matching `spec` into one typed row per record, with a `reason` if it is invalid.

    Missing columns and empty cells are null, undeclared columns are dropped, and all other text
    is kept verbatim. `menu_row` is the record's zero-based position after the header.
    """
    rows = _parse_typed_rows(files, spec).filter(col("menu_row") > _HEADER_ROW)
    return rows.select(
        col("path").alias("file_path"),
        "menu_row",
        "city",
        "zone",
        "store",
        "crawled_at",
        "modified_at",
        *spec.columns,
        "reason",
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    return records.filter(col("reason").isNull()).drop("reason")


def bad_records(records: DataFrame) -> DataFrame:
    return records.filter(col("reason").isNotNull()).select(
        "file_path", "menu_row", "reason"
    )


def audit_files(files: DataFrame, spec: CsvFileSpec) -> DataFrame:
    """Report total and bad record counts and schema drift per file, including empty files."""
    is_record = col("menu_row") > _HEADER_ROW
    counts = (
        _parse_typed_rows(files, spec)
        .groupBy("path", "header")
        .agg(
            count_if(is_record).alias("records"),
            count_if(is_record & col("reason").isNotNull()).alias("bad_records"),
        )
    )
    expected_columns = lit(list(spec.fields))
    header_columns = array_remove(coalesce("header", array()), "")
    return counts.select(
        "path",
        lit(spec.name).alias("kind"),
        "records",
        "bad_records",
        sort_array(array_except(expected_columns, header_columns)).alias(
            "missing_columns"
        ),
        sort_array(array_except(header_columns, expected_columns)).alias(
            "extra_columns"
        ),
    )


def _extract_raw_rows(files: DataFrame, spec: CsvFileSpec) -> DataFrame:
    """Return each raw `record`, with its `line` and the declared fields' indices in `places`."""
    files = compute_once(files, csv_text.records(col("content")).alias("records"))
    header = transform(csv_text.raw_cells(get("records", 0)), csv_text.unquoted)
    path_columns = [
        *layout.store_columns("path", spec.ending),
        layout.crawled_at("path"),
    ]
    files = compute_once(files, header.alias("header"), *path_columns)
    field_indices = transform(
        lit(list(spec.fields)),
        lambda field: array_position("header", field).cast("int") - 1,
    )
    rows = files.withColumns({"places": field_indices, "width": size("header")}).select(
        "*", posexplode_outer("records").alias("line", "record")
    )
    return rows.drop("content", "records")


def _parse_typed_rows(files: DataFrame, spec: CsvFileSpec) -> DataFrame:
    """Parse every record of each file, including the header; an empty file gives one null row."""
    files = files.filter(layout.is_store_file("path", "processed", spec.ending))
    is_large = zeroifnull(octet_length("content")) > LARGE_FILE_BYTES
    cores = files.sparkSession.sparkContext.defaultParallelism
    large_file_rows = _extract_raw_rows(files.filter(is_large), spec).repartition(
        cores, "path", "line"
    )
    rows = _extract_raw_rows(repartition_if_small(files.filter(~is_large)), spec).union(
        large_file_rows
    )
    rows = compute_once(rows, csv_text.raw_cells(col("record")).alias("cells"))
    ordered_cells = transform(
        "places", lambda index: csv_text.unquoted(get("cells", index))
    )
    rows = compute_once(rows, ordered_cells.alias("values"))

    raw_values = {
        field: expr(f"nullif(values[{i}], '')") for i, field in enumerate(spec.fields)
    }
    typed_columns = {
        column_name(f): csv_text.cast_cell(raw_values[f], spec.fields[f])
        for f in spec.fields
    }
    return rows.withColumns(typed_columns).select(
        "path",
        "city",
        "zone",
        "store",
        "crawled_at",
        "modified_at",
        "header",
        (col("line") + _HEADER_ROW).cast("bigint").alias("menu_row"),
        *typed_columns,
        _rejection_reason(spec, raw_values).alias("reason"),
    )


def _rejection_reason(spec: CsvFileSpec, raw_values: Mapping[str, Column]) -> Column:
    reason = when(
        csv_text.has_unclosed_quote(element_at("cells", -1)), "unclosed quote"
    )
    reason = reason.when(size("cells") > col("width"), "more cells than the header")
    for field, data_type in spec.fields.items():
        if data_type != "string":
            cast_failed = raw_values[field].isNotNull() & isnull(column_name(field))
            reason = reason.when(cast_failed, f"{field} is not a {data_type}")
    return reason
