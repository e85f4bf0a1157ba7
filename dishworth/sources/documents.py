"""Parse crawled store documents: JSON Lines files with a restaurant and menu on the first line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    posexplode,
    split,
    struct,
    substring_index,
    to_csv,
    to_json,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from dishworth.functions import json_values
from dishworth.functions.structs import flatten_struct, leaf_fields
from dishworth.operators.evaluation import compute_once, repartition_if_small
from dishworth.sources import layout
from dishworth.storage.exports import CSV_OPTIONS

MENU_JSON_PATH = "$.data.props.initialState.menuPage.menu.meta"

_TEXT = StringType()
_FLAG = BooleanType()
_WHOLE = LongType()


def _build_schema(fields: dict[str, DataType]) -> StructType:
    """Build a struct schema in which a trailing `?` marks a field as nullable."""
    return StructType(
        [
            StructField(name.rstrip("?"), dtype, name.endswith("?"))
            for name, dtype in fields.items()
        ]
    )


# Menu item and restaurant schemas. Field names match the source documents.
_PRICE_SCHEMA = _build_schema(
    {"code?": _TEXT, "fractional?": _WHOLE, "formatted?": _TEXT}
)
_IMAGE_SCHEMA = _build_schema(
    {"typeName?": _TEXT, "altText?": _TEXT, "url?": _TEXT, "type?": _TEXT}
)
_ADDRESS_SCHEMA = _build_schema(
    {
        "address1": _TEXT,
        "postCode?": _TEXT,
        "neighborhood": _TEXT,
        "city": _TEXT,
        "country": _TEXT,
    }
)

ITEM_SCHEMA = _build_schema(
    {
        "id": _TEXT,
        "name": _TEXT,
        "description?": _TEXT,
        "categoryId": _TEXT,
        "popular": _FLAG,
        "available": _FLAG,
        "isSignatureExclusive": _FLAG,
        "modifierGroupIds": ArrayType(_TEXT, containsNull=False),
        "productInformation": _TEXT,
        "nutritionalInfo?": _TEXT,
        "maxSelection?": _TEXT,
        "percentageDiscounted?": _TEXT,
        "price": _PRICE_SCHEMA,
        "priceDiscounted?": _PRICE_SCHEMA,
        "image?": _IMAGE_SCHEMA,
    }
)

RESTAURANT_SCHEMA = _build_schema(
    {
        "id": _TEXT,
        "name": _TEXT,
        "hasOrderNotes": _FLAG,
        "tipMessage?": _TEXT,
        "menuDisabled": _FLAG,
        "deliversToCustomerLocation": _FLAG,
        "menuId": _TEXT,
        "drnId": _TEXT,
        "currencyCode": _TEXT,
        "currencySymbol": _TEXT,
        "location": _build_schema(
            {"cityId": _WHOLE, "zoneId": _WHOLE, "address": _ADDRESS_SCHEMA}
        ),
    }
)

_MENU_SCHEMA = _build_schema(
    {
        "meta": _build_schema(
            {"restaurant": RESTAURANT_SCHEMA, "items": ArrayType(ITEM_SCHEMA)}
        )
    }
)
_PROPS_SCHEMA = _build_schema(
    {"initialState": _build_schema({"menuPage": _build_schema({"menu": _MENU_SCHEMA})})}
)
# Covers every field that any job reads from a JSON line.
LINE_SCHEMA = _build_schema(
    {"data": _build_schema({"page?": _TEXT, "buildId?": _TEXT, "props": _PROPS_SCHEMA})}
)

VALID = "ok"


def parse_lines(files_df: DataFrame) -> DataFrame:
    """Parse each non-blank line of the JSON Lines files into `record` (null if malformed)."""
    files_df = repartition_if_small(
        files_df.filter(col("path").endswith(layout.DOCUMENT_EXTENSION))
    )
    lines_df = files_df.select(
        "path", posexplode(split("content", "\n")).alias("line_no", "line")
    )
    lines_df = lines_df.filter(col("line").rlike(r"[^ \t\r]"))
    lines_df = lines_df.withColumn("line_no", col("line_no").cast("bigint"))
    return _with_parsed_line(lines_df, "record")


def _with_parsed_line(df: DataFrame, output_col: str) -> DataFrame:
    line = col("line")
    df = compute_once(df, json_values.parse_object(line).alias("_parsed"))
    parsed = json_values.parse_with_fallback(line, col("_parsed"), LINE_SCHEMA)
    return compute_once(df, parsed.alias(output_col)).drop("_parsed")


def parse_documents(files_df: DataFrame) -> DataFrame:
    """Return one row per document with its store, validation status and, if valid, typed content.

    `verdict` is the first failed check out of `not_json`, `bad_restaurant`, `no_item_list` and
    `bad_items`, or `ok` if all pass. `reason` also names the first invalid field.
    """
    files_df = repartition_if_small(
        files_df.filter(
            layout.is_store_file("path", "content", layout.DOCUMENT_EXTENSION)
        )
    )
    first_line = json_values.quote_numbers(substring_index("content", "\n", 1))
    df = _with_parsed_line(compute_once(files_df, first_line.alias("line")), "document")
    df = compute_once(
        df,
        try_variant_get("document", f"{MENU_JSON_PATH}.restaurant", "variant").alias(
            "restaurant"
        ),
        try_variant_get("document", f"{MENU_JSON_PATH}.items", "variant").alias(
            "items"
        ),
        col("document").isNull().alias("not_json"),
    )
    df = compute_once(
        df,
        json_values.first_schema_mismatch("restaurant", RESTAURANT_SCHEMA).alias(
            "restaurant_fault"
        ),
        json_values.schema_mismatch_per_element("items", ITEM_SCHEMA).alias(
            "item_faults"
        ),
    )

    item_errors = array_compact("item_faults")
    first_error = get(item_errors, 0)
    first_bad_row = array_position("item_faults", first_error) - 1
    status = (
        when(col("not_json"), "not_json")
        .when(col("restaurant_fault").isNotNull(), "bad_restaurant")
        .when(col("item_faults").isNull(), "no_item_list")
        .when(first_error.isNotNull(), "bad_items")
        .otherwise(VALID)
    )
    df = compute_once(df, status.alias("verdict"))
    is_valid = col("verdict") == VALID
    item_error_detail = concat(
        first_error, lit(" of item "), first_bad_row.cast("string")
    )
    error_detail = when(
        ~col("not_json"), coalesce("restaurant_fault", item_error_detail)
    )
    reason = concat_ws(": ", "verdict", error_detail)
    return df.select(
        "path",
        *layout.store_columns("path", layout.DOCUMENT_EXTENSION),
        "verdict",
        when(~is_valid, reason).alias("reason"),
        array_size("item_faults").cast("bigint").alias("item_count"),
        array_size(item_errors).cast("bigint").alias("bad_items"),
        first_bad_row.alias("first_bad_row"),
        when(is_valid, _cast_variant("restaurant", RESTAURANT_SCHEMA)).alias(
            "restaurant"
        ),
        when(is_valid, _cast_variant("items", ArrayType(ITEM_SCHEMA))).alias("items"),
    )


def filter_valid_documents(documents_df: DataFrame) -> DataFrame:
    return documents_df.filter(col("verdict") == VALID)


def filter_invalid_documents(documents_df: DataFrame) -> DataFrame:
    return documents_df.filter(col("verdict") != VALID).select("path", "reason")


def extract_items(documents_df: DataFrame) -> DataFrame:
    """Flatten valid documents to one row per item, with its menu position in `menu_row`."""
    source_cols = ("path", "city", "zone", "store")
    items_df = filter_valid_documents(documents_df).select(
        *source_cols, posexplode("items").alias("row", "item")
    )
    menu_row = col("row").cast("bigint").alias("menu_row")
    return items_df.select(
        *source_cols, menu_row, *flatten_struct(col("item"), ITEM_SCHEMA)
    )


def extract_stores(documents_df: DataFrame) -> DataFrame:
    """Return one row of flattened restaurant details per valid document."""
    restaurant_cols = flatten_struct(col("restaurant"), RESTAURANT_SCHEMA)
    return filter_valid_documents(documents_df).select(
        "path", "city", "zone", "store", *restaurant_cols
    )


def menu_csv() -> Column:
    """Serialize a valid document's menu as CSV text."""
    return _to_csv_text(col("items"), ITEM_SCHEMA)


def store_csv() -> Column:
    """Serialize a valid document's restaurant as CSV text."""
    return _to_csv_text(array("restaurant"), RESTAURANT_SCHEMA)


def _cast_variant(variant_col: str, dtype: DataType) -> Column:
    return try_variant_get(variant_col, "$", dtype.simpleString())


def _to_csv_text(records: Column, schema: StructType) -> Column:
    """Serialize records as CSV with a flattened header and an unnamed leading index column."""
    fields = leaf_fields(schema)

    def to_csv_line(record: Column, index: Column) -> Column:
        cells = [index]
        for field in fields:
            value = field.of(record)
            cells.append(
                to_json(value) if isinstance(field.data_type, ArrayType) else value
            )
        return to_csv(
            struct(*[c.alias(f"c{i}") for i, c in enumerate(cells)]), CSV_OPTIONS
        )

    header = "".join(f",{field.name}" for field in fields)
    lines = concat(array(lit(header)), transform(records, to_csv_line), array(lit("")))
    return array_join(lines, "\n")
