"""Reference parsers that read crawl files one at a time using the standard library."""

import csv
import io
import json
import re
from html.parser import HTMLParser

from pyspark.sql.types import ArrayType, StructType

from dishworth.functions.structs import column_name
from dishworth.plans.interim_sql import IMAGES_TABLE
from dishworth.sources.csv_files import MENU_CSV_SPEC, CsvFileSpec
from dishworth.sources.documents import ITEM_SCHEMA, RESTAURANT_SCHEMA
from tests.support import read_input_rows, run_sql

csv.field_size_limit(1 << 30)


def rewrite_path(path: str, *replacements: tuple[str, str]) -> str:
    for old, new in replacements:
        path = path.replace(old, new, 1)
    return path


def parse_store_key(path: str, layer: str, suffix: str) -> dict | None:
    parts = path.removesuffix(suffix).split("/")
    if not path.endswith(suffix) or len(parts) != 10 or not all(parts):
        return None
    if (parts[1], parts[2], parts[4]) != ("data", layer, "store"):
        return None
    return {"city": parts[5], "zone": parts[6], "store": parts[9]}


def extract_script_data(html: str) -> str:
    scripts = []

    class NextDataParser(HTMLParser):
        collecting = False

        def handle_starttag(self, tag, attrs):
            first_id = dict(reversed(attrs)).get("id") or ""
            self.collecting = tag == "script" and "__NEXT_DATA__" in first_id
            scripts.extend([""] * self.collecting)

        def handle_endtag(self, tag):
            self.collecting = False

        def handle_data(self, data):
            if self.collecting:
                scripts[-1] += data

    NextDataParser().feed(html)
    return scripts[0] if scripts else ""


def parse_csv(content: str) -> tuple[list[list[str]], bool]:
    """Return the records, header first, and whether the last one has an unclosed quote."""
    sentinel = "<end of file>"
    text = content.removeprefix("\N{BYTE ORDER MARK}") + "\n" + sentinel
    records = [record for record in csv.reader(io.StringIO(text, newline="")) if record]
    return (records[:-1], False) if records[-1] == [sentinel] else (records, True)


def _cast_cell(cell: str, data_type: str):
    if data_type == "string" or not cell:
        return cell or None
    if data_type == "boolean":
        return {"true": True, "false": False}[cell.lower()]
    if data_type == "double" and re.fullmatch(r"-?\d+(\.\d+)?", cell):
        return float(cell)
    if (
        re.fullmatch(r"-?\d+(\.0)?", cell)
        and -(2**63) <= int(cell.removesuffix(".0")) < 2**63
    ):
        return int(cell.removesuffix(".0"))
    raise KeyError(cell)


def csv_files(data_dir: str, spec: CsvFileSpec) -> list[dict]:
    """Return each file's `path`, `header`, valid rows (`good`) and invalid row indices (`bad`)."""
    files = []
    for file in read_input_rows(data_dir, "csv_files"):
        if not (store_key := parse_store_key(file["path"], "processed", spec.ending)):
            continue
        csv_rows, has_unclosed_quote = parse_csv(file["content"])
        header, *records = csv_rows or [[]]
        valid_rows, invalid_rows = [], []
        for index, record in enumerate(records):
            cells = dict(reversed(list(zip(header, record + [""] * len(header)))))
            try:
                if (
                    len(record) > len(header)
                    or has_unclosed_quote
                    and index == len(records) - 1
                ):
                    raise KeyError(index)
                row = {
                    column_name(f): _cast_cell(cells.get(f), t)
                    for f, t in spec.fields.items()
                }
                valid_rows.append(
                    {"file_path": file["path"], "menu_row": index, **store_key, **row}
                )
            except KeyError:
                invalid_rows.append({"file_path": file["path"], "menu_row": index})
        files.append(
            {**file, "header": header, "good": valid_rows, "bad": invalid_rows}
        )
    return files


def read_csv_records(
    data_dir: str, spec: CsvFileSpec = MENU_CSV_SPEC, which: str = "good"
) -> list[dict]:
    return [row for file in csv_files(data_dir, spec) for row in file[which]]


def parse_json_object(line: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_nested_value(value, path: str):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def matches_schema(value, schema, required: bool = True) -> bool:
    if value is None:
        return not required
    if isinstance(schema, StructType):
        field_matches = (
            matches_schema(value.get(f.name), f.dataType, not f.nullable)
            for f in schema
        )
        return isinstance(value, dict) and all(field_matches)
    if isinstance(schema, ArrayType):
        return isinstance(value, list) and all(
            matches_schema(element, schema.elementType) for element in value
        )
    allowed_types = {"string": (str, int, float), "bigint": (int,), "boolean": (bool,)}
    return type(value) in allowed_types[schema.simpleString()]


def flat(value: dict | None, schema: StructType, prefix: str = "") -> dict:
    row = {}
    for field in schema:
        name, field_value = prefix + field.name, (value or {}).get(field.name)
        if isinstance(field.dataType, StructType):
            row |= flat(field_value, field.dataType, f"{name}_")
        elif isinstance(field_value, list):
            row[column_name(name)] = [str(element) for element in field_value]
        else:
            is_string = (
                field_value is not None and field.dataType.simpleString() == "string"
            )
            row[column_name(name)] = str(field_value) if is_string else field_value
    return row


def documents(data_dir: str) -> list[dict]:
    """Parse and validate the store documents.

    Each result has the store key, `verdict`, `restaurant`, `items` and the indices of the items
    that fail schema validation (`misfits`).
    """
    parsed_docs = []
    for file in read_input_rows(data_dir, "store_documents"):
        if not (store_key := parse_store_key(file["path"], "content", ".jsonlines")):
            continue
        first_record = parse_json_object(file["content"].split("\n")[0])
        menu = get_nested_value(
            first_record, "data.props.initialState.menuPage.menu.meta"
        )
        restaurant, items = get_nested_value(menu, "restaurant"), get_nested_value(
            menu, "items"
        )
        items = items if isinstance(items, list) else None
        invalid_indices = [
            row
            for row, item in enumerate(items or [])
            if not matches_schema(item, ITEM_SCHEMA)
        ]
        verdicts = {
            "not_json": first_record is None,
            "bad_restaurant": not matches_schema(restaurant, RESTAURANT_SCHEMA),
            "no_item_list": items is None,
            "bad_items": bool(invalid_indices),
            "ok": True,
        }
        verdict = next(name for name, applies in verdicts.items() if applies)
        fields = {
            "verdict": verdict,
            "restaurant": restaurant,
            "items": items,
            "misfits": invalid_indices,
        }
        parsed_docs.append({"path": file["path"], **store_key, **fields})
    return parsed_docs


def read_valid_documents(data_dir: str) -> list[dict]:
    return [document for document in documents(data_dir) if document["verdict"] == "ok"]


def read_document_items(data_dir: str) -> list[dict]:
    return [
        {key: document[key] for key in ("path", "city", "zone", "store")}
        | {"menu_row": row, **flat(item, ITEM_SCHEMA)}
        for document in read_valid_documents(data_dir)
        for row, item in enumerate(document["items"])
    ]


def item_key(row: dict) -> tuple:
    return row["city"], row["zone"], row["store"], row["menu_row"]


def dataset_rows(data_dir: str, items: list[dict]) -> list[dict]:
    """Build the dataset rows for items that have images, before the dataset is split."""
    image_paths = {}
    for image in run_sql(data_dir, IMAGES_TABLE):
        image_paths.setdefault(item_key(image), []).append(image["img_path"])
    coords_by_zone = {
        (zone["city"], zone["zone"]): zone
        for zone in read_input_rows(data_dir, "zone_coordinates")
    }
    rows = []
    for item in items:
        coords = coords_by_zone.get(item_key(item)[:2], {})
        price = item["price_fractional"]
        text = (
            item["name"] is not None and f"{item['name']} {item['description'] or ''}"
        )
        row = {
            "item_id": "_".join(map(str, item_key(item))),
            "price_fractional": None if price is None else float(price),
            "lat": coords.get("lat"),
            "lon": coords.get("lon"),
            "txt": text.replace("\n", " ") if text else None,
        }
        rows += [
            row | {"img_path": path} for path in image_paths.get(item_key(item), [])
        ]
    return rows
