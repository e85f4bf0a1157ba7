"""Test HTML, JSON and CSV processing against the standard library's parsers."""

import json
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, exists, flatten, lit, transform

from dishworth.functions import csv_text
from dishworth.functions.html import extract_script_content
from dishworth.functions.structs import column_name
from dishworth.plans import crawl
from dishworth.sources.csv_files import MENU_CSV_SPEC, STORE_CSV_SPEC
from dishworth.sources.documents import RESTAURANT_SCHEMA
from tests import brute_force, odd_crawl
from tests.support import (
    EPOCH,
    assert_same_rows,
    read_input_rows,
    only,
    collect_rows,
    list_stored_files,
    read_stored_rows,
    drop_columns,
    write_inputs,
)


def read_output_files(output: str) -> dict[str, str]:
    root = Path(output, "files")
    files = (file for file in root.rglob("*") if file.is_file())
    return {str(file.relative_to(root)): file.read_bytes().decode() for file in files}


def get_converted_path(path: str, kind: str) -> str:
    replacements = (
        ("/data/", "/data-interim/"),
        ("/content/", "/processed/"),
        (
            ".jsonlines",
            f"-{kind}.csv",
        ),
    )
    return brute_force.rewrite_path(path, *replacements)


def test_page_data_is_extracted_and_stored(spark, data_dir, output):
    expected = []
    for page in read_input_rows(data_dir, "location_pages"):
        segments = page["path"].split("/")
        if len(segments) == 9 and segments[4] == "location":
            replacements = (
                ("/data/", "/data-interim/"),
                ("/response/", "/content/"),
                (".html", ".json"),
            )
            out_path = brute_force.rewrite_path(page["path"], *replacements)
            data = brute_force.extract_script_data(page["html"])
            written = not out_path.endswith(".htm")
            expected.append(
                dict(path=page["path"], out_path=out_path, data=data, written=written)
            )

    assert_same_rows(crawl.extract_page_data(spark, data_dir, output), expected)
    assert read_output_files(output) == {
        p["out_path"]: p["data"] for p in expected if p["written"]
    }


def test_page_extraction_overwrites_on_rerun_and_prevents_path_traversal(
    spark, tmp_path, output
):
    for text in ("a longer first text", "second"):
        html = f"<script id=__NEXT_DATA__>{text}</script>"
        page = {
            "path": "../data/response/../location/../../../p.html",
            "modified_at": EPOCH,
        }
        crawl.extract_page_data(
            spark,
            write_inputs(tmp_path / text, location_pages=[page | {"html": html}]),
            output,
        )
        assert list(read_output_files(output).values()) == [text]


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<script id=ID>a<!--<script>b</script>c--></script>",
            "a<!--<script>b</script>c-->",
        ),
        ("<script id=ID>a<!--b</script>c-->", "a<!--b"),
        ("<script id=ID>a</scripts>b", "a</scripts>b"),
        (
            "<textarea><script id=ID>no</script></textarea><script/id=ID>yes</script>",
            "yes",
        ),
        ("<!--><script id=ID>yes</script>-->", "yes"),
        ("<!-- never closed <script id=ID>no</script>", ""),
        ("<script id=other id=ID>no</script>", ""),
        ("<p>it's</p><a b=c'd><script id='ID'>yes</script>", "yes"),
        (
            "<li a='b'>x</li>" * 200_000 + "<script id=ID>" + "<" * 200_000,
            "<" * 200_000,
        ),
    ],
    ids=range(9),
)
def test_script_boundaries_follow_html_standard(spark, html, expected):
    page_df = spark.range(1).select(lit(html).alias("html"))
    assert page_df.select(extract_script_content("html", "ID")).first()[0] == expected


def test_document_lines_are_loaded_and_exported_losslessly(spark, data_dir, output):
    expected, records = [], []
    for file in read_input_rows(data_dir, "store_documents"):
        for line_no, line in enumerate(file["content"].split("\n")):
            if file["path"].endswith(".jsonlines") and line.strip(" \t\r"):
                record = brute_force.parse_json_object(line)
                page, build_id = (
                    brute_force.get_nested_value(record, f"data.{f}")
                    for f in ("page", "buildId")
                )
                items = brute_force.get_nested_value(
                    record, "data.props.initialState.menuPage.menu.meta.items"
                )
                records += [] if record is None else [json.dumps(record)]
                expected.append(
                    {
                        "path": file["path"],
                        "line_no": line_no,
                        "parsed": record is not None,
                        "page": page if isinstance(page, str) else None,
                        "build_id": build_id if isinstance(build_id, str) else None,
                        "item_count": len(items) if isinstance(items, list) else None,
                    }
                )

    assert_same_rows(crawl.load_document_lines(spark, data_dir, output), expected)
    part_files = list_stored_files(spark, f"{output}/records.jsonlines")
    exported = [line for file in part_files for line in file.read_bytes().splitlines()]
    assert sorted(json.dumps(json.loads(line)) for line in exported) == sorted(records)
    assert_same_rows(
        only(read_stored_rows(spark, f"{output}/quarantine/lines"), "path", "line_no"),
        only([row for row in expected if not row["parsed"]], "path", "line_no"),
    )


def test_document_validation_matches_reference(spark, data_dir):
    expected = [
        {
            "path": doc["path"],
            "verdict": doc["verdict"],
            "item_count": None if doc["items"] is None else len(doc["items"]),
            "bad_items": None if doc["items"] is None else len(doc["misfits"]),
            "first_bad_row": min(doc["misfits"], default=None),
        }
        for doc in brute_force.documents(data_dir)
    ]
    assert_same_rows(crawl.validate_store_documents(spark, data_dir), expected)


def test_strict_validation_fails_only_on_invalid_documents(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="invalid document"):
        crawl.validate_store_documents(spark, odd_dir, strict=True)
    valid_doc = odd_crawl.file(
        odd_crawl.make_crawl_path("content", "a.jsonlines"), odd_crawl.document([])
    )
    data_dir = write_inputs(tmp_path, store_documents=[valid_doc])
    assert crawl.validate_store_documents(spark, data_dir, strict=True).count() == 1


def assert_files_contain_rows(output: str, paths: list[str], rows: list[dict]) -> None:
    def format_cell(value) -> str:
        return value if isinstance(value, str) else json.dumps(value, separators=",:")

    files = read_output_files(output)
    assert sorted(files) == sorted(paths)
    for path, content in files.items():
        (header, *records), _ = brute_force.parse_csv(content)
        assert header[0] == "" and {"categoryId", "location_address_postCode"} & set(
            header
        )
        values = [
            [row[column_name(f)] for f in header[1:]]
            for row in rows
            if row["out_path"] == path
        ]
        cells = [
            ["" if value is None else format_cell(value) for value in row]
            for row in values
        ]
        assert records == [[str(index), *row] for index, row in enumerate(cells)]


def test_converts_menus_to_csv(spark, data_dir, output):
    items = drop_columns(
        brute_force.read_document_items(data_dir), "city", "zone", "store"
    )
    expected = [
        item | {"out_path": get_converted_path(item["path"], "menu")} for item in items
    ]
    assert_same_rows(crawl.convert_menus_to_csv(spark, data_dir, output), expected)

    paths = [
        get_converted_path(doc["path"], "menu")
        for doc in brute_force.read_valid_documents(data_dir)
    ]
    assert_files_contain_rows(output, paths, expected)
    reasons = {
        r["path"]: r["reason"]
        for r in read_stored_rows(spark, f"{output}/quarantine/documents")
    }
    verdicts = {doc["path"]: doc["verdict"] for doc in brute_force.documents(data_dir)}
    invalid = {path: verdict for path, verdict in verdicts.items() if verdict != "ok"}
    assert {
        path: reason.partition(":")[0] for path, reason in reasons.items()
    } == invalid


def test_converts_stores_to_csv(spark, data_dir, output):
    expected = [
        {"path": doc["path"], "out_path": get_converted_path(doc["path"], "store")}
        | brute_force.flat(doc["restaurant"], RESTAURANT_SCHEMA)
        for doc in brute_force.read_valid_documents(data_dir)
    ]
    assert_same_rows(crawl.convert_stores_to_csv(spark, data_dir, output), expected)
    assert_files_contain_rows(output, [row["out_path"] for row in expected], expected)


def test_quarantine_reason_identifies_invalid_field(spark, odd_dir, output):
    crawl.convert_stores_to_csv(spark, odd_dir, output)
    reasons = {
        row["reason"]
        for row in read_stored_rows(spark, f"{output}/quarantine/documents")
    }
    assert {
        "bad_restaurant: $.menuDisabled",
        "bad_items: $ of item 1",
        "not_json",
    } <= reasons


def test_csv_audit_reports_record_counts_and_schema_mismatches(spark, data_dir):
    expected = [
        {
            "path": file["path"],
            "kind": spec.name,
            "records": len(file["good"]) + len(file["bad"]),
            "bad_records": len(file["bad"]),
            "missing_columns": sorted(set(spec.fields) - set(file["header"])),
            "extra_columns": sorted(set(file["header"]) - set(spec.fields) - {""}),
        }
        for spec in (MENU_CSV_SPEC, STORE_CSV_SPEC)
        for file in brute_force.csv_files(data_dir, spec)
    ]
    assert_same_rows(crawl.audit_csv_files(spark, data_dir), expected)


def test_csv_parsing_matches_stdlib_on_random_input(spark):
    rng = random.Random(0)
    alphabet = ['"', '"', '""', ",", ",", "\n", "\r\n", "a", " ", "\\", "🍝", "$1"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(3000)]
    texts.append('"' + '""x' * 200_000 + '"' + "," * 200_000)
    cells = transform(csv_text.records(col("text")), csv_text.raw_cells)
    parsed_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).select(
        "text",
        transform(cells, lambda record: transform(record, csv_text.unquoted)).alias(
            "table"
        ),
        exists(flatten(cells), csv_text.has_unclosed_quote).alias("unclosed"),
    )
    for row in collect_rows(parsed_df):
        table, unclosed = brute_force.parse_csv(row["text"])
        assert (row["unclosed"], len(row["table"])) == (unclosed, len(table))
        assert row["table"][: len(table) - unclosed] == table[: len(table) - unclosed]


def write_menu_documents(data_dir, **lines: str) -> str:
    paths = {
        name: odd_crawl.make_crawl_path("content", f"{name}.jsonlines")
        for name in lines
    }
    return write_inputs(
        data_dir, store_documents=[odd_crawl.file(paths[n], lines[n]) for n in lines]
    )


def test_parses_menus_from_large_and_deeply_nested_documents(spark, tmp_path):
    def make_doc_with_extra_field(value: str) -> str:
        return odd_crawl.document([odd_crawl.dish(ignored="?")]).replace('"?"', value)

    data_dir = write_menu_documents(
        tmp_path,
        long=make_doc_with_extra_field(f'"{"x" * 21_000_000}"'),
        deep=make_doc_with_extra_field(
            '[{"a": "]", "b": ' * 30_000 + "1" + "}]" * 30_000
        ),
        digits=make_doc_with_extra_field("9" * 5000),
        described=odd_crawl.document([odd_crawl.dish(description="x" * 21_000_000)]),
        broken=make_doc_with_extra_field("[" * 1500 + "1 2" + "]" * 1500),
        unbalanced=make_doc_with_extra_field("[" * 1500 + "]" * 1499),
    )
    results = crawl.validate_store_documents(spark, data_dir).collect()
    assert {Path(row.path).stem: (row.verdict, row.item_count) for row in results} == {
        **dict.fromkeys(["long", "deep", "digits", "described"], ("ok", 1)),
        **dict.fromkeys(["broken", "unbalanced"], ("not_json", None)),
    }
    parsed_df = (
        crawl.load_document_lines(spark, data_dir)
        .filter("parsed")
        .select("page", "item_count")
    )
    assert parsed_df.collect() == [("/menu", 1)] * 4


def test_preserves_number_formatting_in_string_fields(spark, tmp_path):
    numbers = ["20.0", "12.50", "1e3", "-0", "7", "-1.5E-07", "1" * 50]
    dishes = [
        odd_crawl.dish(name='a "1.0", 2.0]', description=f"<{number}>")
        for number in numbers
    ]
    line = odd_crawl.document(dishes).replace('"<', "").replace('>"', "")
    data_dir = write_menu_documents(
        tmp_path, good=line, keyed=line.replace('"page"', "1.5")
    )
    items_df = crawl.convert_menus_to_csv(spark, data_dir).orderBy("menu_row")
    expected = [(dishes[0]["name"], number) for number in numbers]
    assert items_df.select("name", "description").collect() == expected


def test_double_cast_accepts_exponents_of_any_length(spark):
    cells = [
        csv_text.cast_cell(lit(cell), "double")
        for cell in ("1e99", "1e100", "1e+003", "1e")
    ]
    assert spark.range(1).select(*cells).first() == (1e99, 1e100, 1000, None)
