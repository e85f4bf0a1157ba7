"""Test directory ingestion, archive extraction and the CLI."""

import hashlib
import zipfile
from pathlib import Path

import pytest

from dishworth import cli
from dishworth.plans import folders
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_input_rows,
    only,
    read_stored_rows,
    drop_columns,
    write_inputs,
)


def test_crawl_import_is_idempotent(spark, odd_dir, tmp_path, output):
    root = tmp_path / "crawl 1"
    listing = []
    expected = {}
    for table in ("location_pages", "store_documents", "csv_files", "image_files"):
        for row in drop_columns(read_input_rows(odd_dir, table), "modified_at"):
            content = row.get("html", row.get("content"))
            file = Path(root, row["path"])
            file.parent.mkdir(parents=True, exist_ok=True)
            size = file.write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
            listing.append({"path": row["path"], "size_bytes": size})
            expected.setdefault(table, []).append(row)

    write_inputs(output, csv_files=read_input_rows(odd_dir, "csv_files")[:2])
    folders.import_crawl(spark, str(root), output)
    counts = dict(folders.import_crawl(spark, str(root), output).collect())
    for table, rows in (expected | {"bucket_objects": listing}).items():
        assert_same_rows(
            drop_columns(read_input_rows(output, table), "modified_at"), rows
        )
        assert counts[table] == len(rows)


def test_extracts_archives_without_path_traversal(spark, tmp_path, output):
    archives = {
        "1.zip": {
            "a/b/c/old/x y/è.csv": b"first",
            "a/b/c/old/empty.txt": b"",
            "a/b/c/old/d/": b"",
        },
        "2.zip": {
            "a/b/c/new/x y/è.csv": b"\xef\xbb\xbflast\r\n",
            "a/b/c/new/loud.JPEG": b"skipped",
            "a/b/c/new/../../../out.txt": b"confined",
            "shallow.txt": b"skipped",
        },
    }
    (tmp_path / "in").mkdir()
    for name, entries in archives.items():
        with zipfile.ZipFile(
            tmp_path / "in" / name, "w", zipfile.ZIP_DEFLATED
        ) as archive:
            for entry in entries.items():
                archive.writestr(*entry)

    assert (
        folders.unpack_archives(spark, f"{tmp_path}/in/1.zip", output, "b").count() == 2
    )
    rows = folders.unpack_archives(spark, f"{tmp_path}/in", output, "b").collect()
    assert len(rows) == 6
    for row in rows:
        content = archives[row.archive][row.entry]
        expected_metadata = (True, len(content), hashlib.sha256(content).hexdigest())
        assert row[3:] == (
            (False, None, None) if content == b"skipped" else expected_metadata
        )
    files = filter(Path.is_file, Path(output).rglob("*"))
    assert {str(file.relative_to(output)): file.read_bytes() for file in files} == {
        "files/b/x y/è.csv": b"\xef\xbb\xbflast\r\n",
        "files/b/empty.txt": b"",
        "files/b/%2E%2E/%2E%2E/%2E%2E/out.txt": b"confined",
    }


def test_menus_round_trip_through_converter_and_loader(spark, data_dir):
    fields = (
        "city",
        "zone",
        "store",
        "menu_row",
        "id",
        "name",
        "description",
        "price_fractional",
    )
    expected = [
        item
        | {"id": int(item["id"])}
        | {field: item[field] or None for field in ("name", "description")}
        for item in only(brute_force.read_document_items(data_dir), *fields)
    ]
    assert_same_rows(
        only(folders.load_converted_menus(spark, data_dir), *fields), expected
    )


def test_cli_runs_job(spark, odd_dir, output, capsys):
    cli.main(
        ["filter_allowed_extensions", odd_dir, "--save", output, 'extensions=[".txt"]']
    )
    assert "top.txt" in capsys.readouterr().out
    assert only(read_stored_rows(spark, output), "path") == [{"path": "top.txt"}]
