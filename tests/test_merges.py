"""Tests for merging recrawled data into stored tables."""

from pathlib import Path

import pytest

from dishworth.operators.recrawls import MENU_COLUMNS
from dishworth.plans import merges
from dishworth.storage import filesystem
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    read_input_rows,
    only,
    collect_rows,
    list_stored_files,
    read_stored_rows,
    drop_columns,
)


def get_latest_menus(rows: list[dict]) -> dict[tuple, tuple]:
    """Map each store to its latest file's recency key and rows, indexed by menu_row."""
    menus_by_store = {}
    for row in only(rows, *MENU_COLUMNS):
        recency = ("", *row["file_path"].split("/"))[-2], row["file_path"]
        store_menus = menus_by_store.setdefault(brute_force.item_key(row)[:3], {})
        store_menus.setdefault(recency, {})[row["menu_row"]] = row
    return {
        store: (max(menus), menus[max(menus)])
        for store, menus in menus_by_store.items()
    }


def compute_merged_menus(data_dir: str) -> list[dict]:
    existing = get_latest_menus(read_input_rows(data_dir, "menu_items"))
    menus = {store: ("kept", rows) for store, (_, rows) in existing.items()}
    for store, (recency, rows) in get_latest_menus(
        brute_force.read_csv_records(data_dir)
    ).items():
        if store not in existing or recency > existing[store][0]:
            menus[store] = ("replaced" if store in existing else "inserted", rows)
    return [
        row | {"action": action}
        for action, rows in menus.values()
        for row in rows.values()
    ]


def test_only_newer_menus_replace_stored_ones(spark, data_dir):
    assert_same_rows(
        merges.upsert_recrawled_menus(spark, data_dir), compute_merged_menus(data_dir)
    )


def test_upsert_rewrites_only_changed_partitions_and_is_idempotent(
    spark, odd_dir, output
):
    first_rows = collect_rows(merges.upsert_recrawled_menus(spark, odd_dir, output))
    table_path = f"{output}/current_menus"
    versions = {
        file.parts[-2]: file.parts[-4] for file in list_stored_files(spark, table_path)
    }
    assert (versions["zone=porto"], versions["zone=007"]) == ("version=2", "version=1")

    initial_mtimes = get_file_mtimes(table_path)
    rerun_df = merges.upsert_recrawled_menus(spark, odd_dir, output)
    assert_same_rows(rerun_df, [row | {"action": "kept"} for row in first_rows])
    assert get_file_mtimes(table_path) == initial_mtimes


def test_upsert_can_be_retried_after_failure_before_commit(
    spark, odd_dir, output, monkeypatch
):
    write_json = filesystem.write_json

    def fail_merge_commit(session, path, value):
        if "current_menus/version=2" in path:
            raise OSError("stopped")
        write_json(session, path, value)

    monkeypatch.setattr(filesystem, "write_json", fail_merge_commit)
    with pytest.raises(OSError, match="stopped"):
        merges.upsert_recrawled_menus(spark, odd_dir, output)
    assert list(Path(output, "current_menus/version=2").rglob("part-*"))
    assert_same_rows(
        merges.upsert_recrawled_menus(spark, odd_dir, output),
        compute_merged_menus(odd_dir),
    )


def test_release_refresh_is_idempotent(spark, odd_dir, output):
    first_rows = collect_rows(merges.refresh_dataset_release(spark, odd_dir, output))
    stored_rows = read_stored_rows(spark, f"{output}/release")
    assert_same_rows(
        drop_columns(stored_rows, "lat", "lon"), drop_columns(first_rows, "action")
    )

    initial_mtimes = get_file_mtimes(output)
    rerun_df = merges.refresh_dataset_release(spark, odd_dir, output)
    assert_same_rows(
        drop_columns(rerun_df, "action"), drop_columns(first_rows, "action")
    )
    assert get_file_mtimes(output) == initial_mtimes
