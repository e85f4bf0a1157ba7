"""Tests for interim table loading and zone geocoding."""

import pyarrow.parquet as pq
import pytest

from dishworth.operators.geocoding import make_service_geocoder
from dishworth.plans import interim
from dishworth.sources.csv_files import MENU_CSV_SPEC, STORE_CSV_SPEC
from tests import brute_force
from tests.odd_crawl import make_crawl_path
from tests.support import (
    assert_same_rows,
    read_input_rows,
    only,
    collect_rows,
    list_stored_files,
    read_stored_rows,
    write_inputs,
)


@pytest.mark.parametrize(
    "job, kind",
    [
        (interim.build_items_table, MENU_CSV_SPEC),
        (interim.build_stores_table, STORE_CSV_SPEC),
    ],
)
def test_csv_columns_are_mapped_by_header_name(spark, data_dir, output, job, kind):
    assert_same_rows(
        job(spark, data_dir, output), brute_force.read_csv_records(data_dir, kind)
    )
    quarantined = read_stored_rows(spark, f"{output}/quarantine/{kind.name}_records")
    assert all(row["reason"] for row in quarantined)
    expected = brute_force.read_csv_records(data_dir, kind, "bad")
    assert_same_rows(only(quarantined, "file_path", "menu_row"), expected)


def test_images_table_quarantines_invalid_paths_and_writes_gzip_by_zone(
    spark, odd_dir, output
):
    interim.build_images_table(spark, odd_dir, output)
    invalid_paths = {
        row["path"]
        for row in read_stored_rows(spark, f"{output}/quarantine/picture_paths")
    }
    assert (
        len(invalid_paths) == 5
        and make_crawl_path("images", "gino-3.jpeg\n") in invalid_paths
    )
    files = list_stored_files(spark, f"{output}/images")
    assert {file.parts[-3:-1] for file in files} == {
        ("city=alba", f"zone={zone}") for zone in ("porto", "Porto", "nowhere")
    }
    assert pq.read_metadata(files[0]).row_group(0).column(0).compression == "GZIP"


def test_pending_zones_are_deduplicated(spark, odd_dir, output):
    interim.build_coordinates_table(spark, odd_dir, output)
    assert sorted(
        row["zone"] for row in read_stored_rows(spark, f"{output}/pending_zones")
    ) == ["", "Porto"]


def test_item_sources_are_unioned(spark, data_dir):
    fields = ("city", "zone", "store", "menu_row", "name", "description", "crawled_at")
    sources = {
        "table": read_input_rows(data_dir, "menu_items"),
        "csv": brute_force.read_csv_records(data_dir),
        "json": brute_force.read_document_items(data_dir),
    }
    expected = [
        {"source": source, "path": row.get("path") or row["file_path"]}
        | {
            "price_fractional": (
                None if (price := row["price_fractional"]) is None else float(price)
            )
        }
        | {field: row.get(field) for field in fields}
        for source, rows in sources.items()
        for row in rows
    ]
    assert_same_rows(interim.union_item_sources(spark, data_dir), expected)


def test_each_pending_zone_is_geocoded_once(spark, odd_dir, output):
    calls = spark.sparkContext.accumulator(0)

    def lookup(city: str, zone: str):
        calls.add(1)
        return (1.5, 2.5) if zone == "Porto" else None

    first_rows = collect_rows(
        interim.geocode_pending_zones(
            spark, odd_dir, output, make_service_geocoder(lookup)
        )
    )
    new_coords = {
        row["zone"]: (row["lat"], row["lon"]) for row in first_rows if row["is_new"]
    }
    assert new_coords == {"Porto": (1.5, 2.5), "": (None, None)}
    rerun_df = interim.geocode_pending_zones(
        spark, odd_dir, output, make_service_geocoder(lookup)
    )
    assert_same_rows(rerun_df, [row | {"is_new": False} for row in first_rows])
    assert (calls.value, len(first_rows)) == (2, 6)


def test_only_valid_coordinates_are_persisted_for_downstream_jobs(
    spark, odd_dir, tmp_path
):
    input_names = ("menu_items", "zone_coordinates", "gazetteer")
    folder = write_inputs(
        tmp_path, **{name: read_input_rows(odd_dir, name) for name in input_names}
    )
    first_rows = collect_rows(interim.geocode_pending_zones(spark, folder, folder))
    new_coords = {
        row["zone"]: (row["lat"], row["lon"]) for row in first_rows if row["is_new"]
    }
    assert new_coords == {"Porto": (3.0, 3.0), "": (None, None)}

    status = dict(
        interim.build_coordinates_table(spark, folder)
        .select("zone", "status")
        .collect()
    )
    assert (status["Porto"], status[""]) == (
        "found",
        "no_hit",
    ) and "pending" not in status.values()
    rerun_df = interim.geocode_pending_zones(spark, folder, folder)
    assert_same_rows(rerun_df, [row | {"is_new": False} for row in first_rows])
