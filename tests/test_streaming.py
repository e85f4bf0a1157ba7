"""Tests that streaming results match batch results regardless of micro-batching and restarts."""

import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from dishworth.plans import fusion_sql
from dishworth.session import temporary_settings
from dishworth.storage import filesystem
from dishworth.streaming import crawl, crawl_sql, models, models_sql
from tests import brute_force
from tests.odd_crawl import make_crawl_path, make_listing_row, make_training_log_row
from tests.support import (
    assert_same_rows,
    read_input_rows,
    only,
    run_sql,
    read_stored_rows,
    write_inputs,
)


def ingested_items(data_dir: str) -> list[dict]:
    fields = ("id", "name", "description", "available", "price_fractional")
    return [
        row | {"modified_at": file["modified_at"]}
        for file in brute_force.csv_files(data_dir, brute_force.MENU_CSV_SPEC)
        for row in only(
            file["good"], "file_path", "menu_row", "city", "zone", "store", *fields
        )
    ]


def registered_stores(data_dir: str) -> list[dict]:
    stores, counts = {}, Counter()
    valid_docs = brute_force.read_valid_documents(data_dir)
    for doc in sorted(
        valid_docs, key=lambda doc: (doc["path"].split("/")[-2], doc["path"])
    ):
        key = doc["city"], doc["zone"], doc["store"]
        counts[key] += 1
        stores[key] = only([doc], "city", "zone", "store", "path")[0] | {
            "documents": counts[key],
            "restaurant_id": str(doc["restaurant"]["id"]),
            "name": doc["restaurant"]["name"],
            "menu_disabled": doc["restaurant"]["menuDisabled"],
            "item_count": len(doc["items"]),
        }
    return list(stores.values())


def make_sql_reference(statement: str):
    return lambda data_dir: run_sql(data_dir, statement)


# Maps each job to its streaming input tables and a function that computes the expected rows.
STREAM_CASES = {
    crawl.stream_menu_csv_ingest: (["csv_files"], ingested_items),
    crawl.stream_store_registry: (["store_documents"], registered_stores),
    crawl.stream_latest_items: (
        ["menu_items"],
        make_sql_reference(crawl_sql.LATEST_ITEMS_SQL),
    ),
    crawl.stream_item_image_join: (
        ["menu_items", "bucket_objects"],
        make_sql_reference(crawl_sql.ITEMS_WITH_PICTURES_SQL),
    ),
    crawl.stream_image_arrivals: (
        ["bucket_objects"],
        make_sql_reference(crawl_sql.PICTURE_ARRIVALS_SQL),
    ),
    models.stream_training_monitor: (
        ["training_log"],
        make_sql_reference(models_sql.TRAINING_STATUS_SQL),
    ),
    models.stream_price_scoring: (
        ["item_encodings"],
        make_sql_reference(fusion_sql.ENCODINGS_WITH_PREDICTIONS),
    ),
}
parametrize_streams = pytest.mark.parametrize(
    "job", STREAM_CASES, ids=lambda job: job.__name__
)


@parametrize_streams
def test_stream_matches_batch_result_on_sample_data(spark, sample_dir, job):
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_same_rows(job(spark, sample_dir), STREAM_CASES[job][1](sample_dir))


@parametrize_streams
def test_stream_recovers_from_interruptions_between_and_within_batches(
    spark, odd_dir, tmp_path, output, job, monkeypatch
):
    streaming_inputs, compute_expected = STREAM_CASES[job]
    static_inputs = {
        name: read_input_rows(odd_dir, name)
        for name in ("zone_coordinates", "head_weights")
    }
    input_dir = write_inputs(tmp_path / "arrivals", **static_inputs)

    def write_batch(batch_index: int) -> None:
        for name in streaming_inputs:
            rows = read_input_rows(odd_dir, name)
            random.Random(name).shuffle(rows)
            write_inputs(input_dir, **{name: rows[batch_index::3]})

    def commit_and_crash(session, path, value, write_json=filesystem.write_json):
        write_json(session, path, value)
        if "quarantine" not in path:
            raise OSError("stopped after storing a batch")

    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        write_batch(0)
        job(spark, input_dir, output, files_per_batch=1)
        write_batch(1)
        write_batch(2)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(filesystem, "write_json", commit_and_crash)
            job(spark, input_dir, output, files_per_batch=1)
        assert_same_rows(
            job(spark, input_dir, output, files_per_batch=1), compute_expected(odd_dir)
        )


def test_streams_quarantine_invalid_records(spark, odd_dir, output):
    for job in (
        crawl.stream_menu_csv_ingest,
        crawl.stream_store_registry,
        models.stream_price_scoring,
    ):
        job(spark, odd_dir, output)
        job(spark, odd_dir, output)
    records, documents, encodings = (
        read_stored_rows(spark, f"{output}/quarantine/streamed_{name}")
        for name in ("menu_records", "documents", "encodings")
    )
    invalid_records = brute_force.read_csv_records(odd_dir, which="bad")
    assert_same_rows(only(records, "file_path", "menu_row"), invalid_records)
    assert len(documents) == sum(
        d["verdict"] != "ok" for d in brute_force.documents(odd_dir)
    )
    assert len(encodings) == 7


def test_image_arrivals_deduplicate_repeated_listings(spark, tmp_path):
    duplicated, unique = (
        make_listing_row(make_crawl_path("images", f"gino-{row}.jpeg"))
        for row in range(2)
    )
    data_dir = write_inputs(
        tmp_path, bucket_objects=[*[duplicated] * 30_000, unique, duplicated]
    )
    (hourly_stats,) = crawl.stream_image_arrivals(spark, data_dir).collect()
    assert (hourly_stats.images, hourly_stats.total_bytes) == (2, 20)


def test_item_image_join_keeps_one_state_entry_for_short_menu(
    spark, odd_dir, tmp_path, output
):
    images = [
        make_listing_row(make_crawl_path("images", f"gino-{row}.jpeg"))
        for row in range(40)
    ]
    city, zone = images[0]["path"].split("/")[-5:-3]
    menu = {"city": city, "zone": zone, "store": "gino"}
    menu["file_path"] = make_crawl_path("processed", "gino-menu.csv")
    items = [menu | {"menu_row": row} for row in range(40)]
    write_inputs(
        tmp_path, zone_coordinates=read_input_rows(odd_dir, "zone_coordinates")
    )
    for item_batch, image_batch, expected_menu_rows in [
        (items[:30], images[10:], range(10, 30)),
        (items * 2, images * 2, range(40)),
    ]:
        data_dir = write_inputs(
            tmp_path, menu_items=item_batch, bucket_objects=image_batch
        )
        joined_rows = crawl.stream_item_image_join(spark, data_dir, output).collect()
        assert sorted(joined.menu_row for joined in joined_rows) == list(
            expected_menu_rows
        )
    assert (
        spark.read.format("statestore")
        .load(f"{output}/checkpoints/pictured_items")
        .count()
        == 1
    )


def test_late_arriving_batch_updates_best_epoch(spark, tmp_path, output):
    initial_rows = [
        make_training_log_row("m", "val_loss", 0, 5.0),
        make_training_log_row("m", "val_loss", 1, 4.0),
    ]
    data_dir = write_inputs(
        tmp_path,
        training_log=[
            *initial_rows,
            make_training_log_row("other", "val_loss", 0, 1.0),
        ],
    )

    def run_monitor() -> dict:
        status = models.stream_training_monitor(spark, data_dir, output).collect()
        return {row.model: (row.best_epoch, row.last_loss) for row in status}

    assert run_monitor() == {"m": (1, 4.0), "other": (0, 1.0)}
    write_inputs(
        tmp_path,
        training_log=[
            initial_rows[1],
            make_training_log_row("m", "val_loss", 1, 8.0, batch=1),
        ],
    )
    assert run_monitor() == {"m": (0, 6.0), "other": (0, 1.0)}


@pytest.mark.parametrize(
    "job", [crawl.stream_store_registry, models.stream_training_monitor]
)
def test_stream_can_start_with_empty_source(spark, odd_dir, tmp_path, output, job):
    (name,), compute_expected = STREAM_CASES[job]
    (tmp_path / f"{name}.parquet").mkdir()
    assert job(spark, str(tmp_path), output).isEmpty()
    input_dir = write_inputs(tmp_path, **{name: read_input_rows(odd_dir, name)})
    assert_same_rows(job(spark, input_dir, output), compute_expected(odd_dir))
