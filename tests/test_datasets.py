"""Test dataset preparation, splitting and export."""

import json
import statistics
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from dishworth.operators.preparation import PreparationSettings
from dishworth.plans import datasets, datasets_sql
from dishworth.session import temporary_settings
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_input_rows,
    only,
    collect_rows,
    run_sql,
    list_stored_files,
    read_stored_rows,
    drop_columns,
    write_inputs,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def assert_valid_split(dataset, expected, train_ratio=0.7, dev_ratio=(1 - 0.7) / 2):
    rows, n = collect_rows(dataset), len(expected)
    assert_same_rows(drop_columns(rows, "split"), expected)
    sizes = Counter(
        train=int(n * train_ratio),
        dev=int(n * dev_ratio),
        test=n - int(n * train_ratio) - int(n * dev_ratio),
    )
    assert Counter(row["split"] for row in rows) == sizes


@pytest.mark.parametrize(
    "job, statement, ratios",
    [
        (datasets.prepare_dataset, datasets_sql.ROWS_WITH_IMAGES_BEFORE_SPLIT, ()),
        (
            datasets.prepare_described_items,
            datasets_sql.ROWS_WITH_DESCRIPTIONS_BEFORE_SPLIT,
            (0.6, 0.2),
        ),
        (
            datasets.latest_crawl_dataset,
            datasets_sql.LATEST_CRAWL_ROWS_BEFORE_SPLIT,
            (),
        ),
    ],
    ids=["pictured", "described", "latest"],
)
def test_dataset_matches_sql_with_exact_split_sizes(
    spark, data_dir, job, statement, ratios
):
    assert_valid_split(job(spark, data_dir), run_sql(data_dir, statement), *ratios)


def test_builds_dataset_from_documents(spark, data_dir, output):
    expected = brute_force.dataset_rows(
        data_dir, brute_force.read_document_items(data_dir)
    )
    assert_valid_split(datasets.documents_to_dataset(spark, data_dir, output), expected)
    invalid_docs = [
        doc for doc in brute_force.documents(data_dir) if doc["verdict"] != "ok"
    ]
    quarantined = read_stored_rows(spark, f"{output}/quarantine/documents")
    assert_same_rows(only(quarantined, "path"), only(invalid_docs, "path"))


def test_missing_descriptions_can_be_filled(spark, odd_dir):
    settings = PreparationSettings(missing_description="n/a")
    texts = {
        row.txt
        for row in datasets.prepare_dataset(spark, odd_dir, switches=settings).collect()
    }
    assert {"dish 2 n/a", "dish 0 two lines\r", None} <= texts


def test_resplit_is_sorted_by_id_and_independent_of_old_split(
    spark, sample_dir, output
):
    input_rows = read_input_rows(sample_dir, "dataset_rows")
    expected = drop_columns(
        [row | {"old_split": row["split"]} for row in input_rows], "split"
    )
    with temporary_settings(spark, NO_COALESCE_CONF):
        rows = collect_rows(datasets.resplit_dataset(spark, sample_dir, output))
    assert_valid_split(rows, expected, 0.8, 0.1)

    moved_to_train = [
        row["split"] == "train" for row in rows if row["old_split"] != "train"
    ]
    assert statistics.mean(moved_to_train) == pytest.approx(
        0.8, abs=1.6 / len(moved_to_train) ** 0.5
    )
    part_files = [
        f
        for f in list_stored_files(spark, f"{output}/dataset")
        if f.parent.name == "split=train"
    ]
    ids = [
        item_id
        for file in part_files
        for item_id in pq.read_table(file)["item_id"].to_pylist()
    ]
    assert len(part_files) > 1 and ids == sorted(
        row["item_id"] for row in rows if row["split"] == "train"
    )


def test_corpus_export_preserves_text_and_sorts_by_id(spark, tmp_path, output):
    texts = ["", ' "a", \\ ', "b\r", "\tè 🍝", *[f"text {n}" for n in range(40)]]
    rows = [
        {"item_id": f"id_{n}", "txt": text, "split": "train"}
        for n, text in enumerate(texts)
    ]
    excluded_rows = [
        {"item_id": "x", "txt": "held out", "split": "dev"},
        {"item_id": "y", "split": "train"},
    ]
    data_dir = write_inputs(tmp_path, dataset_rows=rows + excluded_rows)
    with temporary_settings(spark, NO_COALESCE_CONF):
        datasets.export_train_corpus(spark, data_dir, output)

    part_files = list_stored_files(spark, f"{output}/train.txt")
    expected = "".join(
        row["txt"] + "\n" for row in sorted(rows, key=lambda row: row["item_id"])
    )
    assert (
        len(part_files) > 1
        and b"".join(file.read_bytes() for file in part_files).decode() == expected
    )
    report = json.loads(Path(output, "reports/corpus.json").read_text())
    assert report == {"train_rows_without_text": 1}


def test_corpus_export_rejects_bad_extension_and_null_text_in_strict_mode(
    spark, odd_dir, output
):
    with pytest.raises(ValueError, match=r"must end in \.txt"):
        datasets.export_train_corpus(spark, odd_dir, output, name="train.csv")
    with pytest.raises(ValueError, match="1 train rows have no text"):
        datasets.export_train_corpus(spark, odd_dir, output, strict=True)
    assert not Path(output).exists()


def test_looks_up_items_by_id(spark, odd_dir):
    result_df = datasets.lookup_dataset_items(
        spark, odd_dir, ["a_z_s_10", "A_z_s_10", "a_z_s_10"]
    )
    counts = Counter(
        (row.item_id, row.matches, row.split) for row in result_df.collect()
    )
    assert counts == {("a_z_s_10", 3, "train"): 3, ("A_z_s_10", 0, None): 1}


def test_each_epoch_batches_all_training_rows(spark, data_dir):
    train_rows = [
        {"item_id": row["item_id"], "label": row["price_fractional"]}
        for row in read_input_rows(data_dir, "dataset_rows")
        if row["split"] == "train"
    ]
    rows = collect_rows(datasets.shuffle_train_batches(spark, data_dir))
    assert len(rows) == 3 * len(train_rows)
    assert all(row["batch"] == row["position"] // 32 for row in rows)
    for epoch in range(3):
        epoch_rows = [row for row in rows if row["epoch"] == epoch]
        assert sorted(row["position"] for row in epoch_rows) == list(
            range(len(train_rows))
        )
        assert_same_rows(only(epoch_rows, "item_id", "label"), train_rows)


def test_epoch_shuffles_are_uncorrelated_and_independent_of_file_layout(
    spark, tmp_path
):
    rows = [
        {"item_id": f"{n:04d}", "price_fractional": n, "split": "train"}
        for n in range(2000)
    ]
    shuffled = collect_rows(
        datasets.shuffle_train_batches(spark, write_inputs(tmp_path, dataset_rows=rows))
    )
    shuffled.sort(key=lambda row: row["item_id"])
    orders = [
        [row["position"] for row in shuffled if row["epoch"] == epoch]
        for epoch in range(3)
    ]
    for previous, current in zip([list(range(2000)), *orders], orders):
        assert abs(statistics.correlation(previous, current)) < 0.1

    for part in range(3):
        reordered_dir = write_inputs(
            tmp_path / "reordered", dataset_rows=rows[::-1][part::3]
        )
    assert_same_rows(datasets.shuffle_train_batches(spark, reordered_dir), shuffled)


def test_samples_are_stored_with_image_bytes(spark, odd_dir, output):
    datasets.assemble_samples(spark, odd_dir, output)
    images_by_path = {
        file["path"]: file["content"]
        for file in read_input_rows(odd_dir, "image_files")
    }
    expected = [
        {"item_id": row["item_id"], "picture": images_by_path.get(row["img_path"])}
        for row in read_input_rows(odd_dir, "dataset_rows")
    ]
    assert_same_rows(
        only(read_stored_rows(spark, f"{output}/samples"), "item_id", "picture"),
        expected,
    )
