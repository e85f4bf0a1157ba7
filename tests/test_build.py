"""Tests for the staged dataset build: outputs, stage reuse and failure recovery."""

import json
from pathlib import Path

import pytest

from dishworth.operators.splitting import SplitRatios
from dishworth.plans import build, drills, interim_sql
from dishworth.sources.inputs import read_input
from dishworth.storage.tables import StoredTable
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    read_input_rows,
    collect_rows,
    run_sql,
    list_stored_files,
    read_stored_rows,
)
from tests.test_datasets import assert_valid_split


def test_build_writes_dataset_corpus_and_thumbnails(spark, data_dir, output):
    dataset = collect_rows(build.make_dataset(spark, data_dir, output))
    assert_valid_split(
        dataset,
        brute_force.dataset_rows(data_dir, brute_force.read_csv_records(data_dir)),
    )

    corpus = b"".join(
        part.read_bytes() for part in list_stored_files(spark, f"{output}/train.txt")
    )
    train_texts = [
        row["txt"]
        for row in dataset
        if row["split"] == "train" and row["txt"] is not None
    ]
    assert sorted(corpus.decode().split("\n")[:-1]) == sorted(train_texts)
    thumbnail_ids = [
        row["item_id"] for row in read_stored_rows(spark, f"{output}/thumbnails")
    ]
    assert sorted(thumbnail_ids) == sorted({row["item_id"] for row in dataset})
    config = json.loads(Path(output, "config.json").read_text())
    assert config["corpus"] and config["thumbnails"]


def test_dataset_overwrite_is_opt_in_and_reuses_stored_tables(spark, odd_dir, output):
    empty_coordinates_df = read_input(spark, odd_dir, "zone_coordinates").limit(0)
    StoredTable(spark, f"{output}/coordinates").write(empty_coordinates_df)
    build_options = {"corpus": False, "thumbnails": False}
    initial_df = build.make_dataset(spark, odd_dir, output, **build_options).drop(
        "split"
    )
    assert len(read_stored_rows(spark, f"{output}/coordinates")) == 4
    assert (
        not Path(output, "train.txt").exists()
        and not Path(output, "thumbnails").exists()
    )

    mtimes_before = get_file_mtimes(output)
    with pytest.raises(FileExistsError):
        build.make_dataset(spark, odd_dir, output)
    assert get_file_mtimes(output) == mtimes_before

    rebuilt_df = build.make_dataset(
        spark, odd_dir, output, True, SplitRatios(0.4), **build_options
    )
    assert_valid_split(rebuilt_df, collect_rows(initial_df), 0.4, 0.3)
    changed_files = {
        file
        for file, mtime in get_file_mtimes(output).items()
        if mtimes_before.get(file) != mtime
    }
    changed_outputs = {
        file.relative_to(output).parts[0].strip(".").removesuffix(".crc")
        for file in changed_files
    }
    assert changed_outputs == {"dataset", "reports", "config.json"}


def test_resumed_build_matches_uninterrupted_build(spark, odd_dir, tmp_path):
    stage_results = drills.resume_dataset_build(
        spark, odd_dir, f"{tmp_path}/resumed"
    ).collect()
    items = brute_force.read_csv_records(odd_dir)
    images = run_sql(odd_dir, interim_sql.IMAGES_TABLE)
    matched_rows = brute_force.dataset_rows(odd_dir, items)
    image_keys = set(map(brute_force.item_key, images))
    unmatched_count = sum(
        brute_force.item_key(item) not in image_keys for item in items
    )
    assert stage_results == [
        ("coordinates", "reused", len(read_input_rows(odd_dir, "zone_coordinates"))),
        ("images", "reused", len(images)),
        ("items", "built", len(items)),
        ("full", "built", len(matched_rows) + unmatched_count),
        ("dataset", "built", len(matched_rows)),
    ]
    assert list(Path(tmp_path, "resumed/items/version=1").rglob("part-*"))

    build.make_dataset(
        spark, odd_dir, f"{tmp_path}/whole", corpus=False, thumbnails=False
    )
    for stage, *_ in stage_results:
        resumed_rows, uninterrupted_rows = (
            read_stored_rows(spark, f"{tmp_path}/{run}/{stage}")
            for run in ("resumed", "whole")
        )
        assert_same_rows(resumed_rows, uninterrupted_rows)
