"""Tests that per-task memory usage stays bounded as the input grows."""

import tracemalloc

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id

from dishworth import session
from dishworth.imaging import pixels
from dishworth.operators import evaluation, pictures, skew
from dishworth.operators.batches import reduce_batches
from dishworth.operators.recrawls import find_duplicate_item_keys
from dishworth.plans import datasets, merges
from dishworth.plans.steps import get_zone_partitioned_table
from dishworth.storage.workspace import materialize
from tests.support import EPOCH, assert_same_rows, collect_rows, write_inputs


def test_distinct_counts_are_computed_only_for_duplicate_keys(spark):
    schema = """
        city string, zone string, store string, menu_row bigint, file_path string, name string,
        price_fractional double, crawled_at timestamp
    """
    keys = [("a", None, "s", 0)] * 2 + [(None, "a", "s", 0), ("a", "z", "s", 1)]
    rows = [(*key, f"file{n}", "dish", None, EPOCH) for n, key in enumerate(keys)]
    duplicates_df = find_duplicate_item_keys(spark.createDataFrame(rows, schema))
    plan = duplicates_df._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan.partition("Expand")[2]
    assert [row[:8] for row in duplicates_df.collect()] == [
        ("a", None, "s", 0, 2, 2, 1, 0)
    ]


def test_partial_aggregates_are_merged_on_executors(spark):
    def merge(left: int, right: int) -> int:
        assert TaskContext.get() is not None
        return left + right

    assert reduce_batches(spark.range(100, numPartitions=5), len, merge) == 100
    assert reduce_batches(spark.range(0), len, merge) is None


@pytest.mark.parametrize("broadcast_bytes", [0, skew.MAX_BROADCAST_BYTES])
def test_file_with_many_small_images_is_split_across_tasks(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(evaluation, "FULL_CORE_BYTES", 0)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    columns = "string(id) AS path", "binary('x') AS content"
    files_df = materialize(spark.range(40_000, numPartitions=1).selectExpr(*columns))
    items_df = spark.range(10_000, 50_000).selectExpr("string(id) AS img_path")
    result_df = pictures.describe_referenced_images(
        items_df, files_df, spark_partition_id().alias("task")
    )
    counts = dict(result_df.groupBy("task").count().collect()).values()
    assert sum(counts) == 30_000 and max(counts) <= pictures.IMAGES_PER_TASK


def test_small_image_tensor_conversion_has_bounded_peak_memory():
    image = pixels.Picture(40, 30, iter([np.full((30, 40, 3), 255, np.uint8)]))
    tracemalloc.start()
    try:
        tensor = pixels.normalized_tensor(
            image, pixels.TensorSpec(224, [0] * 3, [1] * 3)
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (tensor == 1).all() and peak < 4 * tensor.nbytes


SHUFFLING_JOBS = [
    datasets.prepare_dataset,
    merges.upsert_recrawled_menus,
    datasets.latest_crawl_dataset,
    datasets.prepare_described_items,
]


@pytest.mark.parametrize("job", SHUFFLING_JOBS)
def test_shuffle_partitions_scale_without_changing_results(
    spark, odd_dir, monkeypatch, job
):
    expected = collect_rows(job(spark, odd_dir))
    new_session = spark.newSession()
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", 500)
    assert_same_rows(job(new_session, odd_dir), expected)
    stored_bytes = evaluation.estimated_bytes(
        new_session.read.parquet(f"{odd_dir}/menu_items.parquet")
    )
    assert (
        int(new_session.conf.get(session.INITIAL_PARTITIONS_CONF_KEY))
        >= stored_bytes / 500
        > 8
    )


def test_small_upsert_scales_shuffle_partitions_to_target_table_size(
    spark, odd_dir, tmp_path, output, monkeypatch
):
    merged_rows = collect_rows(merges.upsert_recrawled_menus(spark, odd_dir, output))
    new_session = spark.newSession()
    input_dir = write_inputs(tmp_path / "delivery", csv_files=[])
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", 200)
    rerun_df = merges.upsert_recrawled_menus(new_session, input_dir, output)
    assert_same_rows(rerun_df, [row | {"action": "kept"} for row in merged_rows])
    stored_bytes = evaluation.estimated_bytes(
        get_zone_partitioned_table(new_session, output, "current_menus").read()
    )
    assert (
        int(new_session.conf.get(session.INITIAL_PARTITIONS_CONF_KEY, "8"))
        >= stored_bytes / 200
        > 8
    )


def test_explicit_shuffle_partition_count_is_preserved(spark):
    new_session = spark.newSession()
    new_session.conf.set(session.INITIAL_PARTITIONS_CONF_KEY, 3)
    session.scale_shuffle_partitions(new_session, 1 << 40)
    assert new_session.conf.get(session.INITIAL_PARTITIONS_CONF_KEY) == "3"
