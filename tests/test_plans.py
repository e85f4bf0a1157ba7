"""Tests for the physical plan properties that jobs need in order to scale."""

import re

import pytest

from dishworth.operators import preparation
from dishworth.operators.filters import select_where
from dishworth.plans import (
    crawl,
    datasets,
    evaluation,
    fusion,
    interim,
    monitoring,
    quality,
    steps,
)
from dishworth.session import temporary_settings
from dishworth.sources import documents
from dishworth.sources.inputs import read_input


def get_physical_plan(spark, build_df) -> str:
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": 9999}):
        return build_df()._jdf.queryExecution().executedPlan().toString()


def test_or_predicate_is_pushed_down_to_scan(spark, odd_dir):
    plan = get_physical_plan(
        spark, lambda: datasets.filter_dataset_rows(spark, odd_dir)
    )
    assert re.search(r"PushedFilters: \[.*Or\(.*GreaterThan\(lon,13", plan)
    assert "img_path" not in plan


def test_split_filter_uses_partition_pruning(spark, odd_dir):
    dataset_df = datasets.resplit_dataset(spark, odd_dir)
    train_df = select_where(dataset_df, ["txt"], [[("split", "==", "train")]])
    plan = get_physical_plan(spark, lambda: train_df)
    assert (
        re.search(r"PartitionFilters: \[[^]]*train", plan)
        and "struct<txt:string>" in plan
    )


def test_dataset_prunes_columns_and_inner_joins_images(spark, odd_dir):
    plan = get_physical_plan(
        spark, lambda: preparation.dataset_rows(steps.join_inputs(spark, odd_dir))
    )
    assert re.search(r"Join \[city\S+ zone\S+ store\S+ menu_row.*Inner", plan)
    assert "image_url" not in plan and "size_bytes" not in plan


def test_duplicate_count_reuses_image_join_partitioning(spark, odd_dir):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        df = preparation.dataset_rows(steps.join_inputs(spark, odd_dir))
        plan = get_physical_plan(spark, df.groupBy(*df.columns).count)
    assert "Exchange" not in plan.partition("SortMergeJoin")[0]


@pytest.mark.parametrize(
    "job", [monitoring.running_best_loss, quality.recrawl_price_changes]
)
def test_blockwise_running_aggregates_scan_input_once(spark, odd_dir, job):
    result_df = job(spark, odd_dir)
    result_df.collect()
    assert (
        get_physical_plan(spark, lambda: result_df)
        .partition("Initial Plan")[0]
        .count("FileScan")
        == 1
    )


def test_filtering_on_validation_result_parses_documents_once(spark, odd_dir):
    parsed_df = documents.parse_documents(read_input(spark, odd_dir, "store_documents"))
    assert (
        get_physical_plan(spark, lambda: documents.extract_items(parsed_df)).count(
            "parseJson"
        )
        == 1
    )


@pytest.mark.parametrize(
    "job, python_steps",
    [
        (crawl.validate_store_documents, 1),
        (crawl.audit_csv_files, 0),
        (interim.union_item_sources, 1),
        (monitoring.early_stop_epochs, 0),
        (monitoring.grid_search_results, 0),
        (quality.recrawl_price_changes, 0),
        (quality.category_domains, 0),
        (evaluation.compare_model_pairs, 1),
        (fusion.project_features, 1),
        (fusion.gate_modalities, 1),
    ],
)
def test_jobs_avoid_cartesian_joins_and_single_partition_shuffles(
    spark, odd_dir, job, python_steps
):
    plan = get_physical_plan(spark, lambda: job(spark, odd_dir))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|BatchEvalPython", plan)
    assert len(re.findall("ArrowEvalPython|MapInArrow", plan)) == python_steps
