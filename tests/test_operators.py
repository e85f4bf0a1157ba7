"""Tests for the general-purpose operators, using inline test data."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, shiftright, spark_partition_id

from dishworth.functions import paths
from dishworth.models.moments import moments_by_split
from dishworth.operators import ordering, series, skew
from dishworth.operators.batches import create_local_dataframe
from dishworth.operators.filters import select_where
from dishworth.operators.joins import JoinSide, left_join_all
from dishworth.operators.keys import require_unique
from dishworth.operators.shuffling import with_row_id
from dishworth.operators.splitting import (
    SplitRatios,
    count_by_prefix,
    assign_exact_splits,
    find_nth_sort_key,
)
from dishworth.session import temporary_settings
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "given, expected",
    [
        ((), (0.7, 0.15, 0.15)),
        ((0.6, 0.3), (0.6, 0.3, 0.1)),
        ((0.6, None, 0.3), (0.6, 0.1, 0.3)),
        ((None, 0.1, 0.3), (0.6, 0.1, 0.3)),
        ((0.6, 0.2, 0.20000005), (0.6, 0.2, 0.2)),
    ],
)
def test_missing_ratios_are_inferred_from_remainder(given, expected):
    ratios = SplitRatios(*given)
    assert (ratios.train, ratios.dev, ratios.test) == pytest.approx(expected)


@pytest.mark.parametrize(
    "given",
    [
        (0.0,),
        (1.0,),
        (1,),
        ("0.7",),
        (float("nan"),),
        (None,),
        (0.7, 0.3),
        (0.7, -0.1),
        (0.6, 0.2, 0.21),
    ],
)
def test_invalid_ratios_are_rejected(given):
    with pytest.raises(ValueError):
        SplitRatios(*given)


@pytest.mark.parametrize(
    "n, sizes", [(0, (0, 0, 0)), (1, (0, 0, 1)), (10, (7, 1, 2)), (90, (62, 13, 15))]
)
def test_split_sizes_are_exact_for_identical_rows(spark, n, sizes):
    df = spark.range(n).select(lit(None).cast("string").alias("txt"))
    counts = Counter(row.split for row in assign_exact_splits(df).collect())
    assert (counts["train"], counts["dev"], counts["test"]) == sizes


def test_tiny_ratio_can_produce_empty_split(spark):
    split_df = assign_exact_splits(spark.range(10), SplitRatios(0.5, 0.5, 1e-8))
    assert Counter(row.split for row in split_df.collect()) == {"train": 5, "dev": 5}


def test_split_depends_only_on_seed_and_row_values(spark):
    df = spark.range(3000).selectExpr("id % 1000 AS a", "if(id % 7 = 0, NULL, 1) AS b")
    baseline = collect_rows(assign_exact_splits(df))
    assert_same_rows(
        assign_exact_splits(df.repartition(5).sortWithinPartitions(desc("a"))), baseline
    )

    def count_test_values(split_rows) -> Counter:
        return Counter(row["a"] for row in split_rows if row["split"] == "test")

    assert 0.3 < np.mean(list(count_test_values(baseline).elements())) / 1000 < 0.7
    reseeded = count_test_values(collect_rows(assign_exact_splits(df, seed=7)))
    assert (
        reseeded.total() == 450
        and (reseeded & count_test_values(baseline)).total() < 225
    )


def test_row_hash_distinguishes_null_positions(spark):
    df = create_local_dataframe(
        spark, [(1.0, None), (None, 1.0)], "lat double, lon double"
    )
    assert with_row_id(df).select("_hash_a").distinct().count() == 2


def test_heavily_duplicated_rows_are_numbered_across_tasks(spark):
    df = spark.range(130).selectExpr(
        "CASE WHEN id < 101 THEN 0 WHEN id < 121 THEN 1 ELSE 2 END a"
    )
    numbered_df = with_row_id(df, copies_per_slice=10).withColumn(
        "task", spark_partition_id()
    )
    actual = collect_rows(numbered_df)
    expected = [
        (a, index) for a, count in enumerate((101, 20, 9)) for index in range(count)
    ]
    assert sorted((row["a"], row["_copy"]) for row in actual) == expected
    assert max(Counter(row["task"] for row in actual if row["a"] == 0).values()) < 101


def test_finds_nth_sort_key_in_multiple_passes(spark):
    keys_df = spark.range(5000).selectExpr(
        "xxhash64(id div 2) div 4096 AS high", "-id AS low"
    )
    sorted_keys = sorted(keys_df.collect())
    counts = count_by_prefix(keys_df, 12)
    for rank in (0, 1235, 4999):
        assert (
            find_nth_sort_key(keys_df, rank, counts, lots_to_fetch=1)
            == sorted_keys[rank]
        )


@pytest.mark.parametrize(
    "within, limit", [([], 1 << 20), (["group"], 1 << 20), (["group"], -1)]
)
def test_positions_are_consecutive_across_partitions(spark, monkeypatch, within, limit):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", limit)
    df = spark.range(500).selectExpr(
        "if(id < 400, 'big', string(id % 7)) AS group", "hash(id) AS key"
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_rows(ordering.with_position(df, ["key"], within))
    group_counts, expected = Counter(), []
    for row in sorted(collect_rows(df), key=lambda row: row["key"]):
        group = row["group"] if within else None
        expected.append(row | {"position": group_counts[group]})
        group_counts[group] += 1
    assert_same_rows(actual, expected)


def test_running_aggregates_carry_over_between_blocks(spark):
    rng = random.Random(0)
    rows = [
        (name, step, rng.random())
        for name in "ab"
        for step in rng.sample(range(-40, 40), 30)
    ]
    value = col("value")
    aggregates = {
        "low": series.running_min(value),
        "high": series.running_max(value),
        "n": series.row_count(),
    }
    df = create_local_dataframe(spark, rows, "name string, step int, value double")
    actual = series.with_running_aggregates(
        df, ["name"], "step", aggregates, shiftright("step", 2)
    ).collect()
    assert sorted(row[:3] for row in actual) == sorted(rows)
    for row in actual:
        preceding = [
            value for name, step, value in rows if name == row.name and step < row.step
        ]
        assert row[3:] == (
            min(preceding, default=None),
            max(preceding, default=None),
            len(preceding),
        )


@pytest.mark.parametrize("tasks", [1, 70])
def test_moments_are_numerically_stable_with_large_offset(spark, tasks):
    df = spark.range(0, 300, 1, tasks).filter("id >= 20")
    df = df.selectExpr(
        "if(id % 3 = 0, 'dev', 'train') AS split", "array(1e9 + id, sin(id)) AS x"
    )
    moments = moments_by_split(df, col("x"), 2)
    assert sorted(moments) == ["dev", "train"]
    for split, actual in moments.items():
        values = np.array(
            [row["x"] for row in collect_rows(df) if row["split"] == split]
        )
        assert (actual.count, *actual.mean) == pytest.approx(
            (len(values), *values.mean(axis=0))
        )
        assert actual.covariance == pytest.approx(np.cov(values.T, bias=True), rel=1e-5)


@pytest.mark.parametrize(
    "filters, expected",
    [
        (None, [0, 1, 2, 3]),
        ([[("x", "!=", 1)]], [1]),
        ([[("x", ">", 1)]], [1]),
        ([[("x", "not in", [1, None])]], [1]),
        ([[("x", "not in", [])]], [0, 1]),
        (
            [[("x", "==", 1), ("n", "<", 0)], [("n", "in", {2, 3})], [("n", ">=", 3)]],
            [2, 3],
        ),
    ],
)
def test_predicates_never_match_null_or_nan(spark, filters, expected):
    df = create_local_dataframe(
        spark, list(enumerate([1.0, 2.0, None, float("nan")])), "n int, x double"
    )
    assert (
        sorted(row.n for row in select_where(df, ["n"], filters).collect()) == expected
    )


@pytest.mark.parametrize(
    "columns, condition",
    [
        (["x"], ("id", "=", 1)),
        (["id"], ("ID", "=", 1)),
        (["id"], ("id", "~", 1)),
        (["id"], ("id", "in", "1")),
    ],
)
def test_unknown_columns_and_operators_are_rejected(spark, columns, condition):
    with pytest.raises(ValueError):
        select_where(spark.range(1), columns, [[condition]])


def test_join_requires_two_tables_with_declared_columns_and_shared_keys(spark):
    df = spark.range(1).withColumn("other", lit(1))
    with pytest.raises(ValueError, match="at least two"):
        left_join_all([JoinSide(df, ["id"], ["id"])])
    with pytest.raises(ValueError, match="not among the declared"):
        JoinSide(df, ["id"], ["other"])
    with pytest.raises(ValueError, match="has no columns"):
        JoinSide(df, ["id", "absent"], ["id"])
    with pytest.raises(ValueError, match="shares no join column"):
        left_join_all(
            [JoinSide(df, ["id"], ["id"]), JoinSide(df, ["other"], ["other"])]
        )


def test_duplicate_keys_are_rejected(spark):
    require_unique(spark.range(3), ["id"])
    with pytest.raises(ValueError, match="must be unique"):
        require_unique(spark.range(3).union(spark.range(1)), ["id"])


def test_path_functions_treat_special_characters_literally(spark):
    df = create_local_dataframe(
        spark, [("a.b/c/.d",), ("/e.tar.gz",), ("f",)], "path string"
    )
    parts_df = df.select(
        paths.parent_folder("path"),
        paths.ancestor_folder_name("path"),
        paths.ancestor_folder_name("path", 2),
        paths.extension("path"),
        paths.rewrite_path("path", {".": "$1\\E", "\\E": "."}),
    )
    assert parts_df.collect() == [
        ("a.b/c", "c", "a.b", "", "a$1.b/c/.d"),
        ("", "", None, ".gz", "/e$1.tar.gz"),
        ("", None, None, "", "f"),
    ]
