import pytest
from pyspark.sql.functions import col, when

from dishworth.llm import sieve
from dishworth.llm.sieve import bloom_filtered_join, split_by_bloom_filter
from tests.llm import corpus
from tests.support import assert_same_rows


def _create_join_inputs(spark):
    """Return DataFrames with partly matching nullable keys: skewed int (left), bigint (right)."""
    join_key = when(col("id") < 100, 0).when(col("id") % 11 > 0, col("id")).cast("int")
    left_df = spark.range(300).select(join_key.alias("key"), col("id").alias("_word"))
    right_df = spark.range(-50, 400, 5).selectExpr(
        "nullif(id, 105) AS key", "id AS finding"
    )
    return corpus.with_clashing_columns(left_df), right_df


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_bloom_filtered_join_matches_regular_join(
    spark, as_at_scale, without_python, how
):
    left_df, right_df = _create_join_inputs(spark)
    joined_df = bloom_filtered_join(left_df, right_df, ["key"], how)
    expected_df = left_df.join(right_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert_same_rows(without_python(joined_df), expected_df)


@pytest.mark.parametrize("max_words", [1, 3])
def test_saturated_bloom_filter_has_no_false_negatives(
    spark, as_at_scale, monkeypatch, max_words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    left_df, right_df = _create_join_inputs(spark)
    assert_same_rows(
        bloom_filtered_join(left_df, right_df, ["key"], "left"),
        left_df.join(right_df, "key", "left"),
    )


def test_false_positive_rate_is_low_and_rejected_rows_are_not_shuffled(spark):
    candidates_df, rejected_df = split_by_bloom_filter(
        spark.range(200_000), spark.range(0, 200_000, 100), ["id"], 2000
    )
    assert candidates_df.filter("id % 100 = 0").count() == 2000
    assert 0.98 * 198_000 < rejected_df.count() == 200_000 - candidates_df.count()
    assert (
        "hashpartitioning"
        not in rejected_df._jdf.queryExecution().executedPlan().toString()
    )


def test_handles_empty_join_inputs(spark, as_at_scale):
    left_df, right_df = _create_join_inputs(spark)
    assert (
        bloom_filtered_join(left_df, right_df.limit(0), ["key"], "anti").count() == 300
    )
    assert bloom_filtered_join(left_df.limit(0), right_df, ["key"], "left").count() == 0
