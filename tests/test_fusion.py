"""Test feature matrices, bin edges and validation of the saved network's weights and inputs."""

import csv

import numpy as np
import pytest

from dishworth.plans import fusion, fusion_sql
from dishworth.streaming.models import stream_price_scoring
from tests import odd_crawl
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    read_input_rows,
    collect_rows,
    run_sql,
    list_stored_files,
    read_stored_rows,
    write_inputs,
)


def test_builds_only_missing_matrices_unless_reuse_is_disabled(
    spark, odd_dir, tmp_path, output
):
    rows = read_input_rows(odd_dir, "dataset_rows")
    train_only_dir = write_inputs(
        tmp_path,
        dataset_rows=[row for row in rows if row["split"] == "train"],
        item_encodings=read_input_rows(odd_dir, "item_encodings"),
    )
    fusion.build_feature_matrices(spark, train_only_dir, output)
    table_path = f"{output}/feature_matrices"
    expected = run_sql(odd_dir, fusion_sql.FEATURE_MATRICES)
    train_files = set(list_stored_files(spark, table_path))

    assert_same_rows(fusion.build_feature_matrices(spark, odd_dir, output), expected)
    assert train_files < set(list_stored_files(spark, table_path))
    exclusion_report = read_stored_rows(spark, f"{output}/reports/left_out_rows")
    assert {
        (row["split"], row["reason"]): row["row_count"] for row in exclusion_report
    } == {
        ("train", "no finite price"): 3,
        ("dev", "unsound encoding"): 1,
        ("test", "no finite price"): 3,
        ("test", "no encoding"): 1,
    }

    mtimes_before = get_file_mtimes(output)
    assert_same_rows(fusion.build_feature_matrices(spark, odd_dir, output), expected)
    assert get_file_mtimes(output) == mtimes_before
    assert_same_rows(
        fusion.build_feature_matrices(spark, odd_dir, output, reuse=False), expected
    )
    assert not train_files & set(list_stored_files(spark, table_path))


@pytest.mark.parametrize("sample", ["large_sample_dir", "odd_dir"])
def test_bin_edges_are_within_rank_error_tolerance(spark, request, sample):
    data_dir = request.getfixturevalue(sample)
    matrices = run_sql(data_dir, fusion_sql.FEATURE_MATRICES)
    values = np.sort(
        [row["features"] for row in matrices if row["split"] == "train"], axis=0
    ).T
    n = values.shape[1]
    quantiles = np.arange(1, 256) / 256
    rows = sorted(
        tuple(row.values())
        for row in collect_rows(fusion.feature_bin_edges(spark, data_dir))
    )
    assert [row[:3] for row in rows] == [
        (f, e, n) for f in range(112) for e in range(1, 256)
    ]
    for column, edges in zip(values, np.reshape([row[3] for row in rows], (112, 255))):
        assert np.isin(edges, column).all() and (np.diff(edges) >= 0).all()
        assert (column.searchsorted(edges) <= (quantiles + 0.002) * n + 1).all()
        assert (
            column.searchsorted(edges, "right") >= (quantiles - 0.002) * n - 1
        ).all()


def test_scoring_writes_csv_and_quarantines_invalid_encodings(spark, odd_dir, output):
    predictions_df = fusion.score_saved_head(spark, odd_dir, output)
    part_files = list_stored_files(spark, f"{output}/predictions.csv")
    csv_rows = [
        row
        for file in part_files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert_same_rows(
        [row | {"pred_price": float(row["pred_price"])} for row in csv_rows],
        predictions_df,
    )
    rejected_ids = {
        row["item_id"]
        for row in read_stored_rows(spark, f"{output}/quarantine/encodings")
    }
    assert rejected_ids == {
        "a_z_s_4",
        "null",
        "empty",
        "holed",
        "not-a-number",
        "endless",
        "swapped",
    }


FIRST_UNIT = {"layer": "img_proj", "unit": 0, "bias": 0.0, "weights": [0.0] * 64}


@pytest.mark.parametrize(
    "dropped_units, added",
    [
        (range(32), []),
        ([5], []),
        ([], [FIRST_UNIT | {"unit": 32}]),
        ([0], [FIRST_UNIT | {"unit": 32}]),
        ([0], [FIRST_UNIT | {"weights": [0.0] * 63}]),
        ([0], [FIRST_UNIT | {"weights": [None] * 64}]),
    ],
    ids=[
        "no layer",
        "too few units",
        "too many units",
        "gap",
        "short unit",
        "null weights",
    ],
)
def test_rejects_missing_or_malformed_layer(spark, tmp_path, dropped_units, added):
    dropped_keys = {("img_proj", unit) for unit in dropped_units}
    remaining_weights = [
        row
        for row in odd_crawl.head_weights()
        if (row["layer"], row["unit"]) not in dropped_keys
    ]
    data_dir = write_inputs(
        tmp_path, head_weights=remaining_weights + added, item_encodings=[]
    )
    batch_jobs = (
        fusion.project_features,
        fusion.gate_modalities,
        fusion.score_saved_head,
    )
    for job in (*batch_jobs, stream_price_scoring):
        with pytest.raises(ValueError):
            job(spark, data_dir)
