"""Tests for the jobs that process binary image content."""

import re
from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from dishworth.imaging import png
from dishworth.plans import interim, pictures
from tests.odd_crawl import file
from tests.support import (
    EPOCH,
    get_file_mtimes,
    read_input_rows,
    collect_rows,
    read_stored_rows,
    write_inputs,
)
from tests.test_imaging import decode_with_spark, generate_photo


def index_by_filename(rows, path_column: str = "path") -> dict[str, dict]:
    return {row[path_column].rpartition("/")[2]: row for row in collect_rows(rows)}


@pytest.fixture(scope="module")
def whole_pictures(spark, sample_dir, tmp_path_factory) -> dict[str, np.ndarray]:
    """Return the non-truncated sample images, decoded by the JVM and keyed by path."""
    end_markers = (b"\xff\xd9", b"IEND\xaeB`\x82")
    files = [
        row
        for row in read_input_rows(sample_dir, "image_files")
        if row["content"].endswith(end_markers)
    ]
    decoded = decode_with_spark(
        spark, tmp_path_factory.mktemp("files"), [f["content"] for f in files]
    )
    return {row["path"]: image for row, image in zip(files, decoded)}


def test_dimensions_and_mean_colors_match_jvm_decoder(
    spark, sample_dir, whole_pictures
):
    rows = {
        row["path"]: row
        for row in collect_rows(pictures.decode_images_rgb(spark, sample_dir))
    }
    assert len(rows) == len(read_input_rows(sample_dir, "image_files"))
    for path, image in whole_pictures.items():
        row = rows[path]
        assert (row["height"], row["width"]) == image.shape[:2]
        means = pytest.approx(
            image.mean(axis=(0, 1)), abs=1 if row["codec"] == "jpeg" else 1e-6
        )
        assert [row["mean_red"], row["mean_green"], row["mean_blue"]] == means


def test_unreadable_files_decode_to_nulls(spark, odd_dir):
    rows = index_by_filename(pictures.decode_images_rgb(spark, odd_dir))
    for name in ("cut-0.jpeg", "empty-0.jpeg", "error-0.jpeg"):
        assert list(rows[name].values())[1:] == [None] * 6
    assert (
        rows["007-2.jpeg"]["codec"] == "png"
        and 0 <= rows["007-2.jpeg"]["mean_red"] <= 255
    )


def test_pooled_tensors_match_normalized_average_pooling(
    spark, sample_dir, whole_pictures
):
    rows = {
        row["path"]: row
        for row in collect_rows(pictures.normalize_image_tensors(spark, sample_dir))
    }
    assert {row["tensor_size"] for row in rows.values()} == {150528}
    for path, image in whole_pictures.items():
        if min(image.shape[:2]) >= 32:
            row_weights, col_weights = (
                np.eye(4).repeat(n, 1).reshape(4, n, 4).sum(2) / n
                for n in image.shape[:2]
            )
            pooled = row_weights @ image.transpose(2, 0, 1) @ col_weights.T / 255
            expected = (pooled.T - (0.485, 0.456, 0.406)) / (0.229, 0.224, 0.225)
            assert rows[path]["pooled"] == pytest.approx(expected.T.ravel(), abs=0.1)


def test_supports_custom_tensor_encoder(spark, odd_dir):
    def encode_shapes(tensors: np.ndarray) -> np.ndarray:
        return np.array([tensor.shape for tensor in tensors])

    rows = collect_rows(
        pictures.normalize_image_tensors(spark, odd_dir, encode_shapes, batch_size=2)
    )
    assert [row["pooled"] for row in rows] == [[3, 224, 224]] * 4


def test_shapes_are_read_from_content_of_files_with_jpeg_extensions(
    spark, odd_dir, output
):
    rows = index_by_filename(
        interim.build_image_shapes(spark, odd_dir, output), "img_path"
    )
    assert {name: (row["width"], row["height"]) for name, row in rows.items()} == {
        "gino-0.jpeg": (40, 50),
        "007-2.jpeg": (1, 1400),
        **dict.fromkeys(
            ["gino-1.jpg", "cut-0.jpeg", "empty-0.jpeg", "error-0.jpeg"], (None, None)
        ),
    }
    assert (rows["007-2.jpeg"]["store"], rows["007-2.jpeg"]["menu_row"]) == ("007", 2)
    assert list(
        index_by_filename(read_stored_rows(spark, f"{output}/quarantine/picture_files"))
    ) == ["stray.jpeg"]


def test_each_item_has_one_thumbnail_row_regardless_of_image_status(
    spark, odd_dir, output
):
    pictures.make_thumbnails(spark, odd_dir, output)
    thumbnails = pictures.make_thumbnails(spark, odd_dir, output).collect()
    assert sorted(
        (row.item_id, row.status, row.width, row.height) for row in thumbnails
    ) == [
        ("a_z_s_10", "shrunk", 450, 151),
        ("a_z_s_2", "shrunk", 1, 450),
        *[
            (item_id, "failed", None, None)
            for item_id in ("a_z_s_3", "a_z_s_4", "b_z_s_0")
        ],
        *[
            (item_id, "missing", None, None)
            for item_id in ("c", "\N{FULLWIDTH TILDE}", "🍝_z_s_0")
        ],
    ]
    contents = {
        row["item_id"]: row["content"]
        for row in read_stored_rows(spark, f"{output}/thumbnails")
    }
    assert (contents["b_z_s_0"], contents["a_z_s_4"], contents["c"]) == (
        b"<html>403</html>",
        b"",
        None,
    )


def test_stored_thumbnails_match_source_images(
    spark, sample_dir, whole_pictures, tmp_path_factory
):
    output = tmp_path_factory.mktemp("output")
    pictures.make_thumbnails(spark, sample_dir, output)
    rows = [
        r
        for r in read_stored_rows(spark, f"{output}/thumbnails")
        if r["img_path"] in whole_pictures
    ]
    assert {row["status"] for row in rows} == {"kept", "shrunk"}
    thumbnails = decode_with_spark(
        spark, tmp_path_factory.mktemp("files"), [r["content"] for r in rows]
    )
    for row, thumbnail in zip(rows, thumbnails):
        original = whole_pictures[row["img_path"]]
        assert thumbnail.shape == (row["height"], row["width"], 3)
        assert max(thumbnail.shape[:2]) == min(max(original.shape[:2]), 450)
        assert thumbnail.mean(axis=(0, 1)) == pytest.approx(
            original.mean(axis=(0, 1)), abs=3
        )


def pictured_items(folder, files: list[dict]) -> str:
    rows = [
        {"item_id": row["path"], "img_path": row["path"], "split": "dev"}
        for row in files
    ]
    return write_inputs(folder, image_files=files, dataset_rows=rows)


def test_oversized_and_corrupt_images_are_not_dropped(spark, tmp_path):
    oversized = png.encode(np.broadcast_to(np.uint8([10, 20, 30]), (8200, 8200, 3)))
    # Simulate corrupt pixel data by overwriting the second half of the file.
    corrupt = png.encode(generate_photo(500, 100))
    corrupt = corrupt[: len(corrupt) // 2].ljust(len(corrupt), b"\xff")
    data_dir = pictured_items(
        tmp_path, [file("huge", oversized), file("damaged", corrupt)]
    )

    thumbnails = (
        pictures.make_thumbnails(spark, data_dir)
        .select("status", "width", "height")
        .collect()
    )
    assert sorted(thumbnails) == [("shrunk", 450, 90), ("shrunk", 450, 450)]
    means = index_by_filename(pictures.decode_images_rgb(spark, data_dir))
    assert means["huge"]["mean_blue"] == 30 and 30 < means["damaged"]["mean_blue"] < 255
    assert pictures.normalize_image_tensors(spark, data_dir).count() == 2


def test_plain_parquet_reader_sees_no_duplicate_thumbnails_after_reruns(
    spark, tmp_path, output
):
    def run_and_read(run_name: str, *files: dict) -> list[tuple]:
        pictures.make_thumbnails(
            spark, pictured_items(tmp_path / run_name, files), output
        )
        rows = pq.read_table(f"{output}/thumbnails").to_pylist()
        return sorted((row["item_id"], row["width"]) for row in rows)

    a, b, c = (file(name, png.encode(generate_photo(3, 3))) for name in "abc")
    assert run_and_read("first", a, b) == [("a", 3), ("b", 3)]
    initial_mtimes = get_file_mtimes(output)
    assert run_and_read("more", a, b, c) == [("a", 3), ("b", 3), ("c", 3)]
    assert initial_mtimes.items() <= get_file_mtimes(output).items()
    updated_a = file("a", png.encode(generate_photo(5, 5))) | {
        "modified_at": EPOCH + timedelta(1)
    }
    assert run_and_read("changed", updated_a, c) == [("a", 5), ("c", 3)]
