"""Test frozen encoders, embedding caches and fine-tuning."""

import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from dishworth.models import finetuning
from dishworth.models.vector_cache import ENCODER_SETS, EncoderPair
from dishworth.operators.pictures import with_image_bytes
from dishworth.plans import encoding, pictures
from dishworth.sources.inputs import read_input
from tests import tiny_onnx
from tests.support import (
    assert_same_rows,
    read_input_rows,
    collect_rows,
    read_stored_rows,
    write_inputs,
)
from tests.test_training import compute_relative_rmse


def test_text_encoder_encodes_full_texts_and_caches_each_once(spark, tmp_path, output):
    data_dir = write_inputs(tmp_path, encoder_files=tiny_onnx.encoder_files())

    def encode(*texts: str | None) -> dict:
        rows = [{"item_id": str(text), "split": "dev", "txt": text} for text in texts]
        write_inputs(data_dir, dataset_rows=rows)
        encoded_df = encoding.encode_texts_pretrained(
            spark, data_dir, output, batch_size=2
        )
        return {row.item_id: row.txt_vec for row in encoded_df.collect()}

    initial_embeddings = {
        "b a": [0, 0, 1],
        "a a a b": [0, 0.75, 0.25],
        "None": [0, 0, 0],
    }
    assert encode("b a", "b a", "a a a b", None) == initial_embeddings
    assert encode("b a", "new") == initial_embeddings | {"new": [1, 0, 0]}
    (cache_dir,) = Path(output, "cache").iterdir()
    cached_texts = sorted(
        row["text"] for row in read_stored_rows(spark, str(cache_dir))
    )
    assert cached_texts == ["", "a a a b", "b a", "new"]
    report = json.loads(Path(output, "reports/text_vectors.json").read_text())
    assert report == {"encoders": ["text"], "versions": [cache_dir.name], "widths": [3]}


def test_image_encoder_receives_normalized_tensors(spark, odd_dir):
    channel_means = {
        row.path: np.reshape(row.pooled, (3, 16)).mean(axis=1).tolist()
        for row in pictures.normalize_image_tensors(spark, odd_dir).collect()
    }
    expected = [
        {key: row[key] for key in ("item_id", "split", "img_path")}
        | {"img_vec": channel_means.get(row["img_path"])}
        for row in read_input_rows(odd_dir, "dataset_rows")
    ]
    assert_same_rows(encoding.encode_images_pretrained(spark, odd_dir), expected, 1e-3)


def test_image_preprocessing_follows_encoder_config(spark, odd_dir):
    rgb_means = {
        row.path: row[-3:]
        for row in pictures.decode_images_rgb(spark, odd_dir).collect()
    }
    encoded = (
        encoding.encode_images_pretrained(spark, odd_dir, encoder="plain")
        .dropna()
        .collect()
    )
    assert len(encoded) == 8
    assert all(
        row.img_vec == pytest.approx(rgb_means[row.img_path], abs=6) for row in encoded
    )


def test_dual_encoder_requires_model_files_and_returns_cosine_similarity(
    spark, odd_dir, output
):
    with pytest.raises(ValueError, match="needs the files"):
        encoding.encode_pairs_pretrained(spark, odd_dir, output)
    rows = collect_rows(
        encoding.encode_pairs_pretrained(spark, odd_dir, output, ["text", "picture"])
    )
    assert len(rows) == len(read_input_rows(odd_dir, "dataset_rows"))
    for row in rows:
        if row["img_vec"] is None or not any(row["txt_vec"]):
            assert row["similarity"] is None
        else:
            txt_vec, img_vec = (
                row[col] / np.linalg.norm(row[col]) for col in ("txt_vec", "img_vec")
            )
            assert row["similarity"] == pytest.approx(txt_vec @ img_vec)


def test_held_out_texts_rank_matching_images_higher(spark, large_sample_dir):
    encoded_df = encoding.encode_pairs_pretrained(spark, large_sample_dir)
    pairs = collect_rows(encoded_df.filter("split = 'test' AND img_vec IS NOT NULL"))
    txt_vecs, img_vecs = (
        np.array([row[col] for row in pairs]) for col in ("txt_vec", "img_vec")
    )
    norms = [np.linalg.norm(vectors, axis=1) for vectors in (txt_vecs, img_vecs)]
    similarities = txt_vecs @ img_vecs.T / np.outer(*norms)
    assert [row["similarity"] for row in pairs] == pytest.approx(np.diag(similarities))
    assert (np.diag(similarities)[:, None] > similarities).mean() > 0.8


@pytest.mark.parametrize("names", ENCODER_SETS.values(), ids=ENCODER_SETS)
def test_trainable_layers_initially_match_frozen_encoders(spark, sample_dir, names):
    encoders = EncoderPair.load(read_input(spark, sample_dir, "encoder_files"), names)
    weights_df = read_input(spark, sample_dir, "encoder_weights")
    network = finetuning.build_pretrained_network(
        weights_df, encoders, gated=False, seed=0
    )
    tables = (
        read_input(spark, sample_dir, name) for name in ("dataset_rows", "image_files")
    )
    rows = with_image_bytes(*tables).select(
        finetuning.token_frequencies(
            "txt", encoders.text, network.architecture.txt_width
        ),
        finetuning.patch_means(
            "picture", encoders.picture, network.architecture.img_width
        ),
        encoders.text.vector("txt"),
        encoders.picture.vector("picture"),
    )
    rows = [row for row in rows.collect() if row[1]]
    embeddings = network.fuse(np.array([row[0] + row[1] for row in rows]))["joined"]
    assert np.allclose(embeddings, [row[2] + row[3] for row in rows], atol=1e-3)


def test_fine_tuning_learns_prices_and_reports_selected_epoch(
    spark, large_sample_dir, output
):
    settings = replace(encoding.FINE_TUNING_SETTINGS, max_epochs=25)
    predictions_df = encoding.finetune_encoders(
        spark, large_sample_dir, output, "run", settings
    )
    assert compute_relative_rmse(predictions_df) < 0.7
    report = json.loads(Path(output, "reports/run/finetuned_fusion.json").read_text())
    assert report["kept_epoch"] >= settings.unfreeze_epoch
