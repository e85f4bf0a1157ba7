import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dishworth.llm import shingles
from dishworth.llm.fingerprints import (
    fingerprint,
    cluster_by_fingerprint,
    estimate_jaccard,
)
from dishworth.operators.batches import create_local_dataframe
from tests.llm import corpus
from tests.llm.corpus import documents, apply_random_edits, generate_text


def _compute_similarities(spark, pairs) -> list[float]:
    pairs_df = create_local_dataframe(spark, pairs, "one string, other string")
    return [
        row[0]
        for row in pairs_df.select(
            estimate_jaccard(*map(fingerprint, pairs_df.columns))
        ).collect()
    ]


def test_minhashes_equal_minimum_of_each_permutation():
    hashes, offsets = shingles.shingle_sets(
        pa.array([generate_text(1, 50), "", "a b", generate_text(2, 9)]), 5
    )
    expected = [
        [
            min(
                [multiplier * value % 2**64 >> 32 for value in doc_hashes.tolist()],
                default=2**32 - 1,
            )
            for multiplier in shingles.random_odd_multipliers(16, 7).tolist()
        ]
        for doc_hashes in np.split(hashes, offsets[1:-1])
    ]
    assert shingles.compute_minhashes(hashes, offsets, 16, 7).tolist() == expected


def test_estimate_approximates_jaccard_similarity(spark):
    pairs = [
        (
            generate_text(seed, 300),
            apply_random_edits(generate_text(seed, 300), seed, seed),
        )
        for seed in range(100)
    ]
    shingle_sets = [tuple(map(corpus.shingle_set, pair)) for pair in pairs]
    errors = np.subtract(
        _compute_similarities(spark, pairs),
        [len(a & b) / len(a | b) for a, b in shingle_sets],
    )
    assert abs(errors.mean()) < 0.015 and abs(errors).max() < 0.17


def test_null_short_and_very_long_texts(spark):
    prefix = generate_text(1, 100_000)
    pairs = [(None, ""), ("", " \n"), ("A  b", "a b"), ("", "a"), ("a b", "b a")]
    *short_scores, long_score = _compute_similarities(
        spark, [*pairs, (prefix, f"{prefix} {generate_text(2, 100_000)}")]
    )
    assert short_scores == [1, 1, 1, 0, 0]
    assert long_score == pytest.approx(0.5, abs=0.15)


def test_fingerprint_is_independent_of_other_rows(spark):
    texts = [generate_text(seed % 7, 20 * (seed % 7)) for seed in range(60)]
    fingerprints = (
        documents(spark, texts).select("text", F.hex(fingerprint("text"))).distinct()
    )
    assert fingerprints.count() == 7


def test_clusters_match_brute_force_components(spark):
    texts = dict(
        enumerate(
            apply_random_edits(generate_text(n % 12, 90), n, n % 5) for n in range(100)
        )
    )
    texts |= {100: None, 101: "", 102: ""}
    rows = [*texts.items(), (3, texts[3]), (None, texts[0])]
    result = cluster_by_fingerprint(
        corpus.with_clashing_columns(documents(spark, rows))
    ).collect()
    assert len(result) == len(rows)
    assert dict(result) == corpus.find_components_brute_force(texts) | {None: None}


def test_empty_input_returns_no_fingerprints(spark):
    docs = documents(spark, [])
    assert (
        docs.select(fingerprint("text")).collect()
        == cluster_by_fingerprint(docs).collect()
        == []
    )
