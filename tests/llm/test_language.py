import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from dishworth.llm import jobs, language
from dishworth.llm.language import fit_languages, identify_languages, keep_languages
from dishworth.llm.tables import read_table
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text
from tests.support import read_input_rows, collect_rows

TRAINING_TEXTS = {
    "de": [
        "der Hund läuft über die Straße",
        "die Katze schläft auf dem Dach und träumt",
    ],
    "en": ["the dog runs across the street", "the cat sleeps on the roof and dreams"],
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, text, lang) for lang, texts in TRAINING_TEXTS.items() for text in texts]
    ignored_rows = [
        (2, "sans étiquette", None),
        (3, None, "fr"),
        (4, "123", "fr"),
        rows[0],
    ]
    return fit_languages(
        corpus.with_clashing_columns(documents(spark, rows + ignored_rows)), order=3
    )


def _compute_reference_code_length(
    training_texts: list[str], text: str, order: int
) -> float:
    def get_context_byte_pairs(text):
        data = b"\xff" * order + text.encode()
        return [(data[i - order : i], data[i]) for i in range(order, len(data))]

    counts = defaultdict(Counter)
    for context, byte in (
        pair for sample in training_texts for pair in get_context_byte_pairs(sample)
    ):
        for start in range(order + 1):
            counts[context[start:]][byte] += 1

    bits = 0.0
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for byte_counts in filter(
            None, (counts.get(context[start:]) for start in range(order + 1))
        ):
            total = sum(
                n for symbol, n in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits += math.log2(total / byte_counts.get(byte, len(byte_counts)))
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("window_bytes", [1, 7, 1 << 20])
def test_code_lengths_match_reference_ppm_with_exclusions(
    model, monkeypatch, window_bytes
):
    monkeypatch.setattr(language, "WINDOW_BYTES", window_bytes)
    texts = ["", "the dog dreams", "die Straße schläft", "", "日本語 xyz\0", "t", ""]
    expected = [
        [
            _compute_reference_code_length(samples, text, 3)
            for samples in TRAINING_TEXTS.values()
        ]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b"the", b"xhe", b"qqq", b"\xff\xff\xff"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = np.arange(256) + (int.from_bytes(context) << 8)
    assert np.exp2(
        -language._ngram_code_lengths(model.trees["en"], ngrams)
    ).sum() == pytest.approx(1)


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    docs_by_id = {
        row["doc_id"]: row for row in read_input_rows(sample_dir, "documents")
    }
    predictions = collect_rows(jobs.predicted_languages(spark, sample_dir))
    assert sorted(row["doc_id"] for row in predictions) == sorted(docs_by_id)
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 3 == 1) for r in predictions
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)
    pairs = [(row, docs_by_id[row["doc_id"]]) for row in predictions if row["held_out"]]
    is_correct = [
        row["lang_pred"] == doc["lang"]
        for row, doc in pairs
        if doc["lang"] and doc["text"]
    ]
    assert np.mean(is_correct) > 0.98


def test_classifies_edge_case_rows_using_full_text(spark, model):
    long_text = "the cat sleeps " * 100_000 + "die Katze schläft " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (None, "die Katze", "en"),
        (5, long_text, None),
    ]
    docs_df = corpus.with_clashing_columns(
        documents(spark, rows + [(6, "the roof")] * 2)
    )
    predictions = (
        identify_languages(docs_df, model)
        .select("lang_pred", "score", "bits_per_byte")
        .collect()
    )
    assert predictions[:3] == [("und", 0, None)] * 3
    assert [row.lang_pred for row in predictions[3:]] == ["de", "de", "en", "en"]

    filtered_df = keep_languages(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.collect()] == [None, 5, 6, 6]
    assert [row.doc_id for row in keep_languages(docs_df, model, ["en"]).collect()] == [
        6,
        6,
    ]


def test_filters_out_unseen_scripts(spark, sample_dir):
    model = fit_languages(read_table(spark, sample_dir, "documents"))
    texts = [
        "The quick brown fox jumps over 13 lazy dogs.",
        "Привет, как дела?",
        "今日は良い天気",
    ]
    assert [
        row.doc_id for row in keep_languages(documents(spark, texts), model).collect()
    ] == [0]


def test_tie_resolves_to_first_language_and_is_filtered_out(spark):
    docs_df = documents(
        spark, [(n, "same words", lang) for n, lang in enumerate("cab")]
    )
    model = fit_languages(docs_df)
    prediction = identify_languages(docs_df, model).first()
    assert (prediction.lang_pred, prediction.score) == ("a", pytest.approx(1 / 3))
    assert keep_languages(docs_df, model).isEmpty()


def test_sample_and_model_sizes_are_bounded(spark):
    rows = [(n, generate_text(n, 100), "many") for n in range(300)] + [
        (0, generate_text(0, 9000), "one")
    ]
    docs_df = documents(spark, rows)

    def count_ngrams(model):
        return {
            lang: sum(len(level.grams) for level in tree)
            for lang, tree in model.trees.items()
        }

    sampled_counts = count_ngrams(fit_languages(docs_df, sample_bytes=5000))
    assert sampled_counts["many"] < 5 * 15_000 and sampled_counts["one"] > 0
    pruned_model = fit_languages(docs_df, max_grams=3000)
    assert sum(count_ngrams(pruned_model).values()) == 3000
    assert np.isfinite(
        pruned_model.code_lengths(pa.array([generate_text(1, 500)]))
    ).all()


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark, model
):
    empty_model = fit_languages(documents(spark, []))
    docs_df = documents(spark, ["words", "123", None])
    assert {
        row.lang_pred for row in identify_languages(docs_df, empty_model).collect()
    } == {"und"}
    assert [row.text for row in keep_languages(docs_df, empty_model).collect()] == [
        "words"
    ]
    assert identify_languages(documents(spark, []), model).collect() == []
