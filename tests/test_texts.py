"""Tests for tokenization, word embeddings and text embeddings."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from dishworth.functions.text import words
from dishworth.models import vocabulary
from dishworth.models.word_vectors import WordVectorSettings, with_sentence_vectors
from dishworth.plans import texts
from dishworth.sources.inputs import read_input
from dishworth.storage.tables import StoredTable
from tests.support import (
    assert_same_rows,
    read_input_rows,
    collect_rows,
    read_stored_rows,
    write_inputs,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"\S+", text or "", re.ASCII)


def normalize_word_vectors(rows) -> dict[str, np.ndarray]:
    return {
        row["word"]: row["vector"] / np.linalg.norm(row["vector"])
        for row in collect_rows(rows)
    }


def test_token_ids_match_between_join_and_broadcast(spark, data_dir, output):
    tokenized_df = texts.tokenize_texts(spark, data_dir, output)
    vocab_df = StoredTable(spark, f"{output}/vocabulary").read()
    assert vocab_df.columns == ["word", "occurrences", "word_id"]
    joined_df = vocabulary.with_word_ids(
        tokenized_df.drop("token_ids"), vocab_df, max_broadcast_bytes=0
    )
    assert joined_df.dtypes == tokenized_df.dtypes
    assert_same_rows(joined_df, tokenized_df)


def test_hashed_word_counts_are_independent_of_batching(spark, data_dir):
    expected = []
    for row in read_input_rows(data_dir, "dataset_rows"):
        counts = np.zeros(300)
        for word in split_words(row["txt"]):
            counts[zlib.crc32(word.lower().encode()) % 300] += 1
        vector = (counts / (np.linalg.norm(counts) or 1)).tolist()
        expected.append(
            {"item_id": row["item_id"], "split": row["split"], "vector": vector}
        )
    assert_same_rows(
        texts.encode_texts_in_batches(spark, data_dir, batch_size=7), expected
    )


def test_custom_encoder_receives_untruncated_texts_in_batches(spark, tmp_path):
    rows = [
        {"item_id": str(n), "split": "train", "txt": "x" * (n * 1000)}
        for n in range(100)
    ]

    def encode_lengths(batch):
        return [[len(text), len(batch)] for text in batch]

    data_dir = write_inputs(tmp_path, dataset_rows=rows)
    encoded_rows = texts.encode_texts_in_batches(
        spark, data_dir, encoder=encode_lengths, batch_size=3
    ).collect()
    assert all(row.vector[0] == int(row.item_id) * 1000 for row in encoded_rows)
    assert max(row.vector[1] for row in encoded_rows) == 3


@pytest.mark.parametrize("method", ["cooccurrence", "skipgram"])
def test_words_in_similar_contexts_have_similar_vectors(
    spark, large_sample_dir, method
):
    settings = WordVectorSettings(method=method)
    rows = collect_rows(
        texts.train_word_vectors(spark, large_sample_dir, settings=settings)
    )
    train_rows = [
        row
        for row in read_input_rows(large_sample_dir, "dataset_rows")
        if row["split"] == "train"
    ]
    counts = Counter(word for row in train_rows for word in split_words(row["txt"]))
    assert {r["word"]: r["occurrences"] for r in rows} == {
        word: count for word, count in counts.items() if count >= 5
    }
    vectors = normalize_word_vectors(rows)
    assert all(
        vector.shape == (300,) and np.isfinite(vector).all()
        for vector in vectors.values()
    )
    query_vector = vectors["mozzarella"]
    assert query_vector @ vectors["basilico"] > query_vector @ vectors["cioccolato"]


def test_word_vectors_ignore_held_out_splits_and_include_single_word_texts(
    spark, tmp_path, output
):
    corpus = ["solo", "a b", "a c", None] * 5 + ["rare"] * 4
    train_rows = [{"txt": text, "split": "train"} for text in corpus]
    held_out_rows = [
        {"txt": "solo b rare", "split": split} for split in ("dev", "test")
    ] * 5
    trained_df = texts.train_word_vectors(
        spark, write_inputs(tmp_path, dataset_rows=train_rows), output
    )
    vectors = normalize_word_vectors(trained_df)
    assert (
        sorted(vectors) == ["a", "b", "c", "solo"]
        and np.isfinite(vectors["solo"]).all()
    )
    combined_dir = write_inputs(tmp_path, dataset_rows=held_out_rows)
    assert_same_rows(texts.train_word_vectors(spark, combined_dir), trained_df)
    loaded_df = texts.train_word_vectors(
        spark, "unread", vectors_path=f"{output}/word_vectors"
    )
    assert_same_rows(loaded_df, trained_df)


def test_sentence_vectors_average_unit_vectors_with_broadcast_and_join(
    spark, data_dir, output
):
    embedded_df = texts.embed_sentences(spark, data_dir, output)
    vectors = normalize_word_vectors(read_stored_rows(spark, f"{output}/word_vectors"))
    expected = []
    for row in read_input_rows(data_dir, "dataset_rows"):
        in_vocab_vectors = [
            vectors[word] for word in split_words(row["txt"]) if word in vectors
        ]
        expected.append(
            {
                "item_id": row["item_id"],
                "split": row["split"],
                "words": len(split_words(row["txt"])),
                "known_words": len(in_vocab_vectors),
                "vector": np.mean(in_vocab_vectors or [np.zeros(300)], axis=0).tolist(),
            }
        )
    assert_same_rows(embedded_df, expected, 1e-6)

    texts_df = read_input(spark, data_dir, "dataset_rows").select(
        "item_id", "split", "txt"
    )
    vectors_df = StoredTable(spark, f"{output}/word_vectors").read()
    joined_df = with_sentence_vectors(
        texts_df, vectors_df, 300, max_broadcast_bytes=0
    ).drop("txt")
    assert joined_df.dtypes == embedded_df.dtypes
    assert_same_rows(joined_df, expected, 1e-6)


def test_words_are_split_on_ascii_whitespace_only(spark):
    text = lit(" a\tb\nc\vd\fe\rf\N{NO-BREAK SPACE}g\x1c\x85h ")
    tokens = spark.range(1).select(words(text)).first()[0]
    assert tokens == ["a", "b", "c", "d", "e", "f\N{NO-BREAK SPACE}g\x1c\x85h"]
