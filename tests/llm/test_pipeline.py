import hashlib
from collections import Counter

import pytest
import sentencepiece

import corpus_pipeline
from dishworth.llm.tables import SCHEMAS
from dishworth.operators.batches import create_local_dataframe
from dishworth.storage.workspace import materialize
from tests.llm import corpus
from tests.llm.corpus import documents, apply_random_edits, generate_text

ITEM = generate_text(1, 30)
ORIGINAL = generate_text(2, 200)
LONG_TEXT = generate_text(3, 100_000)
# Fake credential, used only for testing.
CREDENTIAL = hashlib.md5(b"made up").hexdigest()

CLEAN_ROWS = [
    (1, ORIGINAL),
    (2, LONG_TEXT),
    (3, generate_text(4, 50), None, None),
    (None, generate_text(5, 50)),
]
ROW_WITH_SECRET = (4, f"log in with token={CREDENTIAL} today")
DROPPED_ROWS_BY_STAGE = {
    "language_id": [(10, None), (11, ""), (12, "1234 !!")],
    "near_dedup": [
        (1, ORIGINAL),
        (20, ORIGINAL),
        (21, apply_random_edits(ORIGINAL, 1, 3)),
    ],
    "decontamination": [
        (30, f"{generate_text(6, 400)} {ITEM.upper()}. {generate_text(7, 400)}")
    ],
}
ROWS = [
    *CLEAN_ROWS,
    ROW_WITH_SECRET,
    *(row for rows in DROPPED_ROWS_BY_STAGE.values() for row in rows),
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = create_local_dataframe(spark, [(1, ITEM)], SCHEMAS["benchmark"])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_exactly_the_expected_rows(spark, folder, model_path):
    docs_df = input_df = corpus.with_clashing_columns(documents(spark, ROWS))
    expected_ids = Counter(row[0] for row in ROWS)
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, folder))
        expected_ids -= Counter(row[0] for row in DROPPED_ROWS_BY_STAGE.get(name, []))
        assert (
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
            == expected_ids
        )

    tokenizer = sentencepiece.SentencePieceProcessor(model_file=model_path)
    decoded = {row.doc_id: tokenizer.decode(row.token_ids) for row in docs_df.collect()}
    assert decoded == {row[0]: row[1] for row in CLEAN_ROWS} | {
        4: "log in with token=<SECRET> today"
    }


def test_pipeline_handles_empty_corpus(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.collect() == [] and {"doc_id", "token_ids"} <= set(
        result_df.columns
    )
