import random
import re
from collections import Counter

from dishworth.llm import jobs, jobs_sql
from dishworth.llm.decontamination import drop_contaminated, find_leaks
from dishworth.llm.tables import SCHEMAS
from dishworth.operators.batches import create_local_dataframe
from tests.llm import corpus
from tests.llm.corpus import documents, apply_random_edits, generate_text
from tests.support import assert_same_rows, run_sql


def _create_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, SCHEMAS["benchmark"])


def _get_text_shingles(text):
    return corpus.get_shingles(re.findall(r"[^\W_]+", (text or "").lower()))


def _assert_matches_brute_force(leaks_df, rows, items) -> int:
    benchmark_shingles = [
        (item_id, _get_text_shingles(text)) for item_id, text in set(items)
    ]
    expected = Counter()
    for doc_id, text in rows:
        doc_shingles = _get_text_shingles(text)
        containment_scores = [
            (item_id, len(doc_shingles & shingles) / len(shingles))
            for item_id, shingles in benchmark_shingles
            if shingles
        ]
        expected[
            doc_id, frozenset(leak for leak in containment_scores if leak[1] >= 0.75)
        ] += 1
    result = leaks_df.select("doc_id", "leaks").collect()
    assert Counter((doc_id, frozenset(leaks)) for doc_id, leaks in result) == expected
    return sum(bool(row.leaks) for row in result)


def test_sample_leaks_match_exhaustive_join(spark, sample_dir, without_python):
    expected = run_sql(sample_dir, jobs_sql.BENCHMARK_LEAKS)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(without_python(jobs.benchmark_leaks(spark, sample_dir)), expected)


def test_partial_and_edited_items_of_varying_length_match_brute_force(
    spark, as_at_scale
):
    rng = random.Random(1)
    instruction = "which of the following is the best answer"
    items = [(n, generate_text(n, 5 + 3 * n)) for n in range(25)]
    items += [(n, f"{instruction} {generate_text(n, n - 24)}") for n in range(25, 40)]
    texts = [f"{generate_text(n, 20)} {items[9][1]}" for n in range(100, 200)] + [
        instruction
    ] * 50
    for seed in range(200, 400):
        words = apply_random_edits(rng.choice(items)[1], seed, seed % 3).split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.6, 1.1))])
        texts.append(
            f"{generate_text(seed, seed)} {excerpt} {generate_text(-seed, 30)}"
        )
    leaks_df = find_leaks(documents(spark, texts), _create_benchmark_df(spark, items))
    assert (
        180 < _assert_matches_brute_force(leaks_df, list(enumerate(texts)), items) < 300
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    french_text = "Où est la gare du nord, s'il vous plaît"
    random_text = generate_text(1, 12)
    items = [
        (1, french_text),
        (1, french_text),
        (2, french_text),
        (None, random_text),
        (3, None),
        (4, "?!"),
        (5, "Yes"),
    ]
    rows = [
        (1, f"{generate_text(2, 150_000)} {french_text}"),
        (2, french_text.upper().replace(" ", "!!\n")),
        (2, "the same id with a clean text, yes"),
        (3, "yes."),
        (4, None),
        (5, ""),
        (6, "?!"),
        (7, " ".join(random_text.split()[:10])),
        (8, " ".join(random_text.split()[:9])),
        (None, random_text),
        (None, random_text),
        (None, "clean"),
    ]
    docs = corpus.with_clashing_columns(documents(spark, rows))
    assert (
        _assert_matches_brute_force(
            find_leaks(docs, _create_benchmark_df(spark, items)), rows, items
        )
        == 6
    )

    clean_df = drop_contaminated(docs, _create_benchmark_df(spark, items))
    expected_df = documents(spark, [rows[n] for n in (2, 4, 5, 6, 8, 11)])
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df, corpus.with_clashing_columns(expected_df))


def test_empty_inputs_return_no_leaks(spark):
    assert (
        find_leaks(
            documents(spark, []), _create_benchmark_df(spark, [(1, "a b")])
        ).collect()
        == []
    )
    assert (
        find_leaks(documents(spark, ["a b"]), _create_benchmark_df(spark, []))
        .first()
        .leaks
        == []
    )
