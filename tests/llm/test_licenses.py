import math
import random
import re

import pytest

from dishworth.llm import jobs
from dishworth.llm.license_templates import PHRASES, TEMPLATES
from dishworth.llm.licenses import NOTICE_SLACK, scan_licenses
from tests.llm import corpus
from tests.llm.corpus import documents, apply_random_edits, generate_text
from tests.support import assert_same_rows, read_input_rows


def _tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(text))


def _find_phrases(words) -> list[tuple]:
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    starts = range(len(words))
    return [
        (i, label)
        for i in starts
        for tokens, label in phrases
        if words[i : i + len(tokens)] == tokens
    ]


_TEMPLATE_BIGRAMS = [
    (set(zip(_tokenize(t), _tokenize(t)[1:])), label) for t, label in TEMPLATES.items()
]
_STRIDE = math.ceil(
    NOTICE_SLACK * max(len(_tokenize(template)) for template in TEMPLATES)
)


def _find_notices(words, percent: int = 80) -> list[tuple]:
    """Find license notices by brute force, comparing every block with every template."""
    bigrams = list(enumerate(zip(words, words[1:])))
    matches = set()
    for start in range(0, len(bigrams), _STRIDE):
        block = bigrams[start : start + 2 * _STRIDE]
        block_bigrams = {bigram for _, bigram in block}
        for template_bigrams, label in _TEMPLATE_BIGRAMS:
            if 100 * len(block_bigrams & template_bigrams) >= percent * len(
                template_bigrams
            ):
                positions = [i for i, bigram in block if bigram in template_bigrams]
                matches.add(
                    (
                        positions[0],
                        positions[-1] + 1,
                        label,
                        len(block_bigrams & template_bigrams) / len(template_bigrams),
                    )
                )
    return sorted(matches)


def test_sample_labels_match_brute_force_search(spark, sample_dir):
    def build_expected_row(row):
        words = _tokenize(row["text"])
        labels_by_position = dict(_find_phrases(words))
        notices = _find_notices(words)
        return {
            "doc_id": row["doc_id"],
            "n_words": len(words),
            "n_base": len(labels_by_position),
            "first_word": min(labels_by_position, default=None),
            "last_word": max(labels_by_position, default=None),
            "base_labels": ",".join(sorted(set(labels_by_position.values()))),
            "labels": ",".join(
                sorted(
                    {*labels_by_position.values(), *(notice[2] for notice in notices)}
                )
            ),
            "score": max((notice[3] for notice in notices), default=0.0),
        }

    expected = list(map(build_expected_row, read_input_rows(sample_dir, "documents")))
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc", "gpl"} <= {
        row["labels"] for row in expected
    }
    assert_same_rows(jobs.license_labels(spark, sample_dir), expected)


@pytest.mark.parametrize("percent", [50, 80])
def test_block_filters_have_no_false_negatives(spark, as_at_scale, percent):
    rng = random.Random(percent)
    notices = [" ".join(template.split()) for template in TEMPLATES]
    texts = [
        f"{generate_text(n, n)} {apply_random_edits(rng.choice(notices), n, n % 3)} {rng.choice(notices)[:40]}"
        for n in range(250)
    ]
    actual_df = scan_licenses(documents(spark, texts), threshold=percent / 100)
    expected = {
        n: _find_notices(_tokenize(text), percent) for n, text in enumerate(texts)
    }
    assert dict(actual_df.select("doc_id", "notices").collect()) == expected
    assert any(notice[3] < 1 for notices in expected.values() for notice in notices)


def test_handles_edge_case_rows(spark):
    texts = [None, "", "...", "ends in cc", "by itself", "CC-BY cc_by ÉCC BY"]
    texts.append("all\nRIGHTS\0reserved")
    texts.append(
        f"{generate_text(1, 150_000)} Released under\n * the MIT License, all rights reserved"
    )
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[6], None, None)]
    actual = scan_licenses(
        corpus.with_clashing_columns(documents(spark, rows))
    ).collect()
    expected = [
        (n, len(w := _tokenize(text)), _find_phrases(w), _find_notices(w))
        for n, text, *_ in rows
    ]
    assert sorted(actual, key=lambda row: str(row[0])) == sorted(
        expected, key=lambda r: str(r[0])
    )


def test_handles_empty_input_and_rejects_single_word_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="2 words"):
        scan_licenses(documents(spark, []), {"MIT": "mit"})
