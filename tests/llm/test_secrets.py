"""Tests for secret detection. All credentials are fake."""

import base64
import hashlib
import random
import re

from dishworth.llm import jobs
from tests.llm.corpus import documents

ACCESS_KEY = "AKIA" + "Q7MADEUP4TESTS9Z"
HEX_KEY = hashlib.md5(b"made up").hexdigest()
VENDOR_KEY = "ghp_" + "madeUpForTheTests0123456"

_ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
_REFERENCE_RULES = [
    ("assign", _ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def _find_base_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in _REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = ['😀 Token = "abcdef" secret=short', f"api_key:{HEX_KEY}"]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = jobs.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.spans for row in actual] == ["assign:2:17", "assign:0:40,hex:8:40"]
    assert all(
        row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        for row in actual
    )
