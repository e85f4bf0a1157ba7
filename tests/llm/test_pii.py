"""Tests for PII pseudonymization. All names, addresses and numbers are synthetic."""

import ipaddress
import re

import pytest

from dishworth.llm import jobs, surrogates
from dishworth.llm.names import GIVEN_NAMES
from dishworth.llm.pii import pseudonymize
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text
from tests.support import read_input_rows, collect_rows

ENTITIES = {
    "Jo.Doe7@mail.example.com": "email",
    "почта@пример.рф": "email",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+49 30 5550 1234": "phone",
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "078-05-1120": "ssn",
    "DE89 3704 0044 0532 0130 00": "iban",
    "192.0.2.17": "ipv4",
    "2001:db8::ff00:42:8329": "ipv6",
}
TEXT_WITH_NAMES = "Anna Weber met Dr. Okafor and Иван Петров. Weber told ANNA of Ольга Иванова and Okafor."
# Maps each text to the name tokens that must be replaced. Everything else must be unchanged.
PERSON_NAME_CASES = {
    "John F. Quillby left.": "John Quillby",
    "Ask Ms. J.R. Oddvale now.": "Oddvale",
    "Juan de la Zorbeda came. De nada, Zorbeda.": "Juan Zorbeda",
    "Mary O'Brannick and Pierre d’Orvanne": "Mary Brannick Pierre Orvanne",
    "Frau Prof. Dr. Ilsabeth van der Twiel spoke.": "Ilsabeth Twiel",
    "Carlos Mendrano Lupez Anna Wexel Dr. Obrun": "Carlos Mendrano Lupez Anna Wexel Obrun",
    "Marie-Claire Dubrel-Fanton and Petra Zelkova": "Marie Claire Dubrel Fanton Petra Zelkova",
}
TEXTS_WITHOUT_PII = [
    "Issue 1.2.3.4.5 of 2023-06-08 costs 1234.50",
    "Mark my words. The Weber grill",
    "",
    None,
]


@pytest.fixture(scope="module")
def rewritten(spark):
    """Return the pseudonymized rows, keyed by their original synthetic text."""
    texts = [f"é😀 {value}, then." for value in ENTITIES] + [
        TEXT_WITH_NAMES,
        *PERSON_NAME_CASES,
        *TEXTS_WITHOUT_PII,
    ]
    texts += ["JO.DOE7@MAIL.EXAMPLE.COM", f"{generate_text(1, 150_000)} 192.0.2.17"]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[1]),
        (None, TEXT_WITH_NAMES, None, None),
    ]
    docs_df = corpus.with_clashing_columns(documents(spark, rows))
    result_rows = collect_rows(
        pseudonymize(docs_df.withColumn("original", docs_df.text), "key")
    )
    assert len(result_rows) == len(rows)
    assert len({(r["original"], r["text"]) for r in result_rows}) == len(texts)
    assert all(row["kind"] == "own" for row in result_rows)
    return {row["original"]: row for row in result_rows}


def _get_replacement(rewritten, value: str) -> str:
    return (
        rewritten[f"é😀 {value}, then."]["text"]
        .removeprefix("é😀 ")
        .removesuffix(", then.")
    )


def _get_format_pattern(value: str) -> str:
    for pattern, placeholder in (
        ("[0-9]", "9"),
        ("[a-z]", "a"),
        ("[A-Z]", "A"),
        ("[а-я]", "я"),
    ):
        value = re.sub(pattern, placeholder, value)
    return value


@pytest.mark.parametrize("value", ENTITIES)
def test_surrogate_preserves_identifier_format(rewritten, value):
    (entity,) = rewritten[f"é😀 {value}, then."]["entities"]
    assert (entity["kind"], entity["start"], entity["end"]) == (
        ENTITIES[value],
        3,
        3 + len(value),
    )
    surrogate = _get_replacement(rewritten, value)
    assert surrogate == entity["replacement"] != value
    assert _get_format_pattern(surrogate) == _get_format_pattern(
        value
    ) or ipaddress.IPv6Address(surrogate)


def test_surrogates_have_valid_check_digits(rewritten):
    card = _get_replacement(rewritten, "4111111111111111")
    assert (
        sum(sum(divmod(int(digit) * (2 - i % 2), 10)) for i, digit in enumerate(card))
        % 10
        == 0
    )
    iban = _get_replacement(rewritten, "DE89 3704 0044 0532 0130 00").replace(" ", "")
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1
    ipaddress.IPv4Address(_get_replacement(rewritten, "192.0.2.17"))


def test_surrogates_are_consistent_across_format_variants(rewritten):
    def get_surrogate_digits(value):
        return re.sub(r"\D", "", _get_replacement(rewritten, value))

    assert get_surrogate_digits("+1 (202) 555-0143") == "1" + get_surrogate_digits(
        "202-555-0143"
    )
    assert get_surrogate_digits("4111 1111 1111 1111") == get_surrogate_digits(
        "4111111111111111"
    )
    uppercase_email = rewritten["JO.DOE7@MAIL.EXAMPLE.COM"]["text"]
    assert (
        uppercase_email
        == _get_replacement(rewritten, "Jo.Doe7@mail.example.com").upper()
    )
    longest_doc = max(rewritten.values(), key=lambda row: row["n_chars"] or 0)
    assert longest_doc["text"].endswith(" " + _get_replacement(rewritten, "192.0.2.17"))


def test_name_surrogates_preserve_gender_script_and_coreference(rewritten):
    pattern = r"(\w+) (\w+) met Dr\. (\w+) and (\w+) (\w+)\. \2 told (\w+) of (\w+) (\w+) and \3\."
    row = rewritten[TEXT_WITH_NAMES]
    match = re.fullmatch(pattern, row["text"])
    anna, weber, _, ivan, petrov, uppercase_anna, olga, ivanova = match.groups()
    assert not re.search("Anna|Weber|Okafor|Иван|Петров|Ольга", row["text"])
    assert (
        anna.lower() in GIVEN_NAMES["LATIN", "female"]
        and uppercase_anna == anna.upper()
    )
    assert ivan.lower() in GIVEN_NAMES["CYRILLIC", "male"]
    assert olga.lower() in GIVEN_NAMES["CYRILLIC", "female"]
    assert re.fullmatch(
        "[A-Z][a-z]+ [А-Я][а-я]+ов [А-Я][а-я]+ова", f"{weber} {petrov} {ivanova}"
    )
    assert row["n_chars"] == len(row["text"])


@pytest.mark.parametrize("text", PERSON_NAME_CASES)
def test_replaces_all_parts_of_compound_names(rewritten, text):
    token_lists = (
        re.split(r"(\W+)", version) for version in (text, rewritten[text]["text"])
    )
    changes = {old: new for old, new in zip(*token_lists, strict=True) if old != new}
    assert set(changes) == set(PERSON_NAME_CASES[text].split())
    assert all(
        new.endswith("ova") for old, new in changes.items() if old.endswith("ova")
    )


@pytest.mark.parametrize("text", TEXTS_WITHOUT_PII)
def test_texts_without_pii_are_unchanged(rewritten, text):
    assert (rewritten[text]["text"], rewritten[text]["entities"]) == (text, [])


def test_resolves_surrogate_collisions(spark, as_at_scale):
    values = [
        f"{a}.{b}.{c}.1" for a in range(1, 8) for b in range(1, 9) for c in range(1, 9)
    ]
    initial_candidates = {
        surrogates.generate_surrogate(b"key", "ipv4", value, 0) for value in values
    }
    assert len(initial_candidates) < len(values) and initial_candidates & set(values)

    texts = values + [values[0]] * 200
    texts_by_id = dict(
        pseudonymize(documents(spark, texts), "key").select("doc_id", "text").collect()
    )
    assert len(set(texts_by_id.values())) == len(values) and not set(
        texts_by_id.values()
    ) & set(values)
    assert {texts_by_id[n] for n in range(len(values), len(texts))} == {texts_by_id[0]}


def test_surrogates_depend_on_key_and_lengthen_after_repeated_collisions():
    first, second = (
        surrogates.generate_surrogate(key, "email", "a@b.org", 0)
        for key in (b"one", b"other")
    )
    assert first != second
    assert (
        len(
            surrogates.generate_surrogate(
                b"one", "email", "a@b.org", surrogates.ATTEMPTS_PER_LENGTH
            )
        )
        == 8
    )
    names = [name for group in GIVEN_NAMES.values() for name in group]
    surrogate_names = [
        surrogates.generate_surrogate(b"one", "given_name", name, 0) for name in names
    ]
    assert sorted(surrogate_names) == sorted(names)


def test_replaces_pii_in_sample_and_preserves_other_text(spark, sample_dir):
    pii_pattern = re.compile(
        r"\w[\w.]*@[\w.]*\w|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b"
    )
    texts_by_id = {
        row["doc_id"]: row["text"]
        for row in collect_rows(jobs.surrogate_texts(spark, sample_dir))
    }
    for row in read_input_rows(sample_dir, "documents"):
        before, after = row["text"] or "", texts_by_id.pop(row["doc_id"]) or ""
        assert pii_pattern.sub("?", after) == pii_pattern.sub("?", before)
        assert not any(value in after for value in pii_pattern.findall(before))
    assert not texts_by_id


def test_empty_input_returns_no_rows(spark):
    assert pseudonymize(documents(spark, []), "key").collect() == []
