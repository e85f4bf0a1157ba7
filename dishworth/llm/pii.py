"""PII pseudonymization with realistic surrogates that preserve referential integrity."""

from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    right,
    row_number,
    transform,
    when,
)

from dishworth.llm import surrogates
from dishworth.llm.names import GIVEN_NAMES, PARTICLES, TITLES
from dishworth.llm.spans import (
    SpanPattern,
    find_spans,
    drop_nested_spans,
    replace_spans,
    with_text,
)
from dishworth.llm.tables import attach_findings
from dishworth.operators.skew import skew_join
from dishworth.storage.workspace import Materializer, scratch

# Identify phone numbers by their trailing digits so they match with or without a country code.
PHONE_DIGITS = 9

_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"


def _number_pattern(*alternatives: str) -> SpanPattern:
    """Build a pattern matching any alternative that is not part of a longer word or number."""
    return SpanPattern(
        rf"(?<!\w)(?<!\d\.)(?:{'|'.join(alternatives)})(?!\w|\.\d)", hint=r"\d"
    )


IDENTIFIERS = {
    "email": SpanPattern(
        r"(?<![\p{L}\p{N}_.+-])[_.+-]*+([\p{L}\p{N}_.+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++)",
        group=1,
        hint="@",
    ),
    "phone": _number_pattern(
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        r"\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d(?:[ -]?\d){6,11}",
    ),
    "card": _number_pattern(
        r"\d{14,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{5}"
    ),
    "ssn": _number_pattern(r"\d{3}-\d{2}-\d{4}"),
    "iban": _number_pattern(
        r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?"
    ),
    "ipv4": _number_pattern(rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
    "ipv6": SpanPattern(
        rf"(?<![\w:])(?:(?:{_HEXTET}:){{7}}|(?=\d)(?:{_HEXTET}:){{2,6}}:(?:{_HEXTET}:){{0,4}})"
        rf"{_HEXTET}(?!\w|:\w)",
        hint=":",
    ),
}

_NAME_WORD = r"(?<![\p{L}\p{M}])\p{Lu}[\p{L}\p{M}]++"
_TITLE = rf"(?:{'|'.join(TITLES)})\.? "
# A surname may be preceded by initials, a particle, and a letter with an apostrophe.
_SURNAME_PREFIX = (
    rf"(?:\p{{Lu}}\. ?){{0,3}}(?:(?:{'|'.join(PARTICLES)}) )?(?:\p{{L}}['’])?"
)
_SURNAME = rf"(?!{_TITLE}){_SURNAME_PREFIX}{_NAME_WORD}(?:-{_NAME_WORD})?"
_GIVEN = rf"(?=\p{{Lu}}\p{{Ll}}++[ -]{_SURNAME_PREFIX}\p{{Lu}})(?iu:{'|'.join(_GIVEN_NAMES)})"
# A name either follows a title or is a known given name followed by another word. The match
# includes one more capitalized word unless that word starts the next name.
FULL_NAME = SpanPattern(
    rf"(?<!\p{{L}})(?=\p{{Lu}})(?:(?:{_TITLE}){{1,3}}|(?=({_GIVEN})[ -](?!\1)))"
    rf"((?:{_GIVEN}[ -]){{0,3}}{_SURNAME}(?: (?!{_GIVEN}[ -]){_SURNAME})?)",
    group=2,
)


def pseudonymize(docs: DataFrame, secret_key: str) -> DataFrame:
    """Replace PII in `text` and add `entities` with each entity's kind, span and replacement.

    Names, email and IP addresses, and phone, card, account and social security numbers get
    surrogates of the same kind, script and format. Valid check digits stay valid, and names keep
    their gender. Each value maps to one surrogate across the corpus regardless of formatting, and
    parts of a name are also replaced where they appear alone in the same document. Distinct values
    get distinct surrogates, and only given-name surrogates can match real values in the corpus.
    Names are detected by a title or a known given name; initials and particles are preserved.

    Surrogates are derived from `secret_key`. Span offsets are code points in the original text, and
    `n_chars` is updated when the text changes. Null and empty texts are unchanged and have no
    entities. Texts are scanned in full, and duplicate rows are rewritten identically.
    """
    if not secret_key:
        raise ValueError("the key must not be empty")
    with scratch(docs.sparkSession) as materialize:
        mentions = materialize(
            _find_mentions(docs.select("doc_id", "text"), materialize)
        )
        mapping = _assign_surrogates(
            mentions.select("kind", "identity").distinct(),
            secret_key.encode(),
            materialize,
        )
        formatted = _per_value(surrogates.dress, "kind", "value", "surrogate")
        edits = skew_join(mentions, mapping, ["kind", "identity"]).select(
            "row",
            "start",
            "end",
            "byte_start",
            "byte_end",
            "kind",
            formatted.alias("replacement"),
        )
        annotated = attach_findings(docs, edits, "entities")
    return with_text(annotated, replace_spans(col("text"), col("entities")))


def _find_mentions(docs: DataFrame, materialize: Materializer) -> DataFrame:
    """Find spans of identifiers and individual name words, each with a normalized `identity`."""
    kind, lowercased = col("kind"), lower("value")
    patterns = {"name": FULL_NAME, "word": SpanPattern(_NAME_WORD)}
    spans = materialize(
        find_spans(docs.filter(FULL_NAME.occurs_in(col("text"))), patterns)
    )
    name_words = transform(regexp_extract_all("value", lit(_NAME_WORD), 0), lower)
    doc_name_words = spans.filter(kind == "name").select("row", explode(name_words))
    words = spans.filter(kind == "word").withColumn("word", lowercased)
    words = words.join(
        doc_name_words.toDF("row", "word"), ["row", "word"], "semi"
    ).drop("word")
    name_spans = words.withColumn(
        "kind", when(lowercased.isin(_GIVEN_NAMES), "given_name").otherwise("surname")
    )

    alphanumeric = regexp_replace(lowercased, "[^a-z0-9]", "")
    identity = (
        when(kind == "phone", right(alphanumeric, lit(PHONE_DIGITS)))
        .when(kind.isin("card", "ssn", "iban"), alphanumeric)
        .otherwise(lowercased)
    )
    return drop_nested_spans(
        find_spans(docs, IDENTIFIERS).unionByName(name_spans)
    ).withColumn("identity", identity)


def _assign_surrogates(
    identities: DataFrame, secret_key: bytes, materialize: Materializer
) -> DataFrame:
    """Assign a unique `surrogate` to each identity, retrying on collisions."""

    def generate_candidate(kind: str, identity: str, attempt: int) -> str:
        return surrogates.generate_surrogate(secret_key, kind, identity, attempt)

    pending, mapping = materialize(identities), None
    reserved = pending.filter("kind != 'given_name'").toDF("kind", "surrogate")
    for attempt in count():
        candidate = _per_value(generate_candidate, "kind", "identity", lit(attempt))
        candidates = pending.withColumn("surrogate", candidate)
        flagged = candidates.join(
            reserved.withColumn("is_taken", lit(True)), reserved.columns, "left"
        )
        is_first = (
            row_number().over(Window.partitionBy(*reserved.columns).orderBy("identity"))
            == 1
        )
        resolved = materialize(
            flagged.withColumn("won", col("is_taken").isNull() & is_first)
        )

        accepted = resolved.filter("won").select("kind", "identity", "surrogate")
        mapping = accepted if mapping is None else mapping.union(accepted)
        reserved = reserved.union(accepted.select(*reserved.columns))
        pending = resolved.filter("NOT won").select("kind", "identity")
        if pending.isEmpty():
            return mapping


def _per_value(func, *columns: Column | str) -> Column:
    @arrow_udf("string")
    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(array.to_pylist() for array in arrays)), pa.string()
        )

    return apply_to_batch(*columns)
