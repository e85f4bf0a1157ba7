"""Find and replace text spans by regex, using only built-in DataFrame functions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    arrays_zip,
    col,
    concat,
    desc,
    element_at,
    get,
    inline,
    lit,
    octet_length,
    regexp_extract_all,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from dishworth.functions.binding import let
from dishworth.llm.tables import row_key


@dataclass(frozen=True)
class SpanPattern:
    """A Java regex whose capture `group` is the span. The group must end where the match ends.

    Matches with a span shorter than `min_length` are dropped but still consume their text. `hint`
    is a cheaper prefilter regex that must match every text that `regex` matches.
    """

    regex: str
    group: int = 0
    min_length: int = 1
    hint: str | None = None

    def occurs_in(self, text: Column) -> Column:
        has_match = text.rlike(self.regex)
        return text.rlike(self.hint) & has_match if self.hint else has_match


def find_spans(
    docs: DataFrame,
    patterns: Mapping[str, SpanPattern],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Find the leftmost, non-overlapping matches of each kind in each distinct document.

    Each span has its document's `row` key and `passthrough_cols`, its `kind` and `value`, `start`
    and `end` in code points, and `byte_start` and `byte_end`. End offsets are exclusive.
    `match_start` is the code point offset of the full match, including any prefix before the value.
    """
    match_array = concat(
        *[
            _matches_with_relative_offsets(kind, pattern)
            for kind, pattern in patterns.items()
        ]
    )
    matches = docs.select(
        row_key().alias("row"), *passthrough_cols, inline(match_array)
    ).distinct()
    window = Window.partitionBy("row", *passthrough_cols, "kind").orderBy("ordinal")
    end = F.sum("chars").over(window)
    byte_end = F.sum("bytes").over(window)
    spans = matches.withColumns({"end": end, "byte_end": byte_end}).filter(
        "is_long_enough"
    )
    start = (col("end") - F.length("value")).alias("start")
    byte_start = (col("byte_end") - octet_length("value")).alias("byte_start")
    match_start = (col("end") - col("match_chars")).alias("match_start")
    offset_cols = start, "end", byte_start, "byte_end", match_start
    return spans.select("row", *passthrough_cols, "kind", "value", *offset_cols)


def _matches_with_relative_offsets(kind: str, pattern: SpanPattern) -> Column:
    """Return an array of matches, each with its end offset relative to the previous match's end."""
    text, regex = col("text"), lit(pattern.regex)
    segments = arrays_zip(
        split(text, regex).alias("gap"),
        regexp_extract_all(text, regex, 0).alias("match"),
        regexp_extract_all(text, regex, pattern.group).alias("value"),
    )

    def build_match(segment: Column, ordinal: Column) -> Column:
        consumed = concat(segment["gap"], segment["match"])
        return struct(
            lit(kind).alias("kind"),
            ordinal.alias("ordinal"),
            segment["value"].alias("value"),
            (F.length(segment["value"]) >= pattern.min_length).alias("is_long_enough"),
            F.length(segment["match"]).alias("match_chars"),
            F.length(consumed).alias("chars"),
            octet_length(consumed).alias("bytes"),
        )

    matches = transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()), build_match
    )
    return when(pattern.occurs_in(text), matches).otherwise(array())


def drop_nested_spans(spans: DataFrame) -> DataFrame:
    """Drop spans contained in others. For equal ranges, keep the alphabetically first kind."""
    window = Window.partitionBy("row").orderBy("start", desc("end"), "kind")
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    outer_spans = spans.withColumn("reached", max_prev_end).filter(
        "reached IS NULL OR end > reached"
    )
    return outer_spans.drop("reached")


def replace_spans(text: Column, edits: Column) -> Column:
    """Replace each edit's range in `text`, `byte_start` to `byte_end`, with its `replacement`.

    Edits must be sorted and not nested. If two edits overlap, both ranges are removed entirely.
    """

    def apply_edits(text_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(
                text_bytes, (start + 1).cast("int"), (end - start).cast("int")
            )
            return segment.cast("string")

        def rewrite_segment(edit: Column, index: Column) -> Column:
            start = zeroifnull(get(edits, index - 1)["byte_end"])
            return concat(slice_text(start, edit["byte_start"]), edit["replacement"])

        suffix = slice_text(element_at(edits, -1)["byte_end"], F.length(text_bytes))
        return concat(array_join(transform(edits, rewrite_segment), ""), suffix)

    return when(array_size(edits) > 0, let(text.cast("binary"), apply_edits)).otherwise(
        text
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and update `n_chars`, if present, for rows whose text changed."""
    updates = {"text": text}
    if "n_chars" in docs.columns:
        length = F.length(text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(text != col("text"), length).otherwise(col("n_chars"))
    return docs.withColumns(updates)
