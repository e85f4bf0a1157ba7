"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language is modeled as a tree of byte contexts with next-byte counts. A byte is encoded in the
longest context in which it was observed, after an escape from each longer context. Escapes use
method C, and bytes that a longer context could have encoded are excluded from shorter ones. Counts
are not updated during encoding. The predicted language is the one with the shortest code length.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from dishworth.llm.arrays import (
    sliding_uint64_view,
    flatten_bytes,
    lookup_sorted,
    map_texts,
)
from dishworth.operators.evaluation import compute_once, make_unique_column_name
from dishworth.operators.skew import skew_join
from dishworth.storage.workspace import scratch

UNDETERMINED = "und"
# This byte never occurs in UTF-8, so it is safe to use as start-of-text padding.
START = 0xFF
WINDOW_BYTES = 512 << 10
SAMPLING_BUCKETS = 1 << 52


@dataclass(frozen=True)
class ContextLevel:
    """All contexts of one length. An n-gram packs a context and its next byte into an integer."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, stored by level starting from the empty context."""

    order: int
    trees: dict[str, list[ContextLevel]]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits as an array of shape (texts, languages)."""
        totals = np.zeros((len(texts), len(self.trees)))
        for ngrams, text_slice, starts in _iter_ngram_windows(texts, self.order):
            inverse, unique_ngrams = pd.factorize(ngrams, sort=True)
            for lang_index, tree in enumerate(self.trees.values()):
                bits = _ngram_code_lengths(tree, unique_ngrams) * (
                    unique_ngrams & 0xFF != START
                )
                totals[text_slice, lang_index] += np.add.reduceat(bits[inverse], starts)
        return totals


def fit_languages(
    docs: DataFrame,
    order: int = 4,
    sample_bytes: int = 2 << 20,
    max_grams: int = 2_000_000,
) -> LanguageModel:
    """Train a PPM model with contexts of up to `order` bytes, using only `text` and `lang`.

    Each language is trained on a hash-based sample of distinct, untruncated texts totaling about
    `sample_bytes`, with at least one text. The model keeps the `max_grams` most frequent n-grams,
    which bounds its size regardless of the number of languages. Rows with a null language or no
    letters are ignored.
    """
    if not 0 <= order <= 6:
        raise ValueError(f"the order must be from 0 to 6, not {order}")
    labelled = docs.where(col("lang").isNotNull() & _has_letter()).select(
        "lang", "text", pmod(xxhash64("text"), lit(SAMPLING_BUCKETS)).alias("lot")
    )
    fraction = lit(sample_bytes) / F.sum(octet_length("text"))
    cutoffs = labelled.groupBy("lang").agg(
        greatest(fraction * SAMPLING_BUCKETS, F.min("lot")).alias("last_lot")
    )

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                yield from _count_ngrams(texts, language, order)

    with scratch(docs.sparkSession) as checkpoint:
        with_cutoffs = skew_join(
            labelled, checkpoint(cutoffs), ["lang"], left_is_bulky=True
        )
        sample = with_cutoffs.where("lot <= last_lot").select("lang", "text").distinct()
        counts = sample.mapInArrow(
            count_partition_ngrams, "lang string, depth bigint, gram bigint, n bigint"
        )
        counts = counts.groupBy("lang", "depth", "gram").agg(F.sum("n").alias("n"))
        # An n-gram is never more frequent than its suffix, so pruning leaves no orphaned nodes.
        top_ngrams = (
            counts.orderBy(desc("n"), "depth", "lang", "gram")
            .limit(max_grams)
            .toArrow()
        )
    table = top_ngrams.sort_by(
        [(name, "ascending") for name in ("lang", "depth", "gram")]
    ).to_pandas()
    return LanguageModel(
        order, {lang: _build_context_tree(rows) for lang, rows in table.groupby("lang")}
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its probability `score` and its `bits_per_byte`, using only `text`.

    Texts are never truncated. Languages have a uniform prior, and ties are broken alphabetically.
    The prediction is `und`, with score 0 and null `bits_per_byte`, if the text is null or has no
    letters, or if the model has no languages.
    """
    prediction_col = make_unique_column_name(docs, "_verdict")
    scored = compute_once(docs, _verdict(model).alias(prediction_col))
    fields = ("lang_pred", "score", "bits_per_byte")
    return scored.withColumns(
        {field: col(prediction_col)[field] for field in fields}
    ).drop(prediction_col)


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.5,
    max_bits_per_byte: float = 12.0,
) -> DataFrame:
    """Filter to rows classified as one of `languages` (default: any) with at least `min_score`.

    Null texts and texts with no letters are dropped. So are texts whose best encoding exceeds
    `max_bits_per_byte`, such as those in a script unseen in training. If the model has no
    languages, every text that contains a letter is kept.
    """
    if not model.trees:
        return docs.where(_has_letter())
    prediction = _verdict(model)
    allowed = list(model.trees if languages is None else languages)
    is_match = prediction["lang_pred"].isin(allowed) & (
        prediction["score"] >= min_score
    )
    return docs.where(
        _has_letter() & is_match & (prediction["bits_per_byte"] <= max_bits_per_byte)
    )


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _verdict(model: LanguageModel) -> Column:
    schema = "struct<lang_pred: string, score: double, bits_per_byte: double>"
    undetermined = struct(lit(UNDETERMINED), lit(0.0), lit(None)).cast(schema)
    if not model.trees:
        return undetermined

    def predict_batch(texts: pa.Array) -> pa.Array:
        bits = model.code_lengths(texts)
        min_bits = bits.min(axis=1)
        fields = {
            "lang_pred": pa.array(list(model.trees)).take(bits.argmin(axis=1)),
            "score": 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "bits_per_byte": min_bits / np.maximum(pc.binary_length(texts), 1),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    prediction = map_texts("text", predict_batch, schema, 4 * WINDOW_BYTES)
    return when(_has_letter(), prediction).otherwise(undetermined)


def _iter_ngram_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """Yield each window's n-grams (one ending at each byte), slice of texts and text offsets."""
    data, offsets = flatten_bytes(texts, before=bytes([START]) * 8)
    # Element i ends at byte i + 7, which is in the same text as byte i or the next text's padding.
    suffixes = sliding_uint64_view(data, ">")
    for start in range(0, len(suffixes), WINDOW_BYTES):
        ngrams = _last_bytes(suffixes[start : start + WINDOW_BYTES], order + 1).view(
            np.int64
        )
        first_text = np.searchsorted(offsets, start, "right") - 1
        text_slice = slice(first_text, np.searchsorted(offsets, start + len(ngrams)))
        yield ngrams, text_slice, np.maximum(offsets[text_slice] - start, 0)


def _last_bytes(ngrams: np.ndarray, count: int) -> np.ndarray:
    return ngrams & ((1 << 8 * count) - 1)


def _count_ngrams(
    texts: pa.Array, language: pa.Scalar, order: int
) -> Iterator[pa.RecordBatch]:
    for ngrams, _, _ in _iter_ngram_windows(texts, order):
        ngrams = ngrams[ngrams & 0xFF != START]
        for depth in range(order + 1):
            unique_ngrams, counts = np.unique(
                _last_bytes(ngrams, depth + 1), return_counts=True
            )
            columns = [pa.repeat(language, len(counts)), np.full(len(counts), depth)]
            yield pa.record_batch(
                [*columns, unique_ngrams, counts], ["lang", "depth", "gram", "n"]
            )


def _build_context_tree(ngram_counts: pd.DataFrame) -> list[ContextLevel]:
    """Convert sorted n-gram counts into code lengths.

    Any byte observed in a context was also observed in its suffixes. The bits saved by exclusion
    therefore depend only on the escaped context, and are subtracted from its escape code length.
    """
    levels = []
    # The fallback below the empty context is a uniform distribution over all 256 byte values.
    parent_ngrams = np.array([0])
    parent_counts = np.array([1])
    parent_totals = np.array([256])
    for depth, level in ngram_counts.groupby("depth"):
        ngrams = level["gram"].to_numpy()
        counts = level["n"].to_numpy()
        contexts, starts, escape_counts = np.unique(
            ngrams >> 8, return_index=True, return_counts=True
        )
        totals = np.add.reduceat(counts, starts) + escape_counts
        suffix_indices = np.searchsorted(parent_ngrams, _last_bytes(ngrams, depth))
        excluded_mass = np.add.reduceat(
            parent_counts[suffix_indices] / parent_totals[suffix_indices], starts
        )
        escape_bits = np.log2(totals / escape_counts * (1 - excluded_mass))
        parent_ngrams = ngrams
        parent_counts = counts
        parent_totals = np.repeat(totals, escape_counts)
        levels.append(
            ContextLevel(ngrams, np.log2(parent_totals / counts), contexts, escape_bits)
        )
    return levels


def _ngram_code_lengths(tree: list[ContextLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length of each n-gram's last byte given its context."""
    bits = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    for depth, level in reversed(list(enumerate(tree))):
        suffixes = _last_bytes(ngrams[pending], depth + 1)
        seen, indices = lookup_sorted(level.grams, suffixes)
        bits[pending[seen]] += level.gram_bits[indices]
        pending = pending[~seen]
        escaped, indices = lookup_sorted(level.contexts, suffixes[~seen] >> 8)
        bits[pending[escaped]] += level.escape_bits[indices]
    bits[pending] += 8
    return bits
