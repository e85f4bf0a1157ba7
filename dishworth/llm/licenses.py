"""License detection via an exact set-similarity join of blocks and templates (Xiao et al., 2008).

Tokens are word bigrams, which makes matching sensitive to word order. Blocks are sliding windows
over a text with 50% overlap, long enough that any notice fits entirely in one block regardless of
line wrapping. Tokens that appear in no template can't contribute to an overlap, so they are
filtered out during the scan.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from dishworth.llm.arrays import (
    RaggedArray,
    lookup_sorted,
    map_texts,
    offsets_to_parent_indices,
    to_lists,
)
from dishworth.llm.license_templates import PHRASES, TEMPLATES
from dishworth.llm.shingles import hash_shingles, hash_words
from dishworth.operators.batches import create_local_dataframe
from dishworth.operators.skew import skew_join
from dishworth.storage.workspace import materialize, scratch

# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
TOKEN_WORDS = 2
# Maximum notice length relative to the longest template, allowing for inserted names and years.
NOTICE_SLACK = 1.5


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return only `doc_id`, `n_words` and the sorted arrays `phrases` and `notices` for each row.

    The `templates` and `phrases` arguments map text to a label. Words are split on SEPARATORS,
    ASCII-lowercased and indexed from 0. The `phrases` column has the starting `word` and `label`
    of every phrase match. The `notices` column has `first_word`, `last_word`, `label` and
    `containment` for every block that contains at least `threshold` of a template's tokens.

    Texts are never truncated. A null or empty text gives zero words and empty arrays. Duplicate
    rows each get their own result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    words, offsets = hash_words(pa.array(templates, pa.string()), SEPARATORS)
    if not templates or np.diff(offsets).min() < TOKEN_WORDS:
        raise ValueError(
            f"there must be templates, each of {TOKEN_WORDS} words or more"
        )
    hashes, token_offsets = hash_shingles(words, offsets, TOKEN_WORDS)
    vocabulary, tokens = np.unique(hashes, return_inverse=True)
    token_sets = [set(part.tolist()) for part in np.split(tokens, token_offsets[1:-1])]
    stride = math.ceil(NOTICE_SLACK * np.diff(offsets).max())

    with scratch(docs.sparkSession) as checkpoint:
        scanned = docs.select("doc_id", _scan_words(vocabulary, phrases).alias("found"))
        row_id = monotonically_increasing_id().alias("row")
        scanned = checkpoint(scanned.select("doc_id", "found.*", row_id))
        occurrences = scanned.select("row", inline("tokens"))
        notices = _containment_join(
            occurrences, token_sets, list(templates.values()), stride, threshold
        )
        notice = struct("first_word", "last_word", "label", "containment")
        notices_by_row = notices.groupBy("row").agg(
            sort_array(collect_set(notice)).alias("notices")
        )
        result = skew_join(
            scanned.drop("tokens"), checkpoint(notices_by_row), ["row"], "left"
        ).drop("row")
        return materialize(result.withColumn("notices", coalesce("notices", array())))


def _scan_words(vocabulary: np.ndarray, phrases: Mapping[str, str]) -> Column:
    """Return each text's word count and the positions of phrases and template tokens."""
    words, offsets = hash_words(pa.array(phrases, pa.string()), SEPARATORS)
    if not np.diff(offsets).all():
        raise ValueError("every phrase needs a word")
    hashed_phrases = [words[start:end] for start, end in zip(offsets, offsets[1:])]
    labels = pa.array(phrases.values(), pa.string())

    def scan_batch(texts: pa.Array) -> pa.Array:
        words, offsets = hash_words(texts, SEPARATORS)
        starts, phrase_indices = _find_phrases((words, offsets), hashed_phrases)
        bigrams, bigram_offsets = hash_shingles(words, offsets, TOKEN_WORDS)
        in_vocabulary, tokens = lookup_sorted(vocabulary, bigrams)
        fields = {
            "n_words": np.diff(offsets),
            "phrases": _to_position_lists(
                starts, offsets, label=labels.take(phrase_indices)
            ),
            "tokens": _to_position_lists(
                np.flatnonzero(in_vocabulary), bigram_offsets, token=tokens
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    schema = """
        n_words bigint, phrases array<struct<word: bigint, label: string>>,
        tokens array<struct<word: bigint, token: bigint>>
    """
    return map_texts("text", scan_batch, schema)


def _find_phrases(
    texts: RaggedArray, hashed_phrases: Sequence[np.ndarray]
) -> np.ndarray:
    """Return matches as a 2 x N array of start positions and phrase indices, sorted by start."""
    words, offsets = texts
    matches = [np.zeros((2, 0), np.int64)]
    for phrase_index, phrase in enumerate(hashed_phrases):
        starts = np.flatnonzero(words == phrase[0])
        starts = starts[
            starts + len(phrase) <= offsets[np.searchsorted(offsets, starts, "right")]
        ]
        starts = starts[
            (words[starts[:, None] + np.arange(len(phrase))] == phrase).all(axis=1)
        ]
        matches.append([starts, np.full(len(starts), phrase_index)])
    matches = np.concatenate(matches, axis=1)
    return matches[:, matches[0].argsort(kind="stable")]


def _to_position_lists(
    starts: np.ndarray, offsets: np.ndarray, **extra_fields
) -> pa.Array:
    """Group matches into one list per text, with `word` as the word index within that text."""
    list_offsets = np.searchsorted(starts, offsets)
    fields = {
        "word": starts - offsets[offsets_to_parent_indices(list_offsets)],
        **extra_fields,
    }
    return to_lists(
        pa.StructArray.from_arrays(fields.values(), list(fields)), list_offsets
    )


def _containment_join(
    occurrences: DataFrame,
    token_sets: list[set[int]],
    labels: list[str],
    stride: int,
    threshold: float,
) -> DataFrame:
    """Find all block-template pairs that share at least `threshold` of the template's tokens.

    Uses prefix filtering: with both token sets sorted by ascending corpus frequency, a matching
    pair must share a token in their prefixes. Joining on these rare tokens yields few candidates.
    """
    # Safe to collect: there is one count per template token, regardless of corpus size.
    token_counts = dict(occurrences.groupBy("token").count().collect())
    sorted_tokens = sorted(
        set().union(*token_sets), key=lambda token: (token_counts.get(token, 0), token)
    )
    token_ranks = np.argsort(sorted_tokens).tolist()

    prefixes = []
    for label, tokens in zip(labels, token_sets):
        ranks = sorted(token_ranks[token] for token in tokens)
        min_overlap = math.ceil(Fraction(str(threshold)) * len(ranks))
        prefixes += [
            (rank, label, ranks, min_overlap)
            for rank in ranks[: len(ranks) - min_overlap + 1]
        ]
    schema = "rank int, label string, wanted array<int>, needed int"
    index = create_local_dataframe(occurrences.sparkSession, prefixes, schema)
    global_min_overlap = min(min_overlap for *_, min_overlap in prefixes)

    rank = lit(token_ranks)[col("token").cast("int")]
    stride_index = floor(col("word") / stride)
    block = explode(sequence(greatest(stride_index - 1, lit(0)), stride_index)).alias(
        "block"
    )
    blocks = occurrences.select(
        "row", block, struct(rank.alias("rank"), "word").alias("place")
    )
    blocks = blocks.groupBy("row", "block").agg(collect_list("place").alias("places"))
    blocks = blocks.withColumn("held", sort_array(array_distinct("places.rank")))

    size = array_size("held")
    prefix = posexplode(F.slice("held", 1, size - global_min_overlap + 1)).alias(
        "position", "rank"
    )
    probes = blocks.filter(size >= global_min_overlap).select("*", prefix)
    length_filter = size >= col("needed")
    positional_filter = size - col("position") >= col("needed")
    candidates = probes.join(broadcast(index), "rank").filter(
        length_filter & positional_filter
    )

    overlap = array_intersect("held", "wanted")
    is_first_match = col("rank") == array_min(overlap)
    positions = F.filter("places", lambda x: array_contains("wanted", x["rank"]))[
        "word"
    ]
    return candidates.filter(
        is_first_match & (array_size(overlap) >= col("needed"))
    ).select(
        "row",
        array_min(positions).alias("first_word"),
        (array_max(positions) + TOKEN_WORDS - 1).alias("last_word"),
        "label",
        (array_size(overlap) / array_size("wanted")).alias("containment"),
    )
