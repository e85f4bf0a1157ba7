"""Vocabulary building and token lookup.

A lookup table whose estimated size fits the broadcast limit is broadcast to avoid a shuffle. A
larger table is joined with the exploded tokens of the distinct texts, which scales to any size.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    unhex,
)

from dishworth.operators.ordering import with_position
from dishworth.operators.skew import skew_join
from dishworth.storage.workspace import materialize

MAX_BROADCAST_BYTES = 128 << 20
UNKNOWN_ID = 0

_BYTES_PER_ENTRY = 128


def count_words(texts_df: DataFrame, words: Column, min_count: int) -> DataFrame:
    """Count the `occurrences` of each `word`, keeping words seen at least `min_count` times."""
    grouped = texts_df.select(explode(words).alias("word")).groupBy("word")
    return grouped.agg(count("*").alias("occurrences")).filter(
        col("occurrences") >= min_count
    )


def build_vocabulary(counts_df: DataFrame) -> DataFrame:
    """Add a 1-based `word_id` in descending order of frequency, breaking ties by code point."""
    ranked_df = with_position(counts_df, [-col("occurrences"), "word"], name="word_id")
    return ranked_df.withColumn("word_id", col("word_id") + 1)


def with_word_ids(
    df: DataFrame, vocab_df: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add `token_ids` for each row's `tokens`, using UNKNOWN_ID for out-of-vocabulary tokens."""
    if not fits_in_broadcast(vocab_df, 8, max_broadcast_bytes):

        def collect_token_ids(tokens_df: DataFrame) -> DataFrame:
            word_id = coalesce("word_id", lit(UNKNOWN_ID)).alias("word_id")
            ordered_ids = sort_array(collect_list(struct("place", word_id)))["word_id"]
            joined_df = skew_join(tokens_df, vocab_df, ["word"], "left")
            return joined_df.groupBy("_text").agg(ordered_ids.alias("token_ids"))

        return aggregate_per_text(df, collect_token_ids).withColumn(
            "token_ids", coalesce("token_ids", array())
        )

    vocab = vocab_df.select("word", "word_id").toArrow().to_pydict()
    broadcast_ids = df.sparkSession.sparkContext.broadcast(
        dict(zip(vocab["word"], vocab["word_id"]))
    )

    @arrow_udf("array<bigint>")
    def token_ids(tokens: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            *lookup_token_ids(tokens, broadcast_ids.value, UNKNOWN_ID)
        )

    return df.withColumn("token_ids", token_ids("tokens"))


def fits_in_broadcast(lookup_df: DataFrame, value_bytes: int, max_bytes: int) -> bool:
    estimated_bytes = F.sum(octet_length("word") + value_bytes + _BYTES_PER_ENTRY)
    return (lookup_df.agg(estimated_bytes).first()[0] or 0) <= max_bytes


def lookup_token_ids(
    tokens: pa.Array, word_to_id: dict[str, int], default: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the list offsets and flattened token IDs for a batch of token lists."""
    encoded = tokens.flatten().dictionary_encode()
    word_ids = np.int64(
        [word_to_id.get(word, default) for word in encoded.dictionary.to_pylist()]
    )
    offsets = tokens.offsets.to_numpy()
    return offsets - offsets[0], word_ids[encoded.indices.to_numpy()]


def aggregate_per_text(
    df: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate the tokens of each distinct text and join the result back to `df`.

    `aggregate_fn` receives one row per token: `_text` (text hash), `place` (position) and `word`.
    """
    keyed_df = df.withColumn("_text", unhex(sha2(array_join("tokens", " "), 256)))
    texts_df = materialize(keyed_df.select("_text", "tokens").distinct())
    aggregated_df = aggregate_fn(
        texts_df.select("_text", posexplode("tokens").alias("place", "word"))
    )
    return skew_join(keyed_df, aggregated_df, ["_text"], "left").drop("_text")
