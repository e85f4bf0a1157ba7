"""Word embeddings trained on context windows, and mean-pooled sentence embeddings."""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    signum,
    size,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from dishworth.functions.text import words
from dishworth.models import vocabulary
from dishworth.operators.batches import to_arrow, to_matrix
from dishworth.operators.evaluation import compute_once, repartition_if_small
from dishworth.operators.skew import skew_join
from dishworth.operators.splitting import TRAIN, in_split
from dishworth.storage.tables import StoredTable
from dishworth.storage.workspace import materialize

log = logging.getLogger(__name__)

# Each context word is hashed to this many signed positions of the vector.
POSITIONS_PER_CONTEXT = 4
# Each word counts as its own context, so a word without neighbours still gets a non-zero vector.
SELF_CONTEXT_WEIGHT = 1.0
SKIPGRAM_WORDS_PER_TASK = 2_000_000
WORDS_PER_SUM = 4096


@dataclass(frozen=True)
class WordVectorSettings:
    """Word embedding hyperparameters.

    `method` is `cooccurrence` or `skipgram` (MLlib Word2Vec). Skip-gram falls back to
    co-occurrence if the vocabulary is too large to broadcast.
    """

    width: int = 300
    min_count: int = 5
    window: int = 5
    method: str = "cooccurrence"
    seed: int = 42


def fit_word_vectors(
    dataset: DataFrame, settings: WordVectorSettings = WordVectorSettings()
) -> DataFrame:
    """Fit a `vector` for each `word` with at least `min_count` `occurrences` in the train split."""
    methods = {
        "cooccurrence": _fit_cooccurrence_vectors,
        "skipgram": _fit_skipgram_vectors,
    }
    if settings.method not in methods:
        raise ValueError(f"unknown method {settings.method!r}; use {list(methods)}")
    texts = repartition_if_small(dataset.filter(in_split(TRAIN)).select("txt"))
    texts = compute_once(texts, words("txt").alias("tokens")).drop("txt")
    counts = materialize(
        vocabulary.count_words(texts, col("tokens"), settings.min_count)
    )
    return counts.join(methods[settings.method](texts, counts, settings), "word")


def fit_and_save_word_vectors(
    dataset: DataFrame, path: str, settings: WordVectorSettings = WordVectorSettings()
) -> DataFrame:
    """Fit word vectors, write them to `path` and return the saved table."""
    table = StoredTable(dataset.sparkSession, path, compression="snappy")
    return table.write(fit_word_vectors(dataset, settings), rebalance=False).read()


def _fit_cooccurrence_vectors(
    texts: DataFrame, counts: DataFrame, settings: WordVectorSettings
) -> DataFrame:
    """Compute a random projection of the positive pointwise mutual information (PPMI) matrix.

    Skip-gram implicitly factorises this word-context matrix (Levy and Goldberg, 2014). Computing
    it directly uses only joins and aggregations, is reproducible, and doesn't require the
    vocabulary to fit on one machine.
    """
    right_context = F.slice("tokens", col("place") + 2, settings.window)
    forward_df = (
        texts.select("tokens", posexplode("tokens").alias("place", "word"))
        .select("word", posexplode(right_context).alias("gap", "context"))
        .groupBy("word", "context")
        .agg(F.sum(settings.window - col("gap")).alias("weight"))
    )
    swapped = struct(col("context").alias("word"), col("word").alias("context"))
    symmetric_df = forward_df.select(
        inline(array(struct("word", "context"), swapped)), "weight"
    )
    weight = F.sum("weight").cast("double")
    pairs_df = materialize(
        symmetric_df.groupBy("word", "context").agg(weight.alias("weight"))
    )
    marginals_df = (
        pairs_df.groupBy("word")
        .agg(weight.alias("word_weight"))
        .join(counts, "word", "semi")
    )
    marginals_df = materialize(marginals_df)

    pairs_df = skew_join(pairs_df, marginals_df, ["word"])
    pairs_df = skew_join(
        pairs_df, marginals_df.toDF("context", "context_weight"), ["context"]
    )
    total_weight = marginals_df.select(F.sum("word_weight")).scalar()
    pmi = F.log(
        col("weight") * total_weight / col("word_weight") / col("context_weight")
    )
    affinities_df = (
        pairs_df.select("word", "context", pmi.alias("affinity"))
        .filter(col("affinity") > 0)
        .union(counts.select("word", "word", lit(SELF_CONTEXT_WEIGHT)))
    )
    return _apply_random_projection(affinities_df, settings.width, settings.seed)


def _apply_random_projection(
    affinities_df: DataFrame, width: int, seed: int
) -> DataFrame:
    """Project each word's affinities by signed feature hashing, hashing contexts once per band."""

    @arrow_udf("array<float>")
    def to_dense(sparse: pa.Array) -> pa.Array:
        vectors = np.zeros((len(sparse), width), np.float32)
        entries = sparse.flatten()
        vectors[sparse.value_parent_indices(), entries.field("position")] = (
            entries.field("value")
        )
        return to_arrow(vectors)

    num_bands = math.gcd(width, POSITIONS_PER_CONTEXT)
    context_hash = xxhash64(lit(seed), "band", "context")
    position = pmod(context_hash, lit(width // num_bands)) * num_bands + col("band")
    return (
        affinities_df.withColumn("band", explode(sequence(lit(0), lit(num_bands - 1))))
        .groupBy("word", position.alias("position"))
        .agg(F.sum(signum(context_hash) * col("affinity")).alias("value"))
        .groupBy("word")
        .agg(collect_list(struct("position", "value")).alias("cells"))
        .select("word", to_dense("cells").alias("vector"))
    )


def _fit_skipgram_vectors(
    texts: DataFrame, counts: DataFrame, settings: WordVectorSettings
) -> DataFrame:
    if not vocabulary.fits_in_broadcast(
        counts, 4 * settings.width, vocabulary.MAX_BROADCAST_BYTES
    ):
        log.warning(
            "too many words to broadcast for skipgram; counting co-occurrences instead"
        )
        return _fit_cooccurrence_vectors(texts, counts, settings)
    num_tokens = counts.agg(F.sum("occurrences")).first()[0]
    if not num_tokens:
        return counts.select("word", array().cast("array<float>").alias("vector"))
    model = Word2Vec(
        inputCol="tokens",
        vectorSize=settings.width,
        minCount=settings.min_count,
        windowSize=settings.window,
        numPartitions=math.ceil(num_tokens / SKIPGRAM_WORDS_PER_TASK),
        seed=settings.seed,
    ).fit(texts)
    return model.getVectors().withColumn(
        "vector", vector_to_array(col("vector"), "float32")
    )


def with_sentence_vectors(
    df: DataFrame,
    vectors_df: DataFrame,
    width: int,
    max_broadcast_bytes: int = vocabulary.MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add `vector`, the mean of the L2-normalised vectors of each text's in-vocabulary words.

    Also adds the total and in-vocabulary token counts as `words` and `known_words`.
    """
    df = df.withColumn("tokens", words("txt"))
    if vocabulary.fits_in_broadcast(vectors_df, 4 * width, max_broadcast_bytes):
        df = df.withColumn("sentence", _embed_sentences_by_broadcast(vectors_df, width))
    else:
        df = vocabulary.aggregate_per_text(
            df, lambda tokens_df: _embed_sentences_by_join(tokens_df, vectors_df)
        )
    zero_vector = array_repeat(lit(0.0).cast("float"), width)
    output_cols = {
        "words": size("tokens"),
        "known_words": coalesce("sentence.known_words", lit(0)),
        "vector": coalesce("sentence.vector", zero_vector),
    }
    return df.withColumns(output_cols).drop("tokens", "sentence")


def _embed_sentences_by_broadcast(vectors_df: DataFrame, width: int) -> Column:
    table = vectors_df.select("word", "vector").toArrow().sort_by("word")
    matrix = to_matrix(table["vector"].combine_chunks(), width, np.float32)
    if len(matrix) != table.num_rows:
        raise ValueError(f"the word vectors don't have {width} values each")
    word_indices = {word: index for index, word in enumerate(table["word"].to_pylist())}
    broadcast_vectors = vectors_df.sparkSession.sparkContext.broadcast(
        (word_indices, matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
    )

    @arrow_udf("known_words int, vector array<float>")
    def embed_sentences(tokens: pa.Array) -> pa.Array:
        word_to_id, unit_vectors = broadcast_vectors.value
        offsets, token_ids = vocabulary.lookup_token_ids(tokens, word_to_id, -1)
        row_indices = (
            np.searchsorted(offsets, np.flatnonzero(token_ids >= 0), "right") - 1
        )
        token_ids = token_ids[token_ids >= 0]
        means = np.zeros((len(tokens), width))
        for start in range(0, len(token_ids), WORDS_PER_SUM):
            rows, row_offsets = np.unique(
                row_indices[start : start + WORDS_PER_SUM], return_index=True
            )
            chunk = unit_vectors[token_ids[start : start + WORDS_PER_SUM]]
            means[rows] += np.add.reduceat(chunk, row_offsets, dtype=np.float64)
        known_counts = np.bincount(row_indices, minlength=len(tokens)).astype(np.int32)
        means = (means / known_counts.clip(1)[:, None]).astype(np.float32)
        return pa.StructArray.from_arrays(
            [known_counts, to_arrow(means)], ["known_words", "vector"]
        )

    return embed_sentences("tokens")


def _embed_sentences_by_join(tokens_df: DataFrame, vectors_df: DataFrame) -> DataFrame:
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    unit_vectors_df = compute_once(vectors_df, norm.alias("length")).select(
        "word",
        transform("vector", lambda x: (x / col("length")).cast("float")).alias("unit"),
    )
    mean = vector_to_array(Summarizer.mean(array_to_vector(col("unit"))), "float32")
    sentence = struct(count("*").cast("int").alias("known_words"), mean.alias("vector"))
    matched_df = skew_join(tokens_df, unit_vectors_df, ["word"])
    return matched_df.groupBy("_text").agg(sentence.alias("sentence"))
