"""Menu text jobs: chunking, tokenization, word vectors and text embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower, posexplode

from dishworth.functions import text
from dishworth.models import vocabulary
from dishworth.models.encoders import HashedWordCounts, TextEncoder, encode_texts
from dishworth.models.word_vectors import (
    WordVectorSettings,
    fit_and_save_word_vectors,
    with_sentence_vectors,
)
from dishworth.operators.evaluation import repartition_if_small
from dishworth.operators.splitting import TRAIN, in_split
from dishworth.sources.inputs import read_input
from dishworth.storage.tables import StoredTable
from dishworth.storage.workspace import resolve_output_folder


def _read_dataset_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_input(spark, data_dir, "dataset_rows").select("item_id", "split", "txt")
    )


def chunk_long_descriptions(
    spark: SparkSession, data_dir: str, size: int = 4096
) -> DataFrame:
    """Split each description into consecutive chunks, for consumers with a length limit."""
    items = read_input(spark, data_dir, "menu_items").select(
        "file_path", "menu_row", "description"
    )
    chunks = posexplode(text.pieces("description", size)).alias("piece_no", "piece")
    return (
        items.dropna(subset=["description"])
        .distinct()
        .select("file_path", "menu_row", chunks)
    )


def tokenize_texts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_count: int = 5,
) -> DataFrame:
    """Split each text into lowercase tokens and map them to ids from a train-split vocabulary."""
    output = resolve_output_folder(spark, output_dir, "tokens")
    texts = _read_dataset_texts(spark, data_dir)
    tokens = text.words(lower("txt"))
    word_counts = vocabulary.count_words(
        texts.filter(in_split(TRAIN)), tokens, min_count
    )
    vocab_table = StoredTable(spark, f"{output}/vocabulary").write(
        vocabulary.build_vocabulary(word_counts)
    )
    return vocabulary.with_word_ids(
        texts.withColumn("tokens", tokens).drop("txt"), vocab_table.read()
    )


def train_word_vectors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: WordVectorSettings = WordVectorSettings(),
    vectors_path: str | None = None,
) -> DataFrame:
    """Fit word vectors on the train split and save them, or load those saved at `vectors_path`."""
    if vectors_path:
        return StoredTable(spark, vectors_path).read()
    output = resolve_output_folder(spark, output_dir, "word-vectors")
    dataset = read_input(spark, data_dir, "dataset_rows")
    return fit_and_save_word_vectors(dataset, f"{output}/word_vectors", settings)


def embed_sentences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: WordVectorSettings = WordVectorSettings(),
    vectors_path: str | None = None,
) -> DataFrame:
    """Embed each text as the mean unit vector of its in-vocabulary words, fit on the train split."""
    word_vectors = train_word_vectors(
        spark, data_dir, output_dir, settings, vectors_path
    )
    texts = _read_dataset_texts(spark, data_dir)
    return with_sentence_vectors(texts, word_vectors, settings.width).drop("txt")


def encode_texts_in_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    encoder: TextEncoder = HashedWordCounts(),
    batch_size: int = 1024,
) -> DataFrame:
    """Apply a text encoder to the whole dataset in batches, and store the vectors by split."""
    output = resolve_output_folder(spark, output_dir, "text-vectors")
    vector = encode_texts("txt", encoder, batch_size).alias("vector")
    encoded = _read_dataset_texts(spark, data_dir).select("item_id", "split", vector)
    table = StoredTable(
        spark, f"{output}/text_vectors", ["split"], compression="snappy"
    )
    return table.write(encoded, rebalance=False).read()
