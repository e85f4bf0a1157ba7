"""Jobs that run each corpus operator on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    sort_array,
    transform,
    zeroifnull,
)

from dishworth.llm import (
    decontamination,
    language,
    licenses,
    pieces,
    pii,
    secrets,
    sharding,
)
from dishworth.llm.near_duplicates import near_duplicate_components
from dishworth.llm.tables import read_table

# Anyone can recompute surrogates generated with this key. Use a secret key for real data.
DEMO_KEY = "for trials only"


def benchmark_leaks(
    spark: SparkSession, data_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Report each document's contamination flag, maximum containment and leaked benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark, threshold).select(
        "doc_id",
        (array_size("leaks") > 0).alias("contaminated"),
        zeroifnull(array_max("leaks.containment")).alias("containment"),
        _join_with_commas(col("leaks.item_id").cast("array<string>")).alias(
            "leaked_items"
        ),
    )


def surrogate_texts(
    spark: SparkSession, data_dir: str, key: str = DEMO_KEY
) -> DataFrame:
    """Replace PII in each document with surrogates and summarize the replaced entities."""
    return pii.pseudonymize(read_table(spark, data_dir, "documents"), key).select(
        "doc_id",
        "text",
        array_size("entities").cast("bigint").alias("n_entities"),
        _join_with_commas(sort_array(array_distinct("entities.kind"))).alias(
            "entity_kinds"
        ),
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = 16
) -> DataFrame:
    """Assign each document to a shard and slot.

    The sharding strategy (`law`) balances shards by bytes. Changing the shard count requires a new
    plan, so `grown_shard` (the document's shard if one more were added) is always null.
    """
    plan = sharding.plan_shards(read_table(spark, data_dir, "documents"), shards=shards)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return plan.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def license_labels(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Label each document by the license phrases (the base labels) and notices it contains.

    `score` is the highest containment of any matched notice, or 0 if there is none.
    """

    def merge_labels(*array_cols: str) -> Column:
        return _join_with_commas(sort_array(array_distinct(concat(*array_cols))))

    docs = read_table(spark, data_dir, "documents")
    return licenses.scan_licenses(docs, threshold=threshold).select(
        "doc_id",
        "n_words",
        array_size("phrases").cast("bigint").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        merge_labels("phrases.label").alias("base_labels"),
        merge_labels("phrases.label", "notices.label").alias("labels"),
        zeroifnull(array_max("notices.containment")).alias("score"),
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and decode them as a round-trip check."""
    docs = read_table(spark, data_dir, "documents")
    encoded = pieces.encode_documents(docs, pieces.load_transducer(spark, model_path))
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", coalesce(held_out, lit(False)))
    model = language.fit_languages(docs.filter("NOT held_out"))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.75
) -> DataFrame:
    """Group near-duplicates into connected components and flag the document to keep in each."""
    return near_duplicate_components(
        read_table(spark, data_dir, "documents"), threshold
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts by kind and verdict."""

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def format_spans(spans: Column | str) -> Column:
        return _join_with_commas(
            transform(spans, lambda x: concat_ws(":", x.kind, x.start, x.end))
        )

    def count_by(field: str, *values: str) -> list[Column]:
        return [
            array_size(filter_secrets(field, x)).cast("bigint").alias(f"n_{x}")
            for x in values
        ]

    return secrets.scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *count_by("kind", *secrets.BASE_PATTERNS),
        sha2(format_spans(filter_secrets("kind", *secrets.BASE_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
        *count_by("verdict", "live", "example", "placeholder"),
    )


def _join_with_commas(values: Column) -> Column:
    return array_join(values, ",")
