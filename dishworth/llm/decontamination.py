"""Benchmark contamination detection using only built-in DataFrame functions.

A benchmark item has leaked into a document if the document contains a given fraction of the item's
word shingles. Even then, the Jaccard similarity between a short item and a long document is tiny,
so their signatures can't be compared directly. Instead, the item's MinHash values are looked up
among the document's low hash values (containment MinHash; Koslicki and Zabeti, 2019), with items
partitioned by size (Zhu et al., 2016):

- Signatures in a partition have more MinHash values than the number of shingles its largest item
  can be missing and still meet the threshold. There are no false negatives at any document length.
- Each partition has a hash ceiling, its largest MinHash value. A document's sketch contains its
  hashes up to the highest ceiling of the partitions whose minimum length it meets.

Candidate pairs are then verified against the exact shingles.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    arrays_zip,
    ceil,
    col,
    concat_ws,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from dishworth.functions.binding import let
from dishworth.llm.sieve import bloom_filtered_join
from dishworth.llm.tables import attach_findings, row_key
from dishworth.operators.evaluation import compute_once, make_unique_column_name
from dishworth.operators.skew import skew_join
from dishworth.storage.workspace import Materializer, scratch

# Maximum size ratio between items in the same partition.
PARTITION_RATIO = 1.25
# Extra MinHash values per signature, so that a single common phrase doesn't produce a candidate.
SPARE_MINIMA = 2
# Shingles shared by more items than this (e.g. instructions) are used in signatures only if needed.
MAX_SHARING_ITEMS = 8


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
) -> DataFrame:
    """Add a `leaks` column with the `item_id` and `containment` of each leaked benchmark item.

    `benchmark` must have `item_id` and `text`. Words are lowercased runs of letters and digits.
    Containment is the fraction of an item's distinct shingles found anywhere in the document.
    A text with fewer than `shingle_words` words is a single shingle, so such an item only matches
    an entire document. Null texts and texts with no words never match. Duplicate items count once,
    and ids on either side may be null.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    min_containment = lit(Decimal(str(threshold)))
    with scratch(docs.sparkSession) as checkpoint:
        items = benchmark.select("item_id", _words("text").alias("words")).distinct()
        items = checkpoint(items.withColumn("item", monotonically_increasing_id()))
        index = checkpoint(
            _build_signature_index(items, min_containment, shingle_words, checkpoint)
        )
        candidates = skew_join(
            _find_candidate_pairs(docs, index, shingle_words, checkpoint),
            items,
            ["item"],
        )
        docs_with_candidates = attach_findings(
            docs, candidates.select("row", "item_id", "words"), "leaks"
        )

    def verify_candidates(doc_shingles: Column) -> Column:
        def measure_overlap(item: Column) -> Column:
            item_shingles = array_distinct(_shingle_texts(item["words"], shingle_words))
            return struct(
                item["item_id"].alias("item_id"),
                array_size(array_intersect(item_shingles, doc_shingles)).alias("held"),
                array_size(item_shingles).alias("size"),
            )

        leaks = F.filter(
            transform("leaks", measure_overlap),
            lambda x: x["held"] >= min_containment * x["size"],
        )
        return transform(leaks, _to_leak_struct)

    shingles = let(_words("text"), lambda words: _shingle_texts(words, shingle_words))
    leaks = when(array_size("leaks") > 0, let(shingles, verify_candidates)).otherwise(
        array()
    )
    return docs_with_candidates.withColumn("leaks", leaks)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
) -> DataFrame:
    """Drop the rows flagged by `find_leaks` and return the rest unchanged."""
    struct_col = make_unique_column_name(docs, "_whole")
    packed = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias(struct_col)
    )
    clean_docs = find_leaks(packed, benchmark, threshold, shingle_words).filter(
        "size(leaks) = 0"
    )
    return clean_docs.select("text", f"{struct_col}.*").to(docs.schema)


def _to_leak_struct(measured: Column) -> Column:
    containment = measured["held"] / measured["size"]
    return struct(
        measured["item_id"].alias("item_id"), containment.alias("containment")
    )


def _words(text_col: str) -> Column:
    return regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingles(words: Column, width: int) -> Column:
    """Return word shingles as structs. Short texts give one null-padded shingle; hashing skips nulls."""
    count = greatest(array_size(words) - width + 1, lit(1))
    return arrays_zip(
        *[F.slice(words, i + 1, count).alias(str(i)) for i in range(width)]
    )


def _shingle_texts(words: Column, width: int) -> Column:
    def join_words(shingle: Column) -> Column:
        return concat_ws(" ", *[shingle[str(i)] for i in range(width)])

    return transform(_shingles(words, width), join_words)


def _build_signature_index(
    items: DataFrame, threshold: Column, width: int, checkpoint: Materializer
) -> DataFrame:
    """Return one row per item and MinHash value, with the number of hits a candidate needs."""
    hashes = transform(
        _shingles(col("words"), width), lambda shingle: xxhash64(shingle)
    )
    entries = items.select("item", array_distinct(hashes).alias("hashes")).select(
        "item", array_size("hashes").alias("size"), explode("hashes").alias("hash")
    )
    frequent_hashes = (
        entries.groupBy("hash").count().filter(col("count") > MAX_SHARING_ITEMS)
    )
    entries = skew_join(entries, checkpoint(frequent_hashes), ["hash"], "left")

    def max_missing(size: Column) -> Column:
        return size - ceil(threshold * size)

    size = col("size")
    partition = ceil(log(PARTITION_RATIO, size))
    max_item_size = ceil(F.pow(lit(PARTITION_RATIO), partition))
    signature_length = least(max_missing(max_item_size) + 1 + SPARE_MINIMA, size)
    rank = row_number().over(Window.partitionBy("item").orderBy("count", "hash"))
    return (
        entries.withColumn("rank", rank)
        .filter(col("rank") <= signature_length)
        .select(
            "hash",
            "item",
            (signature_length - max_missing(size)).cast("int").alias("min_hits"),
            partition.alias("partition"),
            (size - max_missing(size)).cast("int").alias("min_words"),
        )
    )


def _find_candidate_pairs(
    docs: DataFrame, index: DataFrame, width: int, checkpoint: Materializer
) -> DataFrame:
    """Return (`row`, `item`) pairs where the document has enough of the item's MinHash values."""
    # Safe to collect: item sizes grow geometrically across partitions, so there are fewer than 100.
    partitions = (
        index.groupBy("partition").agg(F.min("min_words"), F.max("hash")).collect()
    )
    ceilings = [
        when(array_size("words") >= min_words, max_hash)
        for _, min_words, max_hash in partitions
    ]
    null_hash = lit(None).cast("bigint")
    tokenized = compute_once(
        docs.select(row_key().alias("row"), "text"), _words("text").alias("words")
    )
    tokenized = tokenized.withColumn(
        "ceiling", greatest(null_hash, null_hash, *ceilings)
    )
    shingles = tokenized.select(
        "row", "ceiling", explode(_shingles(col("words"), width))
    )
    hashed = shingles.withColumn("hash", xxhash64("col"))
    sketches = hashed.filter("hash <= ceiling").select("row", "hash")

    minhashes = index.select("hash", "item", "min_hits")
    hits = bloom_filtered_join(sketches, minhashes, ["hash"])
    hit_counts = hits.groupBy("row", "item", "min_hits").agg(
        count_distinct("hash").alias("hits")
    )
    return checkpoint(hit_counts.filter("hits >= min_hits").select("row", "item"))
