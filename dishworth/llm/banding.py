"""Cluster near-duplicate documents using LSH banding over any MinHash signature scheme.

1. Sketch every text in a single scan, and deduplicate identical shingle sets into one node.
2. Treat nodes that share an LSH band as candidates. Group those whose estimated similarity is
   near or above the threshold into connected components. Prune buckets and components that are
   oversized due to boilerplate with an exact filter.
3. Re-read only the texts in candidate components, and verify matches on their full shingle sets.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode_outer,
    first,
    greatest,
    least,
    lit,
    when,
)

from dishworth.llm import crowds, shingles
from dishworth.llm.arrays import flatten_bytes, map_texts, mix64, to_binaries
from dishworth.llm.components import Matcher, components_within_groups
from dishworth.llm.sieve import bloom_filtered_join
from dishworth.operators.batches import to_arrow
from dishworth.operators.skew import skew_join
from dishworth.storage.workspace import Materializer, materialize, scratch

# Number of blocks for a large bucket or component; more would only replicate its members across
# more block pairs. Extra blocks are added as needed to meet the per-block node and payload limits.
DEFAULT_BLOCKS = 32
MIN_BLOCK_NODES, MAX_BLOCK_NODES = 64, 2048
MAX_BLOCK_BYTES = 8 << 20
# Above this bucket size, pairwise comparison costs more than reading the texts to prune members.
CROWDED_NODES = 8192
# A candidate is dropped only if its estimate is this many standard errors below the threshold.
MARGIN_STD_ERRORS = 5


@dataclass(frozen=True)
class Sketcher(ABC):
    """Base class defining how MinHash values, LSH bands and signatures are computed from text.

    Texts of similarity s share no band with probability (1 - s^band_rows)^bands, where there are
    permutations // band_rows bands.
    """

    permutations: int
    band_rows: int
    shingle_words: int = 5
    seed: int = 1

    def __post_init__(self) -> None:
        if not 1 <= self.band_rows <= self.permutations or self.shingle_words < 1:
            raise ValueError(
                "a band needs 1 to `permutations` rows, and a shingle a word"
            )

    @abstractmethod
    def pack(self, minhashes: np.ndarray) -> np.ndarray:
        """Encode each row of MinHash values as a row of signature bytes."""

    @abstractmethod
    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity for each pair of signatures."""

    @abstractmethod
    def standard_error(self, similarity: float) -> float:
        """Return the standard error of the estimate at the given true similarity."""


def cluster_by_similarity(
    docs: DataFrame, sketcher: Sketcher, threshold: float
) -> DataFrame:
    """Cluster documents, returning `doc_id`, `n_shingles` and `component_id` for each row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least `threshold`.
    `component_id` is the smallest id in the connected component. A document with no words or a
    null id is never linked, and its `component_id` is its own id.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    docs = docs.select(col("doc_id").cast("bigint"), "text")
    with scratch(docs.sparkSession) as persist:
        doc_digests, nodes = _sketch(docs, sketcher, persist)
        candidate_components = _connect_candidates(
            docs, nodes, sketcher, threshold, persist
        )

        candidates = persist(
            candidate_components.join(nodes.drop("bands", "digest"), "node")
        )
        shingle_sets = persist(
            _build_shingle_sets(docs, candidates, sketcher.shingle_words)
        )
        matcher = _exact_matcher(_approximate_matcher(sketcher, threshold), threshold)
        roots = components_within_groups(
            _group_by_component(candidates, persist), shingle_sets, matcher, persist
        )

        digest_roots = nodes.join(roots, "node", "left").select(
            "digest", coalesce("root", "node").alias("root")
        )
        labelled = skew_join(doc_digests, persist(digest_roots), ["digest"], "left")
        component_id = coalesce("root", "doc_id").alias("component_id")
        return materialize(labelled.select("doc_id", "n_shingles", component_id))


def _sketch(
    docs: DataFrame, sketcher: Sketcher, persist: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return each row's shingle set digest, and one node per digest with bands and signature."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingles.shingle_sets(texts, sketcher.shingle_words)
        minhashes = shingles.compute_minhashes(
            hashes, offsets, sketcher.permutations, sketcher.seed
        )
        hash_sums = [
            shingles.sum_lists(values, offsets) for values in (hashes, mix64(hashes))
        ]
        fields = {
            "n_shingles": pa.array(np.diff(offsets)),
            "digest": to_binaries(np.column_stack(hash_sums)),
            "signature": to_binaries(sketcher.pack(minhashes)),
            "bands": to_arrow(shingles.band_keys(minhashes, sketcher.band_rows)),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    schema = "n_shingles bigint, digest binary, signature binary, bands array<bigint>"
    sketches = docs.select(
        "doc_id", map_texts("text", sketch_batch, schema).alias("sketch")
    )
    can_link = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    with scratch(docs.sparkSession) as persist_temp:
        sketches = persist_temp(sketches.select("doc_id", "sketch.*"))
        digest = when(can_link, col("digest")).alias("digest")
        sketch_aggs = [
            first(name).alias(name) for name in ("n_shingles", "signature", "bands")
        ]
        nodes = sketches.filter(can_link).groupBy("digest")
        nodes = nodes.agg(F.min("doc_id").alias("node"), *sketch_aggs)
        return persist(sketches.select("doc_id", "n_shingles", digest)), persist(nodes)


def _connect_candidates(
    docs: DataFrame,
    nodes: DataFrame,
    sketcher: Sketcher,
    threshold: float,
    persist: Materializer,
) -> DataFrame:
    """Return each `node` that has a candidate match, with the `root` of its component."""

    def find_components(members: DataFrame) -> DataFrame:
        matcher = _approximate_matcher(sketcher, threshold)
        signatures = nodes.select("node", "signature")
        return components_within_groups(members, signatures, matcher, persist)

    def prune(members: DataFrame) -> DataFrame:
        return crowds.thin_out(
            members, docs, sketcher.shingle_words, threshold, persist
        )

    bands = nodes.select(explode_outer("bands").alias("group"), "node")
    buckets, oversized = _split_by_group_size(bands, persist)
    components = find_components(
        buckets if oversized.isEmpty() else buckets.unionByName(prune(oversized))
    )

    # Overestimated similarities can chain many regular buckets into one oversized component.
    regular, oversized = _split_by_group_size(components.toDF("node", "group"), persist)
    if oversized.isEmpty():
        return components
    return find_components(prune(oversized)).union(regular.select("node", "group"))


def _split_by_group_size(
    memberships: DataFrame, persist: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the members of regular and oversized groups separately, dropping singleton groups."""
    sizes = memberships.groupBy("group").count().filter("count > 1")
    is_oversized = (col("count") > CROWDED_NODES).alias("is_crowded")
    group_stats = persist(
        sizes.select("group", _blocks(col("count"), lit(0)), is_oversized)
    )
    members = persist(
        skew_join(memberships, group_stats, ["group"], left_is_bulky=True)
    )
    regular = members.filter("NOT is_crowded")
    oversized = members.filter("is_crowded")
    return regular.drop("is_crowded"), oversized.drop("is_crowded")


def _group_by_component(candidates: DataFrame, persist: Materializer) -> DataFrame:
    block_counts = candidates.groupBy("root").agg(
        _blocks(count("*"), 8 * F.sum("n_shingles"))
    )
    members = skew_join(
        candidates.select("root", "node"), persist(block_counts), ["root"]
    )
    return members.withColumnRenamed("root", "group")


def _blocks(nodes: Column, payload_bytes: Column) -> Column:
    base_blocks = least(nodes / MIN_BLOCK_NODES, lit(DEFAULT_BLOCKS))
    num_blocks = greatest(
        base_blocks, nodes / MAX_BLOCK_NODES, payload_bytes / MAX_BLOCK_BYTES
    )
    return ceil(num_blocks).alias("blocks")


def _build_shingle_sets(docs: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    def encode_shingles(texts: pa.Array) -> pa.Array:
        return to_binaries(*shingles.shingle_sets(texts, width))

    candidates = nodes.select(col("node").alias("doc_id"), "signature")
    texts = bloom_filtered_join(docs, candidates, ["doc_id"])
    shingle_set = map_texts("text", encode_shingles, "binary").alias("shingles")
    return texts.select(
        col("doc_id").alias("node"), "signature", shingle_set
    ).distinct()


def _approximate_matcher(sketcher: Sketcher, threshold: float) -> Matcher:
    cutoff = threshold - MARGIN_STD_ERRORS * sketcher.standard_error(threshold)

    def build_predicate(batch: pa.RecordBatch):
        signatures = flatten_bytes(batch["signature"])[0].reshape(len(batch), -1)
        return (
            lambda left, right: sketcher.estimate(signatures[left], signatures[right])
            >= cutoff
        )

    return build_predicate


def _exact_matcher(prefilter: Matcher, threshold: float) -> Matcher:
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()

    def build_predicate(batch: pa.RecordBatch):
        is_candidate = prefilter(batch)
        data, offsets = flatten_bytes(batch["shingles"])
        sets = np.split(data.view(np.uint64), offsets[1:-1] // 8)

        def is_similar(i: int, j: int) -> bool:
            overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            return denominator * overlap >= numerator * (
                len(sets[i]) + len(sets[j]) - overlap
            )

        def match_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = is_candidate(left, right)
            indices = np.flatnonzero(mask)
            mask[indices] = list(
                map(is_similar, left[indices].tolist(), right[indices].tolist())
            )
            return mask

        return match_pairs

    return build_predicate
