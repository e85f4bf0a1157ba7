"""Prune LSH buckets inflated by shared boilerplate without losing any matching pairs.

These buckets grow with the corpus, yet few of their members are similar. Sort each member's
shingles by descending frequency, and define its suffix as everything after the first
ceil(threshold * size) - 1. Two similar sets overlap too much for their intersection to fit before
either suffix, so their rarest common shingle is in both suffixes. This is prefix filtering with
the order reversed (Chaudhuri, Ganti and Kaushik, 2006).

A member whose suffix contains only rare shingles can be removed from the bucket, because the small
groups keyed by those shingles cover all its matches. Only members that consist almost entirely of
frequent shingles are retained.
"""

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_size, col, desc, explode_outer, lit, row_number

from dishworth.llm import shingles
from dishworth.llm.arrays import map_texts, to_lists
from dishworth.llm.sieve import bloom_filtered_join
from dishworth.operators.skew import skew_join
from dishworth.storage.workspace import Materializer, scratch

# A shingle is rare if it occurs in at most this many members, which are then compared in one task.
RARE_MEMBERS = 256


def thin_out(
    members: DataFrame,
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    keep: Materializer,
) -> DataFrame:
    """Return pruned rows of `group`, `node` and `blocks` where similar members still share a group.

    Each `node` is a `doc_id` in `docs`.
    """
    with scratch(docs.sparkSession) as checkpoint_temp:
        doc_ids = checkpoint_temp(
            members.select(col("node").alias("doc_id")).distinct()
        )
        texts = bloom_filtered_join(docs, doc_ids, ["doc_id"], "semi")
        suffixes = _shared_suffix_shingles(
            checkpoint_temp(_explode_shingles(texts, shingle_words)),
            threshold,
            checkpoint_temp,
        )
        retained_nodes = checkpoint_temp(
            suffixes.filter("NOT is_rare").select("node").distinct()
        )
        retained_members = members.join(retained_nodes, "node", "semi")

        rare_groups = suffixes.filter("is_rare").select(
            "group", "node", lit(1).alias("blocks")
        )
        # Retained nodes are compared in their buckets, so only keep rare groups with a pruned node.
        required_groups = (
            rare_groups.join(retained_nodes, "node", "anti").select("group").distinct()
        )
        return keep(
            retained_members.unionByName(
                rare_groups.join(required_groups, "group", "semi")
            )
        )


def _explode_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Return one row per `node` and shingle, with the shingle hash as `group` and set `size`."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingles.shingle_sets(texts, width)
        return to_lists(hashes.view(np.int64), offsets)

    sets = docs.select(
        "doc_id", map_texts("text", hash_shingles, "array<bigint>").alias("set")
    )
    node_shingles = sets.select("doc_id", array_size("set"), explode_outer("set"))
    return node_shingles.toDF("node", "size", "group").distinct()


def _shared_suffix_shingles(
    node_shingles: DataFrame, threshold: float, keep: Materializer
) -> DataFrame:
    """Return the shingles in each node's suffix that also occur in another node."""
    shared_counts = keep(node_shingles.groupBy("group").count().filter("count > 1"))
    rank = row_number().over(Window.partitionBy("node").orderBy(desc("count"), "group"))
    ranked = skew_join(
        node_shingles, shared_counts, ["group"], left_is_bulky=True
    ).withColumn("rank", rank)
    suffixes = ranked.filter(col("rank") >= lit(Decimal(str(threshold))) * col("size"))
    return keep(
        suffixes.select(
            "group", "node", (col("count") <= RARE_MEMBERS).alias("is_rare")
        )
    )
