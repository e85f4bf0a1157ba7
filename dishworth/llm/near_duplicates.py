"""Near-duplicate removal using b-bit MinHash (Li and König, 2010)."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, max_by, struct

from dishworth.llm.banding import Sketcher, cluster_by_similarity
from dishworth.llm.sieve import bloom_filtered_join
from dishworth.operators.evaluation import make_unique_column_name
from dishworth.storage.workspace import materialize


@dataclass(frozen=True)
class BBitMinHash(Sketcher):
    """MinHash signatures (64 bytes by default) that store only the lowest `bits` of each value.

    With the default 51 bands, the false negative rate at similarity 0.75 is about 1 in a million.
    """

    permutations: int = 256
    band_rows: int = 5
    bits: int = 2

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.permutations % 64 or not 1 <= self.bits <= 32:
            raise ValueError(
                "permutations must be a multiple of 64, and bits from 1 to 32"
            )

    @property
    def chance_agreement(self) -> float:
        """The probability that two different MinHash values collide in their stored bits."""
        return 0.5**self.bits

    def pack(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack MinHash values into bit planes, least significant bit first."""
        planes = [
            np.packbits((minhashes >> bit) & 1, axis=1) for bit in range(self.bits)
        ]
        return np.concatenate(planes, axis=1)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        planes = (left ^ right).view(np.uint64).reshape(len(left), self.bits, -1)
        mismatches = np.bitwise_count(np.bitwise_or.reduce(planes, axis=1)).sum(axis=1)
        match_rate = 1 - mismatches / self.permutations
        return (match_rate - self.chance_agreement) / (1 - self.chance_agreement)

    def standard_error(self, similarity: float) -> float:
        match_rate = similarity + (1 - similarity) * self.chance_agreement
        match_rate_stderr = math.sqrt(match_rate * (1 - match_rate) / self.permutations)
        return match_rate_stderr / (1 - self.chance_agreement)


def near_duplicate_components(
    docs: DataFrame, threshold: float = 0.75, sketcher: BBitMinHash = BBitMinHash()
) -> DataFrame:
    """Return only `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    Words are split on ASCII whitespace and ASCII-lowercased. Each document is represented by its
    distinct shingles; a text shorter than the shingle width is a single shingle. Documents with a
    Jaccard similarity of at least `threshold` are linked. `component_id` is the smallest id in the
    connected component, and the document with that id is marked `kept`.

    Rows with a null or blank text or a null id are never linked and always kept. Rows with the same
    id are treated as copies of one document. Texts are never truncated.
    """
    components = cluster_by_similarity(docs, sketcher, threshold)
    return components.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, sketcher: BBitMinHash = BBitMinHash()
) -> DataFrame:
    """Return the documents that `near_duplicate_components` keeps, with all columns unchanged.

    Rows that share a kept id are deduplicated to the one whose text sorts last.
    """
    components = near_duplicate_components(docs, threshold, sketcher).filter(
        "doc_id IS NOT NULL"
    )
    id_stats = components.groupBy("doc_id").agg(
        bool_or("kept").alias("kept"), count("*").alias("n")
    )
    affected_ids = materialize(id_stats.filter("NOT kept OR n > 1").drop("n"))
    unique_docs = bloom_filtered_join(
        docs, affected_ids.drop("kept"), ["doc_id"], "anti"
    ).to(docs.schema)
    duplicate_ids = affected_ids.filter("kept").drop("kept")
    if duplicate_ids.isEmpty():
        return unique_docs
    row_col = make_unique_column_name(docs, "_row")
    packed = docs.select("doc_id", struct("*").alias(row_col))
    duplicates = bloom_filtered_join(packed, duplicate_ids, ["doc_id"], "semi")
    deduplicated = duplicates.groupBy("doc_id").agg(
        max_by(row_col, struct(f"{row_col}.text")).alias(row_col)
    )
    return unique_docs.union(deduplicated.select(f"{row_col}.*"))
