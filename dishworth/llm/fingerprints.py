"""MinHash fingerprints: compact, storable signatures for comparing texts (Broder, 1997)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    length,
    lit,
    sequence,
    size,
    substring,
    transform,
    zip_with,
)

from dishworth.functions.binding import let
from dishworth.llm import shingles
from dishworth.llm.arrays import map_texts, to_binaries
from dishworth.llm.banding import Sketcher, cluster_by_similarity

MINHASH_VALUE_BYTES = 4


@dataclass(frozen=True)
class MinHash(Sketcher):
    """MinHash signatures that store all 32 bits of each value.

    With the default 32 bands, the false negative rate at similarity 0.75 is about 1 in 200,000.
    """

    permutations: int = 128
    band_rows: int = 4

    def pack(self, minhashes: np.ndarray) -> np.ndarray:
        return minhashes.astype(">u4").view(np.uint8)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.view(np.uint32) == right.view(np.uint32)).mean(axis=1)

    def standard_error(self, similarity: float) -> float:
        return math.sqrt(similarity * (1 - similarity) / self.permutations)


def fingerprint(text: Column | str, sketcher: MinHash = MinHash()) -> Column:
    """Compute a fixed-size binary fingerprint of the full text.

    The fingerprint depends only on the set of word shingles, so it ignores whitespace differences
    and ASCII case. A text shorter than the shingle width is a single shingle. Null, empty and blank
    texts all have the same fingerprint.
    """

    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingle_sets = shingles.shingle_sets(texts, sketcher.shingle_words)
        minhashes = shingles.compute_minhashes(
            *shingle_sets, sketcher.permutations, sketcher.seed
        )
        return to_binaries(sketcher.pack(minhashes))

    return map_texts(text, compute_signatures, "binary")


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity as the fraction of matching values in two fingerprints."""

    def unpack(packed: Column) -> Column:
        starts = sequence(lit(1), length(packed), lit(MINHASH_VALUE_BYTES))
        return transform(
            starts, lambda start: substring(packed, start, MINHASH_VALUE_BYTES)
        )

    matches = zip_with(let(left, unpack), let(right, unpack), lambda a, b: a == b)
    return let(matches, lambda flags: size(array_remove(flags, False)) / size(flags))


def cluster_by_fingerprint(
    docs: DataFrame, threshold: float = 0.75, sketcher: MinHash = MinHash()
) -> DataFrame:
    """Return only `doc_id` and `class_id` (the smallest id in its cluster) for each row.

    Candidate pairs come from a join on LSH bands and are linked if their exact Jaccard similarity
    is at least `threshold`. A row with no words or a null id forms a singleton cluster. Rows with
    the same id are treated as copies of one document.
    """
    clusters = cluster_by_similarity(docs, sketcher, threshold)
    return clusters.select("doc_id", col("component_id").alias("class_id"))
