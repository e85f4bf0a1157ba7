"""Synthetic test documents and pure Python reference implementations of the operators."""

import random
import re
import string
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from dishworth.llm.tables import SCHEMAS
from dishworth.operators.batches import create_local_dataframe

# Column names that operators use internally, and names that need quoting.
CLASHING_NAMES = """
    row hash kind value start end size words group node root item shard slot score count n kept
    component_id leaks secrets entities token_ids lang_pred _row _edits _verdict _computed _salt0
    _whole _leaks_row a.b
""".split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def documents(spark, rows) -> DataFrame:
    """Create a documents DataFrame from texts or `(id, text[, language[, source]])` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    rows_with_defaults = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in rows_with_defaults
    ]
    return create_local_dataframe(spark, rows_with_length, SCHEMAS["documents"])


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [lit("own").alias(name) for name in CLASHING_NAMES]
    return df.select(
        *extra_columns[:3],
        "*",
        *extra_columns[3:],
        create_map(lit(1), lit(2)).alias("tags"),
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def get_shingles(words: list[str]) -> set[tuple]:
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def shingle_set(text: str | None) -> set[tuple]:
    return get_shingles(re.findall(r"[^ \t-\r]+", ascii_lower(text)))


def find_connected_components(nodes, edges) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted([find_root(src), find_root(dst)])
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def find_components_brute_force(texts: dict[int, str | None]) -> dict[int, int]:
    shingle_sets = {doc_id: shingle_set(text) for doc_id, text in texts.items()}
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * len(a & b) >= 75 * len(a | b)
    ]
    return find_connected_components(shingle_sets, edges)
