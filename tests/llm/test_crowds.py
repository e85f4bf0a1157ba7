from collections import Counter, defaultdict
from itertools import combinations

import pytest

from dishworth.llm import banding, crowds
from dishworth.llm.near_duplicates import near_duplicate_components
from dishworth.operators.batches import create_local_dataframe
from dishworth.storage.workspace import materialize
from tests.llm import corpus
from tests.llm.corpus import documents, apply_random_edits, generate_text

BOILERPLATE = generate_text(1, 60)
BOILERPLATE_PAGES = [
    f"{BOILERPLATE} {generate_text(seed, 30 + seed % 20)}" for seed in range(100, 220)
]
NEAR_DUPLICATE_PAGES = [
    apply_random_edits(page, seed, 1 + seed % 3)
    for seed, page in enumerate(BOILERPLATE_PAGES[:40])
]
# Mostly boilerplate pages, and a near-duplicate chain from them at exactly 0.75 Jaccard similarity.
MOSTLY_BOILERPLATE_PAGES = [
    f"{BOILERPLATE} {generate_text(seed, seed % 12)}" for seed in range(300, 324)
]
NEAR_DUPLICATE_CHAIN = [
    " ".join([BOILERPLATE, *generate_text(2, 72).split()[:num_words]])
    for num_words in (16, 40, 72)
]
TEXTS = (
    BOILERPLATE_PAGES
    + NEAR_DUPLICATE_PAGES
    + MOSTLY_BOILERPLATE_PAGES
    + NEAR_DUPLICATE_CHAIN
)


@pytest.fixture(autouse=True)
def few_are_rare(monkeypatch):
    monkeypatch.setattr(crowds, "RARE_MEMBERS", 4)


def test_pruning_shrinks_bucket_and_keeps_similar_pages_as_candidates(
    spark, as_at_scale
):
    schema = "group bigint, node bigint, blocks bigint"
    bucket_df = create_local_dataframe(
        spark, [(0, node, 40) for node in range(len(TEXTS))], schema
    )
    groups_by_node = defaultdict(set)
    for row in crowds.thin_out(
        bucket_df, documents(spark, TEXTS), 5, 0.75, materialize
    ).collect():
        groups_by_node[row.node].add(row.group)

    shingle_sets = enumerate(map(corpus.shingle_set, TEXTS))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if 4 * len(a & b) >= 3 * len(a | b)
    ]
    assert (len(TEXTS) - 2, len(TEXTS) - 1) in edges
    assert all(groups_by_node[src] & groups_by_node[dst] for src, dst in edges)
    assert not any(
        0 in groups_by_node[node]
        for node in range(len(BOILERPLATE_PAGES + NEAR_DUPLICATE_PAGES))
    )
    assert (
        max(
            Counter(
                group for groups in groups_by_node.values() for group in groups - {0}
            ).values()
        )
        <= 4
    )


def test_pruning_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(banding, "CROWDED_NODES", 16)
    calls, original_fn = [], crowds.thin_out
    monkeypatch.setattr(
        crowds, "thin_out", lambda *args: calls.append(args) or original_fn(*args)
    )

    components = near_duplicate_components(documents(spark, TEXTS)).select(
        "doc_id", "component_id"
    )
    assert len(calls) == 2
    assert dict(components.collect()) == corpus.find_components_brute_force(
        dict(enumerate(TEXTS))
    )
