"""Tests for ball hashing and near-duplicate grouping against brute-force references."""

import random
from itertools import combinations

import pytest
import xxhash

from placefill.llm import ball_hashing, near_duplicates, queries
from tests.helpers import assert_rows_equal, read_table_rows
from tests.llm import corpus
from tests.llm.test_fingerprints import make_clustered_fingerprints, distance


def reference_fingerprint(text):
    words = corpus.words(
        "".join(char.lower() if char.isascii() else char for char in text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_groups(texts):
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*map(fingerprints.get, pair)) <= 3
    ]
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_components(fingerprints, edges).items()
    ]


@pytest.mark.parametrize(
    ("radius", "cell_size"),
    [(0, 1000), (1, 1000), (2, 10), (3, 1000), (3, 25), (4, 1000)],
)
def test_spanning_edges_yield_same_components_as_all_pairs_within_radius(
    spark, radius, cell_size
):
    rng, values = random.Random(radius), set(make_clustered_fingerprints(radius, 120))
    for _ in range(300):
        base = rng.getrandbits(64)
        perturbed = base ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, radius + 1))
        )
        values |= {base - 2**63, perturbed - 2**63}
    edges = ball_hashing.find_spanning_edges(
        corpus.frame(spark, fingerprint=list(values)), radius, cell_size
    ).collect()
    pairs_within_radius = [
        pair for pair in combinations(values, 2) if distance(*pair) <= radius
    ]
    assert reference_components(values, edges) == reference_components(
        values, pairs_within_radius
    )


def test_dense_component_does_not_emit_all_pairs(spark):
    assert (
        ball_hashing.find_spanning_edges(
            corpus.frame(spark, fingerprint=list(range(1024))), 3
        ).count()
        == 1023
    )


def test_groups_match_reference_on_sample_documents(spark, tiny_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(tiny_dir, "documents")
    }
    assert_rows_equal(
        queries.near_duplicate_groups(spark, tiny_dir), reference_groups(texts)
    )


def test_groups_match_reference_on_edge_cases_and_transitive_duplicates(
    spark, tmp_path, as_if_large
):
    words = corpus.prose(1, 1500).split()
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(" ".join(words[start:]) for start in range(0, 240, 8)),
        "TWO WORDS",
        corpus.prose(2),
    ]
    expected = reference_groups(dict(enumerate(texts)))
    assert any(
        distance(int(fingerprint, 16), int(expected[component_id][1], 16)) > 3
        for _, fingerprint, component_id in expected
    )
    assert_rows_equal(
        queries.near_duplicate_groups(spark, corpus.write_texts(tmp_path, texts)),
        expected,
    )


def test_deduplicate_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text_a, text_b, text_c, text_d = map(corpus.prose, range(4))
    docs = corpus.frame(
        spark,
        doc_id=[7, 3, 3, None, None, None, 3, 9, 8, 5],
        text=[text_a, text_a, text_a, text_a, text_b, text_b, text_c, None, "", text_d],
    )
    deduplicated_df = near_duplicates.deduplicate(corpus.with_conflicting_columns(docs))
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(3, text_a), (None, text_b), (3, text_c), (8, ""), (5, text_d)],
    )
    corpus.assert_conflicting_columns_preserved(deduplicated_df)
    component_ids_df = near_duplicates.find_components(docs).select("component_id")
    assert_rows_equal(
        component_ids_df, [(3,)] * 5 + [(None,)] * 2 + [(8,)] * 2 + [(5,)]
    )


def test_empty_table_returns_no_groups(spark, tmp_path):
    assert queries.near_duplicate_groups(spark, corpus.write(tmp_path)).isEmpty()
