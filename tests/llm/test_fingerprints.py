"""Tests for weighted SimHash fingerprints and block-table neighbour search against brute-force references."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col

from placefill.llm import fingerprints, simhash
from tests.helpers import assert_rows_equal
from tests.llm import corpus


def reference_fingerprint(text):
    words = corpus.words((text or "").casefold())
    term_counts = Counter(
        " ".join(words[i : i + 2]) for i in range(max(len(words) - 1, bool(words)))
    )
    weighted_hashes = [
        (xxhash.xxh64_intdigest(term.encode(), 42), round(16 + 16 * math.log(n)))
        for term, n in term_counts.items()
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if sum(weight if h >> bit & 1 else -weight for h, weight in weighted_hashes) > 0
    )


def compute_fingerprints(spark, texts):
    fingerprints_df = corpus.documents(spark, texts).select(
        simhash.to_hex(fingerprints.fingerprint(col("text")))
    )
    return [int(value, 16) for (value,) in fingerprints_df.collect()]


def make_clustered_fingerprints(seed, count):
    """Generate signed fingerprints clustered around a few centres, including duplicates."""
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flippable_bits = [0, 1, 15, 16, 31, 32, 40, 47, 48, 55, 56, 60, 62, 63]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 5)))
        for _ in range(count)
    )
    values = [rng.choice(centres) ^ mask for mask in flip_masks] + [
        rng.getrandbits(64) for _ in range(20)
    ]
    return [value - (value >> 63 << 64) for value in values]


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_match_weighted_simhash_of_full_text(spark):
    texts = [*corpus.EDGE_CASE_TEXTS, corpus.prose(1), corpus.prose(2, 20_000)]
    assert compute_fingerprints(spark, texts) == [
        reference_fingerprint(text) for text in texts
    ]


def test_edited_text_has_smaller_hamming_distance_than_unrelated_text(spark):
    text = corpus.prose(1, 400)
    original, uppercased, edited, unrelated = compute_fingerprints(
        spark, [text, text.upper(), f"{text} and more", corpus.prose(2, 400)]
    )
    assert original == uppercased
    assert distance(original, edited) <= 6 < 18 <= distance(original, unrelated)


@pytest.mark.parametrize(
    ("radius", "bucket_size"), [(0, 512), (1, 4), (3, 512), (3, 24), (5, 512)]
)
def test_finds_all_neighbours_regardless_of_bucket_splits(spark, radius, bucket_size):
    counts = Counter(make_clustered_fingerprints(radius, 400))
    neighbours = {
        value: sorted(other for other in counts if 0 < distance(value, other) <= radius)
        for value in counts
    }
    actual_df = fingerprints.neighbours(
        corpus.frame(spark, fingerprint=[*counts.elements(), None]), radius, bucket_size
    )
    assert_rows_equal(
        actual_df,
        [
            (
                value,
                neighbours[value],
                counts[value] - 1 + sum(map(counts.get, neighbours[value])),
            )
            for value in counts
        ],
    )


def test_neighbour_counts_include_duplicates_and_preserve_columns(spark, as_if_large):
    input_df = corpus.with_conflicting_columns(
        corpus.frame(spark, fingerprint=[5, 5, 7, -1, None]), "N_NEAR"
    )
    counts_df = fingerprints.with_neighbour_counts(input_df)
    assert_rows_equal(
        counts_df.select("fingerprint", "n_near"),
        [(5, 2), (5, 2), (7, 2), (-1, 0), (None, 0)],
    )
    corpus.assert_conflicting_columns_preserved(counts_df)


def test_empty_table_returns_no_neighbours(spark):
    assert fingerprints.with_neighbour_counts(
        corpus.frame(spark, fingerprint=pa.array([], pa.int64()))
    ).isEmpty()
