"""Tests for sequence packing against the reference tokenizer and brute-force best-fit bin packing."""

import os
import random
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from placefill.llm import packing, queries
from placefill.llm.tokenizing import Encoder
from tests.helpers import assert_rows_equal, physical_plan, read_table_rows
from tests.llm import corpus


def expected_pieces(docs, window):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), window):
            piece = ids[start : start + window]
            yield doc_id, start, len(piece), len(ids), np.array(piece, "<u4").tobytes()


def assert_contiguous(packed_pieces, window):
    """Assert that each sequence is contiguous and fits the window; return the ordered pieces by sequence ID."""
    sequences = defaultdict(list)
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for pieces in sequences.values():
        *offsets, end = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and end <= window
    return sequences


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(file):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], file).read_text(encoding="utf-8")
    whitespace = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    fragments = [
        *whitespace,
        *[" "] * 30,
        "a",
        "Word",
        "é",
        "à",
        "ß",
        "漢",
        "'s",
        "'",
        "12",
        "!?",
        "<|endoftext|>",
        "\N{HORSE}",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts += [
        " ".join(f"a{chr(code)}1" for code in range(0xE000, 0x32000, 7)),
        f"a{' ' * 1_100_000}b",
    ]
    ids, counts = Encoder(tokenizer_json).encode(pa.array(["skipped", *texts])[1:])
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert [
        token_ids.tolist() for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == [encoding.ids for encoding in expected]


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_best_fit_selects_bin_with_smallest_sufficient_capacity(window):
    rng, capacities = random.Random(window), []
    lengths = sorted((rng.randint(1, window) for _ in range(500)), reverse=True)
    for length, bin_index, offset in zip(
        lengths, *packing.best_fit(lengths, window), strict=True
    ):
        if not any(capacity >= length for capacity in capacities):
            capacities.append(window)
        assert (
            capacities[bin_index]
            == min(capacity for capacity in capacities if capacity >= length)
            == window - offset
        )
        capacities[bin_index] -= length


def test_packs_sample_documents_with_no_truncation_and_low_padding(spark, sample_dir):
    packed_df = queries.packed_pieces(spark, sample_dir)
    pieces = expected_pieces(
        (
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_dir, "documents")
        ),
        2048,
    )
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in pieces]
    assert_rows_equal(
        packed_df.select("doc_id", "start", "length", "doc_tokens", "ids_crc32"),
        expected,
    )
    assert 2048 * len(assert_contiguous(packed_df.collect(), 2048)) < 1.01 * sum(
        row[2] for row in expected
    )


def test_edge_case_rows_round_trip_through_sequences(spark, as_if_large):
    docs = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(99, "the same row")] * 300,
    ]
    input_df = corpus.with_conflicting_columns(
        spark.createDataFrame(docs, "doc_id bigint, text string"), "ids", "start"
    )
    pieces_df = corpus.with_conflicting_columns(
        packing.tokenize_and_split(input_df, queries.get_tokenizer_path(), window=30),
        "OFFSET",
    )
    packed_df = packing.place(pieces_df, window=30, shard_pieces=100)
    assert_rows_equal(
        packed_df.select("doc_id", "start", "length", "doc_tokens", "ids"),
        expected_pieces(docs, 30),
    )
    corpus.assert_conflicting_columns_preserved(packed_df)

    pieces_by_sequence = assert_contiguous(packed_df.collect(), 30)
    assert (
        len(
            {
                sequence_id % 5
                for sequence_id, pieces in pieces_by_sequence.items()
                if pieces[0].doc_id == 99
            }
        )
        == 5
    )
    for sequence in packing.build_sequences(packed_df, window=30, pad_id=7).collect():
        ids = b"".join(
            piece.ids for piece in pieces_by_sequence.pop(sequence.sequence_id)
        )
        padding = 0 if sequence.n_tokens.bit_count() == 1 else 30 - sequence.n_tokens
        assert sequence.ids == ids + b"\x07\0\0\0" * padding
    assert not pieces_by_sequence


def test_pack_in_order_preserves_locality_without_shuffle(spark):
    texts = [corpus.prose(seed, seed % 23) for seed in range(900)]
    docs = [
        *enumerate([*texts, *corpus.EDGE_CASE_TEXTS]),
        *[(None, "the same row")] * 2,
    ]
    input_df = corpus.with_conflicting_columns(
        spark.createDataFrame(docs, "doc_id bigint, text string").coalesce(2),
        "sequence_id",
    )
    packed_df = packing.pack_in_order(
        input_df, queries.get_tokenizer_path(), window=30, shard_pieces=200
    )
    assert_rows_equal(
        packed_df.select("doc_id", "start", "length", "doc_tokens", "ids"),
        expected_pieces(docs, 30),
    )
    assert "Exchange" not in physical_plan(packed_df)

    pieces = packed_df.collect()
    assert 30 * len(assert_contiguous(pieces, 30)) < 1.05 * sum(
        piece.length for piece in pieces
    )
    doc_id_ranges_df = packed_df.groupBy("sequence_id").agg(
        (F.max("doc_id") - F.min("doc_id")).alias("reach")
    )
    assert doc_id_ranges_df.filter("reach >= 200").isEmpty()


def test_tie_breaking_is_independent_of_partitioning(spark):
    docs = corpus.documents(
        spark, ["same length"] * 40 + [corpus.prose(seed, 4) for seed in range(40)]
    )
    single_partition_df, multi_partition_df = (
        packing.place(
            packing.tokenize_and_split(
                docs.repartition(n), queries.get_tokenizer_path(), 16
            ),
            16,
        )
        for n in (1, 5)
    )
    assert_rows_equal(single_partition_df, multi_partition_df.collect())


def test_rejects_pieces_longer_than_window(spark):
    with pytest.raises(ValueError, match="does not fit"):
        packing.place(corpus.frame(spark, doc_id=[1], start=[0], length=[9]), window=8)


def test_empty_table_returns_no_pieces(spark, tmp_path):
    assert queries.packed_pieces(spark, corpus.write(tmp_path)).isEmpty()
