"""Tests for source mixing against iteratively redistributed targets and a brute-force slot schedule."""

from bisect import bisect_right
from collections import Counter
from itertools import accumulate, cycle

import pytest

from placefill.errors import InputError
from placefill.llm import mixing, queries
from tests.helpers import assert_rows_equal, read_table_rows
from tests.llm import corpus


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped_targets = {}
    while True:
        remaining_words, uncapped_weight = sum(sizes.values()) - sum(
            capped_targets.values()
        ), sum(weights.values())
        shares = {
            source: remaining_words * weight / uncapped_weight
            for source, weight in weights.items()
        }
        if not (
            sources_over_cap := [
                source for source in shares if shares[source] > 3 * sizes[source]
            ]
        ):
            return shares | capped_targets
        for source in sources_over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(spark, folder):
    docs = {
        row["doc_id"]: (row["source"], len(corpus.words(row["text"])))
        for row in read_table_rows(folder, "documents")
    }
    sizes, sampled_words = Counter(), Counter()
    for source, size in docs.values():
        sizes[source] += size
    targets = reference_targets(sizes)
    rows = queries.source_mix(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        source, size = docs[row.doc_id]
        assert (row["size"], row.source_size, row.target) == (
            size,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert 0 <= row.taken <= 3 * size
        sampled_words[source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def assert_last_documents_reach_targets(ordered_rows, targets):
    assert {row.source for row in ordered_rows} == set(targets)
    for source, target in targets.items():
        sizes = [
            len(corpus.words(row.text)) for row in ordered_rows if row.source == source
        ]
        assert sum(sizes[:-1]) < round(target) <= sum(sizes)


@pytest.fixture
def docs(spark):
    texts = [corpus.prose(doc_id, 1 + doc_id * 7 % 40) for doc_id in range(90)]
    return corpus.frame(
        spark,
        doc_id=list(range(90)),
        source=["web"] * 70 + ["books"] * 12 + [None] * 8,
        text=texts,
    )


@pytest.mark.parametrize("blocks", [[], [0], [1], [8], [5, 0, 2, 1], [300, 7, 120, 60]])
def test_schedule_follows_van_der_corput_sequence(spark, blocks):
    bounds = list(accumulate(blocks))
    bits = max(sum(blocks) - 1, 0).bit_length()
    points = (int(f"{index:0{bits}b}"[::-1], 2) for index in range(2**bits))
    sources = [bisect_right(bounds, point) for point in points if point < sum(blocks)]
    slots = [
        (slot, source, sources[:slot].count(source))
        for slot, source in enumerate(sources)
    ]
    assert_rows_equal(mixing.schedule_blocks(spark, blocks), slots)
    assert all(
        abs(rank - slot * blocks[source] / sum(blocks)) <= 3
        for slot, source, rank in slots
    )


def test_meets_targets_on_sample_documents(spark, sample_dir):
    assert_meets_targets(spark, sample_dir)


def test_meets_targets_with_edge_case_and_capped_sources(spark, tmp_path, as_if_large):
    sources = ["Z", "a", "", None, "é", "\N{HORSE}", "\N{FULLWIDTH TILDE}"]
    rows = [
        (i, text, None, sources[i % 7], None)
        for i, text in enumerate(corpus.EDGE_CASE_TEXTS * 3)
    ]
    rows += [
        (100, corpus.prose(1, 5000), None, "hot", None),
        (101, None, None, "wordless", None),
    ]
    assert_meets_targets(spark, corpus.write(tmp_path, documents=rows))


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_table_and_blank_texts(spark, tmp_path, texts):
    assert_meets_targets(spark, corpus.write_texts(tmp_path, texts))


def test_blocks_are_fixed_size_and_words_are_sampled_at_most_once_per_epoch(docs):
    spans = (
        mixing.plan_mix(
            docs, {"web": 2, "books": 2, None: 1}, total_words=1010, block_words=25
        )
        .spans()
        .collect()
    )
    output_positions = [
        (span.slot, span.offset + i) for span in spans for i in range(span.length)
    ]
    input_positions = {
        (span.doc_id, span.epoch, span.start + i)
        for span in spans
        for i in range(span.length)
    }
    assert (
        len(output_positions)
        == len(set(output_positions))
        == len(input_positions)
        == 1010
    )
    assert (
        sorted(Counter(slot for slot, _ in output_positions).values())
        == [2, 4, 4] + [25] * 40
    )
    assert (
        len({(span.slot, span.source) for span in spans})
        == 43
        == max(output_positions)[0] + 1
    )


def test_mix_depends_on_seed_but_not_partitioning(docs):
    def collect_spans(df, seed):
        return set(
            mixing.plan_mix(df, {"web": 1, "books": 1}, block_words=16, seed=seed)
            .spans()
            .collect()
        )

    assert (
        collect_spans(docs.repartition(7), 1)
        == collect_spans(docs, 1)
        != collect_spans(docs, 2)
    )


def test_samples_whole_documents_until_target_with_duplicate_rows(spark, docs):
    input_df = docs.union(docs).union(
        corpus.frame(
            spark, doc_id=[None, 0], source=["books"] * 2, text=["\n no  id ", None]
        )
    )
    mixed_df = mixing.plan_mix(
        corpus.with_conflicting_columns(input_df, "EPOCH"),
        {"web": 1, "books": 9},
        total_words=1000,
    ).documents()
    corpus.assert_conflicting_columns_preserved(mixed_df)
    original_texts = {
        row.doc_id: row.text for row in input_df.dropna(subset="text").collect()
    }
    ordered_rows = mixed_df.orderBy("slot", "offset").collect()
    assert all(row.text == original_texts[row.doc_id] for row in ordered_rows)
    assert_last_documents_reach_targets(ordered_rows, {"web": 100, "books": 900})


@pytest.mark.parametrize(("total_words", "epochs"), [(1, 1), (50, 1), (51, 2)])
def test_document_at_target_boundary_is_not_truncated(spark, total_words, epochs):
    text = " ".join(f"w{i}" for i in range(50))
    mix = mixing.plan_mix(
        corpus.frame(spark, doc_id=[1], source=["web"], text=[text]),
        {"web": 1},
        total_words,
    )
    assert_rows_equal(
        mix.documents().select("epoch", "text"),
        [(epoch, text) for epoch in range(epochs)],
    )
    assert mix.usage().first().taken == total_words


def test_rejects_negative_weights_and_too_many_sources(docs, monkeypatch):
    with pytest.raises(InputError, match="negative"):
        mixing.plan_mix(docs, {"web": -1})
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(InputError, match="at most 2 sources"):
        mixing.plan_mix(docs, {"web": 1})
