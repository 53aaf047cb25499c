"""Tests for the corpus pipeline, running each stage on the previous stage's output. The email address is synthetic."""

from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from placefill.llm import queries
from placefill.sources.scratch import materialize
from tests.helpers import assert_rows_equal
from tests.llm import corpus
from tests.llm.test_mixing import assert_last_documents_reach_targets, reference_targets
from tests.llm.test_packing import assert_contiguous, expected_pieces

EMAIL_ADDRESS = "jo.berg@mail.example.org"


def count_words_by_source(docs):
    word_counts = Counter()
    for row in docs:
        word_counts[row.source] += len(corpus.words(row.text))
    return word_counts


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = [corpus.prose(seed, 60 + 40 * seed) for seed in range(30)]
    texts = [
        *clean_texts,
        f"{corpus.prose(99)} {EMAIL_ADDRESS}",
        clean_texts[3],
        f"{clean_texts[29]} too",
        "junk " * 40,
        None,
    ]
    rows = [
        (i, text, "en", ["a", "b", None][i % 3], text and len(text))
        for i, text in enumerate(texts)
    ]
    folder = corpus.write(tmp_path, documents=rows + rows[:2])
    docs = queries.table(spark, folder, "documents")
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == queries.table(spark, folder, "documents").dtypes
        docs = materialize(stage(spark, docs, folder))
        outputs.append(docs.collect())
    filtered, deduplicated, redacted, mixed, packed = outputs

    assert sorted(row.doc_id for row in filtered) == sorted([0, 1, *range(33)])
    assert sorted(row.doc_id for row in deduplicated) == list(range(31))
    assert [row.doc_id for row in set(redacted) - set(deduplicated)] == [30]
    assert not any(EMAIL_ADDRESS in row.text for row in redacted)
    assert all(row.n_chars == len(row.text) for row in redacted + mixed)
    assert set(mixed) <= set(redacted)
    assert_last_documents_reach_targets(
        mixed, reference_targets(count_words_by_source(redacted))
    )
    assert (
        sum(previous.source != current.source for previous, current in pairwise(mixed))
        >= 6
    )
    pieces = expected_pieces([(row.doc_id, row.text) for row in mixed], 2048)
    assert_rows_equal(
        docs.select("doc_id", "start", "length", "doc_tokens", "ids"), pieces
    )
    assert_contiguous(packed, 2048)
    assert_rows_equal(corpus_pipeline.run(spark, folder), packed)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, stage
):
    rows = [
        (i or None, text, None, None, None)
        for i, text in enumerate([*corpus.EDGE_CASE_TEXTS, corpus.prose(1)])
    ]
    folder = corpus.write(tmp_path, documents=rows * 2)
    docs = corpus.with_conflicting_columns(
        queries.table(spark, folder, "documents"), "aside", "replaced", "epoch", "size"
    )
    result_df = stage(spark, docs, folder)
    assert not result_df.isEmpty()
    if name != "packing":
        assert result_df.dtypes == docs.dtypes
        corpus.assert_conflicting_columns_preserved(result_df)


def test_pieces_are_unchanged_after_shuffle_output_loss(spark, tiny_dir, request):
    baseline = (
        corpus_pipeline.run(spark, tiny_dir).drop("sequence_id", "offset").collect()
    )
    request.getfixturevalue("losing_shuffles")
    assert_rows_equal(
        corpus_pipeline.run(spark, tiny_dir).drop("sequence_id", "offset"), baseline
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus.write(tmp_path)).isEmpty()
