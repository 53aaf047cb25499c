"""Tests for the toxicity model, evaluated on held-out texts. All insults are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from placefill.llm import queries, rows, toxicity
from tests.helpers import assert_rows_equal, read_table_rows
from tests.llm import corpus

INSULTS = ["glorbnax", "fizzwhump", "quaxjerk"]


def insulting(seed, insults=INSULTS):
    rng = random.Random(seed)
    words = corpus.prose(seed).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def model():
    is_toxic = [seed % 5 == 0 for seed in range(400)]
    return toxicity.fit(
        pa.array(
            [
                (insulting if is_toxic[seed] else corpus.prose)(seed)
                for seed in range(400)
            ]
        ),
        is_toxic,
    )


def test_flags_unseen_misspellings_but_not_clean_texts(model):
    misspelt_texts = [
        insulting(seed, ["GLORBNAXX!", "fizzwhumpp", "quaxjerks", "gloorbnax"])
        for seed in range(500, 550)
    ]
    assert min(model.probabilities(pa.array(misspelt_texts))) >= 0.7
    assert (
        max(
            model.probabilities(
                pa.array([corpus.prose(seed) for seed in range(500, 700)])
            )
        )
        < 0.3
    )


def test_score_matches_softmax_classifier_on_mean_embedding(model):
    _, buckets = toxicity.hash_subwords(
        pa.array(insulting(1).split() + corpus.prose(2, 200).split())
    )
    embeddings = dict(zip(model.buckets, model.vectors))
    mean_embedding = sum(embeddings.get(bucket, 0) for bucket in buckets) / len(buckets)
    exp_clean, exp_toxic = np.exp(mean_embedding @ model.weights + model.bias)
    [score] = model.probabilities(pa.array([f"{insulting(1)} {corpus.prose(2, 200)}"]))
    assert score == pytest.approx(exp_toxic / (exp_clean + exp_toxic), rel=1e-3)


def test_edge_case_rows_are_scored_independently_on_full_text(spark, model):
    text_with_toxic_suffix = f"{corpus.prose(1, 50_000)} {'glorbnax ' * 3000}"
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [text_with_toxic_suffix, *corpus.EDGE_CASE_TEXTS]),
        "Score",
    )
    scored_df = model.score(docs.union(docs.repartition(3)))
    corpus.assert_conflicting_columns_preserved(scored_df)
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert_rows_equal(scored_df.select("doc_id", "score"), [*scores.items()] * 2)
    assert scores.pop(0) > 0.7
    assert scores[1] == scores[2] and all(0 <= score < 0.3 for score in scores.values())


def test_recall_and_false_positive_rate_on_held_out_documents(spark, large_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(large_dir, "labels")
        if is_held_out(row["doc_id"])
    }
    scored_rows = queries.toxicity_scores(spark, large_dir).collect()
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    toxic_doc_predictions, clean_doc_predictions = (
        [row.predicted for row in scored_rows if labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert sum(toxic_doc_predictions) >= 0.9 * len(toxic_doc_predictions)
    assert sum(clean_doc_predictions) <= 0.01 * len(clean_doc_predictions)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    def compute_scores(held_out_label):
        docs = [
            (i, (corpus.prose if i % 4 else insulting)(i), None, None, None)
            for i in range(80)
        ]
        labels = [
            (i, held_out_label if is_held_out(i) else int(i % 4 == 0))
            for i in range(90)
        ] + [(1, None)]
        folder = corpus.write(
            tmp_path_factory.mktemp("labelled"), documents=docs * 2, labels=labels * 2
        )
        return queries.toxicity_scores(spark, folder)

    assert_rows_equal(compute_scores(0), compute_scores(1).collect())


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1), (1, 0), (None, 1)]])
def test_predicts_non_toxic_without_usable_training_data(spark, tmp_path, labels):
    docs = [
        (0, None, None, None, None),
        (1, " ", None, None, None),
        (2, "some words", None, None, None),
    ]
    scored_df = queries.toxicity_scores(
        spark, corpus.write(tmp_path, documents=docs, labels=labels)
    )
    assert_rows_equal(
        scored_df.filter("score BETWEEN 0 AND 1").select("predicted"), [(0,)] * 3
    )


def test_empty_table_returns_no_scores(spark, tmp_path):
    assert queries.toxicity_scores(spark, corpus.write(tmp_path)).isEmpty()


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        rows.bounded_sample(
            spark.range(0, 50_000, 1, n_partitions), 100, "id"
        ).collect()
        for n_partitions in (1, 9)
    )
    assert (
        single_partition_sample == multi_partition_sample
        and len(single_partition_sample) == 100
    )


def test_training_sample_respects_byte_limit_without_truncating_text(spark):
    docs = corpus.documents(spark, ["x" * 2000, *(f"{i:0100d}" for i in range(50))])
    assert_rows_equal(
        rows.limit_by_bytes(docs, "text", 1050).selectExpr("length(text)"),
        [(100,)] * 10,
    )
