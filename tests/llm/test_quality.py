"""Tests for quality metrics (against brute force) and cascade rule ordering. All low-quality texts are synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import assert_true, lit, repeat, sha2

from placefill.llm import quality, queries
from placefill.llm.quality import Cascade, Rule
from tests.helpers import assert_rows_equal, physical_plan, read_table_rows
from tests.llm import corpus

CLEAN_TEXT = corpus.prose(1)
LOW_QUALITY_TEXTS = {
    "too_short": "only four words here",
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "repeated_lines": "\nmenu\nhome\n".join(
        corpus.prose(seed, 12) for seed in range(9)
    ),
    "stutter": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "shouting": CLEAN_TEXT.upper().replace(" ", "!!! "),
    "few_letters": " ".join(map(str, range(1000, 1050))),
    "word_length": " ".join(
        corpus.prose(seed, 12).replace(" ", "") for seed in range(20)
    ),
}


def build_fixed_order_cascade(rules):
    return Cascade.ordered(rules, [1.0] * len(rules), [])


def reference_counts(text):
    words = corpus.words(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    lines = [line for line in (text or "").split("\n") if corpus.words(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_sample_report_matches_reference_and_keeps_clean_documents(spark, sample_dir):
    report_df = queries.quality_report(spark, sample_dir)
    docs = read_table_rows(sample_dir, "documents")
    assert_rows_equal(
        report_df.drop("kept"),
        [(row["doc_id"], *reference_counts(row["text"])) for row in docs],
    )
    assert not any(
        operator in physical_plan(report_df) for operator in ("Exchange", "Python")
    )

    labels = {
        row["doc_id"]: bool(row["quality"])
        for row in read_table_rows(sample_dir, "labels")
    }
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in report_df.filter("NOT base_failed").collect()
        if row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)
    assert report_df.filter("base_failed AND kept").isEmpty()


def test_counts_match_reference_on_edge_cases(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "ab ", "c\n", "\n"], k=length))
        for length in range(120)
    ]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        f"a b c d e {corpus.prose(1, 40)} a b c d e",
        corpus.prose(2, 50_000) * 2,
    ]
    report_df = queries.quality_report(spark, corpus.write_texts(tmp_path, texts))
    assert_rows_equal(
        report_df.drop("kept"),
        [(doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    explained_df = build_fixed_order_cascade(quality.RULES).explain(
        corpus.documents(spark, [CLEAN_TEXT, None, *LOW_QUALITY_TEXTS.values()])
    )
    assert [row.rejected_by for row in explained_df.collect()] == [
        None,
        "too_short",
        *LOW_QUALITY_TEXTS,
    ]


def test_filter_result_is_independent_of_rule_order(spark):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, [CLEAN_TEXT, None, *LOW_QUALITY_TEXTS.values()]), "KEPT"
    )
    docs = docs.union(docs)
    for cascade in (Cascade.plan(docs), build_fixed_order_cascade(quality.RULES[::-1])):
        assert_rows_equal(cascade.keep(docs), docs.filter("doc_id = 0").collect())
        assert_rows_equal(
            cascade.report(docs).filter("kept").select("doc_id"), [(0,), (0,)]
        )
    corpus.assert_conflicting_columns_preserved(cascade.report(docs))


def test_orders_rules_by_marginal_rejections_per_cost():
    rules = [
        Rule(name, lambda text: lit(False))
        for name in ("costly", "idle", "echo", "rare", "broad")
    ]
    outcomes = (
        [[True, False, True, False, True]] * 6
        + [[True, False, False, True, False]]
        + [[False] * 5] * 3
    )
    steps = Cascade.ordered(rules, [50, 1, 3, 2, 2], outcomes).steps
    assert [step.rule.name for step in steps] == [
        "broad",
        "rare",
        "idle",
        "echo",
        "costly",
    ]
    assert [step.rejection_rate for step in steps] == [0.6, 0.25, 0, 0, 0]


def test_orders_equivalent_rules_by_measured_cost(spark):
    slow_rule = Rule(
        "slow",
        lambda text: (sha2(repeat(text.text, 5000), 512) != "") & (text.n_words() < 50),
    )
    quick_rule = Rule("quick", lambda text: text.n_words() < 50)
    docs = corpus.documents(
        spark, [corpus.prose(length, length) for length in range(120)]
    )
    assert [
        step.rule for step in Cascade.plan(docs, [slow_rule, quick_rule]).steps
    ] == [quick_rule, slow_rule]


def test_cascade_short_circuits_on_rejection(spark):
    raising_rule = Rule(
        "explosive",
        lambda text: assert_true(text.n_words() >= quality.MIN_WORDS).isNotNull(),
    )
    assert (
        build_fixed_order_cascade([quality.RULES[0], raising_rule])
        .keep(corpus.documents(spark, ["short", CLEAN_TEXT]))
        .count()
        == 1
    )


def test_empty_table_returns_empty_report(spark, tmp_path):
    assert queries.quality_report(spark, corpus.write(tmp_path)).isEmpty()
