"""Tests for license detection against brute-force references. All notices and misspellings are synthetic."""

import random
import re

import pytest

from placefill.llm import licenses, queries
from tests.helpers import assert_rows_equal, read_table_rows
from tests.llm import corpus

BASE_PHRASE_LABELS = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def assert_base_labels_exact(spark, folder):
    def compute_base_metrics(text):
        words = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        ngrams = (
            (i, " ".join(words[i : i + n]))
            for n in (3, 4)
            for i in range(len(words) - n + 1)
        )
        label_by_position = {
            i: BASE_PHRASE_LABELS[ngram]
            for i, ngram in ngrams
            if ngram in BASE_PHRASE_LABELS
        }
        labels = ",".join(sorted(set(label_by_position.values())))
        return (
            len(words),
            len(label_by_position),
            min(label_by_position, default=None),
            max(label_by_position, default=None),
            labels,
        )

    report_df = queries.license_report(spark, folder)
    expected = [
        (row["doc_id"], *compute_base_metrics(row["text"]))
        for row in read_table_rows(folder, "documents")
    ]
    assert_rows_equal(report_df.drop("labels", "score"), expected)
    for row in report_df.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0.5 < row.score <= 1 if row.labels else row.score == 0


def min_substring_edit_distance(phrase, text):
    """Return the minimum edit distance between the phrase and any substring of the text."""
    row = [0] * (len(text) + 1)
    for i, phrase_char in enumerate(phrase, 1):
        previous_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    previous_row[j] + (text_char != phrase_char),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def test_base_labels_match_reference_on_sample_documents(spark, sample_dir):
    assert_base_labels_exact(spark, sample_dir)


def test_base_labels_match_reference_on_edge_cases(spark, tmp_path):
    notices = [
        "CC-BY-NC",
        "cc by nc cc_by_nc,cc\nby\x7fnc",
        "acc by nc, cc by ncx, cc\N{NO-BREAK SPACE}by nc, écc by nc",
        "\N{HORSE} Thunder the MIT license; under the MIT licenses; UNDER THE (MIT) LICENSE",
        "Apache License, Version 2.0 apache license version 20 apache licence version 2",
        f"{corpus.prose(1, 50_000)} {'under the mit license ' * 3000}",
    ]
    assert_base_labels_exact(
        spark, corpus.write_texts(tmp_path, [*corpus.EDGE_CASE_TEXTS, *notices])
    )


def test_fuzzy_matches_use_original_offsets_and_exclude_other_licenses(spark):
    expected_matches = {
        "\N{HORSE} É: undr  the MIT-Licence!": [("mit", "undr  the MIT-Licence", 2)],
        "AII rights reserved": [],
        "(c) All rigths reserved": [],
        "Al rights reserved.\nGNU Genera1 Pub lic License, version 3": [
            ("all-rights-reserved", "Al rights reserved", 1),
            ("gpl-3", "GNU Genera1 Pub lic License, version 3", 2),
        ],
        "under the MPL license, Apache License Version 1.1, SPDX-License-Identifier: LGPL-3.0": [],
    }
    for row in licenses.scan(corpus.documents(spark, list(expected_matches))).collect():
        assert [
            (match.label, row.text[match.start : match.end], match.edits)
            for match in row.matches
        ] == expected_matches[row.text]


def test_seed_filter_has_no_false_negatives_within_max_edit_distance(spark):
    phrase = "free to copy and to share alike"
    rng = random.Random(0)
    texts = []
    for _ in range(400):
        chars = list(phrase)
        for _ in range(rng.randrange(7)):
            position = rng.randrange(len(chars))
            chars[position : position + rng.randrange(2)] = rng.choices(
                "aeot ", k=rng.randrange(2)
            )
        texts.append(
            " ".join(
                f"{rng.choice(['', 'free to'])} {''.join(chars)} {rng.choice(['', 'alike'])}".split()
            )
        )
    for row in licenses.scan(
        corpus.documents(spark, texts), [licenses.LicenseNotice("free", phrase)]
    ).collect():
        edits = min_substring_edit_distance(f" {phrase} ", f" {row.text} ")
        assert [match.edits for match in row.matches] == ([edits] if edits <= 3 else [])


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, tmp_path):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, ["cc by nc"]), "Matches"
    )
    scanned_df = licenses.scan(docs.union(docs))
    assert_rows_equal(
        scanned_df.select("n_words", "matches.label"), [(3, ["cc-by-nc"])] * 2
    )
    corpus.assert_conflicting_columns_preserved(scanned_df)
    assert queries.license_report(spark, corpus.write(tmp_path)).isEmpty()
    with pytest.raises(ValueError, match="needs notices"):
        licenses.scan(docs, [licenses.LicenseNotice("none", "...")])
