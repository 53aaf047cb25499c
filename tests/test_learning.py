"""Tests for the ML models, evaluated on held-out rows. All test pages are synthetic."""

import random
import time

import pandas as pd
import pytest

from placefill.jobs import learning
from placefill.learning import address_extraction, classifier
from placefill.queries import learning as queries
from placefill.queries.tables import (
    DIRECTORY,
    LOCATIONS,
    LOOKUPS,
    PAGES,
    VERDICTS,
    Tables,
)
from tests import odd_tables
from tests.brute_force.results import pc6
from tests.helpers import assert_rows_equal, read_csv_output, read_table_rows
from tests.odd_tables import START_TIME


def compute_roc_auc(rows, label_col):
    labeled = pd.DataFrame(
        [(row[label_col], row.score) for row in rows if row[label_col] is not None],
        columns=["y", "score"],
    )
    positives = labeled.y.sum()
    return (
        (labeled.score.rank()[labeled.y].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labeled) - positives)
    )


def write_fetch_log(folder, pages):
    rows = [
        (i, url, START_TIME, 200, html) for i, (url, html) in enumerate(pages.items())
    ]
    return odd_tables.write(folder, {PAGES: rows})


def test_cross_fit_prevents_label_leakage(spark):
    def score_subject(subject_label):
        rows = [
            (i, [f"only{i}", f"kind{i % 2}"], subject_label if i == 7 else i % 3 == 0)
            for i in range(40)
        ]
        rows += [(7, ["only7", "kind1"], None)]
        examples_df = spark.createDataFrame(
            rows, "subject int, traits array<string>, label boolean"
        )
        scored_df, _ = classifier.cross_fit(examples_df, "subject")
        return [row.score for row in scored_df.where("subject = 7").collect()]

    assert score_subject(True) == pytest.approx(score_subject(False), abs=1e-6)


def test_classifier_handles_thousands_of_features(spark):
    examples_df = spark.range(24_000).selectExpr(
        "id", "array(string(id % 2000)) AS traits", "id % 2 = 0 AS label"
    )
    scored_df = classifier.score(classifier.fit(examples_df, "id"), examples_df)
    assert scored_df.where("label = (score > 0.5)").count() > 0.97 * 24_000


def test_business_match(spark, sample_dir, tmp_path):
    paths = [
        Tables(spark, sample_dir).path(table)
        for table in (VERDICTS, DIRECTORY, LOOKUPS)
    ]
    result = learning.train_business_match(spark, *paths, str(tmp_path / "trained"))
    assert_rows_equal(
        result.rows.drop("score", "predicted"),
        [tuple(row.values()) for row in read_table_rows(sample_dir, VERDICTS)],
    )

    rows = result.rows.collect()
    is_correct = [
        row.predicted == row.same_business
        for row in rows
        if row.same_business is not None
    ]
    assert compute_roc_auc(rows, "same_business") >= 0.9
    assert sum(is_correct) / len(is_correct) >= 0.88
    assert result.report["held_out_roc_area"] == pytest.approx(
        compute_roc_auc(rows, "same_business"), abs=0.01
    )

    rescored = learning.score_business_pairs(
        spark, *paths, str(tmp_path / "trained"), str(tmp_path / "new")
    )
    assert compute_roc_auc(rescored.rows.collect(), "same_business") >= 0.9


def test_lookup_priority(spark, sample_dir, tmp_path):
    paths = [
        Tables(spark, sample_dir).path(table)
        for table in (LOCATIONS, DIRECTORY, LOOKUPS)
    ]
    rows = learning.train_lookup_priority(
        spark, *paths, str(tmp_path / "trained")
    ).rows.collect()
    assert compute_roc_auc(rows, "hit") >= 0.6

    unlabeled = sorted(
        (row for row in rows if row.hit is None), key=lambda row: (-row.score, row.pc6)
    )
    assert [
        row[0] for row in read_csv_output(tmp_path / "trained" / "search_list")[1]
    ] == [row.pc6 for row in unlabeled]

    ranked = learning.rank_postcodes(
        spark, *paths[:2], str(tmp_path / "trained"), str(tmp_path / "new")
    )
    assert ranked.report["postcodes_to_search"] == len(rows)


def test_lookup_priority_improves_with_more_labels(spark, large_dir):
    rows = queries.learned_lookup_priority(spark, large_dir).collect()
    assert min(sum(row.hit is label for row in rows) for label in (True, False)) >= 500
    assert compute_roc_auc(rows, "hit") >= 0.7


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_scores_every_row_of_edge_case_inputs(spark, request, tables):
    folder = request.getfixturevalue(tables)
    pairs = queries.learned_business_match(spark, folder).collect()
    assert len(pairs) == len(read_table_rows(folder, VERDICTS))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in pairs
    )

    lookups = [
        (row["postcode"] or "", row["naam_manege"] or "")
        for row in read_table_rows(folder, LOOKUPS)
    ]
    status_prefixes = ("Geen FNRS-bedrijf", "Geen klikbaar resultaat", "Fout")
    hits = {
        pc6(postcode): False for postcode, name in lookups if name.startswith("Geen ")
    }
    hits |= {
        postcode.replace(" ", "").upper().strip(): True
        for postcode, name in lookups
        if not name.startswith(status_prefixes)
    }
    keys = {
        pc6(row["postcode_laden"]) for row in read_table_rows(folder, LOCATIONS)
    } - {None}
    scored_df = queries.learned_lookup_priority(spark, folder).where(
        "score BETWEEN 0 AND 1"
    )
    assert_rows_equal(scored_df.drop("score"), [(key, hits.get(key)) for key in keys])

    page_count = Tables(spark, folder).current_pages().count()
    assert queries.learned_address_extraction(spark, folder).count() == page_count
    assert (
        sum(row.pages for row in queries.page_layout_clusters(spark, folder).collect())
        == page_count
    )


def test_address_extraction_generalizes_to_unseen_layouts_and_towns(
    spark, sample_dir, tmp_path
):
    rng = random.Random(7)
    layouts = [
        "<dl><dt>Straat<dd>{street}<dt>Postcode<dd>{code}<dt>Plaats<dd>{town}</dl>",
        "<p>Kom gerust eens langs voor een proefles: {street}, {code} {town}.</p>",
        "<ul><li>{street} | {code} | {town}</li></ul>",
        "<section>Route<br>{street}<br>{lower_code}<br>{town}</section>",
    ]
    expected, pages = {}, {}
    for i in range(120):
        stem = "".join(rng.choices(["qua", "xo", "ty", "cle", "ju"], k=3)).title()
        street = f"{stem}{rng.choice(['weg', 'laan', 'straat'])} {rng.randrange(1, 200)}{rng.choice(['', 'a'])}"
        postcode = f"{rng.randrange(1100, 9999)} KL"
        town = stem + rng.choice(["dam", "horst", "wold"])
        body = layouts[i % 4].format(
            street=street, code=postcode, lower_code=postcode.lower(), town=town
        )
        pages[f"u{i}"] = (
            f"<h1>Stal {stem}</h1>{body}<footer>Gids, Postbus 7, 1000 QY Gidsdam</footer>"
        )
        expected[f"u{i}"] = (street, postcode.replace(" ", ""), town)
    pages["footer only"] = (
        "<h1>Stal</h1><footer>Gids, Postbus 7, 1000 QY Gidsdam</footer>"
    )
    long_street = "Burgemeester Jonkheer van der Rok tot Zilthoeklaan 12"
    pages["long street"] = f"<h1>Stal</h1><p>{long_street}<br>2000 AA Rokdam</p>"
    pages["one card"] = (
        "<div><strong>Rokhoeve</strong> Quaxostraat 28-2, 2000 AA Rokdam <a href=/r>Meer</a></div>"
    )
    pages["listing"] = (
        "<div>Rokweg 1<br>2000 AA Rokdam</div><div>Rokpad 2<br>3000 BB Zilthoek</div>"
    )

    training_result = learning.train_address_extraction(
        spark, Tables(spark, sample_dir).path(PAGES), str(tmp_path / "trained")
    )
    assert training_result.report["held_out_accuracy"] >= 0.95
    new_pages_path = Tables(spark, write_fetch_log(tmp_path, pages)).path(PAGES)
    extracted_rows = learning.extract_addresses(
        spark, new_pages_path, str(tmp_path / "trained"), str(tmp_path / "new")
    ).rows.collect()
    addresses = {
        row.url: (row.street, row.postcode, row.town) for row in extracted_rows
    }
    assert sum(
        addresses[url] == address for url, address in expected.items()
    ) >= 0.9 * len(expected)
    assert addresses["long street"] == (long_street, "2000AA", "Rokdam")
    assert addresses["one card"] == ("Quaxostraat 28-2", "2000AA", "Rokdam")
    assert addresses["footer only"] == addresses["listing"] == (None, None, None)


def test_address_block_is_masked_on_held_out_pages(spark, tmp_path):
    address_block = (
        "<div><h3>Hoofdvestiging</h3><p>Rokweg 1<br>1000 AA Rokdam</p></div>"
    )
    pages = {
        f"u{i}": "<p>Kom naar Rokweg 1 1000AA te Rokdam.</p>" * (i % 2) + address_block
        for i in range(80)
    }
    parsed_df = address_extraction.parse_pages(
        Tables(spark, write_fetch_log(tmp_path, pages)).current_pages(), hold_out=True
    )
    assert_rows_equal(
        parsed_df.where("held_out").select("mentions.written").distinct(),
        [(["1000AA"],)],
    )


def test_candidate_generation_time_is_similar_for_one_long_page_and_many_short_pages(
    spark, tmp_path_factory
):
    def time_candidate_generation(page_count):
        pages = {
            f"u{i}": "<p>1000 AA" + "<br>Rokdam" * (40_000 // page_count)
            for i in range(page_count)
        }
        pages_df = Tables(
            spark, write_fetch_log(tmp_path_factory.mktemp("lines"), pages)
        ).current_pages()
        parsed_df = address_extraction.parse_pages(pages_df, hold_out=False)
        candidates_df = address_extraction.candidates(
            parsed_df, address_extraction.build_gazetteer(parsed_df)
        )
        start_time = time.perf_counter()
        town_count = candidates_df.where("field = 'town'").count()
        return time.perf_counter() - start_time, town_count

    (short_time, short_count), (long_time, long_count) = map(
        time_candidate_generation, (400, 1)
    )
    assert short_count == long_count == 40_000
    assert long_time < 3 * short_time + 3


def test_score_matches_pipeline_model_probability(spark):
    rows = [(i, [f"a{i % 7}", f"b{i % 3}", f"a{i % 7}"], i % 7 < 3) for i in range(200)]
    rows += [(200, [], None), (201, ["never seen", "a1"], None)]
    examples_df = spark.createDataFrame(
        rows, "id long, traits array<string>, label boolean"
    )
    model = classifier.fit(examples_df, "id")
    expected = {
        row.id: row.probability[1] for row in model.transform(examples_df).collect()
    }
    scores = dict(classifier.score(model, examples_df).select("id", "score").collect())
    assert scores == pytest.approx(expected, abs=1e-12)


def test_pruning_footer_and_listing_candidates_preserves_addresses(spark, tmp_path):
    pages = {
        f"u{i}": f"<div><h3>Hoofdvestiging</h3><p>Rokweg {i}<br>{2000 + i} AA Rokdam</p></div>"
        for i in range(40)
    }
    pages["single"] = "<p>Rokweg 1<br>3000 AA Rokdam</p>"
    pages["listing"] = (
        "<p>Rokweg 1<br>3000 AA Rokdam</p><p>Rokweg 2<br>4000 BB Rokdam</p>"
    )
    folder = write_fetch_log(
        tmp_path,
        {
            url: f"{html}<footer>Postbus 7, 1000 QY Gidsdam"
            for url, html in pages.items()
        },
    )
    parsed_df = address_extraction.parse_pages(
        Tables(spark, folder).current_pages(), hold_out=False
    ).localCheckpoint()
    gazetteer = address_extraction.build_gazetteer(parsed_df)
    unlabeled_df = parsed_df.where("truth IS NULL")
    model = classifier.fit(
        address_extraction.candidates(parsed_df, gazetteer),
        "url",
        address_extraction.REG_PARAMS,
    )

    def resolve_addresses(candidates_df):
        best_df = address_extraction.select_best_addresses(
            classifier.score(model, candidates_df)
        )
        return address_extraction.resolve_page_addresses(unlabeled_df, best_df)

    pruned_df = address_extraction.candidates(unlabeled_df, gazetteer, model)
    assert {
        (row.url, row.mention) for row in pruned_df.collect() if row.field != "postcode"
    } == {("single", 0)}
    assert_rows_equal(
        resolve_addresses(pruned_df),
        resolve_addresses(
            address_extraction.candidates(unlabeled_df, gazetteer)
        ).collect(),
    )


def test_dominant_template_forms_single_cluster(spark, tmp_path):
    base_html = "<body><nav><ul><li></ul></nav><h1></h1><div class=a><h3></h3><p><br></p></div><footer></footer>"
    extra_tags = ["", "<aside>", "<form>", "<hr>", "<h4>"]
    pages = {f"usual{i}": base_html + extra_tags[i % 5] for i in range(100)} | {
        f"new{i}": "<main><dl><dt>" for i in range(2)
    }
    assert_rows_equal(
        queries.page_layout_clusters(spark, write_fetch_log(tmp_path, pages)).select(
            "pages"
        ),
        [(100,), (2,)],
    )


def test_rare_new_template_forms_separate_cluster(spark, tmp_path):
    known_template = "<h1>Stal</h1><div class=a><h3>Hoofdvestiging</h3><p>Rokweg {}<br>1000 AA Rokdam</p></div><ul>{}</ul>"
    pages = {
        f"old{i}": known_template.format(i, "<li>x</li>" * (1 + i % 4))
        + "<aside>" * (i % 5 == 0)
        for i in range(60)
    }
    pages |= {
        f"list{i}": "<h2>Lijst</h2><table>" + "<tr><td>x</td></tr>" * (i + 1)
        for i in range(30)
    }
    pages |= {
        f"new{i}": "<main><section><dl><dt>Adres</dt><dd>Rokweg 1 te Rokdam</dd></dl>"
        for i in range(2)
    }
    clusters_df = queries.page_layout_clusters(
        spark,
        write_fetch_log(
            tmp_path, {url: f"<body>{html}" for url, html in pages.items()}
        ),
    )
    assert_rows_equal(
        clusters_df.select("example_url", "pages", "variants", "address_share"),
        [("old1", 60, 2, 1.0), ("list0", 30, 1, 0.0), ("new0", 2, 1, 0.0)],
    )


def build_page_html(elements):
    return "".join(
        f"<div class={chr(97 + element // 26)}{chr(97 + element % 26)}></div>"
        for element in elements
    )


def test_rare_template_variants_cluster_together_despite_shared_boilerplate(
    spark, tmp_path
):
    boilerplate = list(range(20))
    content = list(range(20, 28))
    pages = {
        f"rare{i}": build_page_html([*boilerplate, *content, 30 + i]) for i in range(4)
    }
    pages |= {
        f"usual{element}-{i}": build_page_html([*boilerplate, element])
        for element in content
        for i in range(element)
    }
    clusters_df = queries.page_layout_clusters(spark, write_fetch_log(tmp_path, pages))
    assert_rows_equal(
        clusters_df.select("pages", "variants"), [(sum(content), 8), (4, 4)]
    )


@pytest.mark.parametrize(("frame", "optional"), [(0, 6), (8, 9), (60, 44)])
def test_layout_clusters_match_brute_force(
    spark, tmp_path, as_if_large, frame, optional
):
    rng = random.Random(frame)
    elements = range(frame + optional)
    sampled_layouts = (
        frozenset(
            element for element in elements if element < frame or rng.random() < 0.5
        )
        for _ in range(40)
    )
    layouts = list(enumerate(filter(None, dict.fromkeys(sampled_layouts)), start=1))
    expected = {}
    for page_count, layout in reversed(layouts):
        similar_layouts = (
            other
            for other in expected
            if len(layout & other) / len(layout | other) >= 0.8
        )
        expected.setdefault(next(similar_layouts, layout), []).append(page_count)

    pages = {
        f"u{page_count}-{i}": build_page_html(layout)
        for page_count, layout in layouts
        for i in range(page_count)
    }
    clusters_df = queries.page_layout_clusters(spark, write_fetch_log(tmp_path, pages))
    assert_rows_equal(
        clusters_df.select("example_url", "pages", "variants"),
        [
            (f"u{page_counts[0]}-0", sum(page_counts), len(page_counts))
            for page_counts in expected.values()
        ],
    )
