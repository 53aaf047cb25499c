"""Tests for HTML parsing, message passing and the trained main-text extractor. All pages are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from placefill.errors import InputError
from placefill.llm import main_text, page_tree, tree_model
from tests.helpers import assert_rows_equal
from tests.llm import corpus

LAYOUTS = [
    "<nav>{menu}</nav><article><h1>{head}</h1>{body}</article><aside><p>{side}</aside><footer>&copy; {foot}</footer>",
    "<div id=menu>{menu}</div><div class=post><h1>{head}</h1><div class=ad>{foot}</div>{body}</div>"
    "<div class=comments>{talk}</div>",
    "<table><tr><td>{menu}<p>{side}<td><h2>{head}</h2>{body}</table><div>Copyright {foot}</div>",
    "<div><div>{menu}</div><div><h1>{head}</h1><div>{body}</div></div><div><h3>Comments</h3>{talk}</div></div>",
]
UNSEEN_LAYOUT = (
    "<header>{menu}</header><div class=cookies><p>{side}</div><main><section class=story><h1>{head}</h1>{body}"
    "</section><section id=discussion>{talk}</section></main><form><p>{foot}</p><input></form>"
)


def labelled(seed, layout):
    rng = random.Random(seed)

    def generate_text(*lengths):
        return corpus.prose(rng.getrandbits(32), rng.choice(lengths))

    heading = generate_text(4, 7)
    paragraphs = [generate_text(40)] + [
        generate_text(2, 20, 90) for _ in range(rng.randrange(6))
    ]
    markup = layout.format(
        head=heading,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        menu="".join(f"<a href=/>{generate_text(1)}</a> " for _ in range(5)),
        talk="".join(
            f"<div><b>{generate_text(1)}</b><p>{generate_text(10, 120)}</div>"
            for _ in range(rng.randint(2, 4))
        ),
        side=generate_text(30),
        foot=generate_text(5),
    )
    return f"<title>{heading}</title>{markup}", "\n".join([heading, *paragraphs])


@pytest.fixture(scope="module")
def extractor(spark):
    pages = [labelled(seed, LAYOUTS[seed % 4]) for seed in range(150)] + [
        (None, "x"),
        ("<p>x", None),
    ]
    return main_text.train(
        spark.createDataFrame(pages, "html string, main_text string"), sample_pages=120
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a\n\t<b>b</b>c&nbsp; d <p>e<br>f<hr>g", ["a bc d", "e", "f", "g"]),
        (
            "&lt;p&gt; &amp;lt; &#233;&#xE9;&eacute; &bogus; 1 < 2 <3",
            ["<p> &lt; ééé &bogus; 1 < 2 <3"],
        ),
        (
            "&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;",
            ["\N{REPLACEMENT CHARACTER} A"],
        ),
        (
            'a<SCRIPT>if (1 < 2) x = "</p>"</Script >b<style>p {}</style><!-- <p>c --><?x?>d',
            ["abd"],
        ),
        ("<P title='a > b' data-x=\"<p>\">a</DIV>b</p>c", ["ab", "c"]),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul><table><tr><td>e<td>f<tr><td>g</table>",
            list("abcdefg"),
        ),
        (
            "<p>a<span hidden>x</span>b<div style='display: none'><p>y</div><button>z</button>c",
            ["ab", "c"],
        ),
        (
            "<select><option>x<option>y</select><textarea><p>z</textarea><svg><path/><text>t</text></svg>a",
            ["a"],
        ),
        ("<b><p>a</b>b</p><h1>c</h2>d<a href='cut off", ["ab", "c", "d"]),
        ("a<!-- never closed <p>b", ["a"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(markup, blocks):
    assert [node.text for node in page_tree.parse(markup).nodes if node.text] == blocks


def test_message_passing_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    parents = [-1, 0, 1, 1, 0, 4, 5]
    features = rng.normal(size=(9, 4))
    weights = rng.normal(size=(3, 3, 4))
    expected = np.zeros((3, 3, 7))
    for states in product([tree_model.WRAPPER], *[tree_model.STATES] * 6):
        edges = [(states[parents[node]], states[node], node) for node in range(1, 7)]
        if all(parent_state <= state for parent_state, state, _ in edges):
            potential = np.exp(
                sum(
                    weights[parent_state, state] @ features[2 + node]
                    for parent_state, state, node in edges
                )
            )
            expected[tuple(zip(*edges))] += potential
    actual = tree_model.compute_marginals(
        tree_model.Forest.of([[-1, 0], parents]), features, weights
    )
    assert actual[:, :, 3:] == pytest.approx(
        expected[:, :, 1:] / expected[:, :, 1].sum()
    )


def test_extractor_generalizes_to_held_out_pages_and_unseen_layout(spark, extractor):
    pages = [
        labelled(seed, [*LAYOUTS, UNSEEN_LAYOUT][seed % 5])
        for seed in range(1000, 1200)
    ]
    extracted_df = extractor.extract(
        spark.createDataFrame(pages, "html string, main_text string")
    )
    assert extracted_df.filter("text = main_text").count() >= 0.97 * len(pages)


def test_extractor_handles_edge_case_pages(spark, extractor):
    markup, text = labelled(1, LAYOUTS[0])
    extra_paragraphs = [corpus.prose(seed, 12) for seed in range(20_000)]
    expected_by_html = {
        None: "",
        "": "",
        "<script>only()</script><div></div>": "",
        "<nav><a href=/>Home</a></nav><footer>&copy; Somebody</footer>": "",
        "<" * 50_000 + "<a " * 50_000: None,
        "<div>" * 5000 + markup: text,
        markup.replace(
            "</article>", f"<p>{'<p>'.join(extra_paragraphs)}</article>"
        ): "\n".join([text, *extra_paragraphs]),
    }
    extracted_df = extractor.extract(
        corpus.with_conflicting_columns(
            corpus.frame(spark, html=[*expected_by_html] * 2), "Text"
        )
    )
    corpus.assert_conflicting_columns_preserved(extracted_df)
    assert all(
        row.text is not None and expected_by_html[row.html] in (row.text, None)
        for row in extracted_df.collect()
    )
    assert_rows_equal(extractor.extract(extracted_df.limit(0)), [])


def test_training_requires_a_labelled_page(spark):
    with pytest.raises(InputError, match="no labelled pages"):
        main_text.train(
            spark.createDataFrame([("<p>x", None)], "html string, main_text string")
        )
