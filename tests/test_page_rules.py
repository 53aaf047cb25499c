"""Tests for single-page parsing rules, with hand-computed expected values. All markup is synthetic."""

import random
import time

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from placefill.functions.tidy import normalize_html
from placefill.plans import companies, members, pages
from placefill.queries.catalog import all_queries
from placefill.sources import inputs
from tests import odd_tables
from tests.brute_force.results import BruteForceReference
from tests.helpers import assert_rows_equal
from tests.odd_tables import START_TIME


@pytest.fixture
def read(spark):
    def run(plan, html, url="https://www.gids.example/rokdam/rok4paard_bv"):
        return plan(
            spark.createDataFrame(pa.table({"url": [url], "html": [html]}))
        ).collect()

    return run


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<title>T</title><script>a<b>c</b></script><STYLE>x</style ><!-- <p>y --> z",
            "T z",
        ),
        ('<a title="1 > 0">link</a> 1 < 2 <3', "link 1 < 2 <3"),
        ("&amp;lt; &euml;&#235;&#xEB; &nbsp;<br>&unknown;", "&lt; ëëë &unknown;"),
        ("a<!-- never closed <p>b", "a"),
        ("a<script>never closed <p>b", "a"),
        ('a<a href="cut', 'a<a href="cut'),
        ("<script/>shown", "shown"),
        ("&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;", "\N{REPLACEMENT CHARACTER}A"),
        ("", ""),
    ],
    ids=range(9),
)
def test_page_text(read, html, text):
    assert read(pages.texts, html)[0].spaced_text == text


def test_end_tag_closes_nested_elements_and_unmatched_end_tag_is_ignored(read):
    elements = read(pages.text_elements, "<div><p>a<b>b</i>c<P>d</div>e<h2/>f<strong>g")
    assert [(row.tag, row.spaced_text) for row in elements] == [
        ("p", "a b c d"),
        ("b", "b c d"),
        ("p", "d"),
        ("h2", ""),
        ("strong", "g"),
    ]


def test_link_targets(read):
    html = (
        "<a href=/a/B/>1</a><A data-href=x HREF='//h:8/p?q=/r#s'></A>"
        "<a name=n></a><a href></a><a href='x?a&amp;b&copy=1'>"
    )
    assert [
        (row.target, row.host, row.path, row.slug) for row in read(pages.links, html)
    ] == [
        ("https://www.gids.example/a/B/", "www.gids.example", "/a/B/", "b"),
        ("https://h:8/p?q=/r#s", "h:8", "/p", "p"),
        ("", "", "", ""),
        ("x?a&b&copy=1", "", "x", "x"),
    ]


@pytest.mark.parametrize(
    ("html", "name", "source"),
    [
        ("<h2>Twee</h2><h1>Stal <i>Rok</i></h1>", "StalRok", "heading"),
        ("<h1></h1><h2>Twee</h2><b>Vet</b>", "Vet", "bold"),
        ("<h1>Telefonisch Contact</h1><b>Vet</b>", "Rok4Paard Bv", "slug"),
    ],
)
def test_company_name(read, html, name, source):
    assert read(companies.names, html)[0][1:] == (name, source)


def test_generic_heading_is_kept_when_url_has_no_slug(read):
    assert (
        read(companies.names, "<h1>Telefonisch contact</h1>", "https://x.example/")[
            0
        ].name
        == "Telefonisch contact"
    )


@pytest.mark.parametrize(
    ("html", "address"),
    [
        (
            "<h3>Hoofdvestiging</h3>Rokweg 1<br>1000 AA Oud Rokdam",
            ("Rokweg 1", "1000AA", "Oud Rokdam", "block"),
        ),
        (
            "<h3>Hoofdvestiging</h3>Telefoon<br>1000 AA Rokdam<p>" + "x" * 31,
            (None, None, None, None),
        ),
        (
            "<p>Wij zijn gevestigd op: Rokweg 1 a 1000AA te Oud Rokdam",
            ("Rokweg 1 a", "1000AA", "Oud", "intro"),
        ),
        (
            "<p>Wij zijn gevestigd op: Rokweg 1, 1000 AA te Rokdam.",
            (None, "1000AA", "Rokdam.", "intro"),
        ),
        (
            "<h3>Hoofdvestiging</h3>Rokpad 2<br>2000 BB<p>Post gaat naar: Postbus 7 1000 AA te Rokdam",
            ("Rokpad 2", "1000AA", "Rokdam", "intro"),
        ),
    ],
)
def test_address_extraction_with_fallback(read, html, address):
    [record] = read(companies.records, html)
    assert (
        record.street,
        record.postcode,
        record.town,
        record.postcode_source,
    ) == address


@pytest.mark.parametrize(
    ("written", "contact"),
    [
        ("010-1234567", "010-1234567"),
        ("+31612345678", "+31612345678"),
        ("06-12345678", "00123456"),
        ("+31 6 12345678", "00123456"),
    ],
)
def test_contact_falls_back_from_phone_to_company_number(read, written, contact):
    html = f"<p>KVK nummer: 00123456</p><p>Telefoonnummer {written}</p><a href='tel:0201234567'>0201234567</a>"
    assert read(companies.contacts, html)[0].contact == contact


def test_member_address_lines_end_at_block_tags_only(read):
    html = "<h1>Lid</h1><address>Rok<b>weg</b>\n1<br><span>1000</span>\xa0 AA Oud Rokdam</address><a href=tel:1> 010 </a>"
    assert read(members.details, html)[0][1:] == (
        "Lid",
        "Rokweg 1",
        "1000AA",
        "Rokdam",
        "010",
    )


@pytest.mark.parametrize(
    "noise",
    [
        pytest.param("<div>" * 50_000, id="deep"),
        pytest.param("</div>" * 50_000 + "<i>", id="stray"),
        pytest.param("<p></div>" * 50_000, id="deep and stray"),
        pytest.param("<a href=x>y</a>" * 50_000, id="links"),
        pytest.param("woord 1 " * 100_000, id="text"),
        pytest.param("a" + " " * 500_000, id="white space"),
        pytest.param("< " * 100_000, id="brackets"),
    ],
)
def test_extracts_address_at_end_of_large_page(read, noise):
    [record] = read(companies.records, noise + ": Rokweg 1 1000 AA te Rokdam")
    assert (record.street, record.postcode, record.town) == (
        "Rokweg 1",
        "1000AA",
        "Rokdam",
    )


def test_invalid_utf8_bytes_are_replaced(spark):
    invalid_df = spark.range(1).select(
        lit("u").alias("url"), lit(b"<h1>a\xffb</h1>").cast("string").alias("html")
    )
    assert companies.records(invalid_df).first().name == "a\N{REPLACEMENT CHARACTER}b"


def test_normalized_html_format(spark):
    page = (
        spark.range(1)
        .select(normalize_html(lit("<P class=x>A<b>&euml;&gt;</p><!-- -->")))
        .first()[0]
    )
    assert page == '<! # 0><p class="x" # 1>A<b # 2>ë%3E</2 1></1 p 0></ 0>'


def test_dutch_provinces_are_built_in(spark):
    provinces = inputs.read_provinces(spark, "nl")
    df = spark.range(1).select(
        provinces.of_heading(lit("In  Zuid\xa0Holland")),
        provinces.labels(lit("Fryslân, x")),
    )
    assert tuple(df.first()) == ("zuid-holland", ["friesland", "x"])


@pytest.fixture(scope="module")
def soup_dir(tmp_path_factory):
    """Generate thousands of pages with randomly nested, unclosed and unmatched tags around the parser's keywords."""
    rng = random.Random(8)
    tags = "a b p h1 h2 h3 li div span strong article address body br DIV".split()
    attributes = [
        "",
        "",
        "",
        " id=x",
        " href=/a/b",
        " HREF='tel:1'",
        ' class="bedrijf fnrs-bedrijf__adres"',
        " /",
    ]
    words = [
        *(
            "Hoofdvestiging",
            "Hoofdvestiging Rok",
            "Telefoonnummer",
            "010-1234567",
            "kvk",
            "nummer:",
            "01234567",
        ),
        *(
            "Rokweg 1",
            "1000",
            "AA",
            "1000 AA",
            "2000BB Rokdam",
            "te Zilthoek",
            "een tamelijk lange zin zonder adres",
        ),
        *(
            " ",
            " ",
            "\n",
            "&nbsp;",
            "&amp;",
            "&lt;i&gt;",
            "< ",
            ">",
            "%",
            "+",
            "é",
            "\N{HORSE}",
            "<!-- <p> -->",
        ),
    ]

    def generate_token():
        tag = rng.choice(tags)
        return rng.choice(
            [
                f"<{tag}{rng.choice(attributes)}>",
                f"</{tag}>",
                rng.choice(words),
                rng.choice(words),
            ]
        )

    rows = [
        (
            i,
            f"u{i}",
            START_TIME,
            200,
            "".join(generate_token() for _ in range(rng.randrange(70))),
        )
        for i in range(3000)
    ]
    return odd_tables.write(
        tmp_path_factory.mktemp("soup"), {"crawl_pages": rows, "member_pages": rows}
    )


@pytest.mark.parametrize(
    "name",
    [
        *(
            "page_text",
            "page_elements",
            "page_links",
            "listing_blocks",
            "listing_block_fields",
            "member_details",
        ),
        *(
            "company_address_block",
            "company_address_intro",
            "company_contact",
            "company_records",
        ),
    ],
)
def test_malformed_html_parsing_matches_dom_reference(spark, soup_dir, name):
    assert_rows_equal(
        all_queries()[name](spark, soup_dir),
        getattr(BruteForceReference(soup_dir), name)(),
    )


def test_unclosed_and_closed_headings_have_similar_runtime(spark, tmp_path_factory):
    def time_links_query(heading):
        html = "".join(
            f"<div>{heading * 100}<h2>Zilt</h2><a href=/in/{i}></a>" for i in range(40)
        )
        tables = {
            "crawl_pages": [(1, "root", START_TIME, 200, html)],
            "crawl_runs": [(1, "root", None, None, None)],
        }
        folder = odd_tables.write(tmp_path_factory.mktemp("root"), tables)
        start = time.perf_counter()
        links = all_queries()["place_links"](spark, folder).collect()
        return time.perf_counter() - start, links

    (closed_time, closed), (unclosed_time, unclosed) = map(
        time_links_query, ("<b>some text</b>", "<b>some text")
    )
    assert closed == unclosed and len(closed) == 40
    assert unclosed_time < 3 * closed_time + 3
