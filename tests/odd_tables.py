"""Small edge-case tables with nulls, duplicates, ties and irregular whitespace.

All data is synthetic, including the malformed HTML and CSV.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from placefill.sources import inputs
from tests.helpers import DIRECTORY_HEADER

SCHEMAS = {
    "load_locations": inputs.LOCATIONS_SCHEMA,
    "directory_entries": inputs.DIRECTORY_SCHEMA,
    "lookup_entries": inputs.LOOKUPS_SCHEMA,
    "crawl_runs": inputs.RUNS_SCHEMA,
    "crawl_pages": inputs.FETCHES_SCHEMA,
    "search_pages": inputs.SEARCHES_SCHEMA,
    "member_pages": inputs.FETCHES_SCHEMA,
    "inbox_files": inputs.INBOX_SCHEMA,
    "match_reviews": inputs.VERDICTS_SCHEMA,
    "province_variants": inputs.PROVINCES_SCHEMA,
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

DIRECTORY_ORIGIN = "https://www.gids.example"
MEMBER_ORIGIN = "https://www.leden.example"
START_TIME = datetime(2024, 10, 1, tzinfo=UTC)

BLANKS = [None, None, "", " ", "\t\xa0", "\N{IDEOGRAPHIC SPACE}", "n.v.t.", " N.V.T. "]
VALID_POSTCODES = [
    "1000AA",
    "1000AB",
    "1000AD",
    "1000AF",
    "1000BA",
    "1000ZZ",
    "0123XY",
    "2000AA",
    "3000KL",
    "4000QQ",
]
POSTCODES = [
    *VALID_POSTCODES,
    *["1000AA"] * 6,
    "1000 aa",
    " 1000AB\n",
    "1000\xa0AD",
    "2000\tAA",
    "1000",
    "01234",
    "1000A",
    "",
    None,
]
BUSINESS_NAMES = [
    *(
        "Stal Rok",
        "stal  rok",
        " Stal Rok\xa0",
        "STAL ROK",
        "Stal Rök",
        "Stal Rokk",
        "Stal Kor",
        "Zoë's Stal",
        "ab",
    ),
    *(
        'Hoeve "De Rok"; vof',
        "Manege De Rokweide",
        "Manege De Rokweiden",
        "Fouthoeve",
        "\N{HORSE} Rok",
        "\N{FULLWIDTH TILDE}",
    ),
]
STREET_VARIANTS = [
    "Rokweg 1",
    "rokweg  1a",
    "2e Rokweg 12a",
    "Rokweg\xa012",
    " 7 Rokpad",
    "Rokpad",
    "Rokweg 01",
    "n.v.t. 3",
]
TOWN_VARIANTS = ["Rokdam", "ROKDAM ", "Oud  Rokdam", "Oud Rokdam", "Rokdam."]
LOOKUP_ERROR_MESSAGES = [
    "Geen FNRS-bedrijf",
    "Geen FNRS-bedrijf (postcode mismatch)",
    "Geen klikbaar resultaat",
    "Fout",
    " Fout",
]
KVK_NUMBER_VARIANTS = [
    *(
        "01234567",
        "1234567.0",
        " 01234567 ",
        "12345678.0.0",
        "12345678.0 ",
        "00000000",
        "12345",
        ".0",
        "87654321.0\n",
    ),
    *("010-1234567", "+31 10 1234567", "0031101234567", "0612345678.0"),
]
SPELLING_VARIANTS = [
    ("rokland", "rokland", 2),
    ("rôklân", "rokland", 2),
    ("noord-rok", "noord-rok", 1),
    ("noord rok", "noord-rok", 1),
    ("zilt", "zilt", 2),
    ("leegland", "leegland", 3),
]

COMPANY_HTML_FRAGMENTS = [
    *(
        "<h1>Stal Rok</h1>",
        "<H1>STAL <span>ROK</span></H1>",
        "<h1> </h1>",
        "<h1>Telefonisch CONTACT</h1>",
    ),
    *(
        "<h2>Hoeve &amp;amp; Zo&euml;</h2>",
        "<b>Vet",
        "<strong></strong>",
        "</b>",
        "</div>",
        "</span>",
        "<p/>",
        "<br>",
    ),
    *(
        "<div>Hoofdvestiging Stal Rok</div>",
        "<h3>hoofdvestiging</h3>",
        " Hoofdvestiging: ",
        "<i>Hoofdvestigingen</i>",
    ),
    *(
        "<div>Rokweg\n 1</div>",
        "<div>1000&nbsp;AA Oud  Rokdam</div>",
        "<div>2000AA</div>",
        "<td>9999 ZZ Elders</td>",
    ),
    *(
        "<p>Stal Rok is gevestigd op het adres: Rokweg 1-2 a 1000 AB te Rokdam.</p>",
        "<p>Kort",
        "\r\n ",
        "<li>",
    ),
    *(
        "<p>Wij zitten sinds 1999 aan de 2e Rökweg 12, 3000KL TE 's-Rokdam aan Zee</p>",
        "<p>é1000 AD of 1000 ADé</p>",
    ),
    *(
        "<h3>KVK inschrijving</h3>",
        "<div>KvK <b>nummer</b>: 01234567</div>",
        "kvknummer 123456789012",
    ),
    *(
        "<div>Telefoonnummer <span>010-123 45 67</span></div>",
        "<dt>Ons telefoonnummer</dt><dd>0101234567</dd>",
    ),
    *(
        "<script>'<h1>1000 AA</h1>'</script>",
        "<style>a>b{}</style>",
        "<!-- <h1>Nee</h1> -->",
        "1 < 2 <3 ",
    ),
    *(
        '<div class="kaart bedrijf" id="x"><a href="#">Rok</a> Rokweg 1, 1000 AA - Rokdam, 0101234567</div>',
        "<div>",
    ),
    *(
        '<article id="x"><h3>Ander</h3></article>',
        '<div id="" class=Bedrijf><a></a><b>B</b>;2000 AA ,</div>',
    ),
    *(
        "<li>Stal Rok</li>",
        f"<li>{'lang ' * 50}a</li>",
        f"<div>{'lang ' * 50}b</div>",
        '<img alt="a > b" src=x/>',
    ),
    *(
        '<a href="/telefoonnummer" class="kvknummer 7654321">',
        "100% + %3C > &lt;b&gt;",
        "</a#>",
        "<i id='# 1>'>",
    ),
    *(
        "<p>telefoonnummer: +31101234567",
        "<!DOCTYPE x>",
        "&nbsp;Hoofdvestiging&#32;",
        "<?pi?>",
    ),
]
MEMBER_HTML_FRAGMENTS = [
    *(
        "<h1>Stal <em>Rok</em></h1>",
        "<address>Rokweg 1<br>\r\n 1000 AA Oud Rokdam<br/>NL</address>",
        "<address>",
    ),
    *(
        '<div class="a fnrs-bedrijf__adres"><p>Rok<b>weg</b>\n2<p><span>1000</span>\xa0 AB</div>',
        "<div>2000AA, Rokdam",
    ),
    *(
        '<a href="tel:1"> 010 -\n1234567 </a>',
        "<a href='TEL:2'>2</a>",
        "Postbus 7 <!-- x --> 1000 AD Rokdam",
        "<hr>",
    ),
]
CSV_CELLS = [
    '"a,b;c"',
    '"zeg ""hoi"""',
    '"twee\r\nregels"',
    '""',
    "",
    "NA",
    '"nan"',
    " NA",
    'x"y',
    '"a"b',
    "1\r2",
]


def write(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in SCHEMAS as Parquet; tables missing from `tables` are written empty."""
    for table_name in SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> str:
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )
    return str(path)


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def random_business() -> tuple:
        return tuple(
            rng.choice([*values, *values, *BLANKS])
            for values in (
                BUSINESS_NAMES,
                STREET_VARIANTS,
                TOWN_VARIANTS,
                KVK_NUMBER_VARIANTS,
            )
        )

    def random_event_time() -> datetime:
        return START_TIME + timedelta(
            days=rng.choice([-40, -1, 0, 0, 3, 31]), microseconds=rng.choice([0, 0, -1])
        )

    directory_postcodes, lookup_postcodes = (
        rng.sample(POSTCODES, len(POSTCODES) - 7) for _ in range(2)
    )
    entries = [
        (
            i,
            rng.choice("abc") + "_manege.csv",
            random_event_time(),
            rng.choice(directory_postcodes),
            *random_business(),
        )
        for i in range(3, 200, 2)
    ]
    lookups = [
        (
            i,
            random_event_time(),
            rng.choice(lookup_postcodes),
            rng.choice([*LOOKUP_ERROR_MESSAGES * 3, *BUSINESS_NAMES, None, "", " "]),
            *random_business()[1:],
        )
        for i in range(1, 50)
    ]
    loads = [
        (
            rng.choice(POSTCODES),
            rng.choice([random_event_time(), random_event_time(), None]),
            rng.choice([None, 0, -5, 900]),
        )
        + tuple(rng.choice([value, *BLANKS[:3]]) for value in random_business())
        + (rng.choice(KVK_NUMBER_VARIANTS + BLANKS),)
        for _ in range(399)
    ]
    return {
        "load_locations": [
            (i, *load) for i, load in enumerate(loads + loads[:20] + loads[:5], start=1)
        ],
        "directory_entries": entries,
        "lookup_entries": lookups,
        "match_reviews": [
            (i, rng.randrange(30), rng.randrange(60), rng.choice([True, False, None]))
            for i in range(1, 60)
        ],
        "province_variants": SPELLING_VARIANTS,
        "inbox_files": _generate_inbox_files(rng),
        **_generate_directory_site_tables(rng),
        **_generate_member_site_tables(rng),
    }


def _generate_fetch_log(rng: random.Random, page_factories: dict) -> list[tuple]:
    attempts = [
        (url, factory)
        for url, factory in page_factories.items()
        for _ in range(rng.choice([1, 2, 2, 3, 5]))
    ]
    rng.shuffle(attempts)
    rows = [
        (
            i,
            url,
            _random_timestamp(rng),
            rng.choice([200] * 9 + [404, 410, 429, 503, None]),
            rng.choice([factory()] * 18 + ["", None]),
        )
        for i, (url, factory) in enumerate(attempts, start=-3)
    ]
    return rows + rng.choices(rows, k=len(rows) // 4)


def _random_timestamp(rng: random.Random) -> datetime:
    return START_TIME + timedelta(
        minutes=rng.choice([-70, 0, 0, 5, 10, 15]), microseconds=rng.choice([0, 0, 1])
    )


def _generate_directory_site_tables(rng: random.Random) -> dict[str, list[tuple]]:
    towns = ["rokdam", "Oud-Rokdam", "zilthoek", "verweg"]
    slugs = [
        "stal-rok",
        "rok4paard_bv",
        "stal-rok/",
        "hoeve?p=1&q=2",
        "--",
        "zoë's-STAL",
        "weg",
    ]
    root_urls = [
        f"{DIRECTORY_ORIGIN}/{name}" for name in ("paarden", "ezels", "pony", "nooit")
    ]

    def generate_link(href: str, extra_attrs: str = "") -> str:
        href = rng.choice(
            ["", "", DIRECTORY_ORIGIN, "//www.gids.example"]
        ) + href.replace("&", "&amp;")
        templates = [
            '<a href="{}"{}>x</a>',
            '<A title=">" HREF = "{}"{}> <i>y</i>\nz</A>',
            "<a href={}{}>",
        ]
        return rng.choice(templates).format(href, extra_attrs)

    def generate_root_page() -> str:
        headings = [
            "<h2>Rôklân</h2>",
            "<b>NOORD\xa0 ROK en zilt</b>",
            "<h3>Zilt, Rok<i>land</i>",
            "<h4></h4>",
            "<b>Zilt</b>",
        ]
        other_links = [
            generate_link("/paarden"),
            generate_link("/"),
            "<a href='uitleg.html'>?</a>",
            "<a href=https://elders.example/x>",
            "<a>",
        ]
        return "".join(
            rng.choices(
                [
                    *headings,
                    *other_links,
                    *(generate_link(f"/in/{town}") for town in towns * 3),
                ],
                k=16,
            )
        )

    def generate_place_page(town: str) -> str:
        company_links = [
            generate_link(f"/{rng.choice([town, town, town.upper(), 'rokdam'])}/{slug}")
            for slug in rng.choices(slugs, k=7)
        ]
        layouts = [
            "{}",
            "<li>{} 1000 AA",
            "<article>{} 9999ZZ</article>",
            "<div class=bedrijf>{}</div> 2000 AA",
        ]
        pagination_hrefs = [f"/in/{town}?p={page}" for page in (2, 3, 4)] + [
            f"/in/{town}",
            "/in/rokdam?p=2",
        ]
        pagination_links = [
            generate_link(href, rng.choice([' rel="next"'] * 3 + [" rel=NEXT"]))
            for href in rng.sample(pagination_hrefs, 2)
        ]
        return "".join(
            [rng.choice(layouts).format(link) for link in company_links]
            + pagination_links
        )

    def generate_company_page() -> str:
        address_block = [
            "<div>Hoofdvestiging Rok</div><div>Rokweg 1</div>",
            f"<div>{rng.choice(VALID_POSTCODES[:3])} Rokdam</div>",
        ]
        fragments = rng.choices(COMPANY_HTML_FRAGMENTS, k=rng.randrange(14))
        return "".join(
            fragments[:3]
            + rng.choice([address_block, address_block[:1], []])
            + fragments[3:]
        )

    page_factories = dict.fromkeys(
        [*root_urls[:3], f"{DIRECTORY_ORIGIN}/"], generate_root_page
    )
    for town in towns[:3]:
        page_factories |= {
            f"{DIRECTORY_ORIGIN}/in/{town}{query}": lambda town=town: generate_place_page(
                town
            )
            for query in ("", "?p=2", "?p=3")
        }
        page_factories |= {
            f"{DIRECTORY_ORIGIN}/{town}/{slug}": generate_company_page
            for slug in slugs[:-1]
        }
    page_factories |= {
        f"{DIRECTORY_ORIGIN}/noord-rok/los-{i}": generate_company_page
        for i in range(150)
    }
    province_filters = [
        None,
        "",
        "Rôklân",
        " NOORD ROK ,zilt,",
        "nergens",
        " ",
        "rokland,noord-rok,Rokland",
    ]
    runs = [
        (
            i,
            rng.choice(root_urls),
            rng.choice(province_filters),
            rng.choice([None, -1, 0, 1, 2, 4]),
            rng.choice([None, False, True]),
        )
        for i in range(1, 25)
    ]
    return {"crawl_pages": _generate_fetch_log(rng, page_factories), "crawl_runs": runs}


def _generate_member_site_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def generate_member_page() -> str:
        body = "".join(rng.choices(MEMBER_HTML_FRAGMENTS, k=rng.randrange(5)))
        return rng.choice(
            ["<title>1000 ZZ</title><body><h1> Lid </h1>{}</body>"] * 4 + ["{}"]
        ).format(body)

    def generate_search_page() -> str | None:
        origin = rng.choice(["", MEMBER_ORIGIN, "//www.leden.example"])
        result_links = (
            f'<a href="{origin}/fnrs-bedrijven/{rng.randrange(32)}?a&amp;b">'
            for _ in range(rng.randint(1, 12))
        )
        links_html = '<a href="/fnrs-bedrijven">Zoek</a>' + "".join(result_links)
        notices = [
            "<p>GEEN <b>bedrijven</b>\ngevonden</p>",
            "<script>geen bedrijven gevonden</script>",
            "",
            "",
            "",
        ]
        return rng.choice(
            [None, "", "<li>Lid</li>", *[rng.choice(notices) + links_html] * 8]
        )

    search_texts = [
        *VALID_POSTCODES[:-1],
        *VALID_POSTCODES[:3] * 3,
        "1000 AA",
        "1000\xa0AD",
        "1000",
        "",
    ]
    searches = [
        (i, rng.choice(search_texts), _random_timestamp(rng), generate_search_page())
        for i in range(1, 70)
    ]
    searches.append((70, "01234", START_TIME, None))
    page_factories = {
        f"{MEMBER_ORIGIN}/fnrs-bedrijven/{member_id}?a&b": generate_member_page
        for member_id in range(30)
    }
    return {
        "search_pages": searches + rng.choices(searches, k=15),
        "member_pages": _generate_fetch_log(rng, page_factories),
    }


def _generate_inbox_files(rng: random.Random) -> list[tuple]:
    def generate_csv(columns: list[str], delimiter: str) -> str:
        header = rng.sample(columns, len(columns) - rng.choice([0, 0, 0, 1]))
        lines = [
            rng.choice([delimiter] * 9 + ["|"]).join(
                rng.choice([column, f'"{column}"']) for column in header
            )
        ]
        for _ in range(rng.randrange(8)):
            values = [
                rng.choice(
                    VALID_POSTCODES[:4]
                    if "postcode" in column.lower()
                    else CSV_CELLS + KVK_NUMBER_VARIANTS[:5]
                )
                for column in header
            ]
            lines.append(
                delimiter.join(
                    rng.choice([values] * 5 + [values[:2], [*values, ""], [], [" "]])
                )
            )
        line_end = rng.choice(["\n", "\r\n"])
        prefix = rng.choice(["", "\N{BYTE ORDER MARK}", line_end])
        suffix = rng.choice(["", line_end, '\n"open\n,'])
        return prefix + line_end.join(lines) + suffix

    def generate_postcode_list() -> str:
        header_lines = rng.choice(
            [
                ["Lijst", "", " POSTCODES\xa0"],
                ["\N{BYTE ORDER MARK}Postcodes"],
                ["Zonder kop"],
            ]
        )
        return rng.choice(["\n", "\r\n"]).join(
            header_lines
            + rng.choices([*POSTCODES[:-1], "9999 zz", "Postcodes", '"a,'], k=9)
        )

    location_columns = [
        "Nr",
        "POSTCODE_LADEN",
        "Straatnaam",
        "Naam stal",
        "Woonplaats",
        "Hotel",
    ]
    files = [
        ("a/x_manege.csv", None),
        ("x_locaties.csv", ""),
        ("x_postcodes.csv", None),
        ("x_MANEGE.csv", "Postcode"),
    ]
    for _ in range(14):
        files.append(
            (
                f"{rng.choice('ab')}/rok_manege.csv",
                generate_csv([*DIRECTORY_HEADER, "Plaats", "Extra"], ","),
            )
        )
        files.append(
            (
                "week_locaties.csv",
                generate_csv(location_columns[: rng.choice([2, 4, 6, 6])], ";"),
            )
        )
        files.append(("extra_postcodes.csv", generate_postcode_list()))
    return [(i, *file) for i, file in enumerate(files + files[4:8], start=1)]
