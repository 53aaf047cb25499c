"""Tests for the Bloom filter cascade and URL filtering rules. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from placefill.errors import InputError
from placefill.llm import queries, url_filter
from placefill.llm.bloom_cascade import BloomCascade
from tests.helpers import assert_rows_equal, connect_duckdb, physical_plan
from tests.llm import corpus

EXPECTED_VERDICTS = {
    None: ("", "", None, "allow"),
    "example.net/de/": ("", "", None, "allow"),
    "://": ("", "", None, "allow"),
    "http://a.net": ("a.net", "", None, "allow"),
    "http://a.net?x=/en/": ("a.net", "", None, "allow"),
    "http://net/": ("net", "/", "net/", "block"),
    "HTTP://WWW.Example.NET/en/1#/x": (
        "www.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://planet/": ("planet", "/", None, "allow"),
    "http://a.net:80/": ("a.net:80", "/", None, "allow"),
    "x\n://É.example.com/de/\n?u=http://b.org/fr/": (
        "É.example.com",
        "/de/\n",
        "example.com/de/",
        "block",
    ),
    f"http://{'a.' * 9000}org/fr/": (f"{'a.' * 9000}org", "/fr/", "org/fr/", "allow"),
}


def test_bloom_cascade_is_exact_on_universe_and_space_efficient(spark):
    universe_df = spark.range(200_000).selectExpr(
        "id", "IF(id = 1, NULL, string(id % 150000)) AS key"
    )
    cascade = BloomCascade.build(universe_df.filter("id % 30 = 0"), universe_df)
    assert universe_df.filter(
        cascade.contains(col("key")) != (col("id") % 30 == 0)
    ).isEmpty()
    assert len(cascade.levels) >= 3
    assert sum(8 * len(level.words) for level in cascade.levels) < 2 * 5000
    with pytest.raises(InputError, match="more than 1000 bytes"):
        BloomCascade.build(
            universe_df.filter("id % 30 = 0"), universe_df, max_bytes=1000
        )


def test_sample_verdicts_match_duckdb_without_joins_shuffles_or_python_udfs(
    spark, sample_dir
):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert_rows_equal(
        verdicts_df,
        connect_duckdb(sample_dir).execute(queries.URL_VERDICTS_SQL).fetchall(),
    )
    assert not any(
        operator in physical_plan(verdicts_df)
        for operator in ("Join", "Exchange", "Python")
    )


def test_handles_edge_case_and_duplicate_urls(spark, tmp_path):
    folder = corpus.write(
        tmp_path,
        pages=[(page_id, url, None) for page_id, url in enumerate(EXPECTED_VERDICTS)]
        * 2,
    )
    assert_rows_equal(
        queries.url_verdicts(spark, folder),
        [(page_id, *row) for page_id, row in enumerate(EXPECTED_VERDICTS.values())] * 2,
    )


def test_overlapping_rules_resolve_by_longest_match(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        return ".".join(rng.choices("abc", k=rng.randint(1, 4))), "/" + "".join(
            rng.choices("xy/", k=rng.randrange(4))
        )

    def compute_expected_row(host, path):
        matching_rules = [
            (len(h + p), v, h + p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "block", None))
        return host, path, rule, verdict

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(300)
    ]
    host_path_pairs = [generate_host_and_path() for _ in range(2000)]
    pages_df = corpus.with_conflicting_columns(
        corpus.frame(
            spark, url=[f"http://{host}{path}" for host, path in host_path_pairs]
        ),
        "Host",
    )
    verdicts_df = url_filter.apply_url_rules(
        pages_df,
        spark.createDataFrame(rules, ["verdict", "host", "path"]),
        default="block",
    )
    assert_rows_equal(
        verdicts_df.select("host", "path", "rule", "verdict"),
        [compute_expected_row(*pair) for pair in host_path_pairs],
    )
    corpus.assert_conflicting_columns_preserved(verdicts_df)


def test_handles_empty_rules_empty_table_and_null_rule_path(spark, tmp_path):
    pages_df = corpus.frame(spark, url=["http://a.net"])
    assert (
        url_filter.apply_url_rules(pages_df, url_filter.build_rule_table(spark, []))
        .first()
        .verdict
        == "allow"
    )
    assert (
        url_filter.apply_url_rules(
            pages_df, url_filter.build_rule_table(spark, [("block", "NET", None)])
        )
        .first()
        .verdict
        == "block"
    )
    assert queries.url_verdicts(spark, corpus.write(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "rule", [("deny", "net", "/"), ("block", None, "/"), ("block", "ne", "t/")]
)
def test_rejects_malformed_rules(spark, rule):
    with pytest.raises(InputError, match="A rule needs"):
        url_filter.apply_url_rules(
            corpus.frame(spark, url=["http://a.net/"]),
            url_filter.build_rule_table(spark, [rule]),
        )
