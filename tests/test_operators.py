"""Test the generic operators against brute-force implementations, using random data with skewed keys."""

import random
from collections import Counter
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    nullif,
    repeat,
    spark_partition_id,
    struct,
    when,
)

from placefill import settings
from placefill.operators import graph, ordered
from placefill.operators.as_of import as_of_join
from placefill.operators.bloom import BloomFilter
from placefill.operators.closest_text import find_closest_text
from placefill.operators.filters import filter_not_null
from placefill.operators.lookup import Lookup
from placefill.operators.similarity_join import trigram_join
from placefill.plans import inbox
from placefill.queries.tables import Tables
from placefill.session import configured
from placefill.sources import inputs
from tests.brute_force.results import find_closest_match, group_by
from tests.helpers import assert_rows_equal, physical_plan


def largest_partition_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def add_typos(rng, name, num_edits, alphabet="abkor é\N{HORSE}"):
    for _ in range(num_edits):
        position = rng.randrange(len(name) + 1)
        name = (
            name[:position]
            + rng.choice(["", rng.choice(alphabet)])
            + name[position + rng.randrange(2) :]
        )
    return name or "x"


def generate_names(rng, count):
    syllables = ["rok", "dam", "zil", "tër", "ko", "bam", "vel", "mis", "\N{HORSE}"]
    prefixes = ["stal ", "manege de ", "pensionstal ", ""]
    return [
        rng.choice(prefixes) + "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        for _ in range(count)
    ]


@pytest.fixture
def passes(monkeypatch):
    """Record each time a graph algorithm materializes a DataFrame."""
    calls = []
    original_materialize = graph.materialize_measured

    def materialize_spy(df, **metrics):
        calls.append(1)
        return original_materialize(df, **metrics)

    monkeypatch.setattr(graph, "materialize_measured", materialize_spy)
    return calls


class TestLookup:
    @pytest.fixture
    def facts(self, spark):
        return spark.range(30_000).selectExpr(
            "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key"
        )

    @pytest.fixture
    def values(self, spark):
        return spark.range(500).selectExpr(
            "nullif(id, 3) AS key", "concat('v', id) AS value"
        )

    @pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
    def test_salted_join_matches_plain_join(self, facts, values, as_if_large, how):
        joined_df = Lookup.build(values, "key").attach(facts, how)
        assert_rows_equal(
            joined_df,
            facts.join(values, "key", how).select(joined_df.columns).collect(),
        )

    def test_hot_and_null_keys_are_evenly_partitioned(self, facts, values, as_if_large):
        assert (
            largest_partition_share(facts.join(values.hint("merge"), "key", "left"))
            > 0.33
        )
        assert largest_partition_share(Lookup.build(values, "key").attach(facts)) < 0.25

    def test_duplicate_rows_are_spread_across_partitions(
        self, spark, values, as_if_large
    ):
        duplicates_df = spark.range(30_000, numPartitions=60).selectExpr("7L AS key")
        assert (
            largest_partition_share(Lookup.build(values, "key").attach(duplicates_df))
            < 0.4
        )

    def test_broadcast_depends_on_measured_size(self, spark, facts, values):
        wide_df = values.withColumn("value", array(struct(repeat("value", 1000))))
        with configured(spark, {settings.BROADCAST_LIMIT_KEY: "100000"}):
            assert "Exchange hashpartitioning" not in physical_plan(
                Lookup.build(values, "key").attach(facts)
            )
            assert "SortMergeJoin" in physical_plan(
                Lookup.build(wide_df, "key").attach(facts)
            )

    def test_highly_compressed_table_is_not_broadcast_despite_small_files(
        self, spark, facts, values, tmp_path
    ):
        values.withColumn("value", repeat(lit("x"), 10_000)).coalesce(1).write.parquet(
            str(tmp_path / "packed")
        )
        assert (
            sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 100_000
        )
        with configured(spark, {settings.BROADCAST_LIMIT_KEY: "1000000"}):
            lookup = Lookup.build(spark.read.parquet(str(tmp_path / "packed")), "key")
            assert "SortMergeJoin" in physical_plan(lookup.attach(facts))

    def test_size_includes_only_selected_columns(self, spark, values):
        with configured(spark, {settings.BROADCAST_LIMIT_KEY: "100000"}):
            wide_lookup = Lookup.build(
                values.withColumn("page", repeat("value", 1000)), "key"
            ).renamed(page="html")
            assert wide_lookup.only("value").is_small
            assert not wide_lookup.only("html").is_small

    def test_respects_disabled_auto_broadcast(self, spark, values):
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            assert not Lookup.build(values, "key").is_small


class TestSizing:
    def test_pages_are_shuffled_once_and_parsed_in_parallel(self, spark, large_dir):
        pages_df = Tables(spark, large_dir).current_pages()
        assert physical_plan(pages_df).count("Exchange") == 1
        assert largest_partition_share(pages_df.filter("length(html) >= 0")) < 0.7

    def test_large_file_records_are_spread_across_partitions(self, spark):
        files_df = spark.createDataFrame(
            [(1, "a_locaties.csv", "postcode" + "\n1000AA" * 30_000)],
            inputs.INBOX_SCHEMA,
        )
        assert largest_partition_share(inbox.location_delivery(files_df).rows) < 0.7

    def test_computed_column_is_not_inlined_into_filter(self, spark):
        df = spark.range(20).select(
            when(col("id").cast("string").rlike("^1"), col("id")).alias("key")
        )
        assert physical_plan(filter_not_null(df, "key")).count("RLIKE") == 1
        assert_rows_equal(
            filter_not_null(df, "key"), [(key,) for key in (1, *range(10, 20))]
        )


class TestOrdered:
    @pytest.fixture
    def rows(self):
        rng = random.Random(1)
        return [
            (rng.choice(["hot", "hot", None, f"k{i % 40}"]), i, rng.randrange(1000))
            for i in range(3000)
        ]

    def test_row_number_and_lag_continue_across_partitions(
        self, spark, rows, as_if_large
    ):
        df = spark.createDataFrame(rows, "key string, at int, value int")
        groups = group_by(rows, lambda row: row[0]).values()

        numbered_df = ordered.with_row_number(df, ["key"], ["at"], "number")
        assert_rows_equal(
            numbered_df,
            [(*row, number) for group in groups for number, row in enumerate(group, 1)],
        )

        lagged_df = ordered.with_previous_row(df, ["key"], ["at"], ["value"]).select(
            "at", "previous.value"
        )
        expected = [
            (row[1], group[i - 1][2] if i else None)
            for group in groups
            for i, row in enumerate(group)
        ]
        assert_rows_equal(lagged_df, expected)

    def test_running_minimum(self, spark, rows, as_if_large):
        df = spark.createDataFrame(rows, "key string, at int, value int")
        running_min_df = ordered.with_running_aggregate(
            df, ["key"], ["at"], "lowest", F.min, col("value")
        ).select("at", "lowest")
        expected = [
            (row[1], preceding_min)
            for group in group_by(rows, lambda row: row[0]).values()
            for row, preceding_min in zip(
                group, [None, *accumulate((row[2] for row in group), min)]
            )
        ]
        assert_rows_equal(running_min_df, expected)

    def test_single_group_is_numbered_in_parallel(self, spark, as_if_large):
        single_group_df = spark.range(20_000).withColumn("key", lit("all"))
        numbered_df = ordered.with_row_number(
            single_group_df, ["key"], ["id"], "number"
        )
        assert largest_partition_share(numbered_df.filter("number = id + 1")) < 0.5
        assert numbered_df.filter("number <> id + 1").isEmpty()


@pytest.mark.parametrize("packed_versions", [1000, 5, 0])
def test_as_of_join(spark, as_if_large, packed_versions):
    rng = random.Random(2)
    version_counts = {"long": 60, "short": 3, "single": 1}
    versions = [
        (key, ts, f"{key}{ts}")
        for key, count in version_counts.items()
        for ts in rng.sample(range(10, 90), count)
    ]
    facts = [
        (
            i,
            rng.choice([*version_counts, "none", None]),
            rng.choice([None, *range(100)]),
        )
        for i in range(1500)
    ]
    joined_df = as_of_join(
        spark.createDataFrame(facts, "id int, key string, at int"),
        spark.createDataFrame(versions, "key string, since int, value string"),
        "key",
        "at",
        "since",
        packed_versions,
    )

    def get_version_as_of(key, ts):
        return max(
            (v[1:] for v in versions if v[0] == key and ts is not None and v[1] <= ts),
            default=(None, None),
        )

    assert_rows_equal(
        joined_df, [(*fact, *get_version_as_of(*fact[1:])) for fact in facts]
    )


class TestGraph:
    def test_connected_components_of_long_chain_star_and_small_groups(
        self, spark, passes
    ):
        rng = random.Random(3)
        chain = rng.sample(range(2000), 2000)
        groups = [chain, list(range(2000, 3000)), [3000, 3001], [3002, 3003, 3004]]
        edges = (
            list(zip(chain, chain[1:]))
            + [(group[0], node) for group in groups[1:] for node in group] * 2
        )
        result_rows = graph.connected_components(
            spark.createDataFrame(edges, "source int, target int")
        ).rows.collect()
        components = group_by(result_rows, lambda row: row.component).values()
        assert sorted(sorted(row.node for row in rows) for rows in components) == [
            sorted(group) for group in groups
        ]
        assert len(passes) < 25

    def test_follow_chains_stops_at_cycles_and_terminal_nodes(self, spark, passes):
        successors = {node: node + 1 for node in range(300)} | {
            300: 150,
            400: 400,
            500: 501,
            600: 299,
        }
        expected = []
        for start in (0, 200, 400, 500, 600, 700):
            visited = [start]
            while successors.get(visited[-1], start) not in visited:
                visited.append(successors[visited[-1]])
            expected += [(start, node, steps) for steps, node in enumerate(visited)]
        starts_df = spark.createDataFrame({(row[0],) for row in expected}, "start int")
        assert_rows_equal(
            graph.follow_chains(
                starts_df,
                spark.createDataFrame(successors.items(), "node int, target int"),
            ),
            expected,
        )
        assert len(passes) <= 10

    @pytest.mark.parametrize("shortcuts_after", [0, 2, 100])
    def test_nearest_origins_on_a_random_graph(self, spark, shortcuts_after):
        rng = random.Random(4)
        edges = [
            (node, (node + rng.randint(-9, 14)) % 150)
            for node in rng.choices(range(150), k=330)
        ]
        nearest = {origin: (0, origin) for origin in (0, 3, 70)}
        for _, (source, target) in product(range(150), edges):
            if source in nearest:
                candidate = (nearest[source][0] + 1, nearest[source][1])
                nearest[target] = min(nearest.get(target, candidate), candidate)
        origins_df = spark.createDataFrame([(0,), (3,), (3,), (70,)], "origin int")
        result_df = graph.find_nearest_origins(
            origins_df,
            spark.createDataFrame(edges, "source int, target int"),
            shortcuts_after,
        )
        assert_rows_equal(
            result_df, [(node, *label) for node, label in nearest.items()]
        )

    def test_long_bidirectional_chain_converges_in_few_passes(self, spark, passes):
        edges = [(node, node + step) for node in range(1000) for step in (1, -1)]
        origins_df = spark.createDataFrame([(0,)], "origin int")
        result_df = graph.find_nearest_origins(
            origins_df, spark.createDataFrame(edges, "source int, target int")
        )
        assert_rows_equal(result_df, [(node, abs(node), 0) for node in range(-1, 1001)])
        assert len(passes) < 25


@pytest.mark.parametrize(
    ("crowded_above", "block_size"), [(1000, 1000), (8, 1000), (8, 8), (1, 1)]
)
def test_find_closest_text_is_exact_with_and_without_hot_keys(
    spark, crowded_above, block_size
):
    rng = random.Random(5)
    candidates = {
        "hot": generate_names(rng, 120) + ["rok " * 60, "rok " * 25, "rok " * 25 + "a"],
        "quiet": generate_names(rng, 3),
        "none": [],
    }
    queries = {
        (key, add_typos(rng, name, rng.choice([0, 1, 1, 2, 5])))
        for key, names in candidates.items()
        for name in names + generate_names(rng, 30) + ["q", "zzzz"]
    }
    result_df = find_closest_text(
        spark.createDataFrame([*queries, *queries], "key string, typed string"),
        spark.createDataFrame(
            [(key, name) for key in candidates for name in candidates[key]],
            "key string, known string",
        ),
        crowded_above,
        block_size,
    )
    assert_rows_equal(
        result_df,
        [
            (key, name, *find_closest_match(name, candidates[key]))
            for key, name in queries
        ],
    )


@pytest.mark.parametrize(
    ("threshold", "pairs_per_task"),
    [(0.3, 10**6), (0.7, 10**6), (0.7, 3), (1.0, 10**6)],
)
def test_trigram_join_matches_brute_force(spark, threshold, pairs_per_task):
    rng = random.Random(6)
    long_names = [
        "".join(rng.choices("abcdefgh ", k=length))
        for length in (60, 75, 85, 95, 110, 2000)
    ]
    left = {*generate_names(rng, 250), *long_names, "aaa", "aaaa", "ab", "abc"}
    right = {add_typos(rng, name, rng.randrange(3)) for name in sorted(left)} | {
        name[:-12] for name in long_names
    }
    trigrams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)} for name in left | right
    }
    expected = [
        (a, b, jaccard)
        for a, b in product(left, right)
        if trigrams[a]
        and (jaccard := len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        >= threshold
    ]
    input_dfs = (
        spark.createDataFrame(
            [(name,) for name in [*names, *names, None]], "name string"
        )
        for names in (left, right)
    )
    assert_rows_equal(trigram_join(*input_dfs, threshold, pairs_per_task), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(60_000).select(
        "id", nullif(col("id").cast("string"), lit("59999")).alias("key")
    )
    bloom_filter = BloomFilter.build(keys_df.filter("id < 20000"), "key")
    flagged_rows = (
        BloomFilter.from_blocks(bloom_filter.blocks)
        .flag(keys_df, "key", "passes")
        .collect()
    )
    counts = Counter((row.id < 20_000, row.passes) for row in flagged_rows)
    assert counts[True, True] == 20_000
    assert counts[False, True] < 0.006 * 40_000
    assert counts[False, True] + counts[False, False] == 40_000
