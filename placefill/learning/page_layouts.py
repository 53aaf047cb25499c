"""Cluster pages by HTML structure to identify templates on which the extraction rules fail."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    greatest,
    least,
    lit,
    md5,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from placefill.functions import arrays, columns, company_fields, markup, text
from placefill.operators.lookup import Lookup
from placefill.operators.ordered import last_per_key
from placefill.operators.similarity_join import find_similar_sets
from placefill.plans import pages as page_plans
from placefill.sources.scratch import materialize

SIMILARITY_THRESHOLD = 0.8

_SUCCESS_COLUMNS = (
    "with_name",
    "with_postcode",
    "with_block",
    "with_address",
    "with_contact",
)


def cluster_layouts(
    pages: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return one row per layout cluster with its size, first fetch time, an example and per-rule success counts.

    A layout is a page's set of 'parent>child.class' edges, so text content and repetition counts are ignored.
    Identical layouts are aggregated first. In descending order of page count, each layout is then assigned to the
    most frequent exemplar with a similarity of at least ``threshold``, or becomes an exemplar itself. The similarity
    join is exact, so no two exemplars are similar. Clustering is not transitive, so a new template keeps its own
    cluster however few pages it has.
    """
    layouts = materialize(_distinct_layouts(pages).withColumnRenamed("steps", "markup"))
    is_exemplar = col("layout") == col("layout_id")
    clusters = layouts.join(_assign_exemplars(layouts, threshold), "layout").groupBy(
        "layout_id"
    )
    totals = clusters.agg(
        F.sum("pages").alias("pages"),
        count("*").alias("variants"),
        *(F.sum(name).alias(name) for name in _SUCCESS_COLUMNS),
        F.min("first_fetched_at").alias("first_fetched_at"),
        *(
            F.max(when(is_exemplar, col(name))).alias(name)
            for name in ("example_url", "markup")
        ),
    )
    return totals.withColumn("address_share", col("with_address") / col("pages"))


def _extract_layout_edges(page: Column) -> Column:
    def parse_element(start_tag: Column) -> Column:
        classes = translate(
            text.collapse_whitespace(markup.get_attribute(start_tag, "class")),
            " 0123456789",
            ".",
        )
        return columns.struct(
            tag=markup.tag(start_tag),
            depth=markup.depth(start_tag),
            classes=text.empty_to_null(classes),
        )

    def make_state(path: Column, edges: Column) -> Column:
        return struct(path, edges).cast(
            "struct<path: array<string>, steps: array<string>>"
        )

    def visit_element(acc: Column, element: Column) -> Column:
        ancestors = F.slice(acc["path"], 1, element["depth"])
        tag = element["tag"]
        edge = concat_ws(
            ".", concat(element_at(ancestors, -1), lit(">"), tag), element["classes"]
        )
        edges = when(tag.isin(*markup.INLINE_TAGS), acc["steps"])
        return make_state(
            array_append(ancestors, tag),
            edges.otherwise(array_union(acc["steps"], array(edge))),
        )

    elements = transform(markup.start_tags(page), parse_element)
    return sort_array(
        aggregate(elements, make_state(lit(["page"]), array()), visit_element)["steps"]
    )


def _distinct_layouts(pages: DataFrame) -> DataFrame:
    parsed_pages, page = page_plans.parsed(pages)

    def build_success_flags(address: Column) -> Column:
        outcomes = (
            company_fields.name(page, col("url"))["name_source"] != "slug",
            address["postcode"].isNotNull(),
            address["postcode_source"] == "block",
            address["street"].isNotNull()
            & address["postcode"].isNotNull()
            & address["town"].isNotNull(),
            coalesce(
                company_fields.phone(page), company_fields.extract_kvk_number(page)
            ).isNotNull(),
        )
        return struct(
            *(
                outcome.alias(name)
                for name, outcome in zip(_SUCCESS_COLUMNS, outcomes, strict=True)
            )
        )

    success_flags = arrays.bind(company_fields.address(page), build_success_flags)
    extracted = parsed_pages.select(
        "url",
        "fetched_at",
        _extract_layout_edges(page).alias("steps"),
        success_flags.alias("found"),
    )
    layouts = extracted.groupBy("steps").agg(
        count("*").alias("pages"),
        *(count_if(col("found")[name]).alias(name) for name in _SUCCESS_COLUMNS),
        F.min("fetched_at").alias("first_fetched_at"),
        F.min("url").alias("example_url"),
    )
    return layouts.withColumn("layout", md5(array_join("steps", " ")))


def _assign_exemplars(layouts: DataFrame, threshold: float) -> DataFrame:
    """Return ``layout, layout_id``, mapping each layout to its exemplar, or to itself if none is similar.

    In each iteration, layouts with no unresolved leader become exemplars and their followers are removed.
    This always resolves the most frequent remaining layout, so the loop terminates.
    """
    pairs = materialize(_find_candidate_leaders(layouts, threshold))
    unresolved = pairs.drop("pages")
    followers = pairs.select("layout").limit(0)
    while not unresolved.isEmpty():
        pending_leaders = unresolved.select(col("layout").alias("leader")).distinct()
        new_followers = materialize(
            unresolved.join(pending_leaders, "leader", "left_anti")
            .select("layout")
            .distinct()
        )
        remaining = unresolved.join(new_followers, "layout", "left_anti")
        unresolved = materialize(
            remaining.join(new_followers.toDF("leader"), "leader", "left_anti")
        )
        followers = followers.union(new_followers)
    candidates = pairs.join(followers.toDF("leader"), "leader", "left_anti")
    joined = layouts.select("layout").join(
        last_per_key(candidates, ["layout"], ["pages", "leader"]), "layout", "left"
    )
    return joined.select("layout", coalesce("leader", "layout").alias("layout_id"))


def _find_candidate_leaders(layouts: DataFrame, threshold: float) -> DataFrame:
    """Return ``layout, leader, pages`` per similar pair. The leader has more pages, or the higher hash on a tie."""
    pairs = find_similar_sets(
        layouts.select("layout", "markup").toDF("id", "items"), threshold
    )
    ranks = Lookup.build(
        layouts.select("layout", struct("pages", "layout").alias("rank")), "layout"
    )
    pairs = ranks.read_once(pairs)
    for side in ("left", "right"):
        pairs = ranks.renamed(layout=f"{side}_id", rank=side).attach(pairs, "inner")
    lower = least("left", "right")
    higher = greatest("left", "right")
    return pairs.select(lower["layout"], higher["layout"], higher["pages"]).toDF(
        "layout", "leader", "pages"
    )
