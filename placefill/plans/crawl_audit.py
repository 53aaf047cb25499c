"""Audit crawl coverage: dropped businesses, URLs still to fetch and pages beyond the two-hop limit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from placefill.functions import addresses, listing_fields, markup, text, urls
from placefill.operators import graph
from placefill.operators.lookup import Lookup
from placefill.operators.ordered import first_per_key
from placefill.plans import pages
from placefill.plans.crawl import Crawl, company_urls
from placefill.settings import DIRECTORY_SITE, Site
from placefill.sources.scratch import materialize

SAMPLE_LINKS = 3

_NEXT_LINK = f'{markup.LINK} rel="next"'


def tag_dataset_matches(crawl: Crawl) -> DataFrame:
    """Tag each crawled business that has a postcode by whether any location shares that postcode."""
    linked_df = crawl.company_links.select("company_url").distinct()
    businesses_df = crawl.as_businesses.rows.filter(col("postcode").isNotNull()).join(
        linked_df, "company_url", "left_semi"
    )
    tag = when(col("in_dataset"), "IN-DATASET").otherwise("NOT-IN-DATASET")
    return businesses_df.select("company_url", "postcode", "name", tag.alias("tag"))


def count_links_per_place(crawl: Crawl) -> DataFrame:
    """Count each fetched place's company links, in total and after each filter, and include the first few."""
    links_df = crawl.places.select(
        "place_url", posexplode_outer("company_urls").alias("index", "company_url")
    )
    sample = collect_list(
        when(col("index") < SAMPLE_LINKS, struct("index", "company_url"))
    )
    return (
        crawl.as_businesses.only("postcode", "in_dataset")
        .attach(links_df)
        .groupBy("place_url")
        .agg(
            count("company_url").alias("links"),
            count("in_dataset").alias("fetched"),
            count("postcode").alias("with_postcode"),
            count_if("in_dataset").alias("in_dataset"),
            sort_array(sample)["company_url"].alias("first_links"),
        )
    )


def build_funnel(crawl: Crawl) -> DataFrame:
    """Return per-root counts for each crawl stage, from place links to exported postcodes."""
    links_df = crawl.place_links().select("root_url", "place_position", "place_url")
    place_counts_df = (
        crawl.as_places.flag(links_df, "fetched")
        .groupBy("root_url")
        .agg(count("*").alias("places"), count_if("fetched").alias("places_fetched"))
    )
    postcode_counts_df = (
        crawl.visits(
            links_df, crawl.as_businesses.only("name", "postcode", "in_dataset")
        )
        .groupBy("root_url", "postcode", "in_dataset")
        .agg(
            count("*").alias("visits"),
            count_distinct(text.name_key("name")).alias("names"),
        )
    )
    visit_counts_df = postcode_counts_df.groupBy("root_url").agg(
        F.sum("visits").alias("visits"),
        F.sum(when(col("postcode").isNotNull(), col("visits"))).alias("with_postcode"),
        F.sum(when(col("in_dataset"), col("visits"))).alias("in_dataset"),
        F.sum(when(col("in_dataset"), col("names"))).alias("written"),
        count_if("in_dataset").alias("postcodes"),
    )
    return (
        crawl.roots.join(place_counts_df, "root_url", "left")
        .join(visit_counts_df, "root_url", "left")
        .fillna(0)
    )


def rescued_from_cards(
    fetches: DataFrame,
    runs: DataFrame,
    known_postcodes: Lookup,
    site: Site = DIRECTORY_SITE,
) -> DataFrame:
    """Recover businesses whose page is missing or has no postcode, but whose listing card has a postcode.

    A card is a structured block on a place page and belongs to the company in its first link. If a company has
    several cards, the first on the smallest ``place_url`` is used. ``in_dataset`` indicates whether the crawl
    would have kept the business.
    """

    def parse_card(card: Column) -> Column:
        link = markup.first(card, markup.LINK)
        return struct(
            urls.resolve(markup.get_attribute(link, "href"), site.origin).alias(
                "company_url"
            ),
            text.empty_to_null(markup.collapsed_text(link)).alias("card_name"),
            addresses.extract_first_postcode(markup.collapsed_text(card)).alias(
                "card_postcode"
            ),
        )

    cards = transform(listing_fields.extract_structured_cards(col("page")), parse_card)
    crawl = Crawl.read(fetches, runs, site, known_postcodes, cards=cards)
    cards_df = (
        crawl.places.join(
            crawl.digest.rows.select(col("url").alias("place_url"), "cards"),
            "place_url",
        )
        .select("place_url", "company_urls", posexplode("cards").alias("index", "card"))
        .filter(
            col("card.card_postcode").isNotNull()
            & array_contains("company_urls", col("card.company_url"))
        )
        .select("place_url", "index", "card.*")
    )
    first_cards_df = first_per_key(cards_df, ["company_url"], ["place_url", "index"])
    reason = when(col("in_dataset").isNull(), "page_missing").otherwise("no_postcode")
    recovered_df = (
        crawl.as_businesses.only("postcode", "in_dataset")
        .attach(first_cards_df, skewed=False)
        .filter(col("postcode").isNull())
        .select("company_url", "place_url", reason, "card_name", "card_postcode")
        .toDF("company_url", "place_url", "reason", "name", "postcode")
    )
    return known_postcodes.renamed(pc6="postcode").flag(
        known_postcodes.read_once(recovered_df), "in_dataset"
    )


def build_frontier(crawl: Crawl, fetches: DataFrame) -> DataFrame:
    """Return the URLs the crawl needs but has no page for, with a ``state`` of 'new', 'retry' or 'gone'."""
    urls_by_kind = {
        "root": crawl.root_urls,
        "place": crawl.place_links().select("place_url"),
        "company": crawl.company_links.select("company_url"),
    }
    root_df, place_df, company_df = (
        df.toDF("url").withColumn("hop", lit(hop))
        for hop, df in enumerate(urls_by_kind.values())
    )
    required_df = (
        root_df.union(place_df)
        .union(company_df)
        .groupBy("url")
        .agg(lit(list(urls_by_kind))[F.min("hop")].alias("kind"))
    )
    state = (
        when(col("fetches").isNull(), "new")
        .when(col("last_status").isin(*pages.GONE_STATUSES), "gone")
        .otherwise("retry")
    )
    return (
        required_df.join(pages.attempts(fetches), "url", "left")
        .filter(col("fetches").eqNullSafe(col("failures")))
        .withColumns({"attempts": zeroifnull("fetches"), "state": state})
        .select("url", "kind", "attempts", "last_status", "last_fetched_at", "state")
    )


def compute_page_depths(
    fetches: DataFrame, runs: DataFrame, site: Site = DIRECTORY_SITE
) -> DataFrame:
    """Return each stored page's minimum link depth and nearest root; both are null for unreachable pages."""
    parsed_df, page = pages.parsed(pages.get_current_pages(fetches))
    adjacency_df = materialize(
        parsed_df.select(
            "url",
            array_distinct(pages.extract_link_targets(page, site)).alias("targets"),
        )
    )
    edges_df = adjacency_df.select(
        col("url").alias("source"), explode("targets").alias("target")
    )
    depths_df = graph.find_nearest_origins(
        runs.select(col("root_url").alias("origin")), edges_df
    )
    return adjacency_df.select("url").join(
        depths_df.toDF("url", "depth", "root_url"), "url", "left"
    )


def collect_paginated_company_links(
    fetches: DataFrame, runs: DataFrame, site: Site = DIRECTORY_SITE
) -> DataFrame:
    """Collect each place's company links across its paginated listing, with the first page each appears on."""
    page = col("page")
    next_url = urls.resolve(
        markup.get_attribute(markup.first(page, _NEXT_LINK), "href"), site.origin
    )
    crawl = Crawl.read(
        fetches,
        runs,
        site,
        targets=array_distinct(pages.extract_link_targets(page, site)),
        next_url=next_url,
    )

    start_urls_df = (
        crawl.place_links().select(col("place_url").alias("start")).distinct()
    )
    successors_df = (
        crawl.digest.rows.select("url", "next_url").toDF("node", "target").dropna()
    )
    listing_pages_df = graph.follow_chains(start_urls_df, successors_df).select(
        col("start").alias("place_url"),
        (col("steps") + 1).alias("page_no"),
        col("node").alias("page_url"),
    )
    links_df = (
        crawl.digest.only("targets")
        .renamed(url="page_url")
        .attach(listing_pages_df, "inner")
        .withColumn(
            "company_url", explode(company_urls(col("targets"), col("place_url")))
        )
    )
    return first_per_key(
        links_df.drop("targets"), ["place_url", "company_url"], ["page_no"]
    )
