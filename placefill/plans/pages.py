"""Deduplicate stored web page fetches by URL and extract their text, elements and links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    col,
    count,
    count_if,
    explode,
    lower,
    max_by,
    posexplode,
    struct,
    transform,
    when,
)

from placefill.functions import markup, text, urls
from placefill.functions.provinces import Provinces
from placefill.functions.tidy import normalize_html
from placefill.operators.ordered import last_per_key
from placefill.settings import DIRECTORY_SITE, Site

GONE_STATUSES = (404, 410)
THROTTLED_STATUS = 429

# Headings, paragraphs and bold elements.
TEXT_TAGS = ("h1", "h2", "h3", "h4", "p", "strong", "b")


def is_successful_fetch() -> Column:
    """Return whether a fetch has HTTP status 200 and non-null (possibly empty) HTML. The result is never null."""
    return col("http_status").eqNullSafe(200) & col("html").isNotNull()


def filter_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Return ``url, fetch_id, fetched_at, html`` for successful fetches, including duplicates."""
    return fetches.filter(is_successful_fetch()).select(
        "url", "fetch_id", "fetched_at", "html"
    )


def get_latest_per_url(df: DataFrame) -> DataFrame:
    """Return each URL's latest row by ``fetched_at``, then by highest ``fetch_id``. Supports streaming input."""
    return last_per_key(df, ["url"], ["fetched_at", "fetch_id"])


def get_current_pages(fetches: DataFrame) -> DataFrame:
    """Return the latest successful fetch for each URL, ignoring any later failures.

    Partial aggregation keeps one fetch per URL in each task, so a URL fetched a million times is shuffled as a
    few rows and parsed once. Input without an ``http_status`` column is already current and is not shuffled.
    """
    return (
        get_latest_per_url(filter_successful_fetches(fetches))
        if "http_status" in fetches.columns
        else fetches
    )


def attempts(fetches: DataFrame) -> DataFrame:
    """Count ``fetches`` and ``failures`` per URL, with the status and timestamp of the latest fetch."""
    distinct_fetches = fetches.select(
        "url",
        "fetch_id",
        "fetched_at",
        "http_status",
        is_successful_fetch().alias("good"),
    ).distinct()
    return distinct_fetches.groupBy("url").agg(
        count("*").alias("fetches"),
        count_if(~col("good")).alias("failures"),
        max_by("http_status", struct("fetched_at", "fetch_id")).alias("last_status"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def compacted(fetches: DataFrame) -> DataFrame:
    """Compact fetches to one row per URL with its current page (nulls if none) and its fetch and failure counts."""
    # Use a sort-merge join: both sides are already partitioned by url, and html must not be broadcast
    # based on its compressed size.
    joined = attempts(fetches).join(
        get_latest_per_url(filter_successful_fetches(fetches)).hint("merge"),
        "url",
        "left",
    )
    return joined.select("url", "fetch_id", "fetched_at", "html", "fetches", "failures")


def parsed(pages: DataFrame) -> tuple[DataFrame, Column]:
    """Replace ``html`` with a normalized ``page`` column, returning the DataFrame and that column."""
    return pages.withColumn("page", normalize_html("html")).drop("html"), col("page")


def extract_link_targets(page: Column, site: Site) -> Column:
    """Return the resolved URLs of all links on the page, in document order."""
    return transform(
        markup.extract_hrefs(page), lambda href: urls.resolve(href, site.origin)
    )


def texts(pages: DataFrame) -> DataFrame:
    """Extract each page's plain text, without markup, scripts or comments."""
    parsed_pages, page = parsed(pages)
    extracted = parsed_pages.select(
        "url",
        markup.spaced_text(page).alias("spaced_text"),
        markup.count_text_nodes(page).alias("pieces"),
    )
    return extracted.select(
        "url",
        "spaced_text",
        text.collapse_whitespace("spaced_text").alias("collapsed_text"),
        col("pieces").cast("bigint"),
    )


def text_elements(pages: DataFrame, tags: tuple[str, ...] = TEXT_TAGS) -> DataFrame:
    """Extract each page's elements that match one of ``tags``, with their position and text."""
    parsed_pages, page = parsed(pages)
    element = col("item")
    return explode_with_position(
        parsed_pages, markup.select_all(page, *tags), "position"
    ).select(
        "url",
        "position",
        markup.tag(element).alias("tag"),
        markup.glued_text(element).alias("glued_text"),
        markup.spaced_text(element).alias("spaced_text"),
    )


def links(pages: DataFrame, site: Site = DIRECTORY_SITE) -> DataFrame:
    """Extract each page's links with their position, resolved URL, URL components and label."""
    parsed_pages, page = parsed(pages)
    link = col("item")
    return (
        explode_with_position(
            parsed_pages, markup.select_all(page, markup.LINK), "position"
        )
        .withColumn(
            "target", urls.resolve(markup.get_attribute(link, "href"), site.origin)
        )
        .select(
            "url",
            "position",
            "target",
            urls.host("target").alias("host"),
            urls.path("target").alias("path"),
            urls.slug("target").alias("slug"),
            markup.collapsed_text(link).alias("label"),
        )
    )


def find_province_mentions(pages: DataFrame, provinces: Provinces) -> DataFrame:
    """Find the provinces each page mentions, and whether each appears in its URL or only in its text."""
    parsed_pages, page = parsed(pages)
    matches = parsed_pages.select(
        "url",
        provinces.mentioned_in(lower("url")).alias("in_url"),
        provinces.mentioned_in(lower(markup.spaced_text(page))).alias("in_text"),
    )
    found_in = when(array_contains("in_url", col("province")), "url").otherwise("text")
    mentions = matches.withColumn("province", explode(array_union("in_url", "in_text")))
    return mentions.select("url", "province", found_in.alias("found_in"))


def explode_with_position(
    df: DataFrame, items: Column, position_column: str
) -> DataFrame:
    """Explode ``items`` to one row per element, with the ``url``, a 1-based position and the element as ``item``."""
    exploded = df.select("url", posexplode(items).alias("index", "item"))
    return exploded.select(
        "url", (col("index") + 1).cast("bigint").alias(position_column), "item"
    )
