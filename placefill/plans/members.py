"""Look up postcodes in the member directory using its stored search results and member pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from placefill.errors import InputError
from placefill.functions import columns, lookup_status, member_fields, postcodes, text
from placefill.operators.lookup import Lookup
from placefill.operators.ordered import first_per_key, last_per_key
from placefill.plans import pages
from placefill.session import run_concurrently
from placefill.settings import MEMBER_SITE, Site
from placefill.sources.scratch import materialize


def parse_search_results(searches: DataFrame, site: Site = MEMBER_SITE) -> DataFrame:
    """Replace each search's ``html`` with the parsed ``outcome`` and ``member_url``. Supports streaming input."""
    passthrough_columns = [name for name in searches.columns if name != "html"]
    parsed_pages, page = pages.parsed(
        searches.withColumn("has_page", col("html").isNotNull())
    )
    extracted = parsed_pages.select(
        *passthrough_columns,
        when(~col("has_page"), "error")
        .when(member_fields.has_no_results(page), "none")
        .alias("dead_end"),
        get(member_fields.extract_member_urls(page, site.origin), 0).alias("first_url"),
    )
    outcome = coalesce(
        "dead_end", when(col("first_url").isNull(), "no_link").otherwise("link")
    )
    member_url = when(col("dead_end").isNull(), col("first_url"))
    return extracted.select(
        *passthrough_columns, outcome.alias("outcome"), member_url.alias("member_url")
    )


def search_outcomes(searches: DataFrame, site: Site = MEMBER_SITE) -> DataFrame:
    """Return, per search text, the outcome of the latest search that returned a page, or 'error' if none did."""
    return parse_search_results(_get_latest_searches(searches), site)


def details(member_pages: DataFrame) -> DataFrame:
    """Replace each page's ``html`` with the member's name, address and phone. Supports streaming input."""
    passthrough_columns = [name for name in member_pages.columns if name != "html"]
    parsed_pages, page = pages.parsed(member_pages)
    extracted = parsed_pages.select(
        *passthrough_columns,
        member_fields.name(page).alias("name"),
        member_fields.extract_address_lines(page).alias("lines"),
        member_fields.phone(page).alias("phone"),
    )
    address = member_fields.address(col("lines"))
    return extracted.withColumns(address).select(
        *passthrough_columns, "name", *address, "phone"
    )


def build_answer_lookup(
    searches: DataFrame, member_fetches: DataFrame, site: Site = MEMBER_SITE
) -> Lookup:
    """Build a lookup from each searched ``postcode`` to its ``status``, error ``cause`` and ``member``, if found.

    Only the first search result is considered, and it is accepted only if it matches the searched postcode.
    """
    members = details(pages.get_current_pages(member_fetches)).select(
        col("url").alias("member_url"),
        struct("name", "street", "postcode", "town", "phone").alias("member"),
    )
    members_by_url, outcomes = run_concurrently(
        searches.sparkSession,
        [
            lambda: Lookup.build(members, "member_url"),
            lambda: materialize(search_outcomes(searches, site)),
        ],
    )
    joined = members_by_url.attach(outcomes)

    outcome = col("outcome")
    member = col("member")
    cause = (
        when(outcome == "error", "search_failed")
        .when((outcome == "link") & member.isNull(), "page_missing")
        .when((outcome == "link") & member["name"].isNull(), "page_unreadable")
    )
    status = (
        when(cause.isNotNull(), "error")
        .when(outcome != "link", outcome)
        .when(
            member_fields.agrees(member["postcode"], col("search_text")),
            lookup_status.FOUND,
        )
        .otherwise("mismatch")
    )
    results = joined.select(
        col("search_text").alias("postcode"),
        status.alias("status"),
        cause.alias("cause"),
        when(cause.isNotNull(), col("member_url")).alias("member_url"),
        when(status == lookup_status.FOUND, member.dropFields("postcode")).alias(
            "member"
        ),
    )
    return Lookup.build(results, "postcode")


def get_postcodes_to_search(locations: DataFrame) -> DataFrame:
    """Return ``row_id, postcode`` for the non-empty values of the locations' second column, regardless of its name."""
    if len(locations.columns) < 2 or locations.columns[1] == "row_id":
        raise InputError(
            "The locations have no second column to take the postcodes from"
        )
    raw_postcode = columns.named(locations.columns[1])
    return locations.filter(raw_postcode != "").select(
        "row_id", postcodes.normalize_for_search(raw_postcode).alias("postcode")
    )


def build_lookup_rows(
    requested_postcodes: DataFrame, answer_lookup: Lookup
) -> DataFrame:
    """Build one lookup file row per requested row, with the member's details or a status message as the name."""
    status = coalesce("status", lit("error"))
    return (
        answer_lookup.only("status", "member")
        .attach(requested_postcodes)
        .select(
            "row_id",
            "postcode",
            status.alias("status"),
            coalesce("member.name", lookup_status.notice(status)).alias("name"),
            *(
                text.null_to_empty(col("member")[name]).alias(name)
                for name in ("street", "town", "phone")
            ),
        )
    )


def worklist(requested_postcodes: DataFrame, answer_lookup: Lookup) -> DataFrame:
    """Return one row per requested postcode with a failed or missing lookup, with the cause and affected row count."""
    request_counts = requested_postcodes.groupBy("postcode").agg(
        count("*").alias("location_rows"), F.min("row_id").alias("first_row_id")
    )
    cause = when(col("status").isNull(), "not_searched").otherwise(col("cause"))
    return (
        request_counts.join(answer_lookup.rows, "postcode", "left")
        .select(
            "postcode",
            cause.alias("cause"),
            "member_url",
            "location_rows",
            "first_row_id",
        )
        .filter(col("cause").isNotNull())
    )


def overlooked_members(
    searches: DataFrame, member_fetches: DataFrame, site: Site = MEMBER_SITE
) -> DataFrame:
    """Find the members that a lookup misses by considering only the first search result.

    Returns one row per search text where a later result, but not the first, is a parsable member with that
    postcode: the earliest matching ``result_no``, counted over distinct links, with the member's details.
    """
    parsed_pages, page = pages.parsed(_get_latest_searches(searches))
    result_urls = when(
        ~member_fields.has_no_results(page),
        array_distinct(member_fields.extract_member_urls(page, site.origin)),
    )
    candidates = parsed_pages.select(
        "search_text", posexplode(result_urls).alias("index", "member_url")
    )
    members_by_url = Lookup.build(
        details(pages.get_current_pages(member_fetches).select("url", "html")), "url"
    )
    joined = members_by_url.renamed(url="member_url").attach(
        members_by_url.read_once(candidates), "inner"
    )

    is_match = col("name").isNotNull() & member_fields.agrees(
        col("postcode"), col("search_text")
    )
    first_matches = first_per_key(joined.filter(is_match), ["search_text"], ["index"])
    return first_matches.filter(col("index") > 0).select(
        "search_text",
        (col("index") + 1).alias("result_no"),
        "member_url",
        "name",
        "street",
        "town",
        "phone",
    )


def _get_latest_searches(searches: DataFrame) -> DataFrame:
    has_page = col("html").isNotNull()
    latest = last_per_key(
        searches, ["search_text"], [has_page, "searched_at", "search_id"]
    )
    return latest.select(
        "search_text", when(has_page, col("search_id")).alias("search_id"), "html"
    )
