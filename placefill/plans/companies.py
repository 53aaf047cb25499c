"""Extract business records from directory pages. Each record depends only on its page's URL and HTML."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    inline,
    lit,
    split,
    struct,
)

from placefill.functions import arrays, company_fields, listing_fields, markup
from placefill.operators.lookup import Lookup
from placefill.operators.ordered import first_per_key, with_previous_row
from placefill.plans.pages import (
    filter_successful_fetches,
    explode_with_position,
    parsed,
)
from placefill.sources.scratch import materialize

FIELDS = ("name", "street", "postcode", "town", "contact")


def names(pages: DataFrame) -> DataFrame:
    """Extract each page's business name and the part of the page it came from."""
    parsed_df, page = parsed(pages)
    return _flatten_fields(parsed_df, company_fields.name(page, col("url")))


def extract_block_addresses(pages: DataFrame) -> DataFrame:
    """Extract the lines under each page's head office heading and parse the address from them."""
    parsed_df, page = parsed(pages)
    blocks_df = parsed_df.select("url", company_fields.block(page).alias("block"))
    lines_df = blocks_df.withColumn(
        "block_lines", coalesce(array_remove(split("block", "\n"), ""), array())
    )
    return _flatten_fields(
        lines_df, company_fields.block_address(col("block")), "block_lines"
    )


def extract_intro_addresses(pages: DataFrame) -> DataFrame:
    """Extract the address from each page's opening sentence."""
    parsed_df, page = parsed(pages)
    return _flatten_fields(
        parsed_df, arrays.bind(company_fields.intro(page), company_fields.intro_address)
    )


def contacts(pages: DataFrame) -> DataFrame:
    """Extract each page's phone number and company number, coalescing them in that order into ``contact``."""
    parsed_df, page = parsed(pages)
    numbers_df = parsed_df.select(
        "url",
        company_fields.phone(page).alias("phone"),
        company_fields.extract_kvk_number(page).alias("kvk_nummer"),
    )
    return numbers_df.withColumn("contact", coalesce("phone", "kvk_nummer"))


def records(pages: DataFrame) -> DataFrame:
    """Replace each page's HTML with its business fields, all null if it has no business. Supports streaming input."""
    return with_company_record(parsed(pages)[0])


def with_company_record(df: DataFrame) -> DataFrame:
    """Extract the same fields as :func:`records` from rows that already have a normalized ``page`` column."""
    passthrough_cols = [name for name in df.columns if name != "page"]
    return df.select(*passthrough_cols, *_record_columns()).select(
        *passthrough_cols,
        "name",
        "address.street",
        "address.postcode",
        "address.town",
        "contact",
        "address.postcode_source"
    )


def detect_field_changes(fetches: DataFrame) -> DataFrame:
    """Return one row per field that changed between consecutive successful fetches of a URL."""
    # Most URLs are fetched once. Find the refetched ones from the metadata columns and parse only those.
    successful_by_url = fetches.filter(col("http_status") == 200).groupBy("url")
    refetched_df = (
        successful_by_url.agg((F.min("fetch_id") < F.max("fetch_id")).alias("again"))
        .filter("again")
        .select("url")
    )
    candidates_df = Lookup.build(refetched_df, "url").attach(
        filter_successful_fetches(fetches), "left_semi"
    )
    deduplicated_df = first_per_key(candidates_df, ["fetch_id"], ["fetched_at"])
    versions_df = materialize(records(deduplicated_df).drop("postcode_source"))
    with_previous_df = with_previous_row(
        versions_df, ["url"], ["fetched_at", "fetch_id"], FIELDS
    )
    field_comparisons = (
        struct(
            lit(name).alias("field"),
            col("previous")[name].alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in FIELDS
    )
    return (
        with_previous_df.filter(col("previous").isNotNull())
        .select("*", inline(array(*field_comparisons)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .withColumn("previous_fetch_id", col("previous.fetch_id"))
        .select(
            "fetch_id",
            "field",
            "url",
            "fetched_at",
            "previous_fetch_id",
            "old_value",
            "new_value",
        )
    )


def cards(pages: DataFrame) -> DataFrame:
    """Return each page's distinct candidate business cards with their position and text."""
    return _explode_cards(pages).select(
        "url", "block_no", "item.selector", "item.identity", "block_text"
    )


def extract_card_records(pages: DataFrame) -> DataFrame:
    """Extract a business record from each card found by :func:`cards`, without reading the company's own page."""
    fields = {
        "name": listing_fields.card_name(col("item.card")),
        **listing_fields.parse_card_details(col("block_text")),
    }
    return _explode_cards(pages).withColumns(fields).select("url", "block_no", *fields)


@cache
def _record_columns() -> tuple[Column, ...]:
    # Cached because building these expressions takes thousands of JVM calls and they never change.
    page = col("page")
    return (
        company_fields.name(page, col("url"))["name"].alias("name"),
        company_fields.address(page).alias("address"),
        coalesce(
            company_fields.phone(page), company_fields.extract_kvk_number(page)
        ).alias("contact"),
    )


def _explode_cards(pages: DataFrame) -> DataFrame:
    parsed_df, page = parsed(pages)
    cards_df = explode_with_position(parsed_df, listing_fields.cards(page), "block_no")
    return cards_df.withColumn("block_text", markup.collapsed_text(col("item.card")))


def _flatten_fields(df: DataFrame, fields: Column, *passthrough_cols: str) -> DataFrame:
    return df.select("url", *passthrough_cols, fields.alias("fields")).select(
        "url", *passthrough_cols, "fields.*"
    )
