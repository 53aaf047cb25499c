"""Extract fields from the member directory's normalized search results and member pages. Missing values are null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    replace,
    substring_index,
    transform,
    when,
)

from placefill.functions import addresses, markup, text, urls

# Fixed text and markup used by the member directory.
NO_RESULTS_MESSAGE = "geen bedrijven gevonden"
MEMBER_PATH = "/fnrs-bedrijven/"
ADDRESS_CLASS = "fnrs-bedrijf__adres"


def has_no_results(page: Column) -> Column:
    """Check whether a search page contains the no-results message. Any links after it are only suggestions."""
    return lower(markup.collapsed_text(page)).contains(NO_RESULTS_MESSAGE)


def extract_member_urls(page: Column, origin: str) -> Column:
    """Return the member page URLs linked from a search result page, in document order."""
    hrefs = F.filter(
        markup.extract_hrefs(page), lambda href: href.contains(MEMBER_PATH)
    )
    return transform(hrefs, lambda href: urls.resolve(href, origin))


def name(page: Column) -> Column:
    """Return the text of the page's ``h1``. Pages without exactly one are treated as unparseable and yield null."""
    return when(
        markup.count(page, "h1") == 1, markup.collapsed_text(markup.first(page, "h1"))
    )


def extract_address_lines(page: Column) -> Column:
    """Return the rendered lines of the address element, falling back to the page body."""
    address_element = markup.first(
        page, "address", markup.class_selector(ADDRESS_CLASS)
    )
    return markup.rendered_lines(coalesce(address_element, markup.first(page, "body")))


def address(lines: Column) -> dict[str, Column]:
    """Parse ``street, postcode, town``. The street is the line above the postcode, the town the last word after it."""
    postcode_line = addresses.extract_postcode_line(lines)
    return {
        "street": addresses.extract_street_line(lines),
        "postcode": addresses.extract_first_postcode(postcode_line),
        "town": text.empty_to_null(
            substring_index(addresses.text_after_postcode(postcode_line), " ", -1)
        ),
    }


def phone(page: Column) -> Column:
    """Return the text of the first ``tel:`` link."""
    return markup.collapsed_text(markup.first(page, markup.link_selector("tel:")))


def agrees(member_postcode: Column, search_text: Column) -> Column:
    """Check whether the member's postcode matches the searched postcode. The result is never null.

    The search also returns members from nearby postcodes, so each result must be verified.
    """
    return coalesce(member_postcode == replace(search_text, lit(" ")), lit(False))
