"""Split a normalized listing page into business cards and extract their fields. Missing values are null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    btrim,
    coalesce,
    element_at,
    lit,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from placefill.functions import addresses, arrays, contacts, markup, text

# Card selectors for the different listing layouts, most specific first.
CARD_SELECTORS = {
    "div.bedrijf": markup.class_selector("bedrijf", "div"),
    "article": "article",
    "li": "li",
    "div": "div",
}

# Tags that may contain a card's name, in priority order.
NAME_TAGS = ("a", "h1", "h2", "h3", "strong", "b")

# Length of the text prefix used as the deduplication key for cards without an id.
IDENTITY_LENGTH = 160


def cards(page: Column) -> Column:
    """Return distinct cards with text as ``array<struct<selector, identity, card>>``, by selector then page order."""

    def build_candidate(card: Column, index: Column) -> Column:
        rank = array_position(
            array(
                *(
                    markup.matches_selector(card, selector)
                    for selector in CARD_SELECTORS.values()
                )
            ),
            True,
        )
        element_id = text.empty_to_null(markup.get_attribute(card, "id"))
        dedup_key = arrays.bind(
            markup.glued_text(card),
            lambda card_text: when(
                card_text != "",
                coalesce(element_id, substring(card_text, 1, IDENTITY_LENGTH)),
            ),
        )
        return struct(
            rank.cast("int").alias("rank"),
            index,
            dedup_key.alias("identity"),
            card.alias("card"),
        )

    def with_selector_name(candidate: Column) -> Column:
        selector = element_at(lit(list(CARD_SELECTORS)), candidate["rank"])
        return struct(
            selector.alias("selector"),
            candidate["identity"].alias("identity"),
            candidate["card"].alias("card"),
        )

    candidates = transform(
        markup.select_all(page, "article", "li", "div"), build_candidate
    )
    non_empty = F.filter(
        candidates, lambda candidate: candidate["identity"].isNotNull()
    )
    return transform(
        arrays.distinct_by(sort_array(non_empty), "identity"), with_selector_name
    )


def extract_structured_cards(page: Column) -> Column:
    """Extract cards that match a selector other than plain ``div``.

    Each card is truncated at the start of the next, because an unclosed element would otherwise include it.
    """
    selectors = [selector for name, selector in CARD_SELECTORS.items() if name != "div"]
    return array_compact(
        transform(
            markup.split_sections(page, *selectors),
            lambda section: markup.first(section, *selectors),
        )
    )


def card_name(card: Column) -> Column:
    """Return the text of the card's first link, falling back to its first heading or bold element."""
    return coalesce(
        *(
            text.empty_to_null(markup.glued_text(markup.first(card, tag)))
            for tag in NAME_TAGS
        )
    )


def parse_card_details(card_text: Column) -> dict[str, Column]:
    """Parse ``street, postcode, town, phone``. The street is all text before the postcode, the town the next word."""

    def strip_separators(value: Column, characters: str = " ,;-") -> Column:
        return btrim(value, lit(characters))

    next_word = substring_index(
        strip_separators(addresses.text_after_postcode(card_text)), " ", 1
    )
    return {
        "street": text.empty_to_null(
            strip_separators(addresses.text_before_postcode(card_text))
        ),
        "postcode": addresses.extract_first_postcode(card_text),
        "town": text.empty_to_null(strip_separators(next_word, ",")),
        "phone": contacts.find_phone(card_text),
    }
