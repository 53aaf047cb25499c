"""Extract company fields from a normalized business directory page. Missing values are null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    regexp_extract,
    reverse,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from placefill.functions import addresses, arrays, contacts, markup, text, urls

# Characters allowed in a street or town name.
NAME_CHARACTER = "[A-Za-zÀ-ÖØ-öø-ÿ' .-]"

# Fixed text on directory pages: a generic heading that is not a company name, the title above the address,
# the phone section label, and the titles of the sections that may follow the address.
GENERIC_HEADING = "telefonisch contact"
HEAD_OFFICE = "Hoofdvestiging"
PHONE_LABEL = "telefoonnummer"
SECTION_TITLES = (
    "Geregistreerde handelsnamen",
    "Opgegeven bedrijfsactiviteit",
    "KVK inschrijving",
    "Uittreksel",
    "Eigenareninformatie",
    "Download",
    "Telefoon",
)

# An address block lies within MAX_BLOCK_NODES text nodes of its title and has at most MAX_BLOCK_LINES lines.
# An intro paragraph must be longer than INTRO_LENGTH characters.
MAX_BLOCK_NODES = 12
MAX_BLOCK_LINES = 6
INTRO_LENGTH = 30


def name(page: Column, url: Column) -> Column:
    """Extract ``struct<name, name_source>`` from the main heading, the first bold text or the URL slug, in that order.

    An ``h2`` is ignored whenever an ``h1`` exists, even an empty one. The generic heading is used only if
    the URL yields no name either.
    """

    def with_source(value: Column, source: str) -> Column:
        return arrays.bind(
            value,
            lambda x: when(
                x != "", struct(x.alias("name"), lit(source).alias("name_source"))
            ),
        )

    heading = with_source(
        markup.glued_text(coalesce(markup.first(page, "h1"), markup.first(page, "h2"))),
        "heading",
    )
    bold = with_source(markup.glued_text(markup.first(page, "strong", "b")), "bold")
    from_url = with_source(urls.name_from_url(url), "slug")
    return arrays.bind(
        coalesce(heading, bold),
        lambda from_page: coalesce(
            when(lower(from_page["name"]) != GENERIC_HEADING, from_page),
            from_url,
            from_page,
        ),
    )


def block(page: Column) -> Column:
    """Extract the newline-terminated lines from the head office title up to the next section."""
    title, bare_title = (
        markup.slice_from_parent(page, rf"(?iU:\s*{HEAD_OFFICE}{suffix})")
        for suffix in (r"\s", r"\b")
    )
    candidate_lines = markup.text_node_lines(
        coalesce(title, bare_title), MAX_BLOCK_NODES
    )
    return regexp_extract(
        candidate_lines,
        rf"(?iUd)\A(?:(?!{'|'.join(SECTION_TITLES)}).+\n){{0,{MAX_BLOCK_LINES}}}",
        0,
    )


def block_address(lines: Column) -> Column:
    """Parse ``struct<street, postcode, town>`` from the "postcode town" line of a :func:`block` and the line above."""
    postcode_line = addresses.extract_postcode_line(lines)
    return struct(
        addresses.extract_street_line(lines).alias("street"),
        addresses.extract_first_postcode(postcode_line, followed_by=" ").alias(
            "postcode"
        ),
        text.empty_to_null(
            addresses.text_after_postcode(postcode_line, followed_by=" ")
        ).alias("town"),
    )


def intro(page: Column) -> Column:
    """Return the text of the first paragraph longer than ``INTRO_LENGTH``, falling back to the full page text."""
    # Nested paragraphs can be skipped: if the outer paragraph is too short, so are they.
    paragraphs = transform(markup.select_outermost(page, "p"), markup.collapsed_text)
    intro_paragraph = arrays.find_first(
        paragraphs, lambda paragraph: length(paragraph) > INTRO_LENGTH
    )
    return coalesce(intro_paragraph, markup.spaced_text(page))


def intro_address(sentence: Column) -> Column:
    """Parse ``struct<street, postcode, town>`` from an :func:`intro` like "... Rokweg 1 1234 AB te Rokdam"."""
    # The street is at the end of the text, so matching in reverse takes one regex attempt instead of one per character.
    reversed_prefix = reverse(
        text.collapse_whitespace(addresses.text_before_postcode(sentence))
    )
    street = reverse(
        regexp_extract(reversed_prefix, rf"\A[A-Za-z0-9 -]*[0-9]{NAME_CHARACTER}+", 0)
    )
    town = regexp_extract(
        text.collapse_whitespace(addresses.text_after_postcode(sentence)),
        rf"(?iU)\bte\s+({NAME_CHARACTER}+)",
        1,
    )
    return struct(
        text.empty_to_null(trim(street)).alias("street"),
        addresses.extract_first_postcode(sentence).alias("postcode"),
        text.empty_to_null(substring_index(town, " ", 1)).alias("town"),
    )


def address(page: Column) -> Column:
    """Extract ``struct<street, postcode, town, postcode_source>`` from the address block.

    If the block has no street or no postcode, missing fields are filled from the intro.
    """

    def merge_addresses(primary: Column, secondary: Column) -> Column:
        source = when(primary["postcode"].isNotNull(), "block").when(
            secondary["postcode"].isNotNull(), "intro"
        )
        values = [
            coalesce(primary[field], secondary[field]).alias(field)
            for field in ("street", "postcode", "town")
        ]
        return struct(*values, source.alias("postcode_source"))

    def fill_from_intro(primary: Column) -> Column:
        is_incomplete = primary["street"].isNull() | primary["postcode"].isNull()
        fallback = when(is_incomplete, arrays.bind(intro(page), intro_address))
        return arrays.bind(
            fallback, lambda secondary: merge_addresses(primary, secondary)
        )

    return arrays.bind(arrays.bind(block(page), block_address), fill_from_intro)


def phone(page: Column) -> Column:
    """Extract the first phone number from the element containing the phone label, ignoring numbers elsewhere."""
    return contacts.find_phone(
        markup.spaced_text(markup.parent(page, f"[^<]*(?i:{PHONE_LABEL})"))
    )


def extract_kvk_number(page: Column) -> Column:
    """Extract the first number labelled "KVK nummer", preserving leading zeros. Tags are treated as whitespace."""
    pattern = rf"(?i)kvk(?U)(?:\s|{markup.TAG})*+nummer(?:[:\s]|{markup.TAG})*+([0-9]{{6,10}})(?![^<]*>)"
    return text.first_match(page, pattern, 1)
