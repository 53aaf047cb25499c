"""Normalize manually entered postcodes. A valid Dutch postcode ("pc6") looks like ``1234AB``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    octet_length,
    regexp_replace,
    replace,
    substring,
    upper,
    when,
)

from placefill.functions import text

# Full-match patterns by country, for postcodes with whitespace removed.
DUTCH_PATTERN = r"\A[0-9]{4}[A-Z]{2}\z"
BELGIAN_PATTERN = r"\A[0-9]{4}\z"
GERMAN_PATTERN = r"\A[0-9]{5}\z"


def normalize_compact(postcode: Column | str) -> Column:
    """Uppercase the postcode and remove all whitespace."""
    return upper(regexp_replace(postcode, r"(?U)\s+", ""))


def normalize_spaceless(postcode: Column | str) -> Column:
    """Uppercase, trim and remove U+0020 spaces. Internal tabs and non-breaking spaces are preserved."""
    return text.trim(upper(replace(postcode, lit(" "))))


def normalize_for_search(postcode: Column | str) -> Column:
    """Trim and uppercase the postcode for the member search, preserving internal spaces."""
    return upper(text.trim(postcode))


def detect_country(postcode: Column) -> Column:
    """Classify a postcode in compact form as 'NL6', 'BE' or 'DE'. Return null for any other value."""
    return (
        when(postcode.rlike(DUTCH_PATTERN), "NL6")
        .when(postcode.rlike(BELGIAN_PATTERN), "BE")
        .when(postcode.rlike(GERMAN_PATTERN), "DE")
    )


def pc6(postcode: Column) -> Column:
    """Return the join key between locations and the business directory: the compact form, or null if not Dutch."""
    return _dutch_key(postcode, normalize_compact(postcode))


def lookup_key(postcode: Column) -> Column:
    """Return the join key between locations and member lookups: the spaceless form, or null if not Dutch."""
    return _dutch_key(postcode, normalize_spaceless(postcode))


def area(postcode: Column | str) -> Column:
    """Return the four-digit prefix of a pc6."""
    return substring(postcode, 1, 4)


def letter_pair_index(postcode: Column | str) -> Column:
    """Return the index of a pc6 within its area, from 0 for AA to 675 for ZZ."""
    first, second = (
        F.ascii(substring(postcode, position, 1)) - ord("A") for position in (5, 6)
    )
    return first * 26 + second


def _dutch_key(postcode: Column, normalized: Column) -> Column:
    # Most postcodes are either already valid or too short to be Dutch, so they can skip normalization.
    may_be_dutch = octet_length(postcode) >= 6
    return when(postcode.rlike(DUTCH_PATTERN), postcode).when(
        may_be_dutch, text.first_match(normalized, DUTCH_PATTERN)
    )
