"""Text cleaning functions that handle all Unicode whitespace, not only U+0020."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    when,
)

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Dutch for "not applicable"; marks missing values in the directory files.
PLACEHOLDER = "n.v.t."


def trim(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def collapse_whitespace(text: Column | str) -> Column:
    """Trim the text and replace consecutive whitespace with a single space."""
    # Most whitespace is already a single plain space, and skipping it is much faster than replacing it.
    return F.trim(regexp_replace(text, r"(?U)\s(?:\s+|(?<! ))", " "))


def normalize(text: Column | str) -> Column:
    """Collapse whitespace and lowercase, for comparing manually entered names, streets and towns."""
    return lower(collapse_whitespace(text))


def name_key(name: Column | str) -> Column:
    """Return the key that identifies a business within a postcode: its trimmed, lowercased name, or '' for null."""
    return null_to_empty(lower(trim(name)))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return _null_if_in(text, "")


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace. The result is never null."""
    return ~null_to_empty(text).rlike(r"(?U)\S")


def blank_to_null(text: Column) -> Column:
    """Replace blank text with null, leaving other values unchanged."""
    return when(~is_blank(text), text)


def placeholder_to_null(text: Column | str) -> Column:
    """Replace an empty string or the placeholder with null."""
    return _null_if_in(text, "", PLACEHOLDER)


def fill_placeholder(text: Column | str) -> Column:
    """Replace null or an empty string with the placeholder."""
    return coalesce(empty_to_null(text), lit(PLACEHOLDER))


def drop_float_suffix(number: Column | str) -> Column:
    """Remove one trailing '.0', which spreadsheets add to identifiers they parse as numbers."""
    return regexp_replace(number, r"\.0\z", "")


def first_match(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract a group from the first regex match, or return null if there is no match or the group is empty."""
    return empty_to_null(regexp_extract(text, pattern, group))


def _null_if_in(text: Column | str, *values: str) -> Column:
    # Unlike nullif, this references the expression only once, so a filter on the result does not re-evaluate it.
    return get(reduce(array_remove, values, array(text)), 0)
