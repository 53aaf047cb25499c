"""Extract a Dutch postcode and its surrounding text from free text or address lines."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace

from placefill.functions import text

# Matches a postcode between word boundaries in free text.
POSTCODE_PATTERN = r"\b([0-9]{4}\s?[A-Z]{2})\b"

_POSTCODE_IN_LINE = POSTCODE_PATTERN.replace(r"\s", " ")
_LINE_ABOVE_AND_POSTCODE_LINE = rf"(?Udm)^(?:(.*)\n)??(.*?{_POSTCODE_IN_LINE}.*)"


def extract_first_postcode(free_text: Column, followed_by: str = "") -> Column:
    """Return the first postcode with whitespace removed, or null. ``followed_by`` is a regex for a required suffix."""
    raw_postcode = regexp_extract(free_text, f"(?U){POSTCODE_PATTERN}{followed_by}", 1)
    return text.empty_to_null(regexp_replace(raw_postcode, r"(?U)\s", ""))


def text_before_postcode(free_text: Column) -> Column:
    """Return the text before the first postcode, or '' if there is no postcode."""
    return regexp_extract(free_text, rf"(?Us)\A(.*?){POSTCODE_PATTERN}", 1)


def text_after_postcode(free_text: Column, followed_by: str = "") -> Column:
    """Return the text after the :func:`extract_first_postcode` match and its suffix, or '' if there is no match."""
    return regexp_extract(free_text, f"(?Us){POSTCODE_PATTERN}{followed_by}(.*)", 2)


def extract_postcode_line(lines: Column) -> Column:
    """Return the first line containing a postcode, or '' if there is none."""
    return regexp_extract(lines, _LINE_ABOVE_AND_POSTCODE_LINE, 2)


def extract_street_line(lines: Column) -> Column:
    """Return the line above the one found by :func:`extract_postcode_line`, or null."""
    return text.first_match(lines, _LINE_ABOVE_AND_POSTCODE_LINE, 1)
