"""URL resolution and parsing. URLs are not normalized, since stored pages are looked up by exact URL."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    left,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    substr,
    substring_index,
    transform,
    upper,
    when,
)

from placefill.functions import text

# Captures the authority and path per RFC 3986, appendix B. Unlike parse_url, it also accepts malformed URLs.
_URL_PARTS_PATTERN = r"\A(?:[^:/?#]+:)?(?://([^/?#]*))?([^?#]*)"


def resolve(href: Column, origin: str) -> Column:
    """Resolve an href by prepending 'https:' to a leading '//', or the origin to any other leading '/'."""
    with_scheme = regexp_replace(href, r"\A//", "https://")
    return regexp_replace(
        with_scheme, r"\A/", re.sub(r"[\\$]", r"\\\g<0>", origin.rstrip("/")) + "/"
    )


def host(url: Column | str) -> Column:
    """Return the URL's raw authority, or '' if it has none."""
    return regexp_extract(url, _URL_PARTS_PATTERN, 1)


def path(url: Column | str) -> Column:
    """Return the URL's raw path, without the query or fragment."""
    return regexp_extract(url, _URL_PARTS_PATTERN, 2)


def last_segment(url: Column | str) -> Column:
    """Return the last non-empty path segment, or '' if there is none."""
    return substring_index(rtrim(path(url), lit("/")), "/", -1)


def slug(url: Column | str) -> Column:
    """Return the last path segment in lowercase."""
    return lower(last_segment(url))


def name_from_url(url: Column | str) -> Column:
    """Derive a business name from the last path segment: '.../rok4paard_bv' becomes 'Rok4Paard Bv'.

    Unlike ``initcap``, this capitalizes every sequence of letters, including those that follow a digit.
    """
    words = text.trim(regexp_replace(last_segment(url), "[-_]+", " "))

    def capitalize(token: Column) -> Column:
        head = left(token, lit(1))
        tail = substr(token, lit(2))
        return when(head.rlike(r"\p{L}"), concat(upper(head), lower(tail))).otherwise(
            token
        )

    return array_join(
        transform(regexp_extract_all(words, lit(r"\p{L}+|\P{L}+"), 0), capitalize), ""
    )
