"""Select elements and extract text from HTML normalized by :mod:`placefill.functions.tidy`.

An element is the substring of a page from its start tag up to its end tag, so any function that accepts a page
also accepts an element. A missing element is null and has null text; an element with no text yields ''.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    ltrim,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    substring_index,
    transform,
    url_decode,
    when,
)

from placefill.functions import arrays, text

# Tags that do not start a new line.
INLINE_TAGS = ("a", "b", "em", "i", "span", "strong")

# A selector is a regex matching the beginning of a start tag: a tag name, or one of these patterns.
ANY_TAG = "[a-z][^ ]*"
LINK = 'a href="[^"]*"'

# Repeated groups use possessive quantifiers throughout to avoid stack overflows on long pages.
TAG = "<[^>]*>"
_INLINE_TAG = rf"<(?:/[0-9]* )?+(?:(?:{'|'.join(INLINE_TAGS)}) [^>]*|[0-9]+)>"
_TAGS_WITH_WHITESPACE = rf"(?U)[<\s](?:(?<=<)|(?<!\s\s)\s*<)[^>]*>\s*(?:{TAG}\s*)*+"


def class_selector(class_name: str, tag: str = ANY_TAG) -> str:
    """Build a selector for elements with the given CSS class (case-sensitive)."""
    return rf'{tag} (?:[a-z]+="[^"]*" )*?class="(?U:(?:[^"]*\s)?{re.escape(class_name)}(?:\s[^"]*)?)"'


def link_selector(href_pattern: str) -> str:
    """Build a selector for links whose href starts with a match of the pattern."""
    return f'a href="{href_pattern}[^"]*"'


def first(page: Column, *selectors: str) -> Column:
    """Return the first element matching any of the selectors."""
    return text.first_match(page, _element_pattern(selectors))


def select_outermost(page: Column, *selectors: str) -> Column:
    """Return the elements matching the selectors, excluding those nested in another match."""
    return regexp_extract_all(page, lit(_element_pattern(selectors)), 0)


def select_all(page: Column, *selectors: str) -> Column:
    """Return all elements matching the selectors, including nested ones, in document order."""
    # Each match consumes only the '<' and captures the element in a lookahead, so nested elements are found too.
    return regexp_extract_all(
        page, lit(f"<(?<=(?=({_element_pattern(selectors)})).)"), 1
    )


def split_sections(page: Column, *selectors: str) -> Column:
    """Split the page before each :func:`select_all` match, so n matches produce n + 1 sections."""
    return split(page, f"(?=<(?:{'|'.join(selectors)}) )")


def start_tags(page: Column) -> Column:
    """Return all start tags in document order."""
    return regexp_extract_all(page, lit("<[a-z][^>]*>"), 0)


def count(page: Column, selector: str) -> Column:
    """Count the elements matching the selector."""
    return regexp_count(page, lit(f"<{selector} "))


def matches_selector(element: Column, selector: str) -> Column:
    """Check whether the element itself matches the selector."""
    return element.rlike(rf"\A<{selector} ")


def tag(element: Column) -> Column:
    """Return the element's lowercase tag name."""
    return regexp_extract(element, rf"\A<({ANY_TAG})", 1)


def depth(element: Column) -> Column:
    """Return the element's nesting depth: its number of ancestors plus one."""
    return regexp_extract(element, "([0-9]+)>", 1).cast("int")


def get_attribute(element: Column, name: str) -> Column:
    """Return an attribute value from the element's start tag, or '' if the attribute is absent."""
    return url_decode(
        regexp_extract(
            element, rf'\A<{ANY_TAG} (?:[a-z]+="[^"]*" )*?{name}="([^"]*)"', 1
        )
    )


def extract_hrefs(page: Column) -> Column:
    """Return the href of every link in document order."""
    return transform(regexp_extract_all(page, lit('<a href="([^"]*)"'), 1), url_decode)


def slice_from_parent(page: Column, node_pattern: str) -> Column:
    """Return the rest of the page from the parent of the first text node that starts with a match of the pattern.

    The page itself can be the parent. Return null if no text node matches.
    """

    def build_slice(parts: Column) -> Column:
        # The tag before the node ends with the node's depth, and the parent is the last start tag of that depth.
        start_tag_end = concat(lit(" # "), substring_index(parts[0], " ", -1), lit(">"))
        preceding_content = call_function(
            "substring_index", concat(parts[0], lit(">")), start_tag_end, lit(-1)
        )
        return when(
            size(parts) == 2,
            concat(lit("<parent"), start_tag_end, preceding_content, parts[1]),
        )

    return arrays.bind(split(page, f">(?={node_pattern})", 2), build_slice)


def parent(page: Column, node_pattern: str) -> Column:
    """Like :func:`slice_from_parent`, but stop at the end of the parent element."""
    return regexp_extract(
        slice_from_parent(page, node_pattern),
        r"\A[^>]*# ([0-9]+)>(?:[^<]+|<(?!/\1 ))*+",
        0,
    )


def text_node_lines(page: Column, max_nodes: int) -> Column:
    """Return the first ``max_nodes`` text nodes as newline-terminated lines with whitespace collapsed.

    Blank nodes count towards the limit but produce no line.
    """
    return _tags_to_newlines(
        regexp_extract(page, rf"\A(?:(?:{TAG})*+[^<]+){{0,{max_nodes}}}", 0)
    )


def rendered_lines(element: Column) -> Column:
    """Like :func:`text_node_lines`, but return all lines a browser would render. Inline tags do not break lines."""
    return _tags_to_newlines(regexp_replace(element, _INLINE_TAG, ""))


def rendered_phrases(element: Column) -> Column:
    """Like :func:`rendered_lines`, but also break at inline tags before a capitalized word, e.g. after a bold name."""
    return _tags_to_newlines(
        regexp_replace(element, rf"{_INLINE_TAG}(?![\s-]*+\p{{Lu}}\p{{Ll}})", "")
    )


def count_text_nodes(element: Column) -> Column:
    """Count the non-blank text nodes."""
    return regexp_count(element, lit(r"(?U)>\s*[^<\s]"))


def glued_text(element: Column) -> Column:
    """Concatenate the trimmed text nodes without a separator."""
    return url_decode(text.trim(regexp_replace(element, _TAGS_WITH_WHITESPACE, "")))


def spaced_text(element: Column) -> Column:
    """Join the trimmed, non-blank text nodes with a single space."""
    return url_decode(text.trim(regexp_replace(element, _TAGS_WITH_WHITESPACE, " ")))


def collapsed_text(element: Column) -> Column:
    """Like :func:`spaced_text`, but collapse each run of whitespace to a single space."""
    return url_decode(
        text.collapse_whitespace(regexp_replace(element, f"{TAG}(?:{TAG})*+", " "))
    )


def _element_pattern(selectors: tuple[str, ...]) -> str:
    """Build a regex for a matching start tag and its content, up to the end tag at the same depth."""
    return rf"<(?:{'|'.join(selectors)}) [^>]*?# (?<depth>[0-9]+)>(?:[^<]+|<(?!/\k<depth> ))*+"


def _tags_to_newlines(fragment: Column) -> Column:
    terminated = concat(text.collapse_whitespace(fragment), lit("<>"))
    return url_decode(
        ltrim(regexp_replace(terminated, f" ?(?:{TAG} ?)++", "\n"), lit("\n"))
    )
