"""Normalize HTML, including malformed pages, into markup that regular expressions can parse reliably.

Matching start and end tags requires a stack, and decoding entities requires the HTML5 entity table. Spark SQL
has neither, so this step runs in Python, on Arrow batches and in a single pass over each page. It contains
no domain logic: all selection and extraction is done downstream with built-in functions.

In normalized HTML, every element is closed by an end tag that starts with its depth, and every tag ends with
the depth of the text after it. Entities are decoded, and ``% + < > "`` are percent-encoded, so that
``url_decode`` returns plain text in one pass. ``<P class=x>A<b>&euml;&gt;</p><!-- -->`` becomes::

    <! # 0><p class="x" # 1>A<b # 2>ë%3E</2 1></1 p 0></ 0>

Malformed markup is parsed as follows:

* An end tag closes the nearest open element with the same name and all its descendants; an unmatched one is
  ignored. Anything else stays open until the end of the page, so an unclosed ``p`` contains the next.
* Void and self-closing elements are empty.
* Comments, declarations, scripts and styles produce no text or elements, but do split the surrounding text.
* A '<' that does not start markup is treated as text, as is a tag truncated by the end of the page.
"""

import re
import sys
from collections import Counter
from collections.abc import Iterator
from html import unescape
from html.entities import html5

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.types import StringType

# Serialize this module with the task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HTML void elements, and the attributes to keep, in output order.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
ATTRIBUTES = ("href", "rel", "id", "class")

# Chunk size in input plus output characters. On reaching it, a worker emits its pages and clears its token cache.
_PORTION = 1 << 19

_FLAGS = re.ASCII | re.DOTALL | re.VERBOSE
_TAG_BODY = r"""(?:[^>=/]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)|/(?!>))*+"""
_TOKEN = re.compile(
    rf"""(
        <(?: /[a-z][a-z0-9]*+>
           | (?i:script(?=[\s/>]){_TAG_BODY}>.*?(?:</script(?=[\s/>])[^>]*+>?|\Z))
           | (?i:style(?=[\s/>]){_TAG_BODY}>.*?(?:</style(?=[\s/>])[^>]*+>?|\Z))
           | /?[a-zA-Z][^\s/>]*+(?:>|{_TAG_BODY}/?>?)
           | !--.*?(?:-->|\Z)
           | [!?][^>]*+>?
           | )
        | &\#?\w*+;?
        | [%+>]
    )""",
    _FLAGS,
)
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)({_TAG_BODY})(/?)>", _FLAGS)
_COMMENT_OR_DECLARATION = re.compile(r"<!--|<[!?].*>", _FLAGS)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", _FLAGS
)
_QUERY_PARAMETER = re.compile(r"&(?=([a-zA-Z0-9]+)([;=]?))")
_LONG_NUMBER = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_TO_ESCAPE = re.compile('[%+<>"]')


def normalize_html(html: Column | str) -> Column:
    """Return the normalized HTML, treating null as an empty page."""
    # Marked non-deterministic only to stop the optimizer from duplicating the UDF call in a filter.
    return arrow_udf(_normalize_batches, StringType()).asNondeterministic()(
        make_valid_utf8(html)
    )


class _OpenTagCounter:
    """Counts open elements by tag name for one path at a time; a set per path would be quadratic in depth.

    Updating the counts for another path takes no more steps than the parser took to reach it.
    """

    def __init__(self, root: "_Path"):
        self.path, self.counts = root, Counter()

    def is_open(self, name: str, path: "_Path") -> bool:
        old_path, new_path = self.path, path
        while old_path is not new_path:
            if old_path.depth > new_path.depth:
                self.counts[old_path.name] -= 1
                old_path = old_path.parent
            else:
                self.counts[new_path.name] += 1
                new_path = new_path.parent
        self.path = path
        return self.counts[name] > 0


class _Path(dict):
    """A stack of open elements that memoizes transitions, mapping each token to (next path, normalized token).

    Pages from one site repeat the same tags in the same positions, so nearly every lookup is a cache hit.
    """

    def __init__(self, name: str = "", parent: "_Path | None" = None):
        self.name = name
        self.parent = parent
        self.children = {}
        self.depth = 0 if parent is None else parent.depth + 1
        self.names = _OpenTagCounter(self) if parent is None else parent.names

    def __missing__(self, token: str) -> tuple["_Path", str]:
        if tag := _TAG.match(token):
            is_end, name, attributes, is_self_closing = tag.groups()
            name = _percent_encode(name.lower())
            transition = (
                self._end(name)
                if is_end
                else self._start(name, attributes, bool(is_self_closing))
            )
        else:
            transition = self, (
                f"</ {self.depth}>"
                if _COMMENT_OR_DECLARATION.match(token)
                else _percent_encode(_decode_entities(token))
            )
        self[token] = transition
        return transition

    def _start(
        self, name: str, attributes: str, is_self_closing: bool
    ) -> tuple["_Path", str]:
        start_tag = f"<{name} {_filter_attributes(attributes)}# {self.depth + 1}>"
        if is_self_closing or name in VOID_TAGS:
            return self, f"{start_tag}</{self.depth + 1} {self.depth}>"
        if name in ("script", "style"):
            return self, f"</ {name} {self.depth}>"
        if name not in self.children:
            self.children[name] = _Path(name, self)
        return self.children[name], start_tag

    def _end(self, name: str) -> tuple["_Path", str]:
        if not self.names.is_open(name, self):
            return self, f"</ {name} {self.depth}>"
        closed = self
        while closed.name != name:
            closed = closed.parent
        return (
            closed.parent,
            f"{self.end_tags(closed.depth)}</{closed.depth} {name} {closed.depth - 1}>",
        )

    def end_tags(self, target_depth: int) -> str:
        return "".join(
            [f"</{depth} {depth - 1}>" for depth in range(self.depth, target_depth, -1)]
        )

    def forget(self) -> None:
        """Break reference cycles so this path and its descendants are freed without a full garbage collection."""
        paths = [self]
        while paths:
            path = paths.pop()
            paths.extend(path.children.values())
            path.names = None
            path.children.clear()
            path.clear()


def _normalize_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    pages = (html.as_py() or "" for batch in batches for html in batch)
    while chunk := _normalize_chunk(pages):
        yield pa.array(chunk, pa.string())


def _normalize_chunk(pages: Iterator[str]) -> list[str]:
    root, chunk, char_count = _Path(), [], 0
    for html in pages:
        chunk.append(_normalize_page(html, root))
        # Count the input too: scripts and comments are cached in full, even though they produce little output.
        char_count += len(html) + len(chunk[-1])
        if char_count >= _PORTION:
            break
    root.forget()
    return chunk


def _normalize_page(html: str, path: _Path) -> str:
    parts = _TOKEN.split(html)
    for i in range(1, len(parts), 2):
        path, parts[i] = path[parts[i]]
    return f"<! # 0>{''.join(parts)}{path.end_tags(0)}"


def _filter_attributes(attributes: str) -> str:
    raw_values = {}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(attributes):
        raw_values.setdefault(name.lower(), double_quoted or single_quoted or unquoted)
    return "".join(
        [
            f'{name}="{_value(raw_values[name])}" '
            for name in ATTRIBUTES
            if name in raw_values
        ]
    )


def _value(written: str) -> str:
    return _percent_encode(
        _decode_entities(_QUERY_PARAMETER.sub(_escape_query_ampersand, written))
        if "&" in written
        else written
    )


def _escape_query_ampersand(ampersand: re.Match) -> str:
    """Prevent '&copy=1' or '&region' in a URL from being decoded as an entity, matching browser behavior."""
    return "&" if ampersand[1] + ampersand[2] in html5 else "&amp;"


def _decode_entities(text: str) -> str:
    # Truncate numeric references: eight digits already exceed the Unicode range, and thousands make unescape raise.
    return unescape(_LONG_NUMBER.sub(r"&#\1", text))


def _percent_encode(text: str) -> str:
    return _TO_ESCAPE.sub(lambda match: f"%{ord(match[0]):X}", text)
