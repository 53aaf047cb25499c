"""Parse an HTML page into a tree of block elements, with the text runs between them as leaves.

Malformed markup is handled much as in a browser: unmatched end tags are ignored, unclosed elements end with their
parent, and paragraphs, list items and cells close when the next one starts. Parsing is linear in the page size.
"""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)

# Keywords in classes, ids and roles that indicate main content or boilerplate.
_CONTENT_WORDS = re.compile(
    r"article|content|story|entry|\b(?:post|main|body|text|prose)\b"
)
_BOILERPLATE_WORDS = re.compile(
    r"""\b(?:ads?|top|side|rail|foot|tags?|meta|tools|links|more|cta|skip|search|reply|replies|date)\b|\bnav|nav\b
    |menu|crumb|header|masthead|footer|sidebar|aside|widget|banner|advert|adsense|adslot|sponsor|promo|cookie|consent
    |gdpr|notice|alert|popup|modal|overlay|dialog|newsletter|subscri|signup|login|comment(?!ary)|discuss|disqus
    |respon[ds]e?s?\b|feedback|related|recommend|popular|trending|teaser|shar(?:e|ing)|social|pager|paginat|toolbar
    |topbar|copyright|legal|disclaimer|byline|author|complementary|contentinfo""",
    re.X,
)
_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    |(script|style|title|textarea|noscript|iframe|noframes)(?=[\s/>]){_ATTRIBUTES}(?<!/)>(.*?)(?:</\1\b[^>]*>?|\Z)
    |(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?
    |[!?/][^>]*>?)""",
    re.X | re.S | re.I | re.A,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Modifier classes such as 'has-sidebar' and 'ad-free' describe an element's state rather than its role.
_STATE_CLASS = re.compile(
    r"(?<!\S)(?:(?:has|no|with|without)[-_]\S*|\S*[-_](?:free|enabled|disabled)(?!\S))",
    re.I,
)
_WORD_BREAK = re.compile(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

_IGNORED_TAGS = frozenset(
    "html head body area base col embed img link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset("input textarea button select".split())
_NON_TEXT_TAGS = frozenset(
    "button select datalist template svg canvas audio video object".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maps a start tag to the open elements it implicitly closes, and the scope boundaries that prevent this.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}


@dataclass(slots=True)
class Node:
    """A block element, or a text run if ``tag`` is empty. ``controls`` counts the form controls in its subtree."""

    parent: int
    tag: str
    style: str = ""
    named_content: bool = False
    named_clutter: bool = False
    text: str = ""
    link_share: float = 0.0
    controls: int = 0
    outer_tag: str = ""


@dataclass
class PageTree:
    """A page's nodes in document order, parents before children. The first two are ``html`` and ``body``."""

    nodes: list[Node] = field(default_factory=lambda: [Node(-1, "body")])
    title: str = ""


def parse(markup: str | None) -> PageTree:
    """Parse a page into a tree, excluding text in scripts, styles, comments, form controls and hidden elements."""
    builder = _TreeBuilder()
    position = 0
    markup = (markup or "").removeprefix("\N{BYTE ORDER MARK}")
    for token in _MARKUP.finditer(markup):
        if token.start() > position:
            builder.add_text(markup[position : token.start()])
        position = token.end()
        raw_tag, raw_content, closing_slash, tag, attributes = token.groups()
        if raw_tag:
            builder.add_raw(raw_tag.lower(), raw_content)
        elif closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(markup[position:])
    builder.end_run()
    return PageTree(_prune_nodes(builder.tree.nodes), builder.tree.title)


def _prune_nodes(nodes: list[Node]) -> list[Node]:
    """Drop elements without text, and unwrap generic divs that contain only a single element.

    A div is generic if it has no content or boilerplate keywords. The unwrapped element inherits the wrapper's
    class and stores the wrapper's tag as ``outer_tag``.
    """
    run_counts = [0] * len(nodes)
    element_counts = [0] * len(nodes)
    for index in range(len(nodes) - 1, 0, -1):
        node = nodes[index]
        run_counts[node.parent] += bool(node.text)
        element_counts[node.parent] += bool(run_counts[index] or element_counts[index])
        nodes[node.parent].controls += node.controls
    retained_nodes = [Node(-1, "html"), Node(0, "body")]
    index_map = [1] * len(nodes)
    for index, node in enumerate(nodes[1:], 1):
        if (
            node.parent
            and retained_nodes[index_map[node.parent]] is not nodes[node.parent]
        ):
            node.style, node.outer_tag = (
                nodes[node.parent].style or node.style,
                nodes[node.parent].tag,
            )
        node.parent = index_map[index] = index_map[node.parent]
        is_generic_div = (
            node.tag == "div" and not node.named_content and not node.named_clutter
        )
        if node.text or run_counts[index] or element_counts[index] > is_generic_div:
            index_map[index] = len(retained_nodes)
            retained_nodes.append(node)
    return retained_nodes


@dataclass(slots=True)
class _OpenElement:
    """An element on the parser stack, with the index of the node its text belongs to and the flags for that text."""

    tag: str
    node: int
    hidden: bool = False
    in_link: bool = False
    in_clutter: bool = False


class _TreeBuilder:
    def __init__(self):
        self.tree = PageTree()
        self._stack = [_OpenElement("body", 0)]
        self._depths = defaultdict(lambda: [0])
        self._run: list[tuple[str, _OpenElement]] = []

    def add_text(self, raw_text: str) -> None:
        if not self._stack[-1].hidden:
            self._run.append((_decode_entities(raw_text), self._stack[-1]))

    def add_raw(self, tag: str, content: str) -> None:
        if tag == "title" and not self.tree.title:
            self.tree.title = " ".join(_decode_entities(content).split())
        self.tree.nodes[self._stack[-1].node].controls += tag in _CONTROL_TAGS

    def end_run(self) -> None:
        if not self._run:
            return
        run, self._run = self._run, []
        if text := " ".join("".join(part for part, _ in run).split()):
            part_lengths = [(len(part.strip()), element) for part, element in run]
            total_chars = sum(length for length, _ in part_lengths)
            link_density = (
                sum(length for length, element in part_lengths if element.in_link)
                / total_chars
            )
            is_boilerplate = (
                2
                * sum(length for length, element in part_lengths if element.in_clutter)
                > total_chars
            )
            self.tree.nodes.append(
                Node(
                    run[0][1].node,
                    "",
                    named_clutter=is_boilerplate,
                    text=text,
                    link_share=link_density,
                )
            )

    def open(self, tag: str, attributes: str) -> None:
        if tag in _CONTROL_TAGS:
            self.tree.nodes[self._stack[-1].node].controls += 1
        if tag in ("br", "hr"):
            self.end_run()
        elif tag in BLOCK_TAGS:
            self._open_block(tag, attributes)
        elif (
            tag not in _IGNORED_TAGS
            and tag != "input"
            and (tag == "a" or not attributes.endswith("/"))
        ):
            if tag == "a":
                self.close(tag)
            parent = self._stack[-1]
            keywords, _, hidden = _parse_attributes(attributes)
            hidden = hidden or parent.hidden or tag in _NON_TEXT_TAGS
            in_boilerplate = parent.in_clutter or bool(
                _BOILERPLATE_WORDS.search(keywords)
            )
            self._push(
                _OpenElement(
                    tag,
                    parent.node,
                    hidden,
                    parent.in_link or "href" in attributes.lower(),
                    in_boilerplate,
                )
            )

    def close(self, tag: str) -> None:
        depth = self._deepest(_HEADINGS) if tag in _HEADINGS else self._depths[tag][-1]
        if tag in ("p", "br") or depth and tag in BLOCK_TAGS:
            self.end_run()
        if depth and (
            tag in BLOCK_TAGS
            or tag in _NON_TEXT_TAGS
            or self._stack[depth].node == self._stack[-1].node
        ):
            self._pop_to(depth)
        elif depth and (
            tag == "a" or self._stack[depth].hidden > self._stack[depth - 1].hidden
        ):
            self.end_run()
            self._pop_to(depth)

    def _open_block(self, tag: str, attributes: str) -> None:
        self.close("p")
        if (tag == "p" or tag in _HEADINGS) and self.tree.nodes[
            self._stack[-1].node
        ].tag in _HEADINGS:
            self.close("h1")
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._deepest, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._pop_to(close_depth)
        parent = self._stack[-1]
        keywords, css_class, hidden = _parse_attributes(attributes)
        is_content = bool(_CONTENT_WORDS.search(keywords))
        is_boilerplate = bool(_BOILERPLATE_WORDS.search(keywords))
        self._push(
            _OpenElement(
                tag, len(self.tree.nodes), hidden or parent.hidden, parent.in_link
            )
        )
        self.tree.nodes.append(
            Node(parent.node, tag, css_class, is_content, is_boilerplate)
        )

    def _deepest(self, tags) -> int:
        return max(self._depths[tag][-1] for tag in tags)

    def _push(self, element: _OpenElement) -> None:
        self._depths[element.tag].append(len(self._stack))
        self._stack.append(element)

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()


def _parse_attributes(attributes: str) -> tuple[str, str, bool]:
    """Return an element's descriptive keywords, its CSS class and whether it is hidden."""
    if not attributes:
        return "", "", False
    parsed = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    keywords = " ".join(
        parsed[name]
        for name in ("class", "id", "role", "itemprop", "aria-label")
        if name in parsed
    )
    hidden = "hidden" in parsed or bool(
        _INVISIBLE_STYLE.search(parsed.get("style", ""))
    )
    return (
        _WORD_BREAK.sub(" ", _STATE_CLASS.sub("", keywords)).lower(),
        parsed.get("class", ""),
        hidden,
    )


def _decode_entities(raw_text: str) -> str:
    # Truncate numeric references to stay within Python's integer parsing limit; eight digits exceed any code point.
    return (
        html.unescape(_LONG_REFERENCE.sub(r"&#\1", raw_text))
        if "&" in raw_text
        else raw_text
    )
