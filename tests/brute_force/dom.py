"""A minimal DOM built on the standard library's HTML parser."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = set("a b em i span strong".split())


@dataclass(eq=False)
class Text:
    value: str
    parent: "Element"
    line: int


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict[str, str]
    children: list = field(default_factory=list)

    def walk(self) -> Iterator["Element | Text"]:
        stack = self.children[::-1]
        while stack:
            node = stack.pop()
            yield node
            stack += getattr(node, "children", [])[::-1]

    def find(self, *tags: str) -> list["Element"]:
        return [
            node
            for node in self.walk()
            if isinstance(node, Element) and (not tags or node.tag in tags)
        ]

    def links(self) -> list["Element"]:
        return [anchor for anchor in self.find("a") if "href" in anchor.attributes]

    def has_class(self, class_name: str) -> bool:
        return class_name in self.attributes.get("class", "").split()

    @property
    def texts(self) -> list[Text]:
        return [node for node in self.walk() if isinstance(node, Text)]

    @property
    def pieces(self) -> list[str]:
        return [text.value.strip() for text in self.texts if text.value.strip()]

    @property
    def glued(self) -> str:
        return "".join(self.pieces)

    @property
    def spaced(self) -> str:
        return " ".join(self.pieces)

    @property
    def collapsed(self) -> str:
        return collapse_whitespace(self.spaced)


def collapse_whitespace(text: str) -> str:
    return " ".join(text.split())


@cache
def parse(html: str) -> Element:
    builder = _DomBuilder()
    builder.feed(html)
    builder.close()
    return builder.path[0]


class _DomBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Element("", {})]
        self.line = 0
        self.open_text = None

    def handle_starttag(self, tag, attrs):
        self._passed(tag)
        element = Element(tag, {name: value or "" for name, value in reversed(attrs)})
        self.path[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.path.append(element)

    def handle_endtag(self, tag):
        self._passed(tag)
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.open_text:
            self.open_text.value += data
        elif self.path[-1].tag not in ("script", "style"):
            self.open_text = Text(data, self.path[-1], self.line)
            self.path[-1].children.append(self.open_text)

    def handle_comment(self, data):
        self.open_text = None

    handle_decl = handle_pi = handle_comment

    def _passed(self, tag):
        self.open_text = None
        self.line += tag not in INLINE_TAGS
