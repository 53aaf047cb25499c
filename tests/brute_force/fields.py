"""Reference implementations of field extraction from a single page."""

import re
from collections.abc import Iterator
from itertools import groupby, takewhile
from urllib.parse import urlsplit

from tests.brute_force.dom import Element, Text, collapse_whitespace

POSTCODE_PATTERN = r"\b([0-9]{4})\s?([A-Z]{2})\b"
PHONE_PATTERN = r"(?:\+31|0031|0)[1-9][0-9](?:[\s-]?[0-9]){7,8}\b"
LETTERS_PATTERN = "[A-Za-zÀ-ÖØ-öø-ÿ' .-]+"
SECTIONS = (
    "geregistreerde handelsnamen",
    "opgegeven bedrijfsactiviteit",
    "kvk inschrijving",
    "uittreksel",
    "eigenareninformatie",
    "download",
    "telefoon",
)


def found(pattern: str, text: str, *groups: int) -> str | None:
    match = re.search(pattern, text)
    return match and "".join(match[group] for group in groups or [0])


def last_segment(url: str) -> str:
    return ["", *filter(None, urlsplit(url).path.split("/"))][-1]


def target(link: Element, origin: str) -> str:
    href = link.attributes["href"]
    return (
        "https:" + href
        if href[:2] == "//"
        else origin + href if href[:1] == "/" else href
    )


def name(page: Element, url: str) -> tuple:
    page_names = [
        (element.glued, "heading")
        for element in (page.find("h1") or page.find("h2"))[:1]
    ]
    page_names += [(element.glued, "bold") for element in page.find("strong", "b")[:1]]
    page_names = [candidate for candidate in page_names if candidate[0]][:1]
    slug = (" ".join(re.split("[-_]+", last_segment(url))).strip().title(), "slug")
    candidates = [
        candidate
        for candidate in page_names
        if candidate[0].lower() != "telefonisch contact"
    ] + [slug, *page_names]
    return next((candidate for candidate in candidates if candidate[0]), (None, None))


def block(page: Element) -> tuple:
    headings = [
        text
        for boundary in (r"\s", r"\b")
        for text in page.texts
        if re.match(rf"(?i)\s*hoofdvestiging{boundary}", text.value)
    ]
    if not headings:
        return [], None, None, None
    start = page.texts.index(headings[0].parent.texts[0])
    non_empty_lines = filter(
        None,
        (collapse_whitespace(text.value) for text in page.texts[start : start + 12]),
    )
    lines = list(
        takewhile(lambda line: not line.lower().startswith(SECTIONS), non_empty_lines)
    )[:6]
    for prev_line, line in zip([None, *lines], lines):
        if found(POSTCODE_PATTERN, line):
            return (
                lines,
                prev_line,
                found(POSTCODE_PATTERN + r"\s+(.+)", line, 1, 2),
                found(POSTCODE_PATTERN + r"\s+(.+)", line, 3),
            )
    return lines, None, None, None


def intro(page: Element) -> tuple:
    intro_text = [
        *(p.collapsed for p in page.find("p") if len(p.collapsed) > 30),
        page.spaced,
    ][0]
    parts = re.split(POSTCODE_PATTERN, intro_text, maxsplit=1)
    if len(parts) == 1:
        return None, None, None
    street = found(
        LETTERS_PATTERN + "[0-9]+[A-Za-z0-9 -]*$", collapse_whitespace(parts[0])
    )
    town = found(rf"(?i)\bte\s+({LETTERS_PATTERN})", collapse_whitespace(parts[3]), 1)
    return street and street.strip(), parts[1] + parts[2], town and town.split()[0]


def contact(page: Element) -> tuple:
    sections = [
        text.parent.spaced
        for text in page.texts
        if "telefoonnummer" in text.value.lower()
    ]
    phone = found(PHONE_PATTERN, [*sections, ""][0])
    company_number = found(r"(?i)kvk\s*nummer[:\s]*([0-9]{6,10})", page.spaced, 1)
    return phone, company_number, phone or company_number


def record(page: Element, url: str) -> dict:
    block_address = block(page)[1:]
    intro_address = intro(page)
    street, postcode, town = (a or b for a, b in zip(block_address, intro_address))
    return {
        "name": name(page, url)[0],
        "street": street,
        "postcode": postcode,
        "town": town,
        "contact": contact(page)[2],
        "postcode_source": postcode and ("block" if block_address[1] else "intro"),
    }


def cards(page: Element) -> list[tuple[str, str, Element]]:
    candidates = [
        ("div.bedrijf", element)
        for element in page.find("div")
        if element.has_class("bedrijf")
    ]
    candidates += [
        (tag, element) for tag in ("article", "li", "div") for element in page.find(tag)
    ]
    keyed_cards = [
        (selector, node.attributes.get("id") or node.glued[:160], node)
        for selector, node in candidates
        if node.glued
    ]
    dedup_keys = [dedup_key for _, dedup_key, _ in keyed_cards]
    return [
        card
        for index, card in enumerate(keyed_cards)
        if dedup_keys.index(card[1]) == index
    ]


def extract_card_fields(card: Element) -> tuple:
    names = [
        element.glued
        for tag in "a h1 h2 h3 strong b".split()
        for element in card.find(tag)[:1]
    ]
    parts = [
        part.strip(" ,;-")
        for part in re.split(POSTCODE_PATTERN, card.collapsed, maxsplit=1)
    ]
    address = (
        [parts[0], parts[1] + parts[2], parts[3].partition(" ")[0].strip(",")]
        if parts[1:]
        else [None] * 3
    )
    return (
        next(filter(None, names), None),
        *(value or None for value in address),
        found(PHONE_PATTERN, card.collapsed),
    )


def extract_marked_cards(page: Element, origin: str) -> Iterator[tuple]:
    """Yield the URL, link text and postcode of each marked card, reading only up to its first nested card."""
    marked_cards = [
        node
        for node in page.find("article", "li", "div")
        if node.tag != "div" or node.has_class("bedrijf")
    ]

    def get_own_nodes(element: Element) -> list:
        return list(takewhile(lambda node: node not in marked_cards, element.walk()))

    def get_own_text(element: Element) -> str:
        return collapse_whitespace(
            " ".join(
                node.value for node in get_own_nodes(element) if isinstance(node, Text)
            )
        )

    for card in marked_cards:
        for link in [link for link in card.links()[:1] if link in get_own_nodes(card)]:
            yield target(link, origin), get_own_text(link) or None, found(
                POSTCODE_PATTERN, get_own_text(card), 1, 2
            )


def extract_member_urls(page: Element) -> list[str]:
    member_links = [
        link for link in page.links() if "/fnrs-bedrijven/" in link.attributes["href"]
    ]
    return [target(link, "https://www.leden.example") for link in member_links]


def parse_search_result(page: Element) -> tuple:
    if "geen bedrijven gevonden" in page.collapsed.lower():
        return "none", None
    return next((("link", url) for url in extract_member_urls(page)), ("no_link", None))


def member(page: Element) -> dict:
    headings = page.find("h1")
    phones = [
        link.collapsed
        for link in page.links()
        if link.attributes["href"].startswith("tel:")
    ]
    containers = [
        node
        for node in page.find()
        if node.tag == "address" or node.has_class("fnrs-bedrijf__adres")
    ]
    texts = [
        text
        for container in (containers + page.find("body"))[:1]
        for text in container.texts
    ]
    lines = [
        collapse_whitespace("".join(text.value for text in group))
        for _, group in groupby(texts, lambda text: text.line)
    ]
    lines = list(filter(None, lines))
    addresses = [
        (prev_line, parts[1] + parts[2], [None, *parts[3].split()][-1])
        for prev_line, line in zip([None, *lines], lines)
        if len(parts := re.split(r"\b([0-9]{4})\s*([A-Z]{2})\b", line, maxsplit=1)) > 1
    ]
    values = (
        headings[0].collapsed if len(headings) == 1 else None,
        *[*addresses, [None] * 3][0],
        [*phones, None][0],
    )
    return dict(zip(("name", "street", "postcode", "town", "phone"), values))
