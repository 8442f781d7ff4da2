"""Parse result cards from an HTML search page.

This is the only extraction step that runs in Python, because Spark has no HTML parser. It returns
the text as displayed; numeric parsing is done in Spark.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache
from html import unescape
from html.entities import html5
from urllib.parse import urljoin

# Elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Matches any markup token. An unterminated token extends to the end of the page.
_MARKUP_RE = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))                               # a comment
      | (script|style)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)   # a script or style, whole
      | (/?)([a-z][^\s/>]*+)                                     # a tag: its slash and name,
        ((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+)           # its attributes
        (?:(>)|\Z)                                               # and its end
      | [!?/][^>]*>?                                             # a doctype or other debris
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY_RE = re.compile(r"&(#?[0-9A-Za-z]+[;=]?)")
_OVERLONG_ENTITY_RE = re.compile(r"&#[0-9]{100,};?")

# Element roles, keyed by (tag, class) for eBay and by (tag, test id) for Etsy.
EBAY_SELECTOR_ROLES = {
    ("div", "s-item__wrapper"): "card",
    ("h3", "s-item__title"): "title",
    ("span", "s-item__price"): "price",
    ("a", "s-item__link"): "link",
    ("span", "s-item__quantity-sold"): "sold",
}
ETSY_SELECTOR_ROLES = {
    ("*", "listing-card"): "card",
    ("h3", "listing-card-title"): "heading",
    ("*", "listing-card-price"): "price",
    ("*", "listing-card-rating"): "rating",
}

# Returns an element's roles given its tag and raw attribute string.
RoleFinder = Callable[[str, str], list[str]]

# card_position, title, price text, sales text, rating text, product URL
Card = tuple[int, str, str, str | None, str | None, str | None]


class _Element:
    """A matched element, with its inner HTML offsets and its first descendant for each role."""

    __slots__ = ("attributes", "depth", "end", "parts", "roles", "start")

    def __init__(
        self, attributes: str, roles: list[str], depth: int, start: int
    ) -> None:
        self.attributes = attributes
        self.roles = roles
        self.depth = depth
        self.start = start
        self.end: int | None = None
        self.parts: dict[str, _Element] = {}

    def text(self, body: str) -> str:
        return _decode_entities(_MARKUP_RE.sub("", body[self.start : self.end]))

    def introduce_to(self, ancestors: list[_Element]) -> None:
        """Register this element with every ancestor that has no descendant for its role yet."""
        for role in self.roles:
            for ancestor in reversed(ancestors):
                if ancestor.parts.setdefault(role, self) is not self:
                    break
                # An anchor in a title heading is registered as the title link on outer elements.
                if role == "anchor" and "heading" in ancestor.roles:
                    role = "link"


def _decode_entities(text: str) -> str:
    """Decode HTML entities, replacing overlong numeric ones that could make ``unescape`` raise."""
    return unescape(_OVERLONG_ENTITY_RE.sub("\N{REPLACEMENT CHARACTER}", text))


def _decode_attribute_entity(found: re.Match[str]) -> str:
    """Decode an entity, preserving URL parameters such as '&copy=2' or '&region'."""
    return (
        _decode_entities(found[0])
        if found[1].startswith("#") or found[1] in html5
        else found[0]
    )


def _get_attribute(attributes: str, attribute_name: str) -> str | None:
    for name, *value in _ATTRIBUTE_RE.findall(attributes):
        if name.lower() == attribute_name:
            return _ENTITY_RE.sub(_decode_attribute_entity, "".join(value))
    return None


def _find_cards(body: str, get_roles: RoleFinder, limit: int | None) -> list[_Element]:
    """Return the first ``limit`` cards of a page. Runs in linear time, even on malformed HTML."""
    get_roles = cache(get_roles)
    cards: list[_Element] = []
    open_tags: list[str] = []
    open_counts: dict[str, int] = defaultdict(int)
    ancestors = [_Element("", [], depth=-1, start=0)]
    for token in _MARKUP_RE.finditer(body):
        _, closing, tag, attributes, terminator = token.groups()
        if not terminator:
            continue
        tag = tag.lower()
        if not closing:
            if roles := get_roles(tag, attributes):
                element = _Element(attributes, roles, len(open_tags), token.end())
                element.introduce_to(ancestors)
                ancestors.append(element)
                if "card" in roles:
                    cards.append(element)
            open_tags.append(tag)
            open_counts[tag] += 1
            closing = tag in VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/")
        if closing and open_counts[tag]:
            # An end tag implicitly closes any unclosed descendants.
            while (closed_tag := open_tags.pop()) != tag:
                open_counts[closed_tag] -= 1
            open_counts[tag] -= 1
            while ancestors[-1].depth >= len(open_tags):
                ancestors.pop().end = token.start()
            if limit is not None and len(cards) >= limit and len(ancestors) == 1:
                break
    return cards[:limit]


def _get_ebay_roles(tag: str, attributes: str) -> list[str]:
    if "s-item" not in attributes:
        return []
    classes = (_get_attribute(attributes, "class") or "").split()
    return [
        EBAY_SELECTOR_ROLES[tag, name]
        for name in classes
        if (tag, name) in EBAY_SELECTOR_ROLES
    ]


def _get_etsy_roles(tag: str, attributes: str) -> list[str]:
    test_id = (
        _get_attribute(attributes, "data-test-id")
        if "listing-card" in attributes
        else None
    )
    roles = [
        ETSY_SELECTOR_ROLES[key]
        for key in ((tag, test_id), ("*", test_id))
        if key in ETSY_SELECTOR_ROLES
    ]
    return [*roles, "anchor"] if tag == "a" else roles


def _resolve_url(page_url: str, href: str | None) -> str | None:
    try:
        return None if href is None else urljoin(page_url, href)
    except ValueError:
        return None


def ebay_cards(body: str, page_url: str, limit: int | None) -> Iterator[Card]:
    """Yield the eBay cards that have a title and a price. URLs are left unresolved."""
    for position, card in enumerate(_find_cards(body, _get_ebay_roles, limit), start=1):
        title, price, link, sales_element = map(
            card.parts.get, ("title", "price", "link", "sold")
        )
        if title and price:
            sales = sales_element.text(body) if sales_element else ""
            url = _get_attribute(link.attributes, "href") if link else ""
            yield position, title.text(body), price.text(body), sales, None, url


def etsy_cards(body: str, page_url: str, limit: int | None) -> Iterator[Card]:
    """Yield the Etsy cards that have a title link and a price. URLs are made absolute."""
    for position, card in enumerate(_find_cards(body, _get_etsy_roles, limit), start=1):
        link, price, rating_element = map(card.parts.get, ("link", "price", "rating"))
        if link and price:
            title = _get_attribute(link.attributes, "title") or ""
            rating = (
                _get_attribute(rating_element.attributes, "aria-label")
                if rating_element
                else None
            )
            url = _resolve_url(page_url, _get_attribute(link.attributes, "href"))
            yield position, title, price.text(body), None, rating, url


CARD_PARSERS = {"eBay": ebay_cards, "Etsy": etsy_cards}
