"""Row-by-row reference implementations of the parsing jobs, using standard library parsers."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from decimal import ROUND_HALF_UP, Context, Decimal
from html.parser import HTMLParser
from urllib.parse import urljoin
from xml.etree.ElementTree import Element, SubElement

from tests.support.tables import Row

DECIMAL_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"


def round_half_up(number: Decimal | None, places: int) -> Decimal | None:
    """Round half away from zero."""
    return number and number.quantize(
        Decimal(1).scaleb(-places), ROUND_HALF_UP, Context(prec=200)
    )


def _to_wide_decimal(number: Decimal | None) -> Decimal | None:
    return None if number is None or abs(number) >= 10**32 else round_half_up(number, 6)


def price(text: str) -> Decimal | None:
    match = re.search(r"[0-9]+\.?[0-9]*", text.replace(",", ""))
    return _to_wide_decimal(Decimal(match[0] if match else 0))


def sales_count(text: str) -> int | None:
    count = int([*re.findall(r"([0-9]+)\s*sold", text.lower()), 0][0])
    return count if count < 2**63 else None


def parse_rating(text: str) -> Decimal | None:
    token = [*text.split(), ""][0]
    return (
        _to_wide_decimal(Decimal(token))
        if re.fullmatch(DECIMAL_PATTERN, token)
        else None
    )


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "", parse_float=Decimal, parse_int=Decimal)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_json_number(value: object) -> Decimal | None:
    if isinstance(value, str) and re.fullmatch(DECIMAL_PATTERN, value):
        return Decimal(value)
    return value if isinstance(value, Decimal) else None


class _HtmlTreeParser(HTMLParser):
    def __init__(self, body: str) -> None:
        super().__init__()
        self.root = Element("document")
        self._path = [self.root]
        self.feed(body)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        element = SubElement(
            self._path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "img", "meta"):
            self._path.append(element)

    def handle_endtag(self, tag: str) -> None:
        depths = [
            depth for depth, element in enumerate(self._path) if element.tag == tag
        ]
        if depths:
            del self._path[depths[-1] :]

    def handle_data(self, data: str) -> None:
        if self._path[-1].tag != "script":
            SubElement(self._path[-1], "#text").text = data


def _get_text(element: Element) -> str:
    return "".join(element.itertext())


def _find_by_class(parent: Element, tag: str, class_name: str) -> list[Element]:
    return [
        element
        for element in parent.iter(tag)
        if class_name in element.get("class", "").split()
    ]


def _parse_ebay_page(page: Row) -> Iterator[tuple[int, Row]]:
    for position, card in enumerate(
        _find_by_class(_HtmlTreeParser(page["body"]).root, "div", "s-item__wrapper"), 1
    ):
        titles = _find_by_class(card, "h3", "s-item__title")
        prices = _find_by_class(card, "span", "s-item__price")
        links = _find_by_class(card, "a", "s-item__link")
        sales = _find_by_class(card, "span", "s-item__quantity-sold")
        if titles and prices and position <= 50:
            listing = {
                "title": _get_text(titles[0]).strip(),
                "price": price(_get_text(prices[0])),
                "sales_count": sales_count("".join(map(_get_text, sales[:1]))),
                "product_url": links[0].get("href") if links else "",
            }
            yield position, listing


def _parse_etsy_page(page: Row) -> Iterator[tuple[int, Row]]:
    cards = _HtmlTreeParser(page["body"]).root.findall(
        ".//*[@data-test-id='listing-card']"
    )
    for position, card in enumerate(cards[:50], 1):
        link = card.find(".//h3[@data-test-id='listing-card-title']//a")
        price_node = card.find(".//*[@data-test-id='listing-card-price']")
        rating_node = card.find(".//*[@data-test-id='listing-card-rating']")
        if link is not None and price_node is not None:
            href = link.get("href")
            listing = {
                "title": link.get("title", ""),
                "price": price(_get_text(price_node)),
                "rating": (
                    None
                    if rating_node is None
                    else parse_rating(rating_node.get("aria-label", ""))
                ),
                "product_url": None if href is None else urljoin(page["url"], href),
            }
            yield position, listing


def _parse_shopify_page(page: Row) -> Iterator[tuple[int, Row]]:
    entries = (parse_json_object(page["body"]) or {}).get("products")
    if page["status_code"] != 200 or not isinstance(entries, list):
        return
    for position, entry in enumerate(entries, 1):
        if isinstance(entry, dict):
            entry = {
                "title": "",
                "body_html": "",
                "tags": [],
                "handle": "",
                "variants": [],
                **entry,
            }
            variant_price = _to_wide_decimal(
                parse_json_number((entry["variants"] or [{}])[0].get("price", "0"))
            )
            if isinstance(entry["tags"], str):
                entry["tags"] = list(
                    filter(None, map(str.strip, entry["tags"].split(",")))
                )
            listing = {
                "title": entry["title"],
                "price": variant_price,
                "product_url": page["url"] + "/products/" + (entry["handle"] or ""),
                "description": entry["body_html"],
                "tags": entry["tags"],
            }
            if variant_price is not None:
                yield position, listing


def distinct(rows: list[Row], key: str) -> list[Row]:
    """Deduplicate and sort rows by key, keeping the last row for each key."""
    return sorted({row[key]: row for row in rows}.values(), key=lambda row: row[key])


def parse_page_listings(page: Row) -> list[Row]:
    """Parse a page into listings with the fields its platform provides."""
    parser = {
        "eBay": _parse_ebay_page,
        "Etsy": _parse_etsy_page,
        "Shopify": _parse_shopify_page,
    }.get(page["platform"])
    listings = parser(page) if parser and page["body"] is not None else ()
    return [
        {"page_id": page["page_id"], "card_position": position, **row}
        for position, row in listings
    ]


def _is_collectable(page: Row, listing: Row) -> bool:
    if page["platform"] == "Shopify":
        return page["page_rank"] <= 3
    return listing["card_position"] <= 25


def collect_plan_listings(
    pages: list[Row], keywords: Sequence[str] | None, labels: Sequence[str]
) -> list[Row]:
    """Return a search plan's listings, ordered by search, page and card position."""
    pages = sorted(distinct(pages, "page_id"), key=lambda page: page["page_rank"])
    keywords = keywords or sorted({page["keyword"] for page in pages})
    searches = [(keyword, label) for keyword in keywords for label in labels]
    return [
        {
            **dict.fromkeys(("sales_count", "rating", "description", "tags")),
            **{name: page[name] for name in ("keyword", "page_rank", "platform")},
            **listing,
            "search_rank": rank,
            "category": None if page["platform"] == "Shopify" else label,
            "currency": "USD",
        }
        for rank, (keyword, label) in enumerate(searches, 1)
        for page in pages
        if page["keyword"] == keyword
        for listing in parse_page_listings(page)
        if _is_collectable(page, listing)
    ]


def reject_reason(listing: Row) -> str | None:
    """Return the first catalogue constraint the listing violates, or None if it is valid."""
    max_lengths = {"title": 500, "platform": 50, "category": 100, "currency": 10}
    reasons = [
        f"null_{name}" for name in ("title", "platform") if listing[name] is None
    ]
    reasons += [
        f"{name}_too_long"
        for name in max_lengths
        if len(listing[name] or "") > max_lengths[name]
    ]
    for name, bound in {"price": 10**8, "rating": 10}.items():
        if abs(round_half_up(listing[name], 2) or 0) >= bound:
            reasons.append(f"{name}_overflow")
    for name in ("sales_count", "review_count"):
        if not -(2**31) <= (listing.get(name) or 0) < 2**31:
            reasons.append(f"{name}_overflow")
    return reasons[0] if reasons else None


def round_listing_decimals(listing: Row) -> Row:
    """Round a valid listing's price and rating to the catalogue's two decimal places."""
    return {
        **listing,
        **{name: round_half_up(listing[name], 2) for name in ("price", "rating")},
    }


def parse_phrases(reply: str | None, heading: str) -> list[str]:
    """Extract up to five phrases from the lines after a heading in a keyword reply."""
    lines = (reply or "").lower().partition(heading)[2].split("\n")[1:]
    matches_by_line = (
        re.findall(r"\b[a-z\s]{2,30}\b", line) for line in lines if heading not in line
    )
    return [
        phrase
        for matches in matches_by_line
        for phrase in map(str.strip, matches)
        if phrase[2:]
    ][:5]
