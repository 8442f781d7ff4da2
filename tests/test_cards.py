"""Test the listing card parser on malformed HTML. All pages are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscout.sources.cards import ebay_cards, etsy_cards
from tests.support import plain_parsing as plain

COMMON_FRAGMENTS = (
    *(
        "</div>",
        "</DIV >",
        "</h3>",
        "</a>",
        "</span>",
        "<li>",
        "</li>",
        "<br>",
        "</br>",
        "<b/>",
    ),
    *(
        "<div>",
        "<img alt='>'>",
        "<!-- </div> -->",
        "<script></h3></script>",
        "<!DOCTYPE html>",
    ),
    *("7", "1,5.5", " sold", " < ", "&amp;", "mug"),
)
EBAY_FRAGMENTS = (
    '<div class="x s-item__wrapper">',
    "<h3 class=s-item__title>",
    "<SPAN\nCLASS = 's-item__price'>",
    '<span title="class=s-item__price" class="s-item__quantity-sold">',
    '<a class="s-item__link" href="?a=>&lt;">',
    '<span class="s-item__price"/>',
)
ETSY_FRAGMENTS = (
    '<div data-test-id="listing-card">',
    '<h3 data-test-id="listing-card-title">',
    '<h3 data-test-id="listing-card-title"><a href=../x title="a &amp; b">',
    "<a title=other>",
    '<span data-test-id="listing-card-price">',
    '<img data-test-id="listing-card-rating" aria-label="4 stars">',
)


def _html_strategy(fragments):
    fragment = st.sampled_from(fragments * 4 + COMMON_FRAGMENTS)
    return st.lists(fragment, min_size=8, max_size=40).map("".join)


def _parse_with_reference(platform, body):
    page = {
        "page_id": 1,
        "platform": platform,
        "url": "https://shop.example/a/b",
        "body": body,
    }
    fields = ("card_position", "title", "price", "product_url")
    return [
        tuple(listing[name] for name in fields)
        for listing in plain.parse_page_listings(page)
    ]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(_html_strategy(EBAY_FRAGMENTS))
def test_ebay_parser_matches_reference_on_malformed_html(body):
    cards = ebay_cards(body, "", 50)
    actual = [
        (position, title.strip(), plain.price(price), url)
        for position, title, price, *_, url in cards
    ]
    assert actual == _parse_with_reference("eBay", body)


@settings(max_examples=500, deadline=None, derandomize=True)
@given(_html_strategy(ETSY_FRAGMENTS))
def test_etsy_parser_matches_reference_on_malformed_html(body):
    cards = etsy_cards(body, "https://shop.example/a/b", 50)
    actual = [
        (position, title, plain.price(price), url)
        for position, title, price, *_, url in cards
    ]
    assert actual == _parse_with_reference("Etsy", body)


def _make_card(title, price='<span class="s-item__price">$5</span>'):
    return f'<div class="s-item__wrapper"><h3 class="s-item__title">{title}</h3>{price}</div>'


def _extract_titles(body, limit=None):
    return [(card[0], card[1]) for card in ebay_cards(body, "", limit)]


def test_limit_applies_before_invalid_cards_are_dropped():
    assert _extract_titles(
        _make_card("a", price="") + _make_card("b") + _make_card("c"), limit=2
    ) == [(2, "b")]


@pytest.mark.parametrize(
    "ending", ["<div class='s-item", "<!-- ", "<script>", "<", "</"]
)
def test_truncated_page_keeps_earlier_cards(ending):
    assert _extract_titles(_make_card("a") + ending) == [(1, "a")]


def test_title_excludes_scripts_and_comments():
    assert _extract_titles(_make_card("a<script>b</h3></script><!-- c -->d")) == [
        (1, "ad")
    ]


@pytest.mark.parametrize(
    "junk",
    ["<a ", "<a b='", "<!--", "<b></i>", "<script ", "<div class=s-item__wrapper>"],
)
def test_parses_large_malformed_html_in_linear_time(junk):
    start_time = time.process_time()
    assert _extract_titles(_make_card("a") + junk * 100_000) == [(1, "a")]
    assert time.process_time() - start_time < 10


def test_preserves_url_parameters_that_resemble_html_entities():
    link = '<a class="s-item__link" href="/i?a&amp;b&copy=2&region&#38;&eacute"></a>'
    (card,) = ebay_cards(_make_card(link), "", None)
    assert card[-1] == "/i?a&b&copy=2&region&é"


def test_keeps_card_with_invalid_url():
    body = (
        '<li data-test-id="listing-card"><h3 data-test-id="listing-card-title">'
        '<a href="//[broken" title="Mug"></a></h3><p data-test-id="listing-card-price">5'
    )
    assert list(etsy_cards(body, "https://shop.example", None)) == [
        (1, "Mug", "5", None, None, None)
    ]
