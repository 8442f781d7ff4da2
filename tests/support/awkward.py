"""Small edge-case tables with ties, boundary values, nulls, duplicate rows and one hot key each.

All pages, exports and model replies are synthetic, and many are intentionally malformed.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from shelfscout.queries.snapshot import AS_OF
from tests.support.tables import Row

FIRST_ID = 2**33
PRODUCT_COUNT = 360

WORDS = (
    *(
        "red",
        "ring",
        "earring",
        "tired",
        "mug",
        "lamp",
        "steel",
        "wool",
        "Café",
        "the",
        "New",
    ),
    *(
        "4K",
        "x_y",
        "RED",
        "men's",
        "ringring",
        "𝐀bcd",
        "İpek",
        "abcdefghijklmnop",
        "#12",
        "½",
    ),
    *("abcdefghijklmnopq", "muǵ", "кружка", "100%", "used"),
)
PLATFORMS = (
    "eBay",
    "eBay",
    "Etsy",
    "Etsy",
    "Amazon",
    "Shopify",
    "ebay",
    "",
    " eBay",
    "Ümarkt",
)
CATEGORIES = (
    "Home",
    "Home",
    "Home",
    "home",
    "Toys",
    "",
    None,
    " Toys ",
    "𝐀rt",
    "￥en",
    "Rare",
)
CURRENCIES = ("USD", "USD", "USD", "usd", "EUR", None)
KEYWORDS = (
    "trending",
    "trending",
    "trending products",
    "viral",
    "tech",
    " Tech\xa0",
    "Ünique",
    "",
)
PRICES = (
    "0",
    "-5",
    "20",
    "20.04",
    "40",
    "100",
    "200",
    "200.04",
    "33.33",
    "99999999.99",
    None,
)
SCORES = (
    "0",
    "5.49",
    "5.5",
    "6.99",
    "7",
    "7.49",
    "7.5",
    "7.99",
    "8",
    "8",
    "9.85",
    "-3.33",
    None,
)
COUNTS = (None, 0, 50, 51, 100, 101, 500, 501, 1000, 1001, -1)
LEVELS = ("Low", "Medium", "High", "Very High", "Unknown", "low", None)
ADVICE = (
    *(
        "Highly Recommended.",
        "NOT RECOMMENDED",
        "unrecommended, use caution",
        "Avoid; recommended",
    ),
    *("précaution", "avoidance", "", None),
)
TAGS = (
    None,
    [],
    [None],
    ["eco", " ECO ", "wool"],
    ["wool", "sale", "", "eco"],
    ["sale", "x"],
)
REPLIES = (
    *(
        "Score: 7.5",
        "8/10, score: 3",
        "about 9 out of 10",
        "Rating:\xa06.125",
        "rating of 8",
    ),
    *(
        "since 2010",
        "score 85",
        "SCORE:\r\n0.2",
        "score: 9.995",
        "score " + "9" * 50,
        "",
        None,
    ),
    "7 out\xa0of 10",
    "Primary:\nred ring, mug\nSecondary:\n- wool\xa0lamp\r\nLong-tail:\nsteel mug\nvalue 250",
    "Primary: mugs, cups\nCommercial value: 8.25",
    "primary\ncafé mug, 4k lamp, rinǵ x_y, ½ wool, 𝐀bcd red\nno primary here\nab, mug, mug",
    "SECONDARY primary\n" + "very long phrase " * 6 + "\n9/10",
)

_AGES = (
    *(timedelta(minutes=minutes) for minutes in (-30, 0, 10, 59, 60, 61, 90, 120, 180)),
    *(timedelta(days=days) for days in (1, 6, 7, 8, 14, 30, 35, 36)),
    AS_OF - datetime(2023, 3, 12, 2, 30),
    AS_OF - datetime(2023, 11, 5, 1, 30),
)
_TICK = timedelta(microseconds=1)

_PRICE_TEXTS = (
    *(
        "$1,299.99",
        "<b>$</b>50<sup>.99</sup>",
        "Free",
        "&#163;5.",
        "$.99",
        "9" * 40,
        "0.1234565",
    ),
    *("EUR 12,50", "$123456789", "<!-- 7 -->$8"),
)
_JSON_NUMBERS = (
    *(
        "12",
        "12.0",
        "1.005",
        "-2.5",
        "1e2",
        "1e40",
        "9.995",
        "2147483648",
        "null",
        "true",
        "[1]",
    ),
    *(
        '"12.50"',
        '"+3"',
        '"5."',
        '"1e2"',
        '"$5"',
        '" 5"',
        '"5\\n"',
        '""',
        '"1,234 Sold"',
    ),
    *('"4.8\\u00a0stars"', '"' + "9" * 45 + '"', '"0.0049999999"'),
)
_JSON_TAGS = ('["a", null]', "[]", "[null]", '" a, ,b\\u00a0"', '"[1]"', '""', "null")
_INVALID_JSON_OBJECTS = (
    None,
    "",
    "  ",
    "[]",
    "[{}]",
    "null",
    '"x"',
    '{"title": "cut',
    "{} {}",
    "{'a': 1}",
)


def _make_word_vectors(rng: random.Random) -> list[Row]:
    """Build vectors for some words, with invalid vectors, duplicate words and a pair that sums to zero."""

    def random_vector() -> list[float]:
        return [rng.gauss(0, 1) for _ in range(32)]

    invalid_vectors = [
        None,
        [],
        random_vector()[1:],
        *([x, *random_vector()[1:]] for x in (None, float("nan"))),
    ]
    vocabulary = (
        "red",
        "ring",
        "RING",
        "earring",
        "Café",
        "steel",
        "4k",
        "кружка",
        "12",
        "tired",
    )
    entries = [
        *(("red", vector) for vector in invalid_vectors),
        *((word, random_vector()) for word in vocabulary),
        ("wool", [1e38 * x / 9 for x in random_vector()]),
        ("mug", mug_vector := random_vector()),
        ("lamp", [-x for x in mug_vector]),
    ]
    return [
        {"word_id": word_id, "word": word, "vector": vector}
        for word_id, (word, vector) in enumerate(entries)
    ]
