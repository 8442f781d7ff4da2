"""Title matching agrees with brute-force comparison and keeps shuffle volume low."""

import random
import re

import pytest

from shelfscout.operators import matching
from shelfscout.operators.competition import count_competitors
from shelfscout.session import session_settings
from tests.support.tables import frame
from tests.support.work import measured

WORDS = "red tired ring earring steel mug table portable box gift lamp clamp".split()


def _make_offers(count, fewest_words):
    rng = random.Random(1)
    lengths = (rng.randint(fewest_words, 6) for _ in range(count))
    titles = (" ".join(rng.choices(WORDS, k=length)) for length in lengths)
    return [
        {"id": key, "title": title, "platform": f"site{key % 3}", "category": "home"}
        for key, title in enumerate(titles)
    ]


@pytest.mark.parametrize(
    "crowd, broadcast", [(0, 10**6), (3, 10**6), (3, 0), (10**6, 10**6)]
)
def test_match_counts_are_independent_of_hot_prefix_thresholds(
    spark, monkeypatch, crowd, broadcast
):
    monkeypatch.setattr(matching, "PATTERNS_PER_BEGINNING", crowd)
    monkeypatch.setattr(matching, "MAX_BROADCAST_BEGINNINGS", broadcast)
    offers = _make_offers(300, fewest_words=0)
    expected = {}
    for probe in offers:
        matches = re.compile(".*".join(probe["title"].split()[:5])).search
        candidates = (
            other for other in offers if other["platform"] != probe["platform"]
        )
        expected[probe["id"]] = sum(
            bool(matches(other["title"])) for other in candidates
        )
    products = frame(spark, "products", *offers)
    counts = count_competitors(products, products).select("id", "match_count")
    assert dict(counts.collect()) == expected


def test_titles_are_not_reshuffled_for_each_term(spark, tmp_path):
    products = frame(spark, "products", *_make_offers(3000, fewest_words=5))
    no_broadcasts = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_broadcasts), measured(spark, tmp_path) as metrics:
        count_competitors(products, products).select("match_count").collect()
    assert metrics["bytes_shuffled"] < 3_200_000


def test_candidates_are_generated_only_for_requested_searches(spark):
    mug = {"id": 1, "title": "Steel Mug", "platform": "eBay", "category": "Home"}
    products = frame(spark, "products", mug)
    candidates = matching.find_matching_candidates(
        matching.with_search_columns(products), products
    )
    assert candidates.select("pattern", "scope").collect() == [
        ("steel mug    ", "home")
    ]
