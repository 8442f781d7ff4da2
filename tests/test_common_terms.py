"""Test that rare-term and common-term searches return the same titles without shuffling matches."""

import random
import re
from collections import Counter

import pytest

from shelfscout.operators import matching
from shelfscout.session import session_settings
from tests.support.tables import frame
from tests.support.work import measured

WORDS = "ring red steel earring mug tired table portable box lamp clamp string".split()


def _make_offers(count, title_lengths, categories):
    """Generate products with Zipf-distributed title words, some of them substrings of others."""
    rng = random.Random(2)
    weights = [1 / rank for rank in range(1, len(WORDS) + 1)]
    return [
        {
            "id": product_id,
            "title": " ".join(rng.choices(WORDS, weights, k=rng.choice(title_lengths))),
            "category": rng.choice(categories),
            "platform": "eBay",
        }
        for product_id in range(count)
    ]


def _find_candidates(products_df):
    catalogue_df = products_df.select("id", "title", "category", "platform")
    return matching.find_matching_candidates(
        matching.with_search_columns(products_df), catalogue_df
    )


@pytest.mark.parametrize(
    "rare, crowd, broadcast",
    [(0, 0, 10**6), (60, 3, 10**6), (60, 3, 0), (0, 10**6, 10**6)],
)
def test_returns_each_match_once_regardless_of_term_thresholds(
    spark, monkeypatch, rare, crowd, broadcast
):
    monkeypatch.setattr(matching, "TITLES_PER_RARE_TERM", rare)
    monkeypatch.setattr(matching, "PATTERNS_PER_BEGINNING", crowd)
    monkeypatch.setattr(matching, "MAX_BROADCAST_TEXTS", broadcast)
    monkeypatch.setattr(matching, "MAX_BROADCAST_BEGINNINGS", broadcast)
    offers = _make_offers(300, range(8), ["Home", "home", "Toys", "", None])
    offers += offers[:20]
    categorized = [offer for offer in offers if offer["category"] is not None]
    searches = {
        (" ".join(offer["title"].split()[:5]), offer["category"].lower())
        for offer in categorized
    }
    expected = [
        (terms, scope, offer["id"])
        for terms, scope in searches
        for offer in categorized
        if scope in ("", offer["category"].lower())
        and re.search(terms.replace(" ", ".*"), offer["title"])
    ]
    matches_df = _find_candidates(frame(spark, "products", *offers)).selectExpr(
        "rtrim(pattern)", "scope", "id"
    )
    assert sorted(matches_df.collect()) == sorted(expected)


def test_titles_are_not_shuffled_once_per_match(spark, tmp_path):
    products_df = frame(
        spark, "products", *_make_offers(6000, [2, 3, 4, 8, 9], ["Home"])
    )
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_broadcast_conf), measured(
        spark, tmp_path
    ) as metrics:
        match_count = _find_candidates(products_df).count()
    assert metrics["rows_shuffled"] < match_count / 4


def test_titles_per_task_are_bounded_despite_duplicates(spark, monkeypatch):
    monkeypatch.setattr(matching, "TITLES_PER_TASK", 20)
    product = {"title": "Steel Mug", "category": "Home", "platform": "eBay"}
    matches_df = _find_candidates(
        frame(spark, "products", *({**product, "id": i} for i in range(600)))
    )
    partition_sizes = Counter(matches_df.selectExpr("spark_partition_id()").collect())
    assert partition_sizes.total() == 600
    assert max(partition_sizes.values()) < 40
