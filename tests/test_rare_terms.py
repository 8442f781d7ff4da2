"""Rare-term searches are not joined to tokens that occur only in other categories."""

from itertools import product

from shelfscout.operators.competition import count_competitors
from shelfscout.session import session_settings
from tests.support.tables import frame
from tests.support.work import measured


def test_searches_are_not_joined_to_every_token_containing_their_term(spark, tmp_path):
    categories = ["".join(pair) for pair in product("bcdfghjlmnp", repeat=2)]
    offers = [("Teak", name, "eBay") for name in categories]
    offers += [(f"Teak{name}", name.upper(), "Etsy") for name in categories]
    offers += [("Teak", "", "Amazon")]
    rows = (
        {"id": key, "title": title, "category": category, "platform": platform}
        for key, (title, category, platform) in enumerate(offers)
    )
    products = frame(spark, "products", *rows)
    no_broadcasts = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_broadcasts), measured(spark, tmp_path) as metrics:
        counts = (
            count_competitors(products, products).select("id", "match_count").collect()
        )
    size = len(categories)
    assert sorted(counts) == list(enumerate([1] * size + [0] * size + [2 * size]))
    assert metrics["rows_shuffled"] < size**2 / 2
