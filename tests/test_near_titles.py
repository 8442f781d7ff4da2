"""Near-duplicate titles are compared within the join, regardless of how many tokens they share."""

import hashlib

import pytest

from shelfscout.operators import near_titles
from tests.support.tables import frame
from tests.support.work import measured


def _make_near_duplicates(spark, size):
    prefix = " ".join(hashlib.md5(bytes([i])).hexdigest() for i in range(30))
    offers = (
        {"id": key, "title": f"{prefix} no{key}", "platform": f"site{key % 2}"}
        for key in range(size)
    )
    return frame(spark, "products", *offers)


def test_pairs_are_not_shuffled_with_their_tokens(spark, tmp_path):
    with measured(spark, tmp_path) as metrics:
        pairs = near_titles.find_similar_title_pairs(
            _make_near_duplicates(spark, 400)
        ).collect()
    assert len(pairs) == len(set(pairs)) == 200 * 200
    assert metrics["bytes_shuffled"] < 3_500_000


@pytest.mark.parametrize("broadcast", [0, 1000])
def test_hot_keys_produce_each_pair_once(spark, monkeypatch, broadcast):
    monkeypatch.setattr(near_titles, "BLOCK_SIZE", 3)
    monkeypatch.setattr(near_titles, "MAX_BROADCAST_KEYS", broadcast)
    expected = [
        (left, right, 30 / 32) for left in range(20) for right in range(left + 1, 20, 2)
    ]
    assert (
        sorted(
            near_titles.find_similar_title_pairs(
                _make_near_duplicates(spark, 20)
            ).collect()
        )
        == expected
    )
