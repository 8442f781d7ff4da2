"""Similar-product search scales its partitions with the probe count and avoids a redundant sort."""

import re

from shelfscout.operators import competition
from tests.support.tables import frame


def test_match_partitions_scale_with_probe_count_without_extra_sort(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(competition, "PROBES_PER_TASK", 2)
    mug = {"title": "Steel Mug", "category": "Home"}
    offers = ({**mug, "id": key, "platform": f"site{key % 3}"} for key in range(300))
    products = frame(spark, "products", *offers)
    similar = competition.find_similar_products(products, products, size=4)
    similar.explain()
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    assert (
        plan.count("Sort [pattern ASC NULLS FIRST, scope ASC NULLS FIRST, id ASC") == 1
    )
    assert "hashpartitioning(pattern, scope, 151)" in plan
    assert sorted(similar.collect()) == [
        (key, similar_id, rank)
        for key in range(300)
        for rank, similar_id in enumerate((i for i in range(6) if i % 3 != key % 3), 1)
    ]
