"""The cheapest competitor is selected at full precision, without a sort-based aggregation."""

from decimal import Decimal

from shelfscout.operators.competition import compute_cross_platform_price_gaps
from tests.support.tables import frame


def test_cheapest_competitor_is_selected_by_price_then_lowest_id(spark, capsys):
    max_price = Decimal("99999999.99")
    min_id = -(2**63)
    max_id = 2**63 - 1
    lower_price = max_price - Decimal("0.01")
    mug = {"title": "Steel Mug", "category": "Home", "currency": "USD"}
    products = frame(
        spark,
        "products",
        {**mug, "id": 1, "platform": "eBay", "price": max_price},
        {**mug, "id": min_id, "platform": "Etsy", "price": max_price},
        {**mug, "id": max_id, "platform": "Amazon", "price": lower_price},
    )
    gaps = compute_cross_platform_price_gaps(products)
    actual = gaps.select("product_id", "cheapest_rival_id", "min_rival_price").collect()
    assert sorted(actual) == [
        (min_id, max_id, lower_price),
        (1, max_id, lower_price),
        (max_id, min_id, max_price),
    ]
    gaps.explain()
    assert "SortAggregate" not in capsys.readouterr().out
