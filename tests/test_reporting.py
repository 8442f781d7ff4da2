"""Reports built from stored daily aggregates, and views that reflect the current table state."""

from datetime import date

import pytest

from shelfscout.plans import analysis, setup
from shelfscout.queries.snapshot import AS_OF
from shelfscout.sources.warehouse import Append, Warehouse
from tests.support.tables import frame, rows_of

MUG = {
    "title": "Mug",
    "platform": "Etsy",
    "category": "Home",
    "price": 4,
    "created_at": AS_OF,
}
TABLES = ("products", "product_metrics")


def _make_analysis(day, product_id, score):
    key = {"product_id": product_id, "date_analyzed": date(2024, 1, day)}
    return {
        **key,
        "id": day,
        "update_id": day,
        "saved_at": AS_OF,
        "opportunity_score": score,
    }


@pytest.fixture
def three_days(spark, warehouse):
    """Return a warehouse with one product, its two analyses and one orphan analysis."""
    analyses = [
        _make_analysis(1, 1, 8),
        _make_analysis(2, 1, 5),
        _make_analysis(3, 2, 9),
    ]
    warehouse.commit(
        Append("products", frame(spark, "products", {**MUG, "id": 1})),
        Append("product_metrics", frame(spark, "product_metrics", *analyses)),
    )
    return warehouse


def test_views_registered_once_reflect_later_commits(spark, three_days):
    views = setup.register_views(three_days)
    snapshot = views.view("winning_products")
    writer = Warehouse(spark, three_days.root)
    analysis.merge_metric_updates(
        writer, frame(spark, "metric_updates", _make_analysis(2, 1, 7))
    )
    assert spark.table("platform_summary").first().winning_products_count == 2

    # Disable the commit callback to simulate a commit from another application.
    writer.on_commit("views", lambda: None)
    writer.commit(Append("products", frame(spark, "products", {**MUG, "id": 2})))
    scores = views.sql("SELECT opportunity_score FROM winning_products")
    assert scores.collect() == [(9,), (8,), (7,)]
    assert (
        views.market_report(AS_OF).first().total_high_opportunities,
        snapshot.count(),
    ) == (3, 1)
    assert Warehouse(spark, writer.root).version == writer.version
