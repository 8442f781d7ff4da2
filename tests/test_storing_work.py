"""Streaming writes shuffle full rows only to partition by date, unless duplicated or updated."""

import random
from datetime import datetime

from shelfscout.plans.setup import load_research_tables
from shelfscout.session import session_settings
from shelfscout.streaming.feeds import Feed, replay
from shelfscout.streaming.scores import stream_store_scorings
from tests.support.tables import frame
from tests.support.work import measured


def test_unique_unchanged_analyses_are_shuffled_once(spark, warehouse, tmp_path):
    rng = random.Random(4)
    now = datetime(2024, 1, 5, 12)
    day = {"date_analyzed": now.date()}
    # Use random recommendation text so that it does not compress.
    recommendations = {key: rng.randbytes(1000).hex() for key in range(1000)}
    analyses = [
        {**day, "id": key, "product_id": key, "ai_recommendation": text}
        for key, text in recommendations.items()
    ]
    update = {
        **day,
        "update_id": 1,
        "product_id": 7,
        "saved_at": now,
        "ai_recommendation": "Buy",
    }
    rows = {
        "products": [],
        "product_metrics": analyses + analyses[:10],
        "metric_updates": [update],
    }
    batches = {
        Feed(spark, str(tmp_path / table), table): [frame(spark, table, *rows[table])]
        for table in rows
    }
    load_research_tables(warehouse, {})
    no_broadcasts = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_broadcasts), measured(spark, tmp_path) as metrics:
        replay(lambda *streams: stream_store_scorings(*streams, warehouse), batches)
    stored = (
        warehouse.table("product_metrics").select("id", "ai_recommendation").collect()
    )
    assert sorted(stored) == sorted({**recommendations, 7: "Buy"}.items())
    assert metrics["bytes_shuffled"] < 1.5 * sum(map(len, recommendations.values()))
