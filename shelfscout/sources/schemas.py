"""Table schemas and column length limits for the catalogue."""

from __future__ import annotations

SCHEMAS: dict[str, dict[str, str]] = {
    "products": {
        "id": "bigint",
        "title": "string",
        "platform": "string",
        "category": "string",
        "price": "decimal(10,2)",
        "currency": "string",
        "sales_count": "int",
        "rating": "decimal(3,2)",
        "review_count": "int",
        "seller_info": "string",
        "product_url": "string",
        "image_urls": "array<string>",
        "description": "string",
        "tags": "array<string>",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
    },
    "product_metrics": {
        "id": "bigint",
        "product_id": "bigint",
        "date_analyzed": "date",
        "trend_score": "decimal(5,2)",
        "competition_level": "string",
        "profit_potential": "decimal(5,2)",
        "market_demand": "decimal(5,2)",
        "keyword_difficulty": "decimal(5,2)",
        "ai_recommendation": "string",
        "opportunity_score": "decimal(5,2)",
        "created_at": "timestamp_ntz",
    },
    "keywords": {
        "id": "bigint",
        "keyword": "string",
        "platform": "string",
        "search_volume": "int",
        "competition_score": "decimal(3,2)",
        "trend_direction": "string",
        "related_products": "array<bigint>",
        "created_at": "timestamp_ntz",
    },
    "research_sessions": {
        "id": "bigint",
        "session_name": "string",
        "platforms": "array<string>",
        "keywords_searched": "array<string>",
        "products_found": "int",
        "opportunities_identified": "int",
        "status": "string",
        "created_at": "timestamp_ntz",
        "completed_at": "timestamp_ntz",
    },
    "raw_pages": {
        "page_id": "bigint",
        "platform": "string",
        "keyword": "string",
        "page_rank": "int",
        "url": "string",
        "status_code": "int",
        "body": "string",
        "fetched_at": "timestamp_ntz",
    },
    "listings": {
        "listing_id": "bigint",
        "session_id": "bigint",
        "keyword": "string",
        "search_rank": "int",
        "page_rank": "int",
        "card_position": "int",
        "title": "string",
        "platform": "string",
        "category": "string",
        "price": "decimal(18,4)",
        "currency": "string",
        "sales_count": "bigint",
        "rating": "decimal(9,4)",
        "review_count": "bigint",
        "seller_info": "string",
        "product_url": "string",
        "image_urls": "array<string>",
        "description": "string",
        "tags": "array<string>",
        "collected_at": "timestamp_ntz",
    },
    "listing_exports": {
        "export_id": "bigint",
        "file_name": "string",
        "record_text": "string",
        "received_at": "timestamp_ntz",
    },
    "metric_updates": {
        "update_id": "bigint",
        "product_id": "bigint",
        "date_analyzed": "date",
        "trend_score": "decimal(5,2)",
        "competition_level": "string",
        "profit_potential": "decimal(5,2)",
        "market_demand": "decimal(5,2)",
        "ai_recommendation": "string",
        "opportunity_score": "decimal(5,2)",
        "saved_at": "timestamp_ntz",
    },
    "model_replies": {
        "reply_id": "bigint",
        "product_id": "bigint",
        "task": "string",
        "response": "string",
        "error_text": "string",
        "replied_at": "timestamp_ntz",
    },
    "regional_products": {
        "id": "bigint",
        "title": "string",
        "platform": "string",
        "language": "string",
        "description": "string",
        "created_at": "timestamp_ntz",
    },
    "word_vectors": {
        "word_id": "bigint",
        "word": "string",
        "vector": "array<float>",
    },
    "added_products": {
        "id": "bigint",
        "title": "string",
        "platform": "string",
        "created_at": "timestamp_ntz",
    },
    # Timestamped scoring events, with the analysis id and, for updates, the update id.
    "scorings": {
        "id": "bigint",
        "update_id": "bigint",
        "product_id": "bigint",
        "opportunity_score": "decimal(5,2)",
        "ai_recommendation": "string",
        "created_at": "timestamp_ntz",
    },
    "clock_ticks": {
        "complete_until": "timestamp_ntz",
    },
    "research_runs": {
        "workflow_id": "string",
        "keywords": "array<string>",
        "categories": "array<string>",
        "started_at": "timestamp_ntz",
        "completed_at": "timestamp_ntz",
        "status": "string",
        "error_text": "string",
        "products_found": "bigint",
        "errors": "bigint",
        "products_stored": "bigint",
        "products_inserted": "bigint",
        "total_analyzed": "bigint",
        "high_opportunity": "bigint",
        "medium_opportunity": "bigint",
        "low_opportunity": "bigint",
        "best_performing_platform": "string",
        "top_trending_category": "string",
        "top_scores": "array<decimal(5,2)>",
    },
}

# The initial tables of a warehouse.
RESEARCH_TABLES = ("products", "product_metrics", "keywords", "research_sessions")

# Maps each table that has a change feed to the feed's schema. A commit publishes scores before
# products, so consumers never see a product without the score it was committed with.
FEED_SCHEMAS = {"product_metrics": "scorings", "products": "added_products"}

# The offer attributes that a listing provides, with their catalogue data types.
LISTING_FIELDS = {
    name: data_type
    for name, data_type in SCHEMAS["products"].items()
    if name not in ("id", "created_at", "updated_at")
}

# Defaults for listing fields missing from the source. All other fields default to null.
LISTING_DEFAULTS = {
    "title": "",
    "platform": "",
    "category": "",
    "price": 0,
    "currency": "USD",
    "tags": [],
}

# Maximum lengths, in code points, of string columns in the research tables.
MAX_TEXT_LENGTHS = {
    "title": 500,
    "platform": 50,
    "category": 100,
    "currency": 10,
    "competition_level": 20,
    "keyword": 200,
    "trend_direction": 20,
    "session_name": 100,
    "status": 20,
}

# Natural keys for offers and analyses.
OFFER_KEY = ["title", "platform"]
ANALYSIS_KEY = ["product_id", "date_analyzed"]


def get_schema_ddl(table: str) -> str:
    """Return a table's schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table].items()
    )
