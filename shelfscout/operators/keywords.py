"""Extract product keywords from model replies and maintain the table of tracked search phrases."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    lower,
    map_from_arrays,
    min_by,
    sort_array,
    struct,
    when,
)

from shelfscout.functions.numbers import mean
from shelfscout.functions.replies import (
    KEYWORD_MARKERS,
    extract_commercial_value,
    extract_keyword_phrases,
)
from shelfscout.functions.times import timestamp_ntz_literal
from shelfscout.operators.history import get_latest_analyses
from shelfscout.operators.opinions import filter_successful_replies, with_latest_reply
from shelfscout.operators.reports import is_winner
from shelfscout.scaling.ordering import add_global_row_number
from shelfscout.scaling.skew import keep_where, lookup
from shelfscout.sources.tables import conform_to_schema

_PHRASE_KEY = ["phrase", "platform"]


def _filter_keyword_replies(replies: DataFrame) -> DataFrame:
    return (
        filter_successful_replies(replies, "keywords")
        .select("reply_id", "response")
        .distinct()
    )


def extract_reply_keywords(replies: DataFrame) -> DataFrame:
    """Return one row per successful keyword reply, marker and phrase, with its list position."""
    phrases_by_marker = map_from_arrays(
        lit(list(KEYWORD_MARKERS)),
        array(
            *(extract_keyword_phrases("response", marker) for marker in KEYWORD_MARKERS)
        ),
    )
    return (
        _filter_keyword_replies(replies)
        .select("reply_id", explode(phrases_by_marker).alias("marker", "phrases"))
        .selectExpr("reply_id", "marker", "posexplode(phrases) AS (index, phrase)")
        .selectExpr("reply_id", "marker", "index + 1 AS place", "phrase")
    )


def extract_commercial_values(replies: DataFrame) -> DataFrame:
    """Extract the commercial value from each successful keyword reply."""
    value = extract_commercial_value("response").alias("commercial_value")
    return (
        filter_successful_replies(replies, "keywords")
        .select("reply_id", "product_id", value)
        .distinct()
    )


def build_keyword_analysis(products: DataFrame, replies: DataFrame) -> DataFrame:
    """Parse each product's latest keyword reply into three keyword lists and a commercial value."""
    return with_latest_reply(products, replies, "keywords", "keyword_analysis").select(
        col("id").alias("product_id"),
        *(
            extract_keyword_phrases("keyword_analysis", marker).alias(
                f"{marker.replace('-', '_')}_keywords"
            )
            for marker in KEYWORD_MARKERS
        ),
        "keyword_analysis",
        extract_commercial_value("keyword_analysis").alias("commercial_value"),
    )


def aggregate_title_phrases(products: DataFrame, replies: DataFrame) -> DataFrame:
    """Collect product ids into ``found_products`` per primary keyword ``phrase`` and ``platform``.

    Only phrases that occur in the product's title count, which filters out irrelevant model output.
    """
    return (
        with_latest_reply(products, replies, "keywords", "reply")
        .withColumn(
            "phrase",
            explode(array_distinct(extract_keyword_phrases("reply", "primary"))),
        )
        .filter("contains(lower(title), phrase)")
        .groupBy(*_PHRASE_KEY)
        .agg(sort_array(collect_list("id")).alias("found_products"))
    )


def _with_found_products(keywords: DataFrame, phrases: DataFrame) -> DataFrame:
    return lookup(keywords.withColumn("phrase", lower("keyword")), phrases, _PHRASE_KEY)


def upsert_keywords(
    keywords: DataFrame, phrases: DataFrame, first_id: int, as_of: datetime
) -> DataFrame:
    """Upsert ``aggregate_title_phrases`` output into ``keywords``; new ids start at ``first_id``."""
    merged_product_ids = sort_array(
        array_union(
            "found_products", coalesce(array_compact("related_products"), array())
        )
    )
    updated_keywords = _with_found_products(keywords, phrases).withColumn(
        "related_products", coalesce(merged_product_ids, "related_products")
    )
    existing_keys = keywords.selectExpr(
        "lower(keyword) AS phrase", "platform"
    ).distinct()
    unmatched = phrases.join(existing_keys, _PHRASE_KEY, "left_anti")
    new_keywords = (
        add_global_row_number(unmatched, _PHRASE_KEY, "id", start=first_id)
        .withColumnsRenamed({"phrase": "keyword", "found_products": "related_products"})
        .withColumn("created_at", timestamp_ntz_literal(as_of))
    )
    return conform_to_schema(updated_keywords, "keywords").union(
        conform_to_schema(new_keywords, "keywords")
    )


def label_upsert_outcomes(
    merged_keywords: DataFrame, phrases: DataFrame, first_id: int
) -> DataFrame:
    """Label each row of a merged table 'inserted', 'updated' or 'kept', with its ``old_id``."""
    is_new = col("id") >= first_id
    upserted_keys = phrases.select(*_PHRASE_KEY, lit(True).alias("touched"))
    outcome = when(is_new, "inserted").when(col("touched"), "updated").otherwise("kept")
    return _with_found_products(merged_keywords, upserted_keys).select(
        "keyword",
        "platform",
        when(~is_new, col("id")).alias("old_id"),
        outcome.alias("outcome"),
        "search_volume",
        "related_products",
    )


def explode_keyword_products(keywords: DataFrame) -> DataFrame:
    """Explode ``related_products`` into one row per ``keyword_id`` and distinct ``product_id``."""
    return keywords.selectExpr(
        "id AS keyword_id", "explode(array_distinct(related_products)) AS product_id"
    ).filter("product_id IS NOT NULL")


def join_keyword_products(
    keywords: DataFrame, products: DataFrame, *columns: str
) -> DataFrame:
    """Return each keyword's related products that exist in the catalogue, with the given columns."""
    catalogue = products.selectExpr("id AS product_id", "true AS is_known", *columns)
    keyword_products = lookup(
        explode_keyword_products(keywords), catalogue, ["product_id"]
    )
    return keep_where(keyword_products, "is_known").drop("is_known")


def score_keyword_opportunities(
    keywords: DataFrame, products: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Score each tracked keyword by aggregating the latest scores of its related products."""
    latest_scores = products.selectExpr("id AS product_id", "true AS catalogued").join(
        get_latest_analyses(metrics).select("product_id", "opportunity_score"),
        "product_id",
        "left",
    )
    score = col("opportunity_score")
    sort_key = when(score.isNotNull(), struct(-score, "product_id"))
    keyword_stats = (
        lookup(explode_keyword_products(keywords), latest_scores, ["product_id"])
        .groupBy("keyword_id")
        .agg(
            count("*").alias("listed"),
            count("catalogued").alias("catalogued"),
            count_if(is_winner()).alias("winners"),
            mean(F.sum(score), count(score)).alias("avg_opportunity_score"),
            min_by("product_id", sort_key).alias("best_product_id"),
        )
    )
    return (
        keywords.withColumnRenamed("id", "keyword_id")
        .join(keyword_stats, "keyword_id", "left")
        .selectExpr(
            "keyword_id",
            "keyword",
            "platform",
            "search_volume",
            "nvl(catalogued, 0) AS product_count",
            "nvl(listed - catalogued, 0) AS missing_count",
            "nvl(winners, 0) AS winner_count",
            "avg_opportunity_score",
            "best_product_id",
        )
    )
