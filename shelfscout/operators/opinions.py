"""Product scores and model health metrics derived from the model reply log.

A reply log has the columns ``reply_id``, ``product_id``, ``task``, ``response`` and
``error_text``. A reply is successful if it has a response and no error. For each product and
task, the successful reply with the highest id is used.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, max_by, min_by, to_date, when

from shelfscout.functions.numbers import mean
from shelfscout.functions.replies import extract_score, matched_score_pattern
from shelfscout.scaling.skew import first_per_group

OPINION_TASKS = ("trend", "demand")


def _successful_response() -> Column:
    return when(col("error_text").isNull(), col("response"))


def filter_successful_replies(replies: DataFrame, *tasks: str) -> DataFrame:
    """Return the successful replies for the given tasks."""
    successful = replies.filter("response IS NOT NULL AND error_text IS NULL")
    return successful.filter(col("task").isin(*tasks))


def find_unanswered_tasks(replies: DataFrame, tasks: Iterable[str]) -> DataFrame:
    """Return each ``product_id`` and ``task`` that was attempted but has no successful reply."""
    return (
        replies.filter(col("task").isin(*tasks))
        .groupBy("product_id", "task")
        .agg(count(_successful_response()).alias("answers"))
        .filter("answers = 0")
        .drop("answers")
    )


def with_latest_reply(
    products: DataFrame, replies: DataFrame, task: str, output_col: str
) -> DataFrame:
    """Add each product's latest successful reply to ``task`` as ``output_col``, or null if none."""
    latest = first_per_group(
        filter_successful_replies(replies, task), ["product_id"], [desc("reply_id")]
    )
    return products.join(
        latest.selectExpr("product_id AS id", f"response AS {output_col}"), "id", "left"
    )


def get_latest_opinions(replies: DataFrame) -> DataFrame:
    """Return the latest successful trend and demand scores and reply ids per product ``id``.

    Scores are parsed before aggregating to avoid shuffling reply text. The input may be a stream.
    """
    scored = filter_successful_replies(replies, *OPINION_TASKS).withColumn(
        "score", extract_score("response")
    )
    agg_exprs = []
    for task in OPINION_TASKS:
        reply_id = when(col("task") == task, col("reply_id"))
        agg_exprs.append(F.max(reply_id).alias(f"{task}_reply_id"))
        agg_exprs.append(max_by("score", reply_id).alias(f"{task}_opinion"))
    return scored.groupBy(col("product_id").alias("id")).agg(*agg_exprs)


def extract_reply_scores(replies: DataFrame) -> DataFrame:
    """Extract the score and matched pattern number from each trend or demand reply."""
    return (
        replies.filter(col("task").isin(*OPINION_TASKS))
        .select(
            "reply_id",
            matched_score_pattern(_successful_response()).alias("pattern_number"),
            extract_score(_successful_response()).alias("score"),
        )
        .distinct()
    )


def summarize_reply_health(replies: DataFrame) -> DataFrame:
    """Count failed calls, repeat calls and replies with no parseable score per task and day."""
    expects_score = col("task").isin(*OPINION_TASKS)
    has_score = (
        expects_score & matched_score_pattern(_successful_response()).isNotNull()
    )
    calls = replies.select(
        "reply_id",
        "product_id",
        "task",
        to_date("replied_at").alias("reply_date"),
        _successful_response().isNull().alias("failed"),
        when(has_score, extract_score("response")).alias("score"),
    )
    group_cols = ["task", "reply_date"]
    first_calls = (
        calls.groupBy("product_id", "task")
        .agg(min_by("reply_date", "reply_id").alias("reply_date"))
        .groupBy(*group_cols)
        .agg(count("*").alias("first_calls"))
    )
    totals = (
        calls.drop("product_id")
        .distinct()
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS call_count"),
            expr("count_if(failed) AS failed_calls"),
            expr("count_if(NOT failed AND score IS NULL) AS unreadable"),
            mean(F.sum("score"), count("score")).alias("avg_score"),
        )
    )
    return totals.join(first_calls, group_cols, "left").select(
        *group_cols,
        "call_count",
        "failed_calls",
        expr("call_count - nvl(first_calls, 0) AS repeat_calls"),
        when(expects_score, col("unreadable")).alias("unreadable_replies"),
        "avg_score",
    )
