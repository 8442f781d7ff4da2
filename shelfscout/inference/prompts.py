"""Prompt templates for analysing products with a language model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, expr, inline, lit, struct

# Separates a prompt's request from the facts, which always come last.
FACTS_SEPARATOR = "\n\n"

# Keyword prompts truncate the description to this many code points.
MAX_DESCRIPTION_LENGTH = 500


@dataclass(frozen=True)
class Task:
    """A prompt template: the system prompt, the request, and the labels of the facts to include."""

    system_text: str
    request: str
    labels: tuple[str, ...]


# The SQL expression for each fact, over product columns or, for the scores, analysis columns.
FACT_EXPRESSIONS = {
    "Title": "title",
    "Category": "nvl(category, 'N/A')",
    "Platform": "platform",
    "Price": "'$' || CAST(CAST(nvl(price, 0) AS DECIMAL(38,2)) AS STRING)",
    "Sales Count": "nvl(sales_count, 0)",
    "Review Count": "nvl(review_count, 0)",
    "Description": f"left(nvl(description, ''), {MAX_DESCRIPTION_LENGTH})",
    "Tags": "IF(size(array_compact(tags)) > 0, array_join(tags, ', '), 'None')",
    "Trend Score": "trend_score",
    "Competition Level": "competition_level",
    "Profit Potential": "profit_potential",
    "Market Demand": "market_demand",
}

_OFFER_FACTS = ("Title", "Category", "Platform", "Price")

TASKS = {
    "trend": Task(
        "You follow online retail closely and judge whether interest in a kind of product is "
        "growing or fading, allowing for season, fashion and new technology.",
        "How strongly is this product trending? Begin with 'Score:' and a number from 1 (fading) "
        "to 10 (surging), then give your reason in a sentence or two.",
        _OFFER_FACTS,
    ),
    "demand": Task(
        "You size markets for online sellers and judge how many people want a product.",
        "How much demand is there for this product? Begin with 'Score:' and a number from 1 "
        "(hardly any) to 10 (very much), then give your reason in a sentence or two.",
        ("Title", "Category", "Sales Count", "Review Count"),
    ),
    "recommendation": Task(
        "You advise small online sellers on what to stock. You are brief and practical.",
        "Should a seller take up this product? Begin with one of 'Highly Recommended', "
        "'Recommended', 'Caution' or 'Avoid'. Then name what speaks for and against it, what to do "
        "first and how to limit the risk. Scores run from 1 to 10.",
        (
            *_OFFER_FACTS,
            "Trend Score",
            "Competition Level",
            "Profit Potential",
            "Market Demand",
        ),
    ),
    "keywords": Task(
        "You know what shoppers type into a marketplace's search box.",
        "Which searches should find this product? Write the headings 'Primary', 'Secondary' and "
        "'Long-tail' on lines of their own, each followed by a line of five comma-separated "
        "phrases. End with 'Commercial value:' and a number from 1 to 10.",
        ("Title", "Description", "Tags"),
    ),
}

# The tasks that can run before a product is scored.
TASKS_WITHOUT_SCORES = ("trend", "demand", "keywords")


def _render_facts(task: Task) -> Column:
    lines = (
        expr(f"'{label}: ' || CAST({FACT_EXPRESSIONS[label]} AS STRING)")
        for label in task.labels
    )
    return concat_ws("\n", *lines)


def render_prompts(
    products: DataFrame, tasks: Sequence[str] = tuple(TASKS), keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per product and task, with its ``facts``, ``system_text`` and ``prompt``.

    The 'recommendation' task requires scored products. It includes the component scores but not the
    final score, to avoid biasing the model. ``keep`` lists product columns to pass through.
    """
    prompt_structs = (
        struct(
            lit(name).alias("task"),
            _render_facts(TASKS[name]).alias("facts"),
            lit(TASKS[name].system_text).alias("system_text"),
            lit(TASKS[name].request).alias("prompt"),
        )
        for name in tasks
    )
    prompts = products.select(
        col("id").alias("product_id"), *keep, inline(array(*prompt_structs))
    )
    return prompts.withColumn("prompt", concat_ws(FACTS_SEPARATOR, "prompt", "facts"))
