"""Test column functions with hand-computed boundary cases for every threshold and pattern."""

import random
import sys
from dataclasses import replace
from decimal import Decimal
from time import monotonic

import pytest
from pyspark.sql.functions import col, lit

from shelfscout.functions import json_values, numbers, replies, scores, text, times
from shelfscout.rules import DEFAULT_RULES, SearchPlan


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""

    def assert_cases(expression, cases, schema="text STRING"):
        inputs = [key if isinstance(key, tuple) else (key,) for key in cases]
        results = (
            spark.createDataFrame(inputs, schema)
            .coalesce(1)
            .select(expression)
            .collect()
        )
        actual = [
            float(value) if isinstance(value, Decimal) else value
            for (value,) in results
        ]
        assert dict(zip(cases, actual, strict=True)) == cases

    return assert_cases


def test_whitespace_matches_unicode_definition():
    spaces = {
        character
        for character in map(chr, range(sys.maxunicode))
        if character.isspace()
    }
    assert set(text.WHITE_SPACE) == spaces - set("\x1c\x1d\x1e\x1f")


def test_normalize_price(check):
    cases = {
        "$1,299.99": 1299.99,
        "$10.00 to $25.00": 10,
        "EUR 12,50": 1250,
        "$.99": 99,
        "5.": 5,
    }
    cases |= {"Free": 0, "0.1234565": 0.123457, "9" * 33: None, None: None}
    check(numbers.normalize_price(col("text")), cases)


def test_normalize_sales_count(check):
    cases = {
        "37 sold": 37,
        "12SOLD": 12,
        "1,234 sold": 234,
        "100+ sold": 0,
        "1.2K sold": 0,
    }
    cases |= {"": 0, "8\xa0sold": 8, "9" * 19 + " sold": None}
    check(numbers.normalize_sales_count(col("text")), cases)


def test_normalize_rating(check):
    cases = {
        "4.8 out of 5 stars": 4.8,
        "Rated 4.8": None,
        "": None,
        "4,8": None,
        " -3\n": -3,
    }
    check(numbers.normalize_rating(col("text")), cases)


def test_extract_key_terms(check):
    cases = {
        "New Wireless Headphones for the Gym": ["wireless", "headphones", "gym"],
        "iPhone15 4K TV": [],
        "Café mug": ["mug"],
        "Men's T-Shirt": ["men", "shirt"],
        "red red red red red red hat": ["red"] * 5,
        "theme newest snake_case 𝐀bcd": ["theme", "newest"],
    }
    check(text.extract_key_terms("text"), cases)


def test_extract_score(check):
    # Synthetic model replies.
    cases = {
        "Score: 7.5": 7.5,
        "about 8/10": 8,
        "7 out of 10": 7,
        "rating: 6": 6,
        "score: 85": 10,
    }
    cases |= {
        "score: 0": 1,
        "8/10, score: 3": 3,
        "rating of 8": 5,
        "**Score:** 8": 5,
        None: 5,
    }
    cases |= {"popular since 2010": 10, "score 6.125": 6.13, "score " + "1" * 60: 10}
    check(replies.extract_score("text"), cases)


def test_commercial_value_is_not_clamped(check):
    cases = {"Commercial value: 8": 8, "value 250": 250, "9/10": 9, "none": 5}
    check(
        replies.extract_commercial_value("text"),
        cases | {"value 3, commercial value 4": 4},
    )


def test_keyword_extraction_continues_past_other_headings(check):
    # Synthetic model reply.
    reply = "Primary:\nred mug, cup\nSecondary keywords:\nbeaker\nLong-tail:\nbest mug for tea"
    primary = ["red mug", "cup", "secondary keywords", "beaker", "long"]
    check(
        replies.extract_keyword_phrases("text", "primary"),
        {reply: primary, "Primary: mugs, cups": []},
    )
    check(
        replies.extract_keyword_phrases("text", "long-tail"),
        {reply: ["best mug for tea"], None: []},
    )


def test_parses_long_replies_without_truncation(check):
    # Synthetic model replies.
    filler = "1, 2; é\n" * 100_000
    check(replies.extract_score("text"), {f"{filler}8/10": 8})
    check(
        replies.extract_keyword_phrases("text", "primary"),
        {f"primary\n{filler}mug": ["mug"]},
    )


def test_profit_score(check):
    cases = {
        ("eBay", "200.00", 0): 7,
        ("eBay", "200.04", 0): 9,
        ("eBay", "200.04", 101): 10,
        ("AMAZON", "100", 100): 6,
        ("Etsy", "20", None): 3,
        ("Shopify", "10", 51): 3,
        ("Other", "100", 50): 5,
        ("eBay", None, 0): 2,
    }
    margin = scores.estimated_margin(col("platform"))
    profit = scores.estimated_profit(col("price").cast("decimal(10,2)"), margin)
    schema = "platform STRING, price STRING, sales INT"
    check(scores.profit_score(profit, col("sales")), cases, schema)


def test_demand_score(check):
    cases = {(5, 1001, 501): 7.5, (5, 1000, 500): 6, (5, 100, 0): 5, (9, 1001, 501): 10}
    score = scores.demand_score(col("opinion"), col("sales"), col("reviews"))
    check(score, cases | {(5, None, None): 5}, "opinion INT, sales INT, reviews INT")


def test_competition_level(check):
    cases = {0: "Low", 9: "Low", 10: "Medium", 49: "Medium", 50: "High", 199: "High"}
    check(
        scores.competition_level(col("rivals")),
        cases | {200: "Very High"},
        "rivals INT",
    )


def test_opportunity_score_with_default_and_custom_weights(check):
    schema = "trend_score FLOAT, profit_potential FLOAT, market_demand INT, competition_level STRING"
    cases = {
        (8.0, 8.5, 7, "Low"): 8,
        (None, None, None, "Unknown"): 5,
        (10.0, 10.0, 10, "Low"): 9.85,
        (7.5, 5.0, 5, "Medium"): 5.78,
    }
    check(scores.opportunity_score(), cases, schema)
    rules = replace(DEFAULT_RULES, weights={"trend": Decimal(2), "profit": Decimal(1)})
    check(scores.opportunity_score(rules), {(9.0, 2.0, 7, "Low"): 6.67}, schema)


def test_opportunity_tier(check):
    cases = {
        "7.50": "high",
        "7.49": "medium",
        "5.50": "medium",
        "5.49": "low",
        None: "unscored",
    }
    check(scores.opportunity_tier(col("text").cast("decimal(5,2)")), cases)


def test_timestamps_in_session_timezone_dst_gap(check):
    timestamp = col("text").cast("timestamp_ntz")
    dst_gap_time = "2023-03-12 02:30:00.000001"
    epoch_seconds = times.seconds_between(
        lit("1970-01-01").cast("timestamp_ntz"), timestamp
    )
    check((epoch_seconds * 1_000_000).cast("bigint"), {dst_gap_time: 1678588200_000001})
    check(
        times.hour_start(timestamp).cast("string"),
        {dst_gap_time: "2023-03-12 02:00:00"},
    )
    check(times.week_start(timestamp).cast("string"), {dst_gap_time: "2023-03-06"})


def test_search_plan_from_comma_separated_text():
    assert SearchPlan.parse() == SearchPlan(("trending products",), ())
    assert SearchPlan.parse().labels == ("",)
    assert SearchPlan.parse("mug, tea pot,", "Home") == SearchPlan(
        ("mug", "tea pot"), ("Home",)
    )


def test_out_of_ten_pattern_matches_reference_regex_in_linear_time(spark, check):
    rng = random.Random(0)
    fragments = ["1", "0", "10", "7", ".", "/", " ", "\n", "out of ", "x"]
    texts = [("".join(rng.choices(fragments, k=8)),) for _ in range(20_000)]
    reference_match = text.first_match(
        "text", r"([0-9]+(?:\.[0-9]+)?)[/\s]*(?:out of |/)?\s*10"
    )
    is_mismatch = ~reference_match.eqNullSafe(
        text.first_match("text", replies.OUT_OF_TEN_PATTERN)
    )
    assert (
        spark.createDataFrame(texts, "text STRING").filter(is_mismatch).collect() == []
    )

    start_time = monotonic()
    check(replies.extract_score("text"), {"7" + "\n" * 200_000: 5, "7" * 200_000: 5})
    assert monotonic() - start_time < 20


def test_json_parser_accepts_only_a_single_object(spark):
    cases = {
        ' {"a": "x"} ': "x",
        '{"a": "x", "_seal": [1]}': "x",
        '{"a": "x"},{"a": "y"}]': None,
        '{"a": "x"},{}] not json': None,
        '{"a": "x"},null]': None,
        '{"a": "x"} junk': None,
    }
    lines_df = spark.createDataFrame([(line,) for line in cases], "text STRING")
    parsed_df = json_values.with_parsed_json(lines_df, "text", "a STRING", "record")
    assert dict(parsed_df.select("text", "record.a").collect()) == cases
