"""Extract scores, keyword phrases and verdicts from free-text LLM responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

from shelfscout.functions.scores import SCORE_TYPE
from shelfscout.functions.text import first_match, strip, unicode_pattern
from shelfscout.rules import MAX_SCORE, MIN_SCORE, NEUTRAL_SCORE

# Patterns for extracting a number from a response, in order of precedence.
NUMBER_PATTERN = r"([0-9]+(?:\.[0-9]+)?)"
OUT_OF_TEN_PATTERN = rf"(?<![0-9]){NUMBER_PATTERN}[/\s]*+(?:out of \s*+)?10"
SCORE_PATTERNS = (
    rf"score[:\s]+{NUMBER_PATTERN}",
    OUT_OF_TEN_PATTERN,
    rf"rating[:\s]+{NUMBER_PATTERN}",
)
VALUE_PATTERNS = (
    rf"commercial value[:\s]+{NUMBER_PATTERN}",
    rf"value[:\s]+{NUMBER_PATTERN}",
    OUT_OF_TEN_PATTERN,
)

# Section headings in a keyword response, and the rules for extracting phrases below them.
KEYWORD_MARKERS = ("primary", "secondary", "long-tail")
PHRASE_PATTERN = r"\b[a-z\s]{2,30}\b"
MIN_PHRASE_LENGTH = 3
MAX_PHRASES = 5

# Phrases that indicate the verdict of a recommendation.
VERDICT_PHRASES = (
    "highly recommended",
    "not recommended",
    "recommended",
    "caution",
    "avoid",
)


def _extract_number(
    response: Column | str, patterns: Sequence[str], default: int
) -> Column:
    text = lower(response)
    return coalesce(
        *(first_match(text, pattern) for pattern in patterns), lit(str(default))
    )


def extract_score(response: Column | str, default: int = NEUTRAL_SCORE) -> Column:
    """Extract the score from a response, clamped to 1-10. Use ``default`` if none is found."""
    raw_score = _extract_number(response, SCORE_PATTERNS, default).try_cast(SCORE_TYPE)
    # A number that overflows the type casts to null, which ``least`` skips.
    return greatest(least(raw_score, lit(MAX_SCORE)), lit(MIN_SCORE)).cast(SCORE_TYPE)


def matched_score_pattern(response: Column | str) -> Column:
    """Return the 1-based index of the first matching score pattern, or null if none matches."""
    text = lower(response)
    return coalesce(
        *(
            when(text.rlike(unicode_pattern(pattern)), index)
            for index, pattern in enumerate(SCORE_PATTERNS, start=1)
        )
    )


def extract_commercial_value(
    response: Column | str, default: int = NEUTRAL_SCORE
) -> Column:
    """Extract the unclamped commercial value from a keyword response, or return ``default``."""
    return _extract_number(response, VALUE_PATTERNS, default).cast("double")


def extract_keyword_phrases(response: Column | str, marker: str) -> Column:
    """Extract the first five phrases after the first line containing ``marker``.

    Lines containing the marker are skipped entirely. Other headings do not end the list.
    """
    after_marker = regexp_extract(lower(response), rf"(?s)\Q{marker}\E[^\n]*\n(.*)", 1)
    # Replace newlines with '|' so no phrase spans lines. Do the same for combining marks and
    # symbols, which Java would treat as part of a word. Other word characters become '_'.
    delimited = regexp_replace(
        after_marker,
        unicode_pattern(rf"(?md)^.*\Q{marker}\E.*|\n|[^\p{{L}}\p{{N}}_\s]"),
        "|",
    )
    masked = regexp_replace(delimited, r"[\p{L}\p{N}&&[^a-z]]", "_")
    matches = regexp_extract_all(masked, lit(unicode_pattern(PHRASE_PATTERN)), 0)
    phrases = F.filter(
        transform(matches, strip), lambda x: length(x) >= MIN_PHRASE_LENGTH
    )
    return coalesce(F.slice(phrases, 1, MAX_PHRASES), array())


def extract_verdict(recommendation: Column | str) -> Column:
    """Extract the first verdict phrase, or 'none'. Map 'not recommended' to 'avoid'."""
    phrase = first_match(
        lower(recommendation), f"(?<![a-z])({'|'.join(VERDICT_PHRASES)})(?![a-z])"
    )
    return coalesce(replace(phrase, lit("not recommended"), lit("avoid")), lit("none"))
