"""Finding credentials in texts, with built-in functions only and without a shuffle.

Known patterns give the base spans. Beyond these, every long run of the symbols of an encoding is
put through a battery of randomness tests, and those that cannot be told from a random draw are
reported too. So a key is found behind a prefix or at the end of a path, where the whole would look
regular.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_prepend,
    ceil,
    coalesce,
    col,
    concat,
    get,
    greatest,
    length,
    lit,
    log2,
    nvl,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from shelfscout.llm import corpus
from shelfscout.llm.randomness import let, randomness_p_value, total


class SecretPattern(NamedTuple):
    """A match is reported, as a whole, if its ``group`` has at least ``min_length`` characters."""

    regex: str
    min_length: int
    group: int = 0


# Assignments to telling names, cloud access key ids, and long hexadecimal strings.
BASE_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        group=2,
    ),
    "access": SecretPattern(r"AKIA[A-Z0-9]+", min_length=20),
    "hex": SecretPattern(r"[0-9a-f]{24,}", min_length=24),
}

# Shorter tokens carry too little evidence for the battery.
MIN_TOKEN_LENGTH = 20

# Runs of base 62, of base 64 and of its form for URLs.
TOKEN_PATTERNS = [
    SecretPattern(rf"[A-Za-z0-9{signs}]{{{MIN_TOKEN_LENGTH},}}", MIN_TOKEN_LENGTH)
    for signs in ("", "+/", "_-")
]

# Hexadecimal groups, as in a UUID. They are tested without their hyphens.
HEX_GROUPS_PATTERN = SecretPattern(
    r"(?<![A-Za-z0-9])[0-9A-Fa-f]{4,}+(?:-[0-9A-Fa-f]{4,}+){2,}+", MIN_TOKEN_LENGTH + 4
)

_ANY_TOKEN_REGEX = rf"[A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH}}}"

SECRET_KINDS = (*BASE_PATTERNS, "random")


def _prefix_sums(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """The prefix sums of non-negative values, by doubling, so that n of them take n log n steps."""

    def widen(sums: Column, level: Column) -> Column:
        reach = F.pow(2, level).cast("int")
        return transform(
            sums, lambda x, i: combine(x, nvl(get(sums, i - reach), lit(0)))
        )

    return aggregate(sequence(lit(0), ceil(log2(size(values)))), values, widen)


def _find_matches(text: Column, pattern: SecretPattern) -> Column:
    """The ``start``, ``end`` and ``value`` of the leftmost matches that do not overlap."""
    regex = lit(pattern.regex)

    def located(found: Column) -> Column:
        def span(end: Column, number: Column) -> Column:
            return struct(
                (end - length(found[number])).alias("start"), end.alias("end")
            )

        gaps = F.slice(split(text, regex), 1, size(found))
        ends = _prefix_sums(zip_with(gaps, found, lambda a, b: length(a) + length(b)))
        values = (
            regexp_extract_all(text, regex, pattern.group) if pattern.group else found
        )
        spans = zip_with(
            transform(ends, span), values, lambda s, v: s.withField("value", v)
        )
        return when(size(found) > 0, spans).otherwise(array())

    matches = let(regexp_extract_all(text, regex, 0), located)
    return F.filter(matches, lambda match: length(match.value) >= pattern.min_length)


def _find_candidate_tokens(text: Column) -> Column:
    """Everything that may be a key, once, by its start and then the longest first."""

    def sortable(token: Column, value: Column) -> Column:
        fields = {
            "start": token.start,
            "order": -token.end,
            "end": token.end,
            "value": value,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    runs = concat(*(_find_matches(text, run) for run in TOKEN_PATTERNS))
    grouped = _find_matches(text, HEX_GROUPS_PATTERN)
    found = concat(
        transform(runs, lambda it: sortable(it, it.value)),
        transform(grouped, lambda it: sortable(it, translate(it.value, "-", ""))),
    )
    return let(
        when(text.rlike(_ANY_TOKEN_REGEX), sort_array(found)).otherwise(array()),
        lambda tokens: F.filter(
            tokens, lambda it, i: ~it.eqNullSafe(get(tokens, i - 1))
        ),
    )


def _drop_nested_tokens(tokens: Column) -> Column:
    """Of tokens in the order of ``_tokens``, those that lie inside no other."""
    return let(
        _prefix_sums(array_prepend(tokens["end"], 0), greatest),
        lambda covered: F.filter(tokens, lambda token, i: token.end > covered[i]),
    )


def filter_random_tokens(tokens: Column, false_discovery_rate: float) -> Column:
    """Of tokens with ``start``, ``end`` and ``p_value``, those that still look random.

    This is the Benjamini-Hochberg procedure with the weights of Genovese, Roeder and Wasserman
    (2006). A discovery dismisses a token as ordinary, so the rate bounds the share of real keys
    among the dismissed. Short tokens are mostly words and give the tests little to go on, so they
    get the greater part of that allowance.
    """

    def weight(token: Column) -> Column:
        return 1 / (token.end - token.start)

    def survivors(weights: Column) -> Column:
        def scaled(token: Column) -> Column:
            return token.p_value * weights / weight(token)

        ranked = sort_array(transform(tokens, scaled))
        passed = F.filter(
            ranked, lambda p, place: p <= (place + 1) * false_discovery_rate
        )
        cutoff = coalesce(array_max(passed), lit(-1.0))
        return let(
            cutoff,
            lambda cutoff: F.filter(tokens, lambda token: scaled(token) > cutoff),
        )

    return let(total(transform(tokens, weight)), survivors)


def find_secret_spans(text: Column, false_discovery_rate: float = 0.01) -> Column:
    """The ``kind``, ``start`` and ``end`` of every secret, by start and in the order of ``KINDS``.

    Offsets count code points, and the end is exclusive. Spans of different kinds may overlap. The
    tokens of one text are one family of tests, so no result depends on the rest of the corpus.
    """
    tested = transform(
        _find_candidate_tokens(text),
        lambda token: token.withField("p_value", randomness_p_value(token.value)),
    )
    found = [
        *(_find_matches(text, pattern) for pattern in BASE_PATTERNS.values()),
        let(
            let(
                tested,
                lambda tokens: filter_random_tokens(tokens, false_discovery_rate),
            ),
            _drop_nested_tokens,
        ),
    ]

    def sortable(kind: int) -> Column:
        rank = lit(kind).alias("rank")
        return transform(
            found[kind],
            lambda it: struct(it.start.alias("start"), rank, it.end.alias("end")),
        )

    def named(span: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[span.rank]
        return struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    return transform(
        sort_array(concat(*map(sortable, range(len(SECRET_KINDS))))), named
    )


def scan_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """The ``doc_id`` and the ``secrets`` (see ``secret_spans``) of every row, repeated or not."""
    spans = find_secret_spans(col("text"), false_discovery_rate)
    return docs.select(corpus.doc_id(), corpus.text()).select(
        "doc_id", spans.alias("secrets")
    )
