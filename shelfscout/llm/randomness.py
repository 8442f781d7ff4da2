"""Statistical randomness tests for strings, implemented as column expressions.

A generated key is sampled uniformly from some alphabet; words, paths and identifiers are not. Each
test returns a p-value: the probability that a uniform sample is at least as regular as the string.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    cbrt,
    coalesce,
    concat,
    exp,
    least,
    length,
    lit,
    position,
    regexp_count,
    replace,
    signum,
    size,
    split,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

_BASE62 = ascii_uppercase + ascii_lowercase + digits

# Alphabets of common key encodings, smallest first, each ordered by symbol value.
ALPHABETS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "-_",
}

# Digits, uppercase letters, frequent lowercase letters, other lowercase letters, non-alphanumerics.
SYMBOL_CLASSES = (
    "[0-9]",
    "[A-Z]",
    "[aeilnorst]",
    "[bcdfghjkmpquvwxyz]",
    "[^0-9A-Za-z]",
)

# Constants for the erfc approximation in Abramowitz and Stegun, formula 7.1.26.
_ERFC_COEFFICIENT_SCALE = 0.3275911
_ERFC_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly."""
    return transform(array(value), lambda x: body(x))[0]


def total(values: Column) -> Column:
    """Return the sum of a numeric array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def infer_alphabet(token: Column) -> Column:
    """Return the smallest alphabet containing all of the token's symbols, or null if none does.

    A string of single-case letters is far more likely to be a word than a key, so tokens without
    a digit are only matched against mixed-case alphabets.
    """

    def matches_alphabet(symbols: str) -> Column:
        digit_lookahead = "" if _BASE62 in symbols else "(?=.*[0-9])"
        return token.rlike(f"^{digit_lookahead}[{re.escape(symbols)}]+$")

    return coalesce(
        *(when(matches_alphabet(symbols), symbols) for symbols in ALPHABETS.values())
    )


def _two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""

    def erfc(x: Column) -> Column:
        t = 1 / (1 + _ERFC_COEFFICIENT_SCALE * x)
        return reduce(
            lambda acc, coeff: (acc + coeff) * t, _ERFC_COEFFICIENTS[::-1], 0
        ) * exp(-x * x)

    return let(F.abs(z) / math.sqrt(2), erfc)


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the chi-squared upper-tail probability using the Wilson-Hilferty approximation."""
    variance = try_divide(lit(2), 9 * degrees_of_freedom)
    z = (cbrt(try_divide(statistic, degrees_of_freedom)) - 1 + variance) / sqrt(
        variance
    )
    return let(z, lambda z: 0.5 + signum(z) * (_two_sided_p_value(z) - 1) / 2)


def symbol_chi_squared_test(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on the token's symbol frequencies."""
    token_length = length(token)
    alphabet_size = length(alphabet)
    squared_counts = transform(
        split(alphabet, ""),
        lambda symbol: F.pow(token_length - length(replace(token, symbol)), 2),
    )
    return _chi_squared_tail(
        total(squared_counts) * alphabet_size / token_length - token_length,
        alphabet_size - 1,
    )


def class_chi_squared_test(token: Column, alphabet: Column) -> Column:
    """Run a chi-squared test on ``SYMBOL_CLASSES`` frequencies. Suitable for short tokens."""

    def chi_squared_term(pattern: str) -> Column:
        probability = regexp_count(alphabet, lit(pattern)) / length(alphabet)
        observed = regexp_count(token, lit(pattern))
        return let(
            probability * length(token),
            lambda expected: try_divide(F.pow(observed - expected, 2), expected),
        )

    class_terms = array_compact(array(*map(chi_squared_term, SYMBOL_CLASSES)))
    return let(
        class_terms, lambda terms: _chi_squared_tail(total(terms), size(terms) - 1)
    )


def _adjacent_pair_z_score(
    values: Column, term_fn: Callable[[Column, Column], Column]
) -> Column:
    """Return the z-score of a sum over adjacent pairs; terms must have mean 0 and variance 1."""
    n_pairs = size(values) - 1
    terms = zip_with(F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), term_fn)
    return try_divide(total(terms), sqrt(n_pairs))


def runs_test(values: Column) -> Column:
    """Test how often standardised symbols switch between the two halves of the alphabet."""
    return _two_sided_p_value(
        _adjacent_pair_z_score(values, lambda x, y: signum(x * y))
    )


def serial_correlation_test(values: Column) -> Column:
    """Test the lag-1 autocorrelation of the standardised symbols."""
    return _two_sided_p_value(_adjacent_pair_z_score(values, lambda x, y: x * y))


def standardize_symbols(token: Column, alphabet: Column) -> Column:
    """Scale the token's symbol values to mean 0 and variance 1 under a uniform distribution."""
    alphabet_size = length(alphabet)
    mean = (alphabet_size + 1) / 2
    stddev = sqrt((alphabet_size * alphabet_size - 1) / 12)
    return transform(
        split(token, ""), lambda symbol: (position(symbol, alphabet) - mean) / stddev
    )


def randomness_p_value(token: Column) -> Column:
    """Return the Bonferroni-corrected minimum p-value of all tests, or 0 if no alphabet matches."""

    def run_tests(alphabet: Column) -> Column:
        sequence_p_values = let(
            standardize_symbols(token, alphabet),
            lambda values: array(runs_test(values), serial_correlation_test(values)),
        )
        frequency_p_values = array(
            symbol_chi_squared_test(token, alphabet),
            class_chi_squared_test(token, alphabet),
        )
        combined_p_value = let(
            array_compact(concat(frequency_p_values, sequence_p_values)),
            lambda p_values: least(array_min(p_values) * size(p_values), lit(1.0)),
        )
        return when(alphabet.isNotNull(), combined_p_value).otherwise(0.0)

    return let(infer_alphabet(token), run_tests)
