"""Unicode-aware tokenization and whitespace normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
)

# Every character with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Words of three or more letters that do not help identify a product.
STOP_WORDS = ("the", "and", "but", "for", "with", "new", "used")

MIN_TERM_LENGTH = 3
MAX_KEY_TERMS = 5

_WORD_CHARACTER = r"[\w\p{L}\p{N}]"
_LETTER_RUN_PATTERN = f"[a-z]{{{MIN_TERM_LENGTH},}}+"
# Matches a title word by word; group 1 captures only key terms.
_KEY_TERM_PATTERN = f"(?:{'|'.join(STOP_WORDS)}|({_LETTER_RUN_PATTERN}))(?!{_WORD_CHARACTER})|{_WORD_CHARACTER}++"


def unicode_pattern(pattern: str) -> str:
    r"""Make ``\s`` and ``\S`` in a regex use Unicode rather than ASCII character classes."""
    return f"(?U){pattern}"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including line breaks and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def fold(text: Column | str) -> Column:
    """Normalize a label for comparison by lowercasing and trimming it; blanks become null."""
    return nullif(strip(lower(text)), lit(""))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of whitespace with a single space."""
    return regexp_replace(text, unicode_pattern(r"\s+"), " ")


def first_match(text: Column | str, pattern: str) -> Column:
    """Return capture group 1 of the first match, or null if there is no match."""
    return nullif(regexp_extract(text, unicode_pattern(pattern), 1), lit(""))


def extract_key_terms(title: Column | str) -> Column:
    """Extract the first five words of three or more letters (a-z), excluding stop words.

    Order and duplicates are preserved. Words containing digits or accented letters are skipped.
    """
    matches = regexp_extract_all(lower(title), lit(_KEY_TERM_PATTERN), 1)
    return F.slice(array_remove(matches, ""), 1, MAX_KEY_TERMS)


def extract_letter_runs(title: Column | str) -> Column:
    """Extract the lowercased letter sequences that could contain a key term, joined by spaces."""
    return array_join(
        regexp_extract_all(lower(title), lit(_LETTER_RUN_PATTERN), 0), " "
    )


def distinct_words(text: Column | str) -> Column:
    """Return the distinct lowercased alphanumeric tokens, in any Unicode script."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0))


def strip_html_tags(text: Column | str) -> Column:
    """Replace HTML tags with spaces."""
    return regexp_replace(text, "<[^<>]*>", " ")
