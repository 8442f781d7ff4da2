"""Inverted indexes on the catalogue, so a small batch can look up only the rows it needs.

``offer_keys`` records which offers are stored. ``title_words`` maps each word to the titles that
contain it. Key terms also match as substrings of longer words, so ``word_stems`` maps each stem
(a character n-gram of length three to six) to the words that contain it.

Each index is sorted by a hashed ``key`` and stores a product count in ``copies``. Counts are
additive, so updates are append-only: inserted products add positive counts and deleted products
add negative counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    concat,
    explode,
    expr,
    lit,
    regexp_extract_all,
    xxhash64,
)

from shelfscout.functions.text import MIN_TERM_LENGTH, extract_letter_runs
from shelfscout.operators.matching import find_terms_in_words, with_search_columns
from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.scaling.skew import lookup
from shelfscout.scaling.skipping import KeySet
from shelfscout.sources.schemas import OFFER_KEY

STEM_LENGTH = 6

# Returns the index entries for the given keys.
IndexReader = Callable[[KeySet], DataFrame]

# Columns that determine whether one product competes with another.
_COMPETITOR_COLUMNS = ["title", "category", "platform"]


def _sum_copies(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("copies").alias("copies")).filter("copies != 0")


def _tokenize_titles(products: DataFrame) -> DataFrame:
    """Normalize titles and split them into distinct ``words``, skipping uncategorized products."""
    return (
        products.filter("category IS NOT NULL")
        .withColumn("title", extract_letter_runs("title"))
        .selectExpr(
            *_COMPETITOR_COLUMNS,
            "copies",
            "array_remove(array_distinct(split(title, ' ')), '') AS words",
        )
    )


def offer_keys(products: DataFrame) -> DataFrame:
    """Build one index entry per title and platform, summing the products' ``copies``."""
    return _sum_copies(products, *OFFER_KEY).select(
        xxhash64(*OFFER_KEY).alias("key"), "*"
    )


def title_words(products: DataFrame) -> DataFrame:
    """Index titles by word. The empty word is a sentinel for product totals, with no title."""
    entries = (
        _tokenize_titles(products)
        .withColumn("word", explode(array_append("words", "")))
        .withColumns(
            {"key": xxhash64("word"), "title": expr("IF(word = '', '', title)")}
        )
    )
    return _sum_copies(entries, "key", *_COMPETITOR_COLUMNS)


def word_stems(products: DataFrame) -> DataFrame:
    """Index each word and its product count by every stem the word contains."""
    word_counts = _sum_copies(
        _tokenize_titles(products).withColumn("word", explode("words")), "word"
    )
    stems = (
        regexp_extract_all("word", lit(f"(?=(.{{{length}}}))"), 1)
        for length in range(MIN_TERM_LENGTH, STEM_LENGTH + 1)
    )
    exploded = word_counts.withColumn("stem", explode(array_distinct(concat(*stems))))
    return exploded.select(xxhash64("stem").alias("key"), "word", "copies")


def lookup_stored_offers(listings: DataFrame, read_offers: IndexReader) -> DataFrame:
    """Return the listings' offers that already exist in the catalogue, using ``offer_keys``."""
    entries = read_offers(KeySet(listings, xxhash64(*OFFER_KEY)))
    return _sum_copies(entries, *OFFER_KEY).drop("copies")


def _find_rarest_term_words(probes: DataFrame, read_stems: IndexReader) -> DataFrame:
    """Return the words containing each probe's rarest term. Every match must include one."""
    probe_terms = checkpoint_df(
        with_search_columns(probes)
        .filter("scope IS NOT NULL")
        .selectExpr("pattern", "explode(terms) AS term")
        .withColumn("key", expr(f"xxhash64(left(term, {STEM_LENGTH}))"))
    )
    # A word found via multiple stems has the same total for each, so distinct() deduplicates it.
    word_counts = (
        _sum_copies(read_stems(KeySet(probe_terms, "key")), "key", "word")
        .drop("key")
        .distinct()
    )
    matching_words = checkpoint_df(find_terms_in_words(word_counts, probe_terms))
    rarest_terms = (
        lookup(probe_terms, _sum_copies(matching_words, "term"), ["term"])
        .groupBy("pattern")
        .agg(expr("min(struct(nvl(copies, 0), term)).term AS term"))
    )
    return matching_words.join(rarest_terms, "term", "left_semi").select("word")


def lookup_candidate_competitors(
    probes: DataFrame, read_titles: IndexReader, read_stems: IndexReader
) -> DataFrame:
    """Return a reduced catalogue that preserves every probe's match count.

    Reads the ``title_words`` and ``word_stems`` indexes. Candidate titles are returned with their
    ``copies``. All other titles are aggregated under an empty title, which matches only probes
    with no terms; their total is read only if such a probe exists.
    """
    probes_without_terms = with_search_columns(probes).filter(
        "scope IS NOT NULL AND size(terms) = 0"
    )
    words = _find_rarest_term_words(probes, read_stems).union(
        probes_without_terms.selectExpr("'' AS word")
    )
    entries = read_titles(KeySet(words, xxhash64("word")))
    # A title found via multiple words has the same total for each, so distinct() deduplicates it.
    candidates = (
        _sum_copies(entries, "key", *_COMPETITOR_COLUMNS).drop("key").distinct()
    )
    title_struct = "struct(title, copies)"
    offset_struct = "struct('' AS title, -copies AS copies)"
    inline_expr = f"inline(IF(title = '', array({title_struct}), array({title_struct}, {offset_struct})))"
    return checkpoint_df(candidates.selectExpr(inline_expr, "category", "platform"))
