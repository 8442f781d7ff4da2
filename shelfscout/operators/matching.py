"""Match catalogue products to probe products without a cross join.

A candidate matches a probe if its title contains the probe's key terms as substrings, in order and
without overlap, if it is in the probe's category, and if it is on another platform. Text is
compared lower-cased, and a condition is skipped where the probe's value is empty.

Probes are deduplicated into *searches*: a *pattern* (key terms in order) and a category. Titles
are reduced to their *letters* (the letter runs in which a term can occur). A search with a *rare*
term is compared with the few titles that contain it. A search with only *common* terms is indexed
by its shortest prefix that few searches in its category share. A title's prefixes are extended one
term at a time while they are *hot* (shared by many searches), and the title is then compared with
the few searches indexed under the resulting prefixes.

Every step is an equi-join, and a word that a third of all titles share costs no more per title than
a rare one. Common terms and their searches are normally small enough to broadcast. A candidate is
then shuffled once, plus once per rare word, regardless of how many searches match it.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    broadcast,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    size,
    when,
    xxhash64,
)

from shelfscout.functions.text import (
    MAX_KEY_TERMS,
    MIN_TERM_LENGTH,
    extract_key_terms,
    extract_letter_runs,
)
from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.scaling.skew import broadcast_if_small, keep_where, lookup
from shelfscout.session import get_shuffle_partitions

# A probe's search criteria, excluding the platform. A scope is a category, or '' for all categories.
SEARCH_KEY = ["pattern", "scope"]

# Product columns used for matching.
MATCH_COLUMNS = ["title", "category", "platform"]

# Terms are joined on this many leading letters, which keeps the cost linear in word length.
_STEM_LENGTH = 12

# With few patterns, titles are prefiltered on a prefix of each pattern's longest term. With very
# few, the remaining titles are also checked for all terms of a pattern.
_PREFILTER_LENGTH = 6
MAX_PREFILTER_TERMS = 5_000
MAX_FULL_PREFILTER_TERMS = 500

# A term is common if it occurs in more than this many titles.
TITLES_PER_RARE_TERM = 256

# Approximate maximum number of titles a task scans for common terms, which bounds its memory.
TITLES_PER_TASK = 50_000

# A prefix is hot if more than this many patterns share it within a scope.
PATTERNS_PER_BEGINNING = 32

# Broadcast threshold for hot prefixes (16 bytes each). Larger tables use a regular join.
MAX_BROADCAST_BEGINNINGS = 2_000_000

# Broadcast threshold for common terms and the searches made of them (about 100 bytes each).
MAX_BROADCAST_TEXTS = 1_000_000

_SPLIT_TERMS_SQL = "split(rtrim(pattern), ' ')"
_EXPLODE_SCOPES_SQL = "explode(array_distinct(array(own_scope, ''))) AS scope"


def _hash_bit_sql(text: str) -> str:
    """Return SQL that hashes a string to one bit of a 64-bit mask. Bit 63 is reserved for ''."""
    return f"shiftleft(1L, IF({text} = '', 63, pmod(hash({text}), 63)))"


def with_search_columns(products: DataFrame) -> DataFrame:
    """Add each product's search criteria: ``terms``, ``pattern``, ``scope`` and ``market``.

    A pattern is five terms, each followed by a space; shorter lists are padded with empty terms.
    ``market`` is the lower-cased platform. The scope is null for a product that matches nothing:
    one with a null category, or whose terms, category and platform are all empty.
    """
    with_terms = products.withColumns(
        {"terms": extract_key_terms("title"), "market": lower("platform")}
    )
    padding = array_repeat(lit(""), MAX_KEY_TERMS + 1 - size("terms"))
    has_condition = expr("platform != '' OR category != '' OR size(terms) > 0")
    return with_terms.withColumns(
        {
            "pattern": array_join(concat("terms", padding), " "),
            "scope": when(has_condition, lower("category")),
        }
    )


def is_other_market(probe_market: Column, candidate_market: Column) -> Column:
    """Check that the platforms differ. A probe with an empty platform matches any platform."""
    return (probe_market == "") | (probe_market != candidate_market)


def without_unrelated_titles(catalogue: DataFrame, probes: DataFrame) -> DataFrame:
    """Blank the titles that cannot contain any probe's terms, without affecting match results.

    The rows are kept, since a probe without terms matches them, but they now collapse into one row
    per category and platform before any shuffle. With too many patterns, the prefilter is skipped.
    """
    probe_patterns = (
        with_search_columns(probes)
        .filter("scope IS NOT NULL AND size(terms) > 0")
        .select("pattern")
    )
    patterns = [
        row.pattern.split()
        for row in probe_patterns.distinct().limit(MAX_PREFILTER_TERMS + 1).collect()
    ]
    if len(patterns) > MAX_PREFILTER_TERMS:
        return catalogue
    stems = {max(terms, key=len)[:_PREFILTER_LENGTH] for terms in patterns}
    stem_predicates = [
        f"exists(regexp_extract_all(lower(title), '(?=([a-z]{{{length}}}))'),"
        f" piece -> piece IN ({', '.join(map(repr, stem_group))}))"
        for length, stem_group in groupby(sorted(stems, key=len), len)
    ]
    may_match = " OR ".join(stem_predicates) or "false"
    if 0 < len(patterns) <= MAX_FULL_PREFILTER_TERMS:
        patterns_sql = ", ".join(
            f"array({', '.join(map(repr, terms))})" for terms in patterns
        )
        has_all_terms = f"exists(array({patterns_sql}), terms -> forall(terms, it -> contains(text, it)))"
        may_match = (
            f"({may_match}) AND exists(array(lower(title)), text -> {has_all_terms})"
        )
    # explode() stops the optimiser from inlining the prefilter into downstream expressions.
    return catalogue.withColumn(
        "title", expr(f"explode(array(IF({may_match}, title, '')))")
    )


def find_matching_candidates(
    probes: DataFrame, catalogue: DataFrame, *probe_aggs: Column
) -> DataFrame:
    """Return one row per catalogue product and matching search, for the caller to aggregate.

    ``probes`` comes from ``with_search_columns``. The result has the search's ``pattern`` and
    ``scope``, any ``probe_aggs`` computed over its probes, and the product's ``market``; the
    platform condition is not applied. Catalogue columns other than title, category and platform
    are passed through, so include only those that are needed.
    """
    grouped_probes = probes.filter("scope IS NOT NULL").groupBy(*SEARCH_KEY)
    searches = checkpoint_df(
        grouped_probes.agg(count("*").alias("probes"), *probe_aggs).drop("probes")
    )
    candidates = checkpoint_df(
        catalogue.filter("category IS NOT NULL")
        .withColumns(
            {"letters": extract_letter_runs("title"), "own_scope": lower("category")}
        )
        .withColumn("market", lower("platform"))
        .drop("title", "category", "platform")
    )
    term_index = checkpoint_df(_build_term_word_index(searches, candidates))
    frequencies = term_index.groupBy("term").agg(F.sum("titles").alias("titles"))
    common_terms = broadcast_if_small(
        MAX_BROADCAST_TEXTS, frequencies.filter(col("titles") > TITLES_PER_RARE_TERM)
    )
    keyed_searches = checkpoint_df(_with_rare_term(searches, common_terms))
    matches = _match_by_rare_term(
        keyed_searches.filter("term != ''"), candidates, term_index, common_terms
    ).unionByName(
        _match_by_scope(keyed_searches.filter("term = ''").drop("term"), candidates)
    )
    common_term_searches = keyed_searches.filter("term IS NULL").drop("term")
    if search_count := common_term_searches.count():
        matches = matches.unionByName(
            _match_by_prefix(
                common_term_searches, search_count, candidates, common_terms
            )
        )
    return matches.drop("letters", "own_scope")


def find_terms_in_words(words: DataFrame, terms: DataFrame) -> DataFrame:
    """Join each row to every ``term`` that occurs in its ``word``, such as 'ring' in 'earring'."""
    return _join_contained_terms(
        words.repartition(get_shuffle_partitions(words.sparkSession), "word"), terms
    )


def _join_contained_terms(words: DataFrame, terms: DataFrame) -> DataFrame:
    """Implement ``find_terms_in_words`` for rows that are already partitioned.

    The rows are not shuffled if the terms are broadcast. Substrings are extracted only at offsets
    where some term's leading letters occur, and only at the stem lengths of those terms. The
    lookup table for this is bounded by the size of the alphabet.
    """
    term_stems = (
        terms.select("term")
        .distinct()
        .selectExpr("*", f"left(term, {_STEM_LENGTH}) AS stem")
    )
    lengths_by_prefix = term_stems.groupBy(
        expr(f"left(stem, {MIN_TERM_LENGTH}) AS lead")
    ).agg(expr("collect_set(length(stem)) AS spans"))
    last_start = f"length(word) - {MIN_TERM_LENGTH - 1}"
    substrings = (
        words.selectExpr("*", f"explode(sequence(1, {last_start})) AS start")
        .withColumn("lead", expr(f"substring(word, start, {MIN_TERM_LENGTH})"))
        .join(broadcast(lengths_by_prefix), "lead")
        .withColumn("span", explode("spans"))
        .filter("start + span - 1 <= length(word)")
        .selectExpr(*words.columns, "start", "substring(word, start, span) AS stem")
    )
    is_first_match = (
        "term = substring(word, start, length(term)) AND start = locate(term, word)"
    )
    return keep_where(lookup(substrings, term_stems, ["stem"]), is_first_match).select(
        *words.columns, "term"
    )


def _explode_words(candidates: DataFrame) -> DataFrame:
    explode_words_sql = "explode(array_distinct(split(letters, ' '))) AS word"
    return candidates.filter("letters != ''").selectExpr("*", explode_words_sql)


def _build_term_word_index(searches: DataFrame, candidates: DataFrame) -> DataFrame:
    """Map each ``term`` to every ``word`` containing it, with that word's number of ``titles``.

    ``scopes`` is a bitmask of the scopes of those titles. A frequent word is indexed as a term even
    if no search uses it, so that it is classified as common.
    """
    scope_mask = expr(f"bit_or({_hash_bit_sql('own_scope')}) AS scopes")
    words = (
        _explode_words(candidates)
        .groupBy("word")
        .agg(count("*").alias("titles"), scope_mask)
    )
    frequent_words = words.filter(col("titles") > TITLES_PER_RARE_TERM).select("word")
    terms = searches.selectExpr(f"explode({_SPLIT_TERMS_SQL}) AS term")
    return find_terms_in_words(words, terms.union(frequent_words))


def _with_rare_term(searches: DataFrame, common_terms: DataFrame) -> DataFrame:
    """Add each search's first rare ``term``: null if all are common, and '' if it has no terms."""
    search_terms = searches.selectExpr(
        "*", f"posexplode({_SPLIT_TERMS_SQL}) AS (place, term)"
    )
    return (
        lookup(search_terms, common_terms, ["term"])
        .groupBy(*searches.columns)
        .agg(
            expr(
                f"get({_SPLIT_TERMS_SQL}, min(IF(titles IS NULL, place, NULL))) AS term"
            )
        )
    )


def _verify_matches(pairs: DataFrame) -> DataFrame:
    """Keep the search-candidate pairs where the candidate is in scope and matches the pattern."""
    next_offset = "nullif(locate(term, letters, resume_at), 0) + length(term)"
    has_terms_in_order = f"aggregate({_SPLIT_TERMS_SQL}, 1, (resume_at, term) -> {next_offset}) IS NOT NULL"
    has_last_term = "contains(letters, substring_index(rtrim(pattern), ' ', -1))"
    return keep_where(
        pairs.filter(f"scope IN (own_scope, '') AND {has_last_term}"),
        has_terms_in_order,
    )


def _match_by_scope(searches: DataFrame, candidates: DataFrame) -> DataFrame:
    """Match searches without terms on scope alone. There is at most one such search per scope."""
    scoped_candidates = candidates.selectExpr("*", _EXPLODE_SCOPES_SQL)
    return lookup(
        scoped_candidates,
        broadcast_if_small(MAX_BROADCAST_TEXTS, searches),
        ["scope"],
        "inner",
    )


def _match_by_rare_term(
    searches: DataFrame,
    candidates: DataFrame,
    term_index: DataFrame,
    common_terms: DataFrame,
) -> DataFrame:
    """Match searches with a rare ``term`` by joining to titles on the words that contain it.

    Every substring of a common term is also common, so words that are common terms are excluded
    from the join. In a larger catalogue more words contain each term, so a search is joined only
    to words that may occur in its scope. If several words of a title contain the term, only the
    first is kept.
    """
    indexed_searches = (
        lookup(searches, term_index.drop("titles"), ["term"], "inner")
        .filter(f"scope = '' OR scopes & {_hash_bit_sql('scope')} != 0")
        .drop("scopes")
    )
    candidate_words = lookup(
        _explode_words(candidates),
        common_terms.selectExpr("term AS word"),
        ["word"],
        "anti",
    )
    is_first_match = (
        "locate(term, letters) >= locate(' ' || word || ' ', ' ' || letters || ' ')"
    )
    # Force a sort-merge join: Spark underestimates both sides, and neither is safe to broadcast.
    return (
        lookup(indexed_searches, candidate_words.hint("merge"), ["word"], "inner")
        .transform(_verify_matches)
        .transform(keep_where, is_first_match)
        .drop("term", "word")
    )


def _find_hot_prefixes(searches: DataFrame) -> DataFrame:
    """Return the hash of each hot prefix (scope and up to four terms) and a bitmask of next terms.

    Both values only determine the join keys for titles and searches. A hash collision adds a few
    comparisons; it cannot add or lose a match.
    """
    prefix_sql = "IF(known = 0, '', substring_index(pattern, ' ', known) || ' ')"
    return broadcast_if_small(
        MAX_BROADCAST_BEGINNINGS,
        searches.selectExpr(
            *SEARCH_KEY, "posexplode(split(pattern, ' ')) AS (known, term)"
        )
        .filter(col("known") < MAX_KEY_TERMS)
        .groupBy(expr(f"xxhash64(scope, {prefix_sql}) AS beginning"))
        .agg(
            expr(f"bit_or({_hash_bit_sql('term')}) AS followers"),
            count("*").alias("patterns"),
        )
        .filter(col("patterns") > PATTERNS_PER_BEGINNING)
        .drop("patterns"),
    )


def _extend_hot_prefixes(
    rows: DataFrame, crowded: DataFrame, extend: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Extend each row's prefix (``opening``) until it is not hot, and add its hash as ``beginning``.

    ``crowded`` is the output of ``_find_hot_prefixes``. ``extend`` lengthens the prefixes that have
    a ``followers`` bitmask and leaves the others unchanged.
    """
    prefix_hash = xxhash64("scope", "opening")
    rows = rows.withColumn("opening", lit(""))
    for _ in range(MAX_KEY_TERMS):
        with_next_terms = rows.withColumn("beginning", prefix_hash).join(
            crowded, "beginning", "left"
        )
        rows = extend(with_next_terms).select(*rows.columns)
    return rows.withColumn("beginning", prefix_hash).drop("opening")


def _extend_pattern_prefixes(searches: DataFrame) -> DataFrame:
    extended_prefix = "left(pattern, locate(' ', pattern, length(opening) + 1))"
    return searches.withColumn(
        "opening", expr(f"IF(followers IS NULL, opening, {extended_prefix})")
    )


def _extend_title_prefixes(walks: DataFrame) -> DataFrame:
    """Extend each hot title prefix by every possible next term that occurs later in the title.

    Taking a term's leftmost occurrence leaves the longest suffix, so no match is missed. From the
    second step on, the empty term can end a pattern of fewer than five terms.
    """
    term_offset = "locate(term, letters, resume_at)"
    can_follow = f"followers & {_hash_bit_sql('term')} != 0 AND IF(term = '', opening != '', {term_offset} > 0)"
    return (
        walks.selectExpr(
            "*", "explode_outer(IF(followers IS NULL, NULL, held_terms)) AS term"
        )
        .filter(f"followers IS NULL OR {can_follow}")
        .withColumns(
            {
                "opening": expr("concat_ws('', opening, term || ' ')"),
                "resume_at": expr(f"{term_offset} + length(term)"),
            }
        )
    )


def _match_by_prefix(
    searches: DataFrame,
    search_count: int,
    candidates: DataFrame,
    common_terms: DataFrame,
) -> DataFrame:
    """Match searches whose terms are all common by joining to titles on prefix hashes."""
    # Set the partition count explicitly: prefix expansion costs far more than its input size suggests.
    min_partitions = candidates.count() // TITLES_PER_TASK + 1
    titles = (
        candidates.filter("letters != ''")
        .select(monotonically_increasing_id().alias("candidate"), "*")
        .withColumnRenamed("letters", "word")
        .repartition(
            max(min_partitions, get_shuffle_partitions(candidates.sparkSession)),
            "candidate",
        )
    )
    hot_prefixes = _find_hot_prefixes(searches)
    title_prefixes = (
        _join_contained_terms(titles, common_terms)
        .groupBy(*titles.columns)
        .agg(
            expr("array_append(collect_set(term), '') AS held_terms"),
            expr(f"bit_or({_hash_bit_sql('term')}) AS held_bits"),
        )
        .withColumnRenamed("word", "letters")
        .selectExpr("*", _EXPLODE_SCOPES_SQL, "1 AS resume_at")
        .transform(_extend_hot_prefixes, hot_prefixes, _extend_title_prefixes)
        .select(*candidates.columns, "beginning", "held_bits")
    )
    term_mask = expr(
        f"aggregate({_SPLIT_TERMS_SQL}, 0L, (bits, term) -> bits | {_hash_bit_sql('term')})"
    )
    indexed_searches = _extend_hot_prefixes(
        searches, hot_prefixes, _extend_pattern_prefixes
    ).withColumn("needed_bits", term_mask)
    # Searches are spread evenly over prefixes, so use a hash join to avoid sorting the far larger title side.
    join_strategy = (
        "broadcast" if search_count <= MAX_BROADCAST_TEXTS else "shuffle_hash"
    )
    return (
        title_prefixes.join(indexed_searches.hint(join_strategy), "beginning")
        .filter("needed_bits & held_bits = needed_bits")
        .transform(_verify_matches)
        .select(*candidates.columns, *searches.columns)
    )
