"""Near-duplicate detection for products listed across platforms with reordered or edited titles.

This is an exact set-similarity join with prefix filtering (Xiao et al., "Efficient similarity
joins for near duplicate detection", 2008; Wang et al., "Can we beat the prefix filtering?", 2012).
With each title's words sorted by ascending frequency, two similar titles must have their first
shared words within both prefixes. Titles are joined only on these combinations of rare words,
so common words and duplicate titles do not create large buckets.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    sort_array,
    split,
    struct,
    xxhash64,
)

from shelfscout.functions.text import distinct_words
from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.scaling.skew import keep_where, lookup

MIN_SIMILARITY = Decimal("0.7")

# Maximum number of rows that one row is matched against per join key.
BLOCK_SIZE = 1000

# Maximum number of hot keys (those exceeding BLOCK_SIZE) to broadcast. Above this, join normally.
MAX_BROADCAST_KEYS = 500_000


def _sort_words_by_frequency(word_sets: DataFrame) -> DataFrame:
    """Return each ``set_id`` and ``market`` with its ``words`` sorted by ascending frequency.

    ``mask`` is a 64-bit bitmap with one bit set per word. The Hamming distance between two masks
    is a lower bound on the number of differing words, which prunes most candidates without
    comparing the words.
    """
    occurrences = word_sets.selectExpr(
        "set_id", "market", "explode(split(word_set, ' ')) AS word"
    )
    frequencies = occurrences.groupBy("word").agg(count("*").alias("frequency"))
    sorted_words = sort_array(collect_list(struct("frequency", "word")))
    return (
        lookup(occurrences, frequencies, ["word"])
        .repartition("set_id")
        .groupBy("set_id", "market")
        .agg(
            array_join(sorted_words["word"], " ").alias("words"),
            expr("bit_or(shiftleft(1L, hash(word) & 63)) AS mask"),
            count("*").alias("size"),
        )
    )


def _generate_signatures(word_sets: DataFrame, overlap: str) -> DataFrame:
    """Generate a signature for each word pair that could be a set's first two shared words.

    ``overlap`` is a SQL expression for the minimum number of words the set shares with any match.
    All but one of those words must occur at or after the pair's ``second`` word.
    """
    return (
        word_sets.withColumn("listed", split("words", " "))
        .selectExpr("*", f"slice(listed, 1, int(size - {overlap} + 2)) AS prefix")
        .selectExpr("*", "posexplode(prefix) AS (second, second_word)")
        .selectExpr("*", "explode(slice(prefix, 1, second)) AS first_word")
        .withColumn("signature", xxhash64("first_word", "second_word"))
        .select("signature", *word_sets.columns)
    )


def _find_similar_sets(word_sets: DataFrame, threshold: Decimal) -> DataFrame:
    """Return unique cross-market pairs of non-identical word sets that meet the threshold.

    A pair may match on several signatures. Only the match on its first two shared words is kept,
    so candidates are verified and deduplicated within the join stage, without a shuffle.
    """
    num, denom = threshold.as_integer_ratio()
    probe_signatures = _generate_signatures(word_sets, f"ceil(size * {num} / {denom})")
    index_signatures = _generate_signatures(
        word_sets, f"ceil(size * {2 * num} / {num + denom})"
    )
    min_overlap = f"(size + other_size) * {num} / {num + denom}"
    shared_words = array_intersect(split("words", " "), split("other_words", " "))
    is_first_signature = "signature = xxhash64(get(shared, 0), get(shared, 1))"
    return (
        _join_blocked(
            probe_signatures,
            _add_other_prefix(index_signatures, "signature"),
            ["signature"],
        )
        .filter(
            f"(size + other_size - bit_count(mask ^ other_mask)) / 2 >= {min_overlap}"
        )
        .filter("size > other_size OR (size = other_size AND words > other_words)")
        .withColumn("shared", shared_words)
        .transform(
            keep_where, f"size(shared) >= {min_overlap} AND {is_first_signature}"
        )
        .selectExpr(
            "set_id",
            "other_set_id",
            "size(shared) / (size + other_size - size(shared)) AS similarity",
        )
    )


def _add_other_prefix(rows: DataFrame, *kept: str) -> DataFrame:
    return rows.toDF(
        *(name if name in kept else f"other_{name}" for name in rows.columns)
    )


def _join_blocked(rows: DataFrame, other_rows: DataFrame, key: list[str]) -> DataFrame:
    """Join ``rows`` to ``other_rows`` many-to-many on ``key``, keeping only cross-market pairs.

    For hot keys, markets are matched before rows, so near-duplicates on one platform are never
    paired with each other, and ``other_rows`` is salted into blocks to spread the matches across
    tasks. Every other key uses a single block.
    """
    hot_keys = checkpoint_df(
        other_rows.groupBy(*key, col("other_market").alias("block_market"))
        .count()
        .withColumn("in_all", F.sum("count").over(Window.partitionBy(*key)))
        .filter(col("in_all") > BLOCK_SIZE)
        .select(*key, "block_market", ceil(col("count") / BLOCK_SIZE).alias("blocks"))
    )
    if hot_keys.count() <= MAX_BROADCAST_KEYS:
        hot_keys = broadcast(hot_keys)
    replicated_left = (
        lookup(rows, hot_keys, key)
        .filter("blocks IS NULL OR market != block_market")
        .withColumn("block", explode_outer(expr("sequence(0, blocks - 1)")))
    )
    right_hot_keys = hot_keys.withColumn("other_market", col("block_market"))
    salted_right = lookup(
        other_rows, right_hot_keys, [*key, "other_market"]
    ).withColumn("block", pmod(xxhash64(*other_rows.columns), "blocks"))
    # Spark's size estimates ignore explode, so without the hint it might broadcast a large side.
    hinted_right = salted_right.drop("blocks").hint("merge")
    pairs = lookup(
        replicated_left.drop("blocks"),
        hinted_right,
        [*key, "block_market", "block"],
        "inner",
    )
    return pairs.filter("market != other_market")


def find_similar_title_pairs(
    products: DataFrame, threshold: Decimal = MIN_SIMILARITY
) -> DataFrame:
    """Return all cross-platform product pairs whose title similarity is at least ``threshold``.

    Similarity is the Jaccard index of the titles' word sets. The threshold must be above 0.5,
    so that non-identical matching sets share at least two words.
    """
    if not Decimal("0.5") < threshold <= 1:
        raise ValueError(f"threshold must be above 0.5 and at most 1, not {threshold}")
    word_set = array_join(sort_array(distinct_words("title")), " ")
    tokenized = checkpoint_df(
        products.select(
            "id", word_set.alias("word_set"), lower("platform").alias("market")
        )
    ).filter("word_set != ''")
    set_key = ["word_set", "market"]
    word_sets = checkpoint_df(
        tokenized.select(*set_key)
        .distinct()
        .withColumn("set_id", monotonically_increasing_id())
    )
    members = checkpoint_df(lookup(tokenized, word_sets, set_key).drop("word_set"))
    exact_matches = (
        word_sets.join(_add_other_prefix(word_sets, "word_set"), "word_set")
        .filter("market < other_market")
        .select("set_id", "other_set_id", lit(1.0))
    )
    set_pairs = _find_similar_sets(
        checkpoint_df(_sort_words_by_frequency(word_sets)), threshold
    ).union(exact_matches)
    matched_members = lookup(members, set_pairs, ["set_id"], "inner")
    return _join_blocked(
        matched_members, _add_other_prefix(members), ["other_set_id"]
    ).selectExpr(
        "least(id, other_id) AS product_id",
        "greatest(id, other_id) AS other_id",
        "similarity",
    )
