"""Cross-platform competition analysis: competitor counts, similar products and price gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    least,
    lit,
    lower,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
)

from shelfscout.functions import scores
from shelfscout.functions.numbers import mean
from shelfscout.functions.text import extract_letter_runs
from shelfscout.operators.matching import (
    MATCH_COLUMNS,
    SEARCH_KEY,
    is_other_market,
    find_matching_candidates,
    with_search_columns,
)
from shelfscout.rules import DEFAULT_RULES, ScoringRules
from shelfscout.scaling.ordering import add_group_window_columns, slice_skewed_groups
from shelfscout.scaling.scratch import checkpoint_df
from shelfscout.scaling.skew import (
    keep_where,
    lookup,
    estimate_num_tasks,
    top_n_per_group,
)
from shelfscout.session import get_shuffle_partitions

MAX_SIMILAR_PRODUCTS = 100

# Approximate maximum number of probes per task when collecting similar products, to bound memory.
PROBES_PER_TASK = 50_000

# One cent times this weight exceeds any id difference, so ``price * weight + id`` orders offers by
# price, then id. Spark aggregates a numeric minimum without sorting; a struct would make it sort
# all matches.
_PRICE_WEIGHT = f"{10**22}BD"


def _aggregate_matches(
    searches: DataFrame, catalogue: DataFrame, *kept: str
) -> DataFrame:
    """Count ``matches`` by search key, ``market`` and the extra grouping columns in ``kept``."""
    product_groups = catalogue.groupBy(
        extract_letter_runs("title").alias("title"), "category", "platform", *kept
    )
    count_expr = "sum(nvl(copies, 1))" if "copies" in catalogue.columns else "count(*)"
    return (
        find_matching_candidates(
            searches, product_groups.agg(expr(f"{count_expr} AS count"))
        )
        .groupBy(*SEARCH_KEY, "market", *kept)
        .agg(F.sum("count").alias("matches"))
    )


def cap_competitor_count(
    match_count: Column, rules: ScoringRules = DEFAULT_RULES
) -> Column:
    """Cap a product's match count at ``rules.competitor_cap``, if set."""
    if rules.competitor_cap is None:
        return match_count
    return least(match_count, lit(rules.competitor_cap)).cast("int")


def _with_competition_levels(df: DataFrame, rules: ScoringRules) -> DataFrame:
    competitor_count = cap_competitor_count(col("match_count"), rules)
    return df.withColumns(
        {
            "competitor_count": competitor_count,
            "competition_level": scores.competition_level(competitor_count, rules),
        }
    )


def count_competitors(
    probes: DataFrame, catalogue: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``match_count``, ``competitor_count`` and ``competition_level`` to the probes.

    Matches are counted once per search key and platform. Each probe gets the total for its search
    key minus the matches on its own platform. An optional ``copies`` column weights catalogue rows.
    """
    searches = with_search_columns(probes)
    counts_by_search = (
        _aggregate_matches(searches, catalogue)
        .groupBy(*SEARCH_KEY)
        .agg(
            F.sum("matches").alias("in_all"),
            map_from_entries(collect_list(struct("market", "matches"))).alias(
                "in_market"
            ),
        )
    )
    probes_with_counts = lookup(searches, counts_by_search, SEARCH_KEY).selectExpr(
        *probes.columns,
        "nvl(in_all, 0) - nvl(in_market[nullif(market, '')], 0) AS match_count",
    )
    return _with_competition_levels(probes_with_counts, rules)


def _count_matches_by_step(
    probes: DataFrame, catalogue: DataFrame, calendar: Column
) -> DataFrame:
    """Return one row per probe and calendar entry, with the ``match_count`` as of that ``step``."""
    searches = with_search_columns(probes)
    timelines = (
        _aggregate_matches(searches, catalogue, "step")
        .groupBy(*SEARCH_KEY)
        .agg(collect_list(struct("step", "market", "matches")).alias("arrivals"))
    )
    competitors = F.filter(
        "arrivals", lambda x: is_other_market(col("market"), x["market"])
    )
    # Set the partition count explicitly because each row is about to be exploded into many.
    exploded_probes = (
        lookup(searches, timelines, SEARCH_KEY)
        .select(*probes.columns, competitors.alias("arrivals"))
        .repartition(get_shuffle_partitions(probes.sparkSession))
        .select("*", inline(calendar))
    )
    running_total_expr = "aggregate(arrivals, 0L, (total, it) -> total + IF(it.step > step, 0, it.matches))"
    return exploded_probes.withColumn(
        "match_count", expr(f"nvl({running_total_expr}, 0)")
    ).drop("arrivals")


def count_competitors_over_time(
    probes: DataFrame,
    catalogue: DataFrame,
    rules: ScoringRules = DEFAULT_RULES,
    calendar: Column | None = None,
) -> DataFrame:
    """Like ``count_competitors``, but match each probe against the catalogue as of its ``step``.

    A product counts from its own ``step`` onwards, or from the start if that is null. All steps
    are computed from running totals per search key, both across platforms and per platform.

    When there are few steps, such as scheduled runs, ``calendar`` can supply an array of structs
    whose ``step`` replaces the probe's own. Each probe is matched once and yields a row per struct.
    """
    if calendar is not None:
        return _with_competition_levels(
            _count_matches_by_step(probes, catalogue, calendar), rules
        )
    searches = with_search_columns(probes)
    group_cols = [*SEARCH_KEY, "counted_in"]
    rollup_expr = "explode(array(NULL, market)) AS counted_in"
    new_matches = _aggregate_matches(searches, catalogue, "step").selectExpr(
        *SEARCH_KEY, rollup_expr, "step", "matches", "false AS is_asked"
    )
    query_steps = searches.selectExpr(*SEARCH_KEY, rollup_expr, "step", "0L", "true")
    timeline = checkpoint_df(
        new_matches.union(query_steps)
        .groupBy(*group_cols, "step")
        .agg(F.sum("matches").alias("matches"), F.max("is_asked").alias("is_asked"))
    )
    sliced_timeline = slice_skewed_groups(timeline, group_cols, ["step"])
    running_totals = add_group_window_columns(
        sliced_timeline, group_cols, totals={"so_far": col("matches")}
    )
    step_totals = checkpoint_df(
        running_totals.filter("is_asked").select(*group_cols, "step", "so_far")
    )

    join_keys = [*SEARCH_KEY, "step"]
    overall_totals = step_totals.filter("counted_in IS NULL").selectExpr(
        *join_keys, "so_far AS in_all"
    )
    market_totals = step_totals.filter("counted_in != ''").selectExpr(
        *join_keys, "counted_in AS market", "so_far AS in_own"
    )
    probes_with_counts = lookup(
        lookup(searches, overall_totals, join_keys),
        market_totals,
        [*join_keys, "market"],
    )
    return _with_competition_levels(
        probes_with_counts.selectExpr(
            *probes.columns, "in_all - nvl(in_own, 0) AS match_count"
        ),
        rules,
    )


def compute_competition_levels(
    products: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each product's competitor count, competition score, and capped and uncapped levels."""
    return count_competitors(products, products, rules).select(
        col("id").alias("product_id"),
        "match_count",
        "competitor_count",
        "competition_level",
        scores.competition_score(col("competition_level"), rules).alias(
            "competition_score"
        ),
        scores.competition_level(col("match_count"), rules).alias("uncapped_level"),
    )


def find_similar_products(
    probes: DataFrame, catalogue: DataFrame, size: int = MAX_SIMILAR_PRODUCTS
) -> DataFrame:
    """Return the ``size`` cross-platform matches with the lowest ids for each probe.

    After limiting each platform to ``size`` matches, excluding a probe's own platform removes at
    most that many, so the first ``2 * size`` per search key suffice for all probes with that key.
    """
    searches = with_search_columns(probes)
    matches = find_matching_candidates(searches, catalogue.select("id", *MATCH_COLUMNS))
    top_per_market = top_n_per_group(
        matches, [*SEARCH_KEY, "market"], ["id"], size
    ).drop("place")
    # A search key's platforms are in different partitions, so sorting before the shuffle is wasted.
    num_partitions = estimate_num_tasks(probes, PROBES_PER_TASK)
    repartitioned_matches = top_per_market.repartition(
        *([num_partitions] if num_partitions else []), *SEARCH_KEY
    )
    shortlists = (
        top_n_per_group(repartitioned_matches, SEARCH_KEY, ["id"], 2 * size)
        .groupBy(*SEARCH_KEY)
        .agg(sort_array(collect_list(struct("id", "market"))).alias("shortlist"))
    )
    competitors = F.filter(
        "shortlist", lambda x: is_other_market(col("market"), x["market"])
    )
    return (
        lookup(searches, shortlists, SEARCH_KEY, "inner")
        .select(
            "id",
            posexplode(F.slice(competitors["id"], 1, size)).alias(
                "index", "similar_id"
            ),
        )
        .selectExpr("id AS product_id", "similar_id", "index + 1 AS place")
    )


def compute_cross_platform_price_gaps(products: DataFrame) -> DataFrame:
    """Compare each priced product with all its priced, same-currency matches on other platforms."""
    priced_products = products.filter("price > 0 AND currency IS NOT NULL").withColumn(
        "currency", lower("currency")
    )
    searches = keep_where(
        with_search_columns(priced_products), "platform != '' AND size(terms) > 0"
    )
    join_keys = [*SEARCH_KEY, "currency"]
    price_order_expr = f"price * {_PRICE_WEIGHT} + id AS price_order"
    offers = priced_products.selectExpr(
        *MATCH_COLUMNS, "currency", "price", price_order_expr
    )
    market_stats = (
        find_matching_candidates(searches, offers)
        .groupBy(*join_keys, col("market").alias("rival_market"))
        .agg(
            count("*").alias("rivals"),
            F.sum("price").alias("price_total"),
            F.min("price").alias("min_rival_price"),
            F.min("price_order").alias("cheapest"),
        )
    )
    return (
        lookup(searches, market_stats, join_keys, "inner")
        .filter("market != rival_market")
        .groupBy("id", "price")
        .agg(
            F.sum("rivals").alias("rival_count"),
            mean(F.sum("price_total"), F.sum("rivals")).alias("avg_rival_price"),
            F.min("min_rival_price").alias("min_rival_price"),
            F.min("cheapest").alias("cheapest"),
        )
        .selectExpr(
            "id AS product_id",
            "price",
            "rival_count",
            "min_rival_price",
            "avg_rival_price",
            f"CAST(cheapest - min_rival_price * {_PRICE_WEIGHT} AS BIGINT) AS cheapest_rival_id",
            "price - min_rival_price AS price_gap",
        )
    )


def keyword_difficulty(
    keywords: DataFrame, products: DataFrame, rules: ScoringRules = DEFAULT_RULES
) -> DataFrame:
    """Count the products competing for each tracked keyword, on its platform or on all if unset.

    A product competes if its title contains the keyword's key terms in order, regardless of category.
    ``searches_per_product`` is the share of the search volume that one more product could expect.
    All three metrics are null for a keyword without key terms.
    """
    searches = with_search_columns(
        keywords.selectExpr("*", "keyword AS title", "'' AS category")
    )
    # The all-platform total has a null market, which matches keywords tracked on all platforms.
    competitor_counts = (
        find_matching_candidates(
            searches, products.selectExpr("title", "'' AS category", "platform")
        )
        .groupingSets([["pattern", "market"], ["pattern"]], "pattern", "market")
        .agg(count("*").alias("found"))
    )
    product_count = expr("IF(size(terms) > 0, nvl(found, 0), NULL)")
    return lookup(searches, competitor_counts, ["pattern", "market"]).select(
        col("id").alias("keyword_id"),
        "keyword",
        "platform",
        "search_volume",
        product_count.alias("competing_products"),
        scores.competition_level(product_count, rules).alias("competition_level"),
        (col("search_volume") / (product_count + 1)).alias("searches_per_product"),
    )
