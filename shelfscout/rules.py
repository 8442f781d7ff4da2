"""Business rules: scoring parameters, score thresholds and search plans."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from decimal import Decimal

# Minimum score for an analysis to be reported as a winner and exempt its product from cleanup.
WINNING_SCORE_THRESHOLD = Decimal("7.0")

# Minimum score for an analysis to trigger an alert while its product is still new.
ALERT_SCORE_THRESHOLD = Decimal("8.0")
ALERT_WINDOW = timedelta(hours=1)
MAX_PRODUCTS_PER_ALERT = 10

# A product is due for reanalysis once its analysis is older than this.
STALE_AFTER = timedelta(days=7)

RETENTION_DAYS = 30

# Per-search limits on result page cards and on stores whose full feed is read.
CARDS_PER_SEARCH = 25
STORES_PER_SEARCH = 3

PLATFORMS = ("eBay", "Etsy", "Amazon", "Shopify")

# Range of all scores. NEUTRAL_SCORE is the default for a missing score.
MIN_SCORE = 1
NEUTRAL_SCORE = 5
MAX_SCORE = 10

# Pairs of (threshold, points), highest threshold first; the first one exceeded applies.
ScoreBands = tuple[tuple[int, Decimal | int], ...]


@dataclass(frozen=True)
class ScoringRules:
    """Margins, bands and weights of the opportunity score. Fractions are exact decimals."""

    # Seller's margin as a fraction of the price, keyed by lowercase platform name.
    margins: Mapping[str, Decimal] = field(
        default_factory=lambda: {
            "ebay": Decimal("0.25"),
            "amazon": Decimal("0.15"),
            "etsy": Decimal("0.35"),
            "shopify": Decimal("0.45"),
        }
    )
    other_margin: Decimal = Decimal("0.25")

    # Points for the profit per sale, and bonus points for sales and reviews.
    profit_points: ScoreBands = ((50, 9), (25, 7), (10, 5), (5, 3))
    least_profit_points: int = 2
    profit_sales_boost: ScoreBands = ((100, Decimal("1.5")), (50, 1))
    demand_sales_boost: ScoreBands = ((1000, Decimal("1.5")), (100, 1))
    demand_review_boost: ScoreBands = ((500, 1),)

    # Minimum competitor count for each competition level.
    level_floors: Mapping[str, int] = field(
        default_factory=lambda: {"Low": 0, "Medium": 10, "High": 50, "Very High": 200}
    )
    # Competitors beyond this number do not raise the level; None disables the cap.
    competitor_cap: int | None = 100
    # Each level's standalone score, and its value as a component of the opportunity score.
    level_scores: Mapping[str, int] = field(
        default_factory=lambda: {"Low": 8, "Medium": 6, "High": 4, "Very High": 2}
    )
    level_worth: Mapping[str, int] = field(
        default_factory=lambda: {"Low": 9, "Medium": 6, "High": 4, "Very High": 2}
    )

    # Weight of each component in the opportunity score.
    weights: Mapping[str, Decimal] = field(
        default_factory=lambda: {
            "trend": Decimal("0.25"),
            "profit": Decimal("0.30"),
            "demand": Decimal("0.30"),
            "competition": Decimal("0.15"),
        }
    )

    # Minimum opportunity scores for the high and medium tiers.
    high_tier: Decimal = Decimal("7.5")
    medium_tier: Decimal = Decimal("5.5")


DEFAULT_RULES = ScoringRules()


@dataclass(frozen=True)
class SearchPlan:
    """The searches in a research run: every keyword and category label pair, in list order.

    ``keywords=None`` selects every keyword that has a stored page, in code point order.
    """

    keywords: tuple[str, ...] | None = ("trending products",)
    categories: tuple[str, ...] = ()

    @classmethod
    def parse(
        cls, keywords: str | None = None, categories: str | None = None
    ) -> SearchPlan:
        """Build a plan from comma-separated lists, using the default keyword if none is given."""
        return cls(
            _split_comma_separated(keywords) or cls.keywords,
            _split_comma_separated(categories),
        )

    @property
    def labels(self) -> tuple[str, ...]:
        """The category labels to search per keyword, or one empty label if there are none."""
        return self.categories or ("",)


def _split_comma_separated(text: str | None) -> tuple[str, ...]:
    return tuple(item.strip() for item in (text or "").split(",") if item.strip())


# Preset research plans.
DEFAULT_PLAN = SearchPlan()
DAILY_PLAN = SearchPlan(
    keywords=("trending", "viral", "popular", "bestseller", "hot item"),
    categories=("Electronics", "Fashion", "Home & Garden", "Sports"),
)
WEEKLY_PLAN = SearchPlan(
    keywords=(
        "new products",
        "innovative",
        "gadgets",
        "accessories",
        "tools",
        "beauty",
        "fitness",
        "tech",
        "kitchen",
        "outdoor",
    ),
    categories=(
        "Electronics",
        "Fashion",
        "Home & Garden",
        "Sports",
        "Beauty",
        "Automotive",
    ),
)
PRESET_PLANS = {"daily": DAILY_PLAN, "weekly": WEEKLY_PLAN, "default": DEFAULT_PLAN}


@dataclass(frozen=True)
class Recurrence:
    """A schedule that repeats every ``period``, both before and after ``anchor``."""

    anchor: datetime
    period: timedelta

    def between(self, start: datetime, end: datetime) -> list[datetime]:
        """Return the scheduled times from ``start`` to ``end``, inclusive."""
        first_run = start + (self.anchor - start) % self.period
        return [
            first_run + step * self.period
            for step in range((end - first_run) // self.period + 1)
        ]


# Preset plan schedules: daily at 09:00, and weekly on Mondays at 10:00.
SCHEDULE = {
    "daily": Recurrence(datetime(2024, 1, 1, 9), timedelta(days=1)),
    "weekly": Recurrence(datetime(2024, 1, 1, 10), timedelta(weeks=1)),
}
