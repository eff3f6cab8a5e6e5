"""Label tables and banding rules used by the reports.

Rules apply in order, to values before display rounding; the first match wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Funnel steps: lower-cased page name -> step.
PAGE_STEPS: dict[str, str] = {
    "home": "home",
    "onboarding": "onboarding",
    "select mahalle": "address_selection",
    "selectmahalle": "address_selection",
    "select ilce": "address_selection",
    "selectilce": "address_selection",
    "select kayitli adres": "address_selection",
    "selectkayitliadres": "address_selection",
}

# Named entry journeys: whole session path -> journey label.
JOURNEYS: dict[str, str] = {
    "onboarding -> home": "Start > Onboarding > Home",
    "onboarding": "Start > Onboarding > Exit",
    "home": "Start > Home",
    "address_selection -> home": "Start > Address Selection > Home",
    "address_selection": "Start > Address Selection > Exit",
}
OTHER_JOURNEY = "OTHER"

# Pricing bands on focal / competitor price ratio: (upper bound, inclusive?, label).
PRICE_BANDS: list[tuple[float, bool, str]] = [
    (0.95, False, "aggressive_low"),
    (1.00, False, "below_competitors"),
    (1.05, True, "competitive"),
    (1.15, True, "premium"),
]
PRICE_BAND_ELSE = "very_high"

# Stock-share tiers, four of them, for the per-SKU report: (lower bound in %, label).
STOCK_TIERS_4: list[tuple[float, str]] = [
    (70.0, "Dominant (70%+)"),
    (50.0, "Market Leader (50-70%)"),
    (30.0, "Strong Player (30-50%)"),
]
STOCK_TIER_4_ELSE = "Follower (<30%)"

# Stock-share tiers, five of them, for the portfolio report.
STOCK_TIERS_5: list[tuple[float, str]] = [
    (70.0, "Dominant (70%+)"),
    (50.0, "Market Leader (50-70%)"),
    (30.0, "Strong Player (30-50%)"),
    (20.0, "Competitive (20-30%)"),
]
STOCK_TIER_5_ELSE = "Follower (<20%)"

# Price position of the focal merchant against the cheapest and the mean merchant.
POSITION_CHEAPEST = "cheapest"
POSITION_BELOW = "below_average"
POSITION_AVERAGE = "average"
POSITION_ABOVE = "above_average"

# Seasons for the cancellation comparison.
WINTER = "winter"
OTHER_SEASON = "other"

# Digits kept before a band comparison, so float noise cannot move a value
# across a boundary.
BAND_DIGITS = 6


def lookup(value: Column, mapping: dict[str, str], default=None) -> Column:
    """``mapping[value]`` as a column expression; ``default`` when absent."""
    expr = None
    for key, label in mapping.items():
        cond = value == F.lit(key)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def price_band(ratio: Column) -> Column:
    """Pricing band of a price ratio; NULL falls through to the last band."""
    r = F.round(ratio, BAND_DIGITS)
    expr = None
    for bound, inclusive, label in PRICE_BANDS:
        cond = r <= F.lit(bound) if inclusive else r < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(PRICE_BAND_ELSE))


def stock_tier(share_pct: Column, tiers: list[tuple[float, str]], default: str) -> Column:
    """Tier of a stock share in percent; NULL falls through to ``default``."""
    s = F.round(share_pct, BAND_DIGITS)
    expr = None
    for bound, label in tiers:
        cond = s >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def tier_rank(label: Column, tiers: list[tuple[float, str]], default: str) -> Column:
    """Position of a tier label, strongest first, for sorting."""
    expr = None
    for i, (_, name) in enumerate(tiers):
        cond = label == F.lit(name)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.when(label == F.lit(default), F.lit(len(tiers))).otherwise(F.lit(len(tiers) + 1))
