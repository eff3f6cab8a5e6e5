"""Marketplace price and stock competition.

The raw feed holds price submissions of many merchants per SKU. ``parse_offers``
turns it into typed offers with category levels, exact decimal prices, a
discount, stock, shipping days and 3-hour periods. The reports compare one
focal merchant (or every merchant in turn) with its competitors per period
and SKU.

Prices stay exact decimals until output; means are decimal averages, so a
competitor mean that equals the focal price compares as equal. Per-cell work
starts with per-merchant means, combined on the map side before the shuffle,
so a popular SKU or a merchant on half of all SKUs sends partial sums, not its
raw submissions; the per-cell aggregates then shuffle only those means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    DoubleType,
)

from retailscope.functions.dates import day_floor, hour_floor
from retailscope.functions.labels import (
    BAND_DIGITS,
    POSITION_ABOVE,
    POSITION_AVERAGE,
    POSITION_BELOW,
    POSITION_CHEAPEST,
    STOCK_TIER_4_ELSE,
    STOCK_TIER_5_ELSE,
    STOCK_TIERS_4,
    STOCK_TIERS_5,
    price_band,
    stock_tier,
    tier_rank,
)
from retailscope.functions.numbers import PRICE, dround, parse_decimal, parse_integer, pct, safe_ratio
from retailscope.functions.sketches import DEFAULT_LG_K, approx_distinct
from retailscope.operators.checks import failed_checks, later_copies

DEFAULT_FOCAL = "Merchant A"

# Every column but the arrival time: a redelivered row repeats these.
SUBMISSION_COLUMNS = (
    "merchant_name", "sku", "brand", "category_path", "price_pair", "stock_raw", "shipment_raw", "offered_at",
)

PARSED_SCHEMA = StructType([
    StructField("merchant_name", StringType()),
    StructField("sku", StringType()),
    StructField("brand", StringType()),
    StructField("category_path", StringType()),
    StructField("category_l1", StringType()),
    StructField("category_l2", StringType()),
    StructField("category_l3", StringType()),
    StructField("last_price", PRICE),
    StructField("discounted_price", PRICE),
    StructField("discount_pct", DoubleType()),
    StructField("stock", LongType()),
    StructField("shipment_days", LongType()),
    StructField("offered_at", TimestampNTZType()),
    StructField("hour_bucket", TimestampNTZType()),
    StructField("day_bucket", TimestampNTZType()),
    StructField("period", StringType()),
])

# Means of prices and stocks keep this many decimals.
MEAN = DecimalType(38, 12)
# One merchant's mean price in a cell, with room for sums and products over the cell.
CELL_MEAN = DecimalType(27, 12)


def _levels(path):
    parts = F.split(path, ":")
    return [F.get(parts, i) for i in range(3)]


def _price_parts(pair):
    parts = F.split(pair, ";")
    return parse_decimal(F.get(parts, 0), PRICE), parse_decimal(F.get(parts, 1), PRICE)


def shipment_days(text) -> "F.Column":
    """The first digit run of a shipping text as a number; NULL when there is none."""
    return F.regexp_extract(text, "[0-9]+", 0).try_cast("bigint")


def period_label(ts, period_hours: int = 3):
    """``yyyy-MM-dd_P<n>``: the day and the index of its ``period_hours``-hour slot."""
    slot = F.floor(F.hour(ts) / F.lit(period_hours)).cast("int")
    return F.concat(F.date_format(ts, "yyyy-MM-dd"), F.lit("_P"), slot.cast("string"))


def drop_redelivered(offers: DataFrame) -> DataFrame:
    """One row per submission: rows equal in every column but the arrival time count once."""
    return offers.select(*SUBMISSION_COLUMNS).distinct()


def parse_submissions(submissions: DataFrame, period_hours: int = 3, keep: Sequence[str] = ()) -> DataFrame:
    """Typed offers from submissions with a price pair (a narrow, shuffle-free projection).

    Columns named in ``keep`` are carried through after the parsed ones.
    """
    last, discounted = _price_parts(F.col("price_pair"))
    l1, l2, l3 = _levels(F.col("category_path"))
    discount = (
        F.when(last.isNull() | (last <= 0), F.lit(0.0))
        .when(discounted.isNull(), F.lit(None).cast("double"))
        .otherwise(dround(pct(last - discounted, last), 2))
    )
    ts = F.col("offered_at")
    return submissions.where(F.col("price_pair").isNotNull()).select(
        "merchant_name", "sku", "brand", "category_path",
        l1.alias("category_l1"), l2.alias("category_l2"), l3.alias("category_l3"),
        last.alias("last_price"), discounted.alias("discounted_price"),
        discount.alias("discount_pct"),
        parse_integer("stock_raw").alias("stock"),
        shipment_days(F.col("shipment_raw")).alias("shipment_days"),
        "offered_at",
        hour_floor(ts).alias("hour_bucket"),
        day_floor(ts).alias("day_bucket"),
        period_label(ts, period_hours).alias("period"),
        *[F.col(c) for c in keep],
    )


def parse_offers(offers: DataFrame, period_hours: int = 3) -> DataFrame:
    """Drop redelivered rows and rows without a price pair, then parse."""
    return parse_submissions(drop_redelivered(offers), period_hours)


def offers_as_doubles(parsed: DataFrame) -> DataFrame:
    """Parsed offers with decimal prices presented as doubles."""
    return parsed.select(*[
        F.col(c).cast("double").alias(c) if c in ("last_price", "discounted_price") else F.col(c)
        for c in parsed.columns
    ])


def offer_profile(offers: DataFrame) -> DataFrame:
    """Size and time span of the raw feed, every stored row counted."""
    return offers.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("sku").alias("sku_count"),
        F.count_distinct("merchant_name").alias("merchant_count"),
        F.min("offered_at").alias("first_seen"),
        F.max("offered_at").alias("last_seen"),
    ).withColumn("day_range", F.datediff(F.to_date("last_seen"), F.to_date("first_seen")))


def merchant_activity(parsed: DataFrame, approximate: bool = False, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per-merchant submissions, distinct SKUs, periods and days, mean prices, discount and stock.

    With ``approximate`` the three distinct counts come from HyperLogLog
    sketches (one compact sketch per merchant) instead of expanding every row
    once per distinct count.
    """
    types = dict(parsed.dtypes)

    def distinct(column: str):
        return approx_distinct(column, types[column], lg_k) if approximate else F.count_distinct(column)

    agg = parsed.groupBy("merchant_name").agg(
        F.count(F.lit(1)).alias("submissions"),
        distinct("sku").alias("sku_count"),
        distinct("period").alias("periods_active"),
        distinct("day_bucket").alias("days_active"),
        F.avg("last_price").alias("avg_last_price"),
        F.avg("discounted_price").alias("avg_discounted_price"),
        F.avg("discount_pct").alias("avg_discount_pct"),
        F.sum("stock").alias("total_stock"),
    )
    return agg.select(
        "merchant_name", "submissions", "sku_count", "periods_active", "days_active",
        dround("avg_last_price", 2).alias("avg_last_price"),
        dround("avg_discounted_price", 2).alias("avg_discounted_price"),
        dround("avg_discount_pct", 2).alias("avg_discount_pct"),
        "total_stock",
    ).orderBy(F.col("submissions").desc(), F.col("merchant_name").asc_nulls_last())


def period_activity(parsed: DataFrame, focal: str = DEFAULT_FOCAL) -> DataFrame:
    """Per period: distinct active merchants and the focal merchant's submissions."""
    agg = parsed.groupBy("period").agg(
        F.count_distinct("merchant_name").alias("active_merchants"),
        F.count_if(F.col("merchant_name") == focal).alias("focal_submissions"),
    )
    return agg.select(
        F.substring("period", 1, 10).alias("period_date"),
        F.substring_index("period", "_", -1).alias("period_label"),
        "active_merchants", "focal_submissions",
    ).orderBy("period_date", "period_label")


def merchant_means(parsed: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Mean ``value`` per cell and merchant (a NULL name is a merchant), as an exact decimal.

    The mean is combined on the map side before the shuffle, so a popular SKU
    sends one partial sum per task and merchant, never its raw submissions.
    """
    return parsed.groupBy(*keys, "merchant_name").agg(
        F.avg(F.col(value).cast(MEAN)).alias("merchant_mean")
    )


def period_price_index(
    parsed: DataFrame, focal: str = DEFAULT_FOCAL, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Per period and SKU (and ``extra_keys``): the focal mean price and the competitors' mean.

    The competitor price is the unweighted mean of the other named merchants'
    mean prices. Cells need two or more named merchants and a focal price.
    Values are exact decimals, not rounded.
    """
    keys = ["period", "sku", *extra_keys]
    means = merchant_means(parsed, keys, "last_price")
    name = F.col("merchant_name")
    cells = means.groupBy(*keys).agg(
        F.count_distinct(name).alias("merchant_count"),
        F.max(F.when(name == focal, F.col("merchant_mean"))).alias("focal_price"),
        F.avg(F.when(name.isNotNull() & (name != focal), F.col("merchant_mean"))).alias("competitor_price"),
    )
    return cells.where((F.col("merchant_count") >= 2) & F.col("focal_price").isNotNull())


def price_gaps(index: DataFrame) -> DataFrame:
    """Gap, ratio and pricing band of each cell of a price index."""
    gap = F.col("focal_price") - F.col("competitor_price")
    ratio = safe_ratio("focal_price", "competitor_price")
    return index.withColumn("price_gap", gap).withColumn("price_ratio", ratio).withColumn(
        "price_strategy", price_band(F.col("price_ratio"))
    )


def top_price_gaps(parsed: DataFrame, focal: str = DEFAULT_FOCAL, k: int = 20) -> DataFrame:
    """The ``k`` cells where the focal price sits furthest above the competitors'."""
    gaps = price_gaps(period_price_index(parsed, focal)).select(
        "period", "sku",
        dround("focal_price", 2).alias("focal_price"),
        dround("competitor_price", 2).alias("competitor_price"),
        dround("price_gap", 2).alias("price_gap"),
        dround("price_ratio", 3).alias("price_ratio"),
        "price_strategy",
    )
    return gaps.orderBy(F.col("price_gap").desc_nulls_last(), "period", "sku").limit(k)


def price_strategy_distribution(parsed: DataFrame, focal: str = DEFAULT_FOCAL) -> DataFrame:
    """How the focal merchant's contested cells spread over the pricing bands."""
    gaps = price_gaps(period_price_index(parsed, focal))
    agg = gaps.groupBy("price_strategy").agg(
        F.count(F.lit(1)).alias("cell_count"),
        F.count_distinct("sku").alias("sku_count"),
        F.avg("price_gap").alias("avg_price_gap"),
    )
    # At most five bands: the grand total is a window over a tiny result.
    total = F.sum("cell_count").over(Window.partitionBy())
    return agg.select(
        "price_strategy", "cell_count", "sku_count",
        dround(pct("cell_count", total), 2).alias("pct"),
        dround("avg_price_gap", 2).alias("avg_price_gap"),
    ).orderBy(F.col("cell_count").desc(), "price_strategy")


def category_price_gaps(
    parsed: DataFrame, focal: str = DEFAULT_FOCAL, min_skus: int = 5, k: int = 15
) -> DataFrame:
    """Mean focal price gap per top two category levels, comparing only within equal 3-level paths."""
    levels = ("category_l1", "category_l2", "category_l3")
    gaps = price_gaps(period_price_index(parsed, focal, extra_keys=levels))
    agg = gaps.groupBy("category_l1", "category_l2").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("sku").alias("sku_count"),
        F.avg("focal_price").alias("avg_focal_price"),
        F.avg("competitor_price").alias("avg_competitor_price"),
        F.avg("price_gap").alias("avg_price_gap"),
        F.avg("price_ratio").alias("avg_price_ratio"),
    ).where(F.col("sku_count") >= min_skus)
    out = agg.select(
        "category_l1", "category_l2", "observations", "sku_count",
        dround("avg_focal_price", 2).alias("avg_focal_price"),
        dround("avg_competitor_price", 2).alias("avg_competitor_price"),
        dround("avg_price_gap", 2).alias("avg_price_gap"),
        dround("avg_price_ratio", 3).alias("avg_price_ratio"),
    )
    return out.orderBy(
        F.col("avg_price_gap").desc_nulls_last(), F.col("category_l1").asc_nulls_last(), F.col("category_l2").asc_nulls_last()
    ).limit(k)


def focal_cells(parsed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every named merchant's mean price in each cell that it shares with another named merchant.

    Per cell the named merchants' mean prices are summed once (a window over
    the cell, which holds one row per merchant); each merchant's competitor
    mean is then (sum - own) / (count - 1), exact in decimals. No pairs of
    merchants are formed. Adds ``focal_price``, ``competitor_price``,
    ``price_gap``, ``price_ratio`` and ``cheaper``.
    """
    means = merchant_means(parsed, keys, "last_price").withColumn("focal_price", F.col("merchant_mean").cast(CELL_MEAN))
    cell = Window.partitionBy(*keys)
    named = F.col("merchant_name").isNotNull()
    named_mean = F.when(named, F.col("focal_price"))
    with_cell = means.select(
        *keys, "merchant_name", "focal_price",
        F.count(F.when(named, F.lit(1))).over(cell).alias("merchant_count"),
        (F.sum(named_mean).over(cell) - F.col("focal_price")).alias("others_sum"),
        (F.count(named_mean).over(cell) - 1).cast(DecimalType(10, 0)).alias("others"),
    )
    focal = with_cell.where(named & F.col("focal_price").isNotNull() & (F.col("merchant_count") >= 2))
    competitor = F.try_divide("others_sum", "others")
    # Sums are compared, not ratios, so a cent counts at any price; a repeating decimal's last digits don't.
    below = F.signum(F.round(F.col("others_sum") - F.col("focal_price") * F.col("others"), 9))
    return focal.select(
        *keys, "merchant_name", "focal_price",
        competitor.alias("competitor_price"),
        (F.col("focal_price") - competitor).alias("price_gap"),
        safe_ratio("focal_price", competitor).alias("price_ratio"),
        (below * F.signum("others_sum") > 0).alias("cheaper"),
    )


def merchant_price_gaps_all(parsed: DataFrame) -> DataFrame:
    """Price gap against competitors for every named merchant taken in turn as the focal one."""
    agg = focal_cells(parsed, ["period", "sku"]).groupBy("merchant_name").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_distinct("sku").alias("sku_count"),
        F.avg("price_gap").alias("avg_price_gap"),
        F.avg("price_ratio").alias("avg_price_ratio"),
        F.count_if(F.col("cheaper")).alias("cheaper_cells"),
    )
    return agg.select(
        "merchant_name", "cells", "sku_count",
        dround("avg_price_gap", 2).alias("avg_price_gap"),
        dround("avg_price_ratio", 3).alias("avg_price_ratio"),
        "cheaper_cells",
    )


def merchant_category_price_gaps_all(parsed: DataFrame) -> DataFrame:
    """:func:`category_price_gaps` for every named merchant taken in turn as the focal one, all categories kept."""
    cells = focal_cells(parsed, ["period", "sku", "category_l1", "category_l2", "category_l3"])
    agg = cells.groupBy("merchant_name", "category_l1", "category_l2").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("sku").alias("sku_count"),
        *[F.avg(c).alias(f"avg_{c}") for c in ("focal_price", "competitor_price", "price_gap", "price_ratio")],
    )
    return agg.select(
        "merchant_name", "category_l1", "category_l2", "observations", "sku_count",
        *[dround(f"avg_{c}", 2).alias(f"avg_{c}") for c in ("focal_price", "competitor_price", "price_gap")],
        dround("avg_price_ratio", 3).alias("avg_price_ratio"),
    )


def period_stock_share(parsed: DataFrame, focal: str = DEFAULT_FOCAL) -> DataFrame:
    """Per period and SKU: the focal merchant's share of all merchants' mean stock.

    A NULL merchant name counts in the market total but not in the merchant
    count. Cells need two or more named merchants and a focal row.
    """
    keys = ["period", "sku"]
    means = merchant_means(parsed.where(F.col("stock").isNotNull()), keys, "stock")
    name = F.col("merchant_name")
    cells = means.groupBy(*keys).agg(
        F.count_distinct(name).alias("merchant_count"),
        F.max(F.when(name == focal, F.col("merchant_mean"))).alias("focal_stock"),
        F.sum("merchant_mean").alias("market_stock"),
        F.count_if(name == focal).alias("_focal_rows"),
    )
    return cells.where((F.col("merchant_count") >= 2) & (F.col("_focal_rows") > 0)).select(
        *keys, "merchant_count", "focal_stock", "market_stock",
        pct("focal_stock", "market_stock").alias("share_pct"),
    )


def sku_stock_share(parsed: DataFrame, focal: str = DEFAULT_FOCAL, k: int = 20) -> DataFrame:
    """The ``k`` SKUs where the focal merchant holds the largest mean stock share."""
    agg = period_stock_share(parsed, focal).groupBy("sku").agg(
        F.count(F.lit(1)).alias("periods_observed"),
        F.avg("focal_stock").alias("avg_focal_stock"),
        F.avg("market_stock").alias("avg_market_stock"),
        F.avg("share_pct").alias("avg_share"),
        F.min("share_pct").alias("min_share"),
        F.max("share_pct").alias("max_share"),
    )
    out = agg.select(
        "sku", "periods_observed",
        dround("avg_focal_stock", 0).alias("avg_focal_stock"),
        dround("avg_market_stock", 0).alias("avg_market_stock"),
        dround("avg_share", 2).alias("avg_share_pct"),
        dround("min_share", 2).alias("min_share_pct"),
        dround("max_share", 2).alias("max_share_pct"),
        stock_tier(F.col("avg_share"), STOCK_TIERS_4, STOCK_TIER_4_ELSE).alias("market_position"),
    )
    return out.orderBy(F.col("avg_share_pct").desc_nulls_last(), "sku").limit(k)


def stock_position_portfolio(parsed: DataFrame, focal: str = DEFAULT_FOCAL) -> DataFrame:
    """How the focal merchant's SKUs spread over five stock-share tiers."""
    per_sku = period_stock_share(parsed, focal).groupBy("sku").agg(F.avg("share_pct").alias("share"))
    tiered = per_sku.withColumn("market_position", stock_tier(F.col("share"), STOCK_TIERS_5, STOCK_TIER_5_ELSE))
    agg = tiered.groupBy("market_position").agg(
        F.count(F.lit(1)).alias("sku_count"),
        F.min("share").alias("min_share"),
        F.max("share").alias("max_share"),
        F.avg("share").alias("avg_share"),
    )
    # At most five tiers: the grand total is a window over a tiny result.
    total = F.sum("sku_count").over(Window.partitionBy())
    out = agg.select(
        "market_position", "sku_count",
        dround(pct("sku_count", total), 2).alias("portfolio_pct"),
        dround("min_share", 2).alias("min_share_pct"),
        dround("max_share", 2).alias("max_share_pct"),
        dround("avg_share", 2).alias("avg_share_pct"),
    )
    return out.orderBy(tier_rank(F.col("market_position"), STOCK_TIERS_5, STOCK_TIER_5_ELSE))


def merchant_stock_share_all(parsed: DataFrame, dominant_at: float = 70.0) -> DataFrame:
    """Stock share for every named merchant taken in turn as the focal one."""
    keys = ["period", "sku"]
    means = merchant_means(parsed.where(F.col("stock").isNotNull()), keys, "stock")
    cell = Window.partitionBy(*keys)
    named = F.col("merchant_name").isNotNull()
    with_cell = means.select(
        *keys, "merchant_name", "merchant_mean",
        F.count(F.when(named, F.lit(1))).over(cell).alias("merchant_count"),
        F.sum("merchant_mean").over(cell).alias("market_stock"),
    )
    shares = with_cell.where(named & (F.col("merchant_count") >= 2)).select(
        "merchant_name", "sku", pct("merchant_mean", "market_stock").alias("share_pct")
    )
    per_sku = shares.groupBy("merchant_name", "sku").agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("share_pct").alias("share_sum"),
        F.count("share_pct").alias("share_n"),
        F.avg("share_pct").alias("sku_share"),
    )
    dominant = F.round(F.col("sku_share"), BAND_DIGITS) >= dominant_at
    agg = per_sku.groupBy("merchant_name").agg(
        F.sum("cells").alias("cells"),
        F.count(F.lit(1)).alias("sku_count"),
        F.try_divide(F.sum("share_sum"), F.sum("share_n").cast("double")).alias("avg_share"),
        F.count_if(dominant).alias("dominant_skus"),
    )
    return agg.select(
        "merchant_name", F.col("cells").cast("bigint").alias("cells"), "sku_count",
        dround("avg_share", 2).alias("avg_share_pct"), "dominant_skus",
    )


def price_class(price: str, lowest: str, mean: str) -> Column:
    """Where a price stands between the lowest and the mean one, compared at 6 decimals."""
    own, low, middle = (F.round(F.col(c), BAND_DIGITS) for c in (price, lowest, mean))
    return (
        F.when(own == low, F.lit(POSITION_CHEAPEST))
        .when(own < middle, F.lit(POSITION_BELOW))
        .when(own == middle, F.lit(POSITION_AVERAGE))
        .otherwise(F.lit(POSITION_ABOVE))
    )


def price_position(parsed: DataFrame, focal: str = DEFAULT_FOCAL) -> DataFrame:
    """Classify the focal merchant's all-time mean price on each contested SKU.

    Per SKU: the minimum and the mean of the merchants' mean prices (a NULL
    name takes part, the focal merchant included). Values are rounded to 6
    decimals before comparing.
    """
    means = parsed.groupBy("sku", "merchant_name").agg(
        F.avg(F.col("last_price").cast(MEAN)).alias("merchant_mean")
    )
    name = F.col("merchant_name")
    per_sku = means.groupBy("sku").agg(
        F.count_distinct(name).alias("merchants"),
        F.min("merchant_mean").alias("min_price"),
        F.avg("merchant_mean").alias("avg_price"),
        F.max(F.when(name == focal, F.col("merchant_mean"))).alias("focal_price"),
        F.count_if(name == focal).alias("_focal_rows"),
    ).where((F.col("merchants") >= 2) & (F.col("_focal_rows") > 0))
    position = price_class("focal_price", "min_price", "avg_price")
    agg = per_sku.groupBy(position.alias("price_position")).agg(F.count(F.lit(1)).alias("sku_count"))
    # At most four classes: the grand total is a window over a tiny result.
    total = F.sum("sku_count").over(Window.partitionBy())
    return agg.select(
        "price_position", "sku_count", dround(pct("sku_count", total), 2).alias("pct")
    ).orderBy(F.col("sku_count").desc(), "price_position")


def merchant_price_position_all(parsed: DataFrame) -> DataFrame:
    """:func:`price_position` for every named merchant taken in turn as the focal one.

    Each merchant's all-time mean price on a SKU is compared with the minimum
    and the mean of all merchants' means on that SKU (a NULL name takes part),
    on SKUs with two or more named merchants. The SKU figures are a window
    over the SKU's merchant means (one row per merchant), so no pairs of
    merchants are formed. ``pct`` is the share of the merchant's contested SKUs.
    """
    means = parsed.groupBy("sku", "merchant_name").agg(F.avg(F.col("last_price").cast(MEAN)).alias("merchant_mean"))
    name = F.col("merchant_name")
    per_sku = Window.partitionBy("sku")
    with_sku = means.select(
        "sku", "merchant_name", "merchant_mean",
        F.count(F.when(name.isNotNull(), F.lit(1))).over(per_sku).alias("merchants"),
        F.min("merchant_mean").over(per_sku).alias("min_price"),
        F.avg("merchant_mean").over(per_sku).alias("avg_price"),
    ).where(name.isNotNull() & (F.col("merchants") >= 2))
    position = price_class("merchant_mean", "min_price", "avg_price")
    agg = with_sku.groupBy("merchant_name", position.alias("price_position")).agg(F.count(F.lit(1)).alias("sku_count"))
    # At most four rows per merchant: the merchant total is a window over a small result.
    total = F.sum("sku_count").over(Window.partitionBy("merchant_name"))
    return agg.select(
        "merchant_name", "price_position", "sku_count", dround(pct("sku_count", total), 2).alias("pct")
    ).orderBy("merchant_name", F.col("sku_count").desc(), "price_position")


def discounted_price_competition(parsed: DataFrame, focal: str = DEFAULT_FOCAL) -> DataFrame:
    """The focal merchant's discounted price and discount on each contested SKU, against all merchants.

    Shows beside it where the focal list price stands, so that SKUs on which
    discounts change the position stand out. Each merchant counts once per
    SKU, by its all-time means; a NULL name takes part as a merchant.
    """
    means = parsed.groupBy("sku", "merchant_name").agg(
        F.avg(F.col("last_price").cast(MEAN)).alias("list"),
        F.avg(F.col("discounted_price").cast(MEAN)).alias("discounted"),
        F.avg("discount_pct").alias("discount"),
    )
    is_focal = F.col("merchant_name") == focal
    per_sku = means.groupBy("sku").agg(
        F.count("merchant_name").alias("merchant_count"),
        F.count_if(is_focal).alias("focal_rows"),
        *[F.max(F.when(is_focal, F.col(c))).alias(f"focal_{c}") for c in ("list", "discounted", "discount")],
        *[F.min(c).alias(f"min_{c}") for c in ("list", "discounted")],
        *[F.avg(c).alias(f"avg_{c}") for c in ("list", "discounted", "discount")],
    )
    return per_sku.where("merchant_count >= 2 AND focal_rows > 0").select(
        "sku", "merchant_count",
        *[F.col(f"{kind}_discounted").cast("double").alias(f"{kind}_discounted_price") for kind in ("focal", "min", "avg")],
        F.col("focal_discount").alias("focal_discount_pct"),
        F.col("avg_discount").alias("avg_discount_pct"),
        price_class("focal_list", "min_list", "avg_list").alias("list_position"),
        price_class("focal_discounted", "min_discounted", "avg_discounted").alias("discounted_position"),
    )


def daily_sku_prices(parsed: DataFrame, focal: str = DEFAULT_FOCAL) -> DataFrame:
    """Daily spread of every SKU's price across its merchants."""
    keys = ["day_bucket", "sku"]
    means = merchant_means(parsed.where(F.col("last_price").isNotNull()), keys, "last_price")
    name = F.col("merchant_name")
    agg = means.groupBy(*keys).agg(
        F.count_distinct(name).alias("merchant_count"),
        F.min("merchant_mean").alias("min_price"),
        F.max("merchant_mean").alias("max_price"),
        F.avg("merchant_mean").alias("avg_price"),
        F.max(F.when(name == focal, F.col("merchant_mean"))).alias("focal_price"),
    )
    return agg.select(
        *keys, "merchant_count",
        dround("min_price", 2).alias("min_price"),
        dround("max_price", 2).alias("max_price"),
        dround("avg_price", 2).alias("avg_price"),
        F.col("focal_price").cast("double").alias("focal_price"),
    )


OFFER_CHECKS = (
    "missing_price", "unreadable_last_price", "missing_discounted_price", "bad_stock",
    "no_shipping_days", "missing_shipping", "short_category", "redelivered_row",
)


def offer_quarantine(offers: DataFrame) -> DataFrame:
    """Raw offers behind each readability check, tagged by check.

    A row can fail several checks and then appears once per check. For
    redelivered rows the copies after the first that arrived are counted;
    equal copies are one row with their ``row_count``.
    """
    last, discounted = _price_parts(F.col("price_pair"))
    pair = F.col("price_pair")
    path = F.col("category_path")
    checks = {
        "missing_price": pair.isNull(),
        "unreadable_last_price": pair.isNotNull() & last.isNull(),
        "missing_discounted_price": last.isNotNull() & discounted.isNull(),
        "bad_stock": F.col("stock_raw").isNotNull() & parse_integer("stock_raw").isNull(),
        "no_shipping_days": F.col("shipment_raw").isNotNull() & ~F.col("shipment_raw").rlike("[0-9]"),
        "missing_shipping": F.col("shipment_raw").isNull(),
        "short_category": path.isNotNull() & (F.size(F.split(path, ":")) < 3),
    }
    record = F.to_json(F.struct(*offers.columns)).alias("record")
    redelivered = failed_checks({"redelivered_row": F.col("row_count")})
    copies = later_copies(offers.select(*SUBMISSION_COLUMNS, "loaded_at"), SUBMISSION_COLUMNS)
    return offers.select(F.inline(failed_checks(checks)), record).unionByName(copies.select(F.inline(redelivered), record))
