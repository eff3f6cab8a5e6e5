"""Marketplace jobs: parse the raw feed once, then run the competition reports.

Every job takes ``(spark, source_dir)`` and returns a DataFrame. Options such
as the ``focal`` merchant go to the report of the same name. The parsed offers
are written once to the shared folder and the reports read them back, so the
deduplication of redelivered rows runs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailscope.functions.dates import within
from retailscope.operators import marketplace as M
from retailscope.operators import price_events, price_leadership, summaries
from retailscope.operators.checks import check_counts
from retailscope.sources.storage import built_once, new_run_dir, read_written, write_table
from retailscope.sources.tables import read_table, table_paths


def build_parsed_offers(spark: SparkSession, source_dir: str, out_dir: str, period_hours: int = 3) -> str:
    """Read offers with the declared schema, drop redelivered rows, parse, write."""
    parsed = M.parse_offers(read_table(spark, source_dir, "offers"), period_hours)
    write_table(parsed, out_dir)
    return out_dir


def parsed_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed offers with exact decimal prices, built once for each state of the source."""
    path = built_once(spark, "parsed_offers", table_paths(source_dir, "offers"), lambda out: build_parsed_offers(spark, source_dir, out))
    return read_written(spark, path, M.PARSED_SCHEMA)


def marketplace_view_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed offers with category levels, prices, discount, stock, shipping days and periods."""
    return M.offers_as_doubles(parsed_offers(spark, source_dir))


def offer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size and time span of the raw marketplace feed."""
    return M.offer_profile(read_table(spark, source_dir, "offers"))


def offer_quality_checks(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count unreadable price, stock, shipping and category texts; quarantine the rows."""
    target = out_dir or new_run_dir(spark, "offer_quality_checks")
    write_table(M.offer_quarantine(read_table(spark, source_dir, "offers")), target, partition_by=("check",))
    return check_counts(spark.read.parquet(target), M.OFFER_CHECKS)


def merchant_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-merchant submissions, SKUs, periods, days, mean prices, discount and stock."""
    return M.merchant_activity(parsed_offers(spark, source_dir))


def approx_merchant_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchant activity with distinct counts from HLL sketches."""
    return M.merchant_activity(parsed_offers(spark, source_dir), approximate=True)


def period_activity(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Per 3-hour period: active merchants and the focal merchant's submissions."""
    return M.period_activity(parsed_offers(spark, source_dir), **options)


def period_price_index(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Per period and SKU: the focal merchant's mean price and its competitors' mean."""
    idx = M.period_price_index(parsed_offers(spark, source_dir), **options)
    return idx.select(
        "period", "sku", "merchant_count",
        idx.focal_price.cast("double").alias("focal_price"),
        idx.competitor_price.cast("double").alias("competitor_price"),
    )


def top_price_gaps(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Cells where the focal merchant's price sits furthest above its competitors."""
    return M.top_price_gaps(parsed_offers(spark, source_dir), **options)


def price_strategy_distribution(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """How the focal merchant's contested cells spread over the pricing bands."""
    return M.price_strategy_distribution(parsed_offers(spark, source_dir), **options)


def category_price_gaps(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Mean focal price gap per top two category levels."""
    return M.category_price_gaps(parsed_offers(spark, source_dir), **options)


def merchant_price_gaps_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price gap against competitors for every merchant taken as the focal one."""
    return M.merchant_price_gaps_all(parsed_offers(spark, source_dir))


def period_stock_share(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Per period and SKU: the focal merchant's share of the offered stock."""
    cells = M.period_stock_share(parsed_offers(spark, source_dir), **options)
    return cells.select(
        "period", "sku", "merchant_count",
        cells.focal_stock.cast("double").alias("focal_stock"),
        cells.market_stock.cast("double").alias("market_stock"),
        cells.share_pct.cast("double").alias("share_pct"),
    )


def sku_stock_share(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """SKUs where the focal merchant holds the largest mean stock share."""
    return M.sku_stock_share(parsed_offers(spark, source_dir), **options)


def stock_position_portfolio(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """How the focal merchant's SKUs spread over five stock-share tiers."""
    return M.stock_position_portfolio(parsed_offers(spark, source_dir), **options)


def merchant_stock_share_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock share for every merchant taken as the focal one."""
    return M.merchant_stock_share_all(parsed_offers(spark, source_dir))


def price_position(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """The focal merchant's mean price per contested SKU against cheapest and mean."""
    return M.price_position(parsed_offers(spark, source_dir), **options)


def merchant_price_position_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price position of every merchant, each taken in turn as the focal one."""
    return M.merchant_price_position_all(parsed_offers(spark, source_dir))


def daily_sku_prices(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Daily price spread of every SKU across its merchants."""
    return M.daily_sku_prices(parsed_offers(spark, source_dir), **options)


def merchant_category_price_gaps_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean price gap per top two category levels for every merchant taken as the focal one."""
    return M.merchant_category_price_gaps_all(parsed_offers(spark, source_dir))


def discounted_price_competition(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """The focal merchant's discounts on contested SKUs, and whether they change its price position."""
    return M.discounted_price_competition(parsed_offers(spark, source_dir), **options)


def cheapest_seller_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of the time each merchant was the cheapest seller of the SKUs it competed on."""
    return price_leadership.cheapest_seller_time(parsed_offers(spark, source_dir))


def price_reactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which merchants change a price within a day after which competitor."""
    return price_events.price_reactions(parsed_offers(spark, source_dir))


def stock_out_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """When and for how long each merchant had no stock of a SKU it offers."""
    return price_events.stock_out_episodes(parsed_offers(spark, source_dir))


def price_quantiles(spark: SparkSession, source_dir: str, first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Median and outer 5 % of prices per category in a range of days, from stored sketches."""

    def build(out: str) -> None:
        write_table(summaries.price_sketches(parsed_offers(spark, source_dir)), out)

    days = spark.read.parquet(built_once(spark, "category_prices", table_paths(source_dir, "offers"), build))
    return summaries.price_quantiles(within(days, "day_bucket", first_day, last_day))
