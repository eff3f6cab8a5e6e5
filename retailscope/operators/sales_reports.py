"""Reports over the sales fact: gaps, cancellations, growth, rankings, KPIs.

All reports take the fact (exact decimal amounts) and return a lazy
DataFrame. Amounts are summed exactly and rounded to 2 decimals only for
output; sorting and ranking use the values the report states (rounded or
not). Groupings treat NULL as a group value unless a report says otherwise.
Every grouped aggregate runs with map-side partial aggregation, so a hot key
(a merchant with a tenth of all lines) is pre-aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.labels import OTHER_SEASON, WINTER
from retailscope.functions.numbers import dround, exact_mean, pct
from retailscope.operators.joins import broadcast_if_small


def _r2(c):
    return dround(c, 2)


def gross_net_gap(fact: DataFrame, k: int = 20) -> DataFrame:
    """Region and category groups where returns and cancellations cut sales most.

    Gap per line = sales - net sales (NULL if either is NULL). Groups with a
    positive total gap; the ``k`` largest by rounded total gap.
    """
    gap = F.col("sales") - F.col("net_sales")
    agg = fact.groupBy("region", "category").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("sales").alias("total_sales"),
        F.sum("net_sales").alias("total_net_sales"),
        F.sum("returns").alias("total_returns"),
        F.sum("cancels").alias("total_cancels"),
        F.sum(gap).alias("total_gap"),
        exact_mean(gap).alias("avg_gap"),
    ).where(F.col("total_gap") > 0)
    out = agg.select(
        "region", "category", "line_count",
        *[_r2(c).alias(c) for c in ("total_sales", "total_net_sales", "total_returns", "total_cancels", "total_gap", "avg_gap")],
    )
    return out.orderBy(
        F.col("total_gap").desc_nulls_last(), F.col("region").asc_nulls_last(), F.col("category").asc_nulls_last()
    ).limit(k)


def merchant_cancel_rates(fact: DataFrame, k: int = 15) -> DataFrame:
    """Merchant names ranked by mean cancelled amount per line, with cancel rate on sales."""
    agg = fact.groupBy("merchant_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("cancels").alias("total_cancels"),
        exact_mean("cancels").alias("avg_cancel"),
        F.sum("sales").alias("total_sales"),
    )
    out = agg.select(
        "merchant_name", "line_count",
        _r2("total_cancels").alias("total_cancels"),
        _r2("avg_cancel").alias("avg_cancel"),
        _r2(pct("total_cancels", "total_sales")).alias("cancel_rate_pct"),
        _r2("total_sales").alias("total_sales"),
    )
    return out.orderBy(F.col("avg_cancel").desc_nulls_last(), F.col("merchant_name").asc_nulls_last()).limit(k)


def seasonal_cancellations(
    fact: DataFrame, category: str = "Computers", months: Sequence[int] = (12, 1, 2)
) -> DataFrame:
    """Mean cancelled amount per region in winter months and in other months, for one category."""
    season = F.when(F.col("month").isin(list(months)), F.lit(WINTER)).otherwise(F.lit(OTHER_SEASON))
    agg = (
        fact.where(F.col("category") == category)
        .groupBy("region", season.alias("season"))
        .agg(exact_mean("cancels").alias("avg_cancel"), F.count(F.lit(1)).alias("line_count"))
    )
    out = agg.select("region", "season", _r2("avg_cancel").alias("avg_cancel"), "line_count")
    return out.orderBy(
        F.col("avg_cancel").desc_nulls_last(), F.col("region").asc_nulls_last(), F.col("season").asc_nulls_last()
    )


def _drilldown_aggs():
    return [
        F.count(F.lit(1)).alias("line_count"),
        F.sum("sales").alias("total_sales"),
        F.sum("cancels").alias("total_cancels"),
        F.sum("returns").alias("total_returns"),
        exact_mean("sales").alias("avg_sales"),
    ]


def _drilldown_select(keys):
    return [*keys, "line_count", *[_r2(c).alias(c) for c in ("total_sales", "total_cancels", "total_returns", "avg_sales")]]


def merchant_drilldown(fact: DataFrame, merchant: str = "shop-prime") -> DataFrame:
    """One merchant's sales, cancellations and returns by region and category."""
    agg = fact.where(F.col("merchant_name") == merchant).groupBy("region", "category").agg(*_drilldown_aggs())
    out = agg.select(*_drilldown_select(["region", "category"]))
    return out.orderBy(
        F.col("total_sales").desc_nulls_last(), F.col("line_count").desc(),
        F.col("region").asc_nulls_last(), F.col("category").asc_nulls_last(),
    )


def merchant_drilldown_all(fact: DataFrame) -> DataFrame:
    """The drilldown for every merchant name at once, one grouped aggregate."""
    agg = fact.groupBy("merchant_name", "region", "category").agg(*_drilldown_aggs())
    return agg.select(*_drilldown_select(["merchant_name", "region", "category"]))


def _growth(monthly: DataFrame, partition: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy("year_month")
    prev = F.lag("net_sales").over(w)
    with_prev = monthly.withColumn("previous_net_sales", prev)
    growth = pct(F.col("net_sales") - F.col("previous_net_sales"), F.col("previous_net_sales"))
    return with_prev.select(
        *partition, "year_month",
        _r2("net_sales").alias("net_sales"),
        _r2("previous_net_sales").alias("previous_net_sales"),
        _r2(growth).alias("growth_pct"),
    )


def monthly_growth(fact: DataFrame, category: str = "Pet Shop", year: int = 2018) -> DataFrame:
    """Monthly net sales of one category in one year, with growth on the previous month that has data."""
    monthly = (
        fact.where((F.col("year") == year) & (F.col("category") == category))
        .groupBy("year_month").agg(F.sum("net_sales").alias("net_sales"))
    )
    # At most twelve rows: the unpartitioned window is cheap here.
    return _growth(monthly, []).orderBy("year_month")


def category_monthly_growth(fact: DataFrame) -> DataFrame:
    """Monthly net sales and growth for every category, the previous month taken per category."""
    monthly = fact.groupBy("category", "year_month").agg(F.sum("net_sales").alias("net_sales"))
    return _growth(monthly, ["category"])


def top_sku_customer_reach(fact: DataFrame, category: str = "Mother & Baby", k: int = 5) -> DataFrame:
    """Distinct customers who bought any of a category's top ``k`` SKUs by pieces."""
    rows = fact.where(F.col("category") == category)
    top = (
        rows.groupBy("sku").agg(F.sum("pieces").alias("pieces"))
        .orderBy(F.col("pieces").desc_nulls_last(), F.col("sku").asc_nulls_last())
        .limit(k).select("sku")
    )
    # ``top`` holds at most k rows, so broadcasting it is bounded.
    reached = rows.join(F.broadcast(top), "sku", "left_semi")
    return reached.agg(F.count_distinct("customer_id").alias("customer_count"))


def top_skus_by_pieces(fact: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` SKUs of every category by pieces, with the customers each reached."""
    agg = fact.groupBy("category", "sku").agg(
        F.sum("pieces").alias("total_pieces"),
        F.count_distinct("customer_id").alias("customer_count"),
    )
    w = Window.partitionBy("category").orderBy(F.col("total_pieces").desc_nulls_last(), F.col("sku").asc_nulls_last())
    ranked = agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("category", "rank", "sku", "total_pieces", "customer_count")


def brand_monthly_assortment(fact: DataFrame) -> DataFrame:
    """Distinct SKUs, lines and gross sales per month and brand."""
    agg = fact.groupBy("year_month", "brand").agg(
        F.count_distinct("sku").alias("sku_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("sales").alias("gross_sales"),
    )
    return agg.select("year_month", "brand", "sku_count", "line_count", _r2("gross_sales").alias("gross_sales"))


def broad_assortment_months(fact: DataFrame, year: int = 2019, more_than: int = 20) -> DataFrame:
    """Months of a year in which some brand sold more than ``more_than`` distinct SKUs."""
    per_brand = (
        fact.where(F.col("year") == year)
        .groupBy("year_month", "brand").agg(F.count_distinct("sku").alias("sku_count"))
        .where(F.col("sku_count") > more_than)
    )
    return per_brand.agg(F.count_distinct("year_month").alias("month_count"))


def top_region_per_item_category(fact: DataFrame, category: str = "Computers") -> DataFrame:
    """For each item category of one category, the region with the most distinct orders."""
    counts = (
        fact.where(F.col("category") == category)
        .groupBy("item_category_name", "region").agg(F.count_distinct("order_id").alias("order_count"))
    )
    w = Window.partitionBy("item_category_name").orderBy(F.col("order_count").desc(), F.col("region").asc_nulls_last())
    top = counts.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    return top.select("item_category_name", F.col("region").alias("top_region"), "order_count").orderBy(
        F.col("item_category_name").asc_nulls_last()
    )


def top_brands_per_region(fact: DataFrame, n: int = 3) -> DataFrame:
    """Top ``n`` brands of each region by gross sales, with distinct orders and pieces."""
    agg = (
        fact.where(F.col("brand").isNotNull() & F.col("region").isNotNull())
        .groupBy("region", "brand").agg(
            F.sum("sales").alias("gross_sales"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum("pieces").alias("total_pieces"),
        )
    )
    w = Window.partitionBy("region").orderBy(F.col("gross_sales").desc_nulls_last(), F.col("brand").asc())
    ranked = agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "region", "brand", _r2("gross_sales").alias("gross_sales"), "order_count", "total_pieces", "rank"
    ).orderBy("region", "rank")


def sales_kpis(fact: DataFrame, by: Sequence[str] = ("year", "quarter")) -> DataFrame:
    """Headline sales, order and customer figures at any grain.

    Average order value = net sales / distinct orders. Distinct counts are per
    group and do not add up across groups.
    """
    keys = list(by)
    agg = fact.groupBy(*keys).agg(
        F.sum("sales").alias("gross_sales"),
        F.sum("net_sales").alias("net_sales"),
        F.sum("returns").alias("returns"),
        F.sum("cancels").alias("cancels"),
        F.sum("pieces").alias("pieces"),
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )
    aov = F.try_divide(F.col("net_sales").cast("double"), F.col("order_count").cast("double"))
    return agg.select(
        *keys,
        *[_r2(c).alias(c) for c in ("gross_sales", "net_sales", "returns", "cancels")],
        "pieces", "order_count", "customer_count",
        _r2(aov).alias("avg_order_value"),
    )


def category_performance(fact: DataFrame) -> DataFrame:
    """Per-category KPIs with share of all net sales and return and cancel rates on gross sales."""
    agg = fact.groupBy("category").agg(
        F.sum("sales").alias("gross_sales"),
        F.sum("net_sales").alias("net_sales"),
        F.sum("returns").alias("returns"),
        F.sum("cancels").alias("cancels"),
        F.sum("pieces").alias("pieces"),
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    )
    # One row per category: the grand total is a window over a small result.
    total_net = F.sum("net_sales").over(Window.partitionBy())
    aov = F.try_divide(F.col("net_sales").cast("double"), F.col("order_count").cast("double"))
    return agg.select(
        "category",
        *[_r2(c).alias(c) for c in ("gross_sales", "net_sales", "returns", "cancels")],
        "pieces", "order_count", "customer_count",
        _r2(aov).alias("avg_order_value"),
        _r2(pct("net_sales", total_net)).alias("net_share_pct"),
        _r2(pct("returns", "gross_sales")).alias("return_rate_pct"),
        _r2(pct("cancels", "gross_sales")).alias("cancel_rate_pct"),
    )


def category_rates_by_month(fact: DataFrame) -> DataFrame:
    """Per category and month: gross sales, returns, cancels and their rates on gross sales.

    ``return_rate_change`` and ``cancel_rate_change`` are the rate minus the
    rate of the category's previous month with data, in points (NULL for its
    first month or when either rate is NULL). Rates use unrounded sums; a
    NULL category is a group of its own.
    """
    agg = fact.groupBy("category", "year_month").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("sales").alias("gross_sales"),
        F.sum("returns").alias("returns"),
        F.sum("cancels").alias("cancels"),
    )
    # About 40 months per category after aggregation: the window sorts a small result.
    w = Window.partitionBy("category").orderBy("year_month")
    rates = agg.select(
        "*",
        pct("returns", "gross_sales").alias("_return_rate"),
        pct("cancels", "gross_sales").alias("_cancel_rate"),
    )
    return rates.select(
        "category", "year_month", "line_count",
        *[_r2(c).alias(c) for c in ("gross_sales", "returns", "cancels")],
        _r2("_return_rate").alias("return_rate_pct"),
        _r2("_cancel_rate").alias("cancel_rate_pct"),
        _r2(F.col("_return_rate") - F.lag("_return_rate").over(w)).alias("return_rate_change"),
        _r2(F.col("_cancel_rate") - F.lag("_cancel_rate").over(w)).alias("cancel_rate_change"),
    ).orderBy(F.col("category").asc_nulls_last(), "year_month")


def semi_join_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` appears in ``ids``; a small id set is broadcast after a size check."""
    return df.join(broadcast_if_small(ids.select(key).distinct()), key, "left_semi")
