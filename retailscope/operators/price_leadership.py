"""How long each merchant was the cheapest seller of the SKUs it competes on.

A price holds from its submission until the merchant's next one. Prices are
cut at midnight, so the days of a popular SKU are compared in parallel and no
task holds its whole history. Within a day, one pass over the price changes
gives every merchant its time; merchants are never compared pair by pair.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.numbers import pct
from retailscope.operators.joins import broadcast_if_small

MICROSECONDS_PER_HOUR = 3_600_000_000


def held_prices(parsed: DataFrame) -> DataFrame:
    """For SKUs of two or more merchants: ``sku``, ``merchant_name``, ``day``, ``price`` and the time it held on that day (``from_time``, ``to_time``).

    Offers without a merchant, a time or a price above 0 are left out. The
    lowest of several prices at one instant counts. The last price of a
    merchant holds until the latest of all these offers.
    """
    usable = parsed.where(F.col("merchant_name").isNotNull() & F.col("offered_at").isNotNull() & (F.col("last_price") > 0))
    feed_end = usable.agg(F.max("offered_at").alias("at")).select("at").scalar()
    # A SKU of one merchant is never contested.
    sellers = usable.groupBy(F.col("sku").alias("_sku")).agg(F.min("merchant_name").alias("_a"), F.max("merchant_name").alias("_b"))
    shared = broadcast_if_small(sellers.where(F.col("_a") < F.col("_b")).select("_sku"))
    usable = usable.join(shared, F.col("sku").eqNullSafe(F.col("_sku")), "left_semi")
    keys = ["sku", "merchant_name"]
    prices = usable.groupBy(*keys, "offered_at").agg(F.min("last_price").alias("price"))
    prices = prices.withColumn("day", F.to_date("offered_at"))
    # The next price on the same day, then the first price of the merchant's next day with one.
    same_day = Window.partitionBy(*keys, "day").orderBy("offered_at")
    inside = prices.select(*keys, "price", F.col("offered_at").alias("from_time"), F.lead("offered_at").over(same_day).alias("to_time"))
    days = prices.groupBy(*keys, "day").agg(F.min("offered_at").alias("first"), F.max(F.struct("offered_at", "price")).alias("last"))
    next_first = F.lead("first").over(Window.partitionBy(*keys).orderBy("day"))
    across = days.select(
        *keys, F.col("last.price").alias("price"), F.col("last.offered_at").alias("from_time"),
        F.coalesce(next_first, feed_end).alias("to_time"),
    )
    held = inside.where(F.col("to_time").isNotNull()).unionByName(across)
    daily = held.withColumn("day", F.explode(F.sequence(F.to_date("from_time"), F.to_date("to_time"))))
    return daily.select(
        *keys, "day", F.col("price").cast("double").alias("price"),
        F.greatest("from_time", F.col("day").cast("timestamp_ntz")).alias("from_time"),
        F.least("to_time", F.date_add("day", 1).cast("timestamp_ntz")).alias("to_time"),
    ).where(F.col("from_time") < F.col("to_time"))


def _leading_times(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each begin and end of a price adds to its merchant's contested and cheapest microseconds.

    The changes come sorted by SKU, day and time. One clock runs while two or
    more merchants have a price, and one for each price while it is also the
    lowest. A begin subtracts what the clocks show and an end adds it.
    """
    current = None
    for changes in batches:
        times = changes["at"].astype("datetime64[us]").astype("int64")
        contested, cheapest = [], []
        for sku, day, at, price, change in zip(changes["sku"], changes["day"], times, changes["price"], changes["change"]):
            if (sku, day) != current:
                current, now, active, contested_clock = (sku, day), at, 0, 0
                price_clocks, holders, lowest = Counter(), Counter(), []
            if at > now and active >= 2:
                while not holders[lowest[0]]:
                    heapq.heappop(lowest)
                contested_clock += at - now
                price_clocks[lowest[0]] += at - now
            now = at
            contested.append(-change * contested_clock)
            cheapest.append(-change * price_clocks[price])
            holders[price] += change
            active += change
            if change > 0:
                heapq.heappush(lowest, price)
        yield changes[["merchant_name", "sku"]].assign(contested=contested, cheapest=cheapest)


def cheapest_seller_time(parsed: DataFrame) -> DataFrame:
    """Per merchant: hours with a price on contested SKUs, and the part in which no price was lower.

    A SKU is contested while at least two merchants have a price. Merchants
    that tie for the lowest price are all cheapest. Merchants without
    contested time are left out.
    """
    begin_and_end = F.array(*[F.struct(F.col(c).alias("at"), F.lit(n).alias("change")) for c, n in (("from_time", 1), ("to_time", -1))])
    changes = held_prices(parsed).select("sku", "day", "merchant_name", "price", F.inline(begin_and_end))
    by_day = changes.repartition("sku", "day").sortWithinPartitions("sku", "day", "at")
    times = by_day.mapInPandas(_leading_times, "merchant_name string, sku string, contested long, cheapest long")
    per_sku = times.groupBy("merchant_name", "sku").agg(F.sum("contested").alias("contested"), F.sum("cheapest").alias("cheapest"))
    totals = per_sku.where(F.col("contested") > 0).groupBy("merchant_name").agg(
        F.count(F.lit(1)).alias("sku_count"),
        *[(F.sum(c) / MICROSECONDS_PER_HOUR).alias(f"{c}_hours") for c in ("contested", "cheapest")],
    )
    return totals.withColumn("cheapest_pct", pct("cheapest_hours", "contested_hours"))
