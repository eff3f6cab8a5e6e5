"""What happens between the submissions of an offer: price changes that follow each other, and times without stock.

An offer is what one merchant asks for one SKU. Its submissions are read in time
order, day by day: what a day needs of the days before is one row for each
offer and day, so a popular SKU's submissions are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OFFER = ("sku", "merchant_name")

#: A change that comes later than this after another merchant's is no reaction to it.
REACTION_HOURS = 24


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Hours from one time to another, with fractions."""
    start, end = (F.col(x) if isinstance(x, str) else x for x in (start, end))
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / 3.6e9


def in_time_order(rows: DataFrame, value: Column | str, counted: Column) -> DataFrame:
    """Add what came before each submission of an offer.

    ``rows`` has one row for each offer and ``offered_at``. Adds ``previous``,
    the ``value`` of the submission before (null for the first), and
    ``counted_before``, how many earlier ones had ``counted`` true.
    """
    value = F.col(value) if isinstance(value, str) else value
    rows = rows.withColumns({"day": F.to_date("offered_at"), "value": value, "counted": counted.cast("int")})
    days = rows.groupBy(*OFFER, "day").agg(F.max_by("value", "offered_at").alias("last"), F.sum("counted").alias("counted"))
    earlier = Window.partitionBy(*OFFER).orderBy("day")
    days = days.select(
        *OFFER, "day",
        F.lag("last").over(earlier).alias("last_day"),
        F.coalesce(F.sum("counted").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("counted_days"),
    )
    within = Window.partitionBy(*OFFER, "day").orderBy("offered_at")
    today = F.coalesce(F.sum("counted").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = rows.withColumns({"own": F.lag("value").over(within), "nth": F.row_number().over(within), "today": today})
    return (
        rows.join(days, [*OFFER, "day"])
        .withColumn("previous", F.when(F.col("nth") > 1, F.col("own")).otherwise(F.col("last_day")))
        .withColumn("counted_before", F.col("today") + F.col("counted_days"))
        .drop("day", "value", "counted", "own", "nth", "today", "last_day", "counted_days")
    )


def price_changes(parsed: DataFrame) -> DataFrame:
    """Every change of an offer's price: ``sku``, ``merchant_name``, ``offered_at`` and ``rise``.

    The price at an instant is the lowest that the merchant asks there. Offers
    without a merchant name or a price above 0 are left out.
    """
    prices = parsed.where("merchant_name IS NOT NULL AND last_price > 0").groupBy(*OFFER, "offered_at").agg(F.min("last_price").alias("price"))
    ordered = in_time_order(prices, "price", F.lit(False))
    return ordered.where("price <> previous").select(*OFFER, "offered_at", (F.col("price") > F.col("previous")).alias("rise"))


def price_reactions(parsed: DataFrame) -> DataFrame:
    """How often merchants change a price within a day after which competitor.

    The leader of a change is the other merchant with the latest earlier change
    of the SKU, all of them if several changed it at that instant. Returns for
    each ``leader`` and ``follower`` the ``reaction_count``, how many went the
    same way (``same_direction_count``), the share of all changes of the
    follower (``reaction_pct``) and the mean delay (``avg_hours``).
    """
    changes = price_changes(parsed).withColumn("day", F.to_date("offered_at"))
    instants = changes.groupBy("sku", "day", "offered_at").agg(F.sort_array(F.collect_list(F.struct("merchant_name", "rise"))).alias("movers"))
    # a day's changes can follow those of the day before, so these are there too
    days = F.explode(F.array(F.struct(F.col("day"), F.lit(True).alias("own")), F.struct(F.date_add("day", 1).alias("day"), F.lit(False).alias("own"))))
    both = instants.select("sku", "offered_at", "movers", days.alias("part")).select("sku", "offered_at", "movers", "part.*")
    order = Window.partitionBy("sku", "day").orderBy("offered_at")
    at = F.struct("offered_at", "movers")
    alone = F.when(F.size("movers") == 1, F.col("movers")[0].merchant_name)
    # where one merchant changes its price again and again, the others' latest change is before the first of these
    runs = both.withColumns({"before": F.lag(at).over(order), "alone": alone, "alone_before": F.lag(alone).over(order)})
    begins = F.col("alone").isNull() | ~F.col("alone").eqNullSafe(F.col("alone_before"))
    # all in one order, so that the rows are sorted once
    runs = runs.withColumn("before_run", F.last(F.when(begins, F.col("before")), ignorenulls=True).over(order))
    runs = runs.withColumn("before_that", F.lag("before_run").over(order)).where("own")
    follower = runs.select("sku", "offered_at", "before", "before_that", "alone_before", F.explode("movers").alias("follower"))
    led = F.when(F.col("alone_before") == F.col("follower.merchant_name"), F.col("before_that")).otherwise(F.col("before"))
    pairs = (
        follower.withColumn("led", led)
        .withColumn("hours", hours_between("led.offered_at", "offered_at"))
        .where(F.col("hours") <= REACTION_HOURS)
        .select("follower", "hours", F.explode("led.movers").alias("leader"))
        .where("leader.merchant_name <> follower.merchant_name")
    )
    counts = pairs.groupBy(F.col("leader.merchant_name").alias("leader"), F.col("follower.merchant_name").alias("follower")).agg(
        F.count("*").alias("reaction_count"),
        F.count_if(F.col("leader.rise") == F.col("follower.rise")).alias("same_direction_count"),
        F.avg("hours").alias("avg_hours"),
    )
    totals = changes.groupBy(F.col("merchant_name").alias("follower")).agg(F.count("*").alias("changes"))
    return counts.join(totals, "follower").select(
        "leader", "follower", "reaction_count", "same_direction_count", (F.col("reaction_count") * 100.0 / F.col("changes")).alias("reaction_pct"), "avg_hours"
    )


def stock_out_episodes(parsed: DataFrame) -> DataFrame:
    """When and for how long each merchant had no stock of a SKU it offers.

    An episode is a longest run of submissions without stock; the level at an
    instant is the largest stock reported there. It ends with the next one that
    has stock (``ended_at``, null if there is none; its hours then run to the
    latest of all offers). Offers without a readable stock say nothing.
    """
    levels = parsed.where("merchant_name IS NOT NULL AND stock IS NOT NULL").groupBy(*OFFER, "offered_at").agg((F.max("stock") <= 0).alias("out"))
    turns = in_time_order(levels, "out", F.col("out")).where(F.col("out") != F.coalesce("previous", F.lit(False)))
    following = Window.partitionBy(*OFFER).orderBy("offered_at")  # the beginnings and ends only
    ends = turns.withColumns({"ended_at": F.lead("offered_at").over(following), "counted_then": F.lead("counted_before").over(following)})
    every = levels.where("out").groupBy(*OFFER).agg(F.count("*").alias("outs"))
    latest = parsed.agg(F.max("offered_at")).scalar()
    return (
        ends.where("out")
        .join(every, [*OFFER])
        .select(
            "merchant_name", "sku", F.col("offered_at").alias("started_at"), "ended_at",
            (F.coalesce("counted_then", "outs") - F.col("counted_before")).alias("level_count"),
            hours_between("offered_at", F.coalesce("ended_at", latest)).alias("hours"),
        )
    )
