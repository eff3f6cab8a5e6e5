"""Give page views that lost their session id one again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A visit ends when the visitor is away for longer.
GAP_MINUTES = 30

VIEW = ("event_id", "anonymous_id", "session_id", "member_id", "channel", "page", "event_time")

#: The part of a visit that lies in one day; ``part`` is its first ``event_time``.
PART = ("anonymous_id", "part")

#: Visitors are told apart by so many bits of a hash when those with lost ids are picked; this bounds what every task holds.
VISITOR_BITS = 20


def _begins(before: str, at: str) -> Column:
    """``at`` where a visit begins, because the view ``before`` is missing or too long ago; else null."""
    goes_on = F.col(at) <= F.col(before) + F.expr(f"interval {GAP_MINUTES} minutes")
    return F.when(~F.coalesce(goes_on, F.lit(False)), F.col(at))


def views_to_order(views: DataFrame) -> DataFrame:
    """The views of all visitors who have a view without session id, and of a few others with a like hash."""
    views = views.withColumn("place", F.shiftright(F.xxhash64("anonymous_id"), 64 - VISITOR_BITS))
    places = views.where("session_id IS NULL").select("place").distinct()
    return views.join(F.broadcast(places), "place", "left_semi").drop("place")


def found_ids(views: DataFrame) -> DataFrame:
    """The id that each visitor's views without one get, by their ``event_time``.

    Only visitors who lack an id somewhere matter. Their views are put in order
    day by day, and the parts of a visit that goes on past midnight are linked. A
    visitor has few parts a day, since there is a long gap between them; so one
    with very many views, such as a robot, is spread over many tasks.
    """
    times = views_to_order(views.where("anonymous_id IS NOT NULL").select("anonymous_id", "event_time", "session_id"))
    times = times.groupBy("anonymous_id", "event_time").agg(F.min("session_id").alias("own"), F.bool_or(F.col("session_id").isNull()).alias("lost"))
    day = Window.partitionBy("anonymous_id", "day")
    until = day.orderBy("event_time")
    times = times.withColumn("day", F.to_date("event_time")).withColumn("before", F.lag("event_time").over(until))
    times = times.withColumn("part", F.max(_begins("before", "event_time")).over(until))
    latest = F.last(F.when(F.col("own").isNotNull(), F.struct("part", "own")), ignorenulls=True).over(until)
    times = times.withColumn("latest", latest)

    known = F.when(F.col("own").isNotNull(), F.col("event_time"))
    parts = times.groupBy(*PART).agg(
        F.max("event_time").alias("end"), F.min_by("own", known).alias("first_id"), F.max_by("own", known).alias("last_id"),
        F.bool_or("lost").alias("lost"),
    )
    visitor, visit = Window.partitionBy("anonymous_id").orderBy("part"), Window.partitionBy("anonymous_id", "visit").orderBy("part")
    parts = parts.withColumn("before", F.lag("end").over(visitor)).withColumn("visit", F.max(_begins("before", "part")).over(visitor))
    parts = parts.select(
        *PART, "visit", "lost",
        F.last("last_id", ignorenulls=True).over(visit.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.first("first_id", ignorenulls=True).over(visit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("first"),
    )
    today = F.when(F.col("latest.part") == F.col("part"), F.col("latest.own"))
    made = F.concat("anonymous_id", F.lit("_"), F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), "visit").cast("string"))
    lost = times.where("lost").select(*PART, "event_time", today.alias("today"))
    # where the visit has no id so far, its first one comes later
    return lost.join(parts.where("lost"), [*PART]).select("anonymous_id", "event_time", F.coalesce("today", "earlier", "first", made).alias("found"))


def rebuild_sessions(views: DataFrame) -> DataFrame:
    """Every page view once, with its own session id or that of its visit, and whether it was ``rebuilt``.

    A visit is a longest run of a visitor's views that are at most
    ``GAP_MINUTES`` apart. A missing id becomes the latest one of the visit up to
    then, else the first one after it, else a new one made of the visitor and the
    start of the visit. Views without visitor keep a missing id.
    """
    views = views.select(*VIEW)
    lost = F.col("session_id").isNull() & F.col("anonymous_id").isNotNull()
    rebuilt = views.where(lost).distinct().join(found_ids(views), ["anonymous_id", "event_time"], "left")
    rebuilt = rebuilt.withColumn("session_id", F.col("found")).select(*VIEW, F.col("found").isNotNull().alias("rebuilt"))
    return views.where(~lost).distinct().withColumn("rebuilt", F.lit(False)).unionByName(rebuilt)
