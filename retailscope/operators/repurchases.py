"""Forecast which customers will order again soon, from how lately they ordered."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HORIZON_DAYS = 90

#: Upper ends of the classes of customers, in days since the last order.
DAYS = (7, 14, 30, 60, 90, 135, 180, 270, 365, 545)

#: A class counts as if it had this many more customers with the rate of all.
SMOOTHING = 20


def customer_orders(fact: DataFrame) -> DataFrame:
    """The time of every order of a known customer: that of its first line."""
    known = fact.where("customer_id IS NOT NULL")
    return known.groupBy("customer_id", "order_id").agg(F.min("updated_at").alias("ordered_at"))


def last_orders(orders: DataFrame, **times: datetime.datetime) -> DataFrame:
    """The last order of each customer up to each of these times, in a column of its name; null if there is none."""
    last = [F.max(F.when(F.col("ordered_at") <= F.lit(time), F.col("ordered_at"))).alias(name) for name, time in times.items()]
    return orders.groupBy("customer_id").agg(*last)


def _days(last: str, until: datetime.datetime) -> Column:
    """Days from a last order to a time."""
    return F.timestamp_diff("SECOND", last, F.lit(until)) / 86400


def _class(days: Column) -> Column:
    """The class of a customer whose last order was so many days ago."""
    return sum((days > end).cast("int") for end in DAYS)


def with_probability(customers: DataFrame, last: str, earlier: str, now: datetime.datetime) -> DataFrame:
    """Add the ``probability`` that a customer known at ``now`` orders within ``HORIZON_DAYS``, and drop the others.

    The columns ``last`` and ``earlier`` hold the customer's last order up to
    ``now`` and up to ``HORIZON_DAYS`` before. The customers of that time are
    classed in the same way, and the share of each class that has ordered since
    is the forecast, but never more than that of a class with later orders. So
    the customers with the latest orders come first, also within a class.
    """
    before = now - datetime.timedelta(days=HORIZON_DAYS)
    past = customers.where(F.col(earlier).isNotNull()).select(_class(_days(earlier, before)).alias("class"), (F.col(last) > F.lit(before)).alias("bought"))
    classes = customers.sparkSession.range(len(DAYS) + 1).select(F.col("id").cast("int").alias("class"))
    rates = classes.join(past.groupBy("class").agg(F.count("*").alias("n"), F.count_if("bought").alias("bought")), "class", "left").fillna(0)
    every = F.coalesce(F.try_divide(F.sum("bought").over(Window.partitionBy()), F.sum("n").over(Window.partitionBy())), F.lit(0.5))
    rates = rates.select("class", ((F.col("bought") + SMOOTHING * every) / (F.col("n") + SMOOTHING)).alias("rate"))
    rates = rates.select("class", F.min("rate").over(Window.orderBy("class")).alias("rate"))  # a row for each class
    known = customers.where(F.col(last).isNotNull()).withColumn("class", _class(_days(last, now))).join(F.broadcast(rates), "class")
    return known.select(*customers.columns, (0.999 * F.col("rate") + 0.001 / (1 + _days(last, now))).alias("probability"))


def forecast(orders: DataFrame, now: datetime.datetime) -> DataFrame:
    """The ``probability`` that each customer known at ``now`` orders within ``HORIZON_DAYS``; later orders take no part."""
    customers = last_orders(orders, last=now, earlier=now - datetime.timedelta(days=HORIZON_DAYS))
    return with_probability(customers, "last", "earlier", now).select("customer_id", "probability")
