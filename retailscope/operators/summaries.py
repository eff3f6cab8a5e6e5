"""Small summaries by month or day that answer questions about any range of them.

Counts of distinct customers and quantiles can't be added up, but their sketches
can be merged. A summary holds one sketch for each category and month (or day),
so a question about a range reads some kilobytes and not the sales or offers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of a customer sketch: 2**14 entries. Counts are within 2.5 % in 99.7 % of cases, exact below that size.
CUSTOMER_LG_K = 14

#: Size of a price sketch: ranks are within 0.4 %.
PRICE_K = 1000

#: The quantiles that are reported.
QUANTILES = {"low_price": 0.05, "median_price": 0.5, "high_price": 0.95}


def customer_sketches(fact: DataFrame) -> DataFrame:
    """A sketch of the distinct customers of each ``category`` and ``year_month``."""
    known = fact.where("category IS NOT NULL AND customer_id IS NOT NULL")
    return known.groupBy("category", "year_month").agg(F.theta_sketch_agg("customer_id", CUSTOMER_LG_K).alias("customers"))


def customer_overlap(sketches: DataFrame) -> DataFrame:
    """Customers that every two categories share, from the sketches of some months.

    Returns ``category_a``, ``category_b`` (the later one in code point order),
    their distinct customers and the ``shared_customers``, all estimates.
    """
    whole = sketches.groupBy("category").agg(F.theta_union_agg("customers", CUSTOMER_LG_K).alias("customers"))
    names = whole.agg(F.collect_set("category")).scalar()  # few
    pairs = whole.withColumn("names", names).withColumn("other", F.explode("names")).where("other > category")
    a, b = pairs.alias("a"), whole.alias("b")

    def number(sketch: Column | str) -> Column:
        return F.theta_sketch_estimate(sketch).cast("long")

    return a.join(b, F.col("a.other") == F.col("b.category")).select(
        F.col("a.category").alias("category_a"), F.col("b.category").alias("category_b"),
        number("a.customers").alias("customers_a"), number("b.customers").alias("customers_b"),
        number(F.theta_intersection("a.customers", "b.customers")).alias("shared_customers"),
    )


def price_sketches(parsed: DataFrame) -> DataFrame:
    """A sketch of the prices of each ``category_l1`` and ``day_bucket``, and the number of offers."""
    priced = parsed.where("last_price IS NOT NULL")
    sketch = F.kll_sketch_agg_double(F.col("last_price").cast("double"), PRICE_K)
    return priced.groupBy("category_l1", "day_bucket").agg(F.count("*").alias("offer_count"), sketch.alias("prices"))


def price_quantiles(sketches: DataFrame) -> DataFrame:
    """Number of offers, and low, median and high price of each category, from the sketches of some days."""
    whole = sketches.groupBy("category_l1").agg(F.sum("offer_count").alias("offer_count"), F.kll_merge_agg_double("prices", PRICE_K).alias("prices"))
    return whole.select("category_l1", "offer_count", *(F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(name) for name, q in QUANTILES.items()))
