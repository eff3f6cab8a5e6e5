"""Months in which a category sold far more or less than its trend and season let one expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.numbers import dround

#: A gap is unusual above so many times the typical one.
UNUSUAL = 2.0

#: Gaps below half a cent are none.
NO_GAP = 0.005


def unusual_months(fact: DataFrame) -> DataFrame:
    """Every category's months with their ``net_sales``, ``expected_sales``, the ``typical_gap`` and whether they are ``unusual``.

    Expected is the least-squares fit of a straight line and one level for each
    calendar month. Its slope is that of the sales within each calendar month,
    from year to year, so means are all it takes. Months without sales between a
    category's first and last count as 0. A null category is a group.
    """
    sums = fact.groupBy("category", "year_month").agg(F.coalesce(F.sum("net_sales").cast("double"), F.lit(0.0)).alias("net_sales"))
    known = F.map_from_entries(F.collect_list(F.struct("year_month", "net_sales")))  # one entry for each month
    series = sums.groupBy("category").agg(F.expr("sequence(min(year_month), max(year_month), interval 1 month)").alias("months"), known.alias("known"))
    months = series.select("category", "known", F.posexplode("months").alias("place", "year_month")).select(
        "category", "year_month", "place", F.coalesce(F.try_element_at("known", "year_month"), F.lit(0.0)).alias("net_sales")
    )
    same_month, category = Window.partitionBy("category", F.month("year_month")), Window.partitionBy("category")
    months = months.withColumns({"level": F.avg("net_sales").over(same_month), "along": F.col("place") - F.avg("place").over(same_month)})
    slope = F.try_divide(F.sum(F.col("along") * (F.col("net_sales") - F.col("level"))).over(category), F.sum(F.col("along") * F.col("along")).over(category))
    months = months.withColumn("expected", F.col("level") + F.coalesce(slope, F.lit(0.0)) * F.col("along"))
    gap = F.abs(F.col("net_sales") - F.col("expected"))
    months = months.withColumn("gap", F.when(gap < NO_GAP, 0.0).otherwise(gap))
    months = months.withColumn("typical", F.sqrt(F.avg(F.col("gap") * F.col("gap")).over(category)))
    return months.select(
        "category", "year_month", dround("net_sales").alias("net_sales"), dround("expected").alias("expected_sales"),
        dround("typical").alias("typical_gap"), (F.col("gap") > UNUSUAL * F.col("typical")).alias("unusual"),
    )
