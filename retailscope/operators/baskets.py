"""SKUs that customers buy together, for cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.operators.joins import broadcast_if_small


def skus_bought_together(fact: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pairs of SKUs held by at least ``min_orders`` orders, with support, confidence both ways and lift.

    An order counts each of its SKUs once. SKUs in too few orders are dropped
    before any pair is formed, since no pair is more frequent than its rarer
    SKU. Pairs come from a join on the order id, so a very large order is
    split over tasks like any skewed key. Lines without an order id are left out.
    """
    baskets = fact.where(F.col("order_id").isNotNull()).select("order_id", "sku").distinct()
    orders = fact.agg(F.count_distinct("order_id").alias("n")).select("n").scalar()
    sku_orders = baskets.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.count(F.lit(1)).alias("orders"))
    frequent = sku_orders.where(F.col("orders") >= min_orders)
    kept = baskets.join(broadcast_if_small(frequent.select("sku")), "sku", "left_semi")
    a, b = (kept.select("order_id", F.col("sku").alias(f"sku_{side}")) for side in "ab")
    pairs = a.join(b, "order_id").where(F.col("sku_a") < F.col("sku_b"))
    counts = pairs.groupBy("sku_a", "sku_b").agg(F.count(F.lit(1)).alias("order_count")).where(F.col("order_count") >= min_orders)
    for side in "ab":
        sizes = frequent.select(F.col("sku").alias(f"sku_{side}"), F.col("orders").alias(f"orders_{side}"))
        counts = counts.join(broadcast_if_small(sizes), f"sku_{side}")
    both, of_a, of_b = (F.col(c).cast("double") for c in ("order_count", "orders_a", "orders_b"))
    return counts.select(
        "sku_a", "sku_b", "order_count",
        (both / orders * 100).alias("support_pct"),
        (both / of_a * 100).alias("confidence_a_to_b_pct"),
        (both / of_b * 100).alias("confidence_b_to_a_pct"),
        (both * orders / (of_a * of_b)).alias("lift"),
    )
