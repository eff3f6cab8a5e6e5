"""Data-quality audits over the raw order tables.

These read raw rows as stored (no deduplication), because they look for the
dirt the sales fact later removes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.functions.numbers import comma_to_point, is_negative, is_positive, parse_comma_decimal
from retailscope.functions.sketches import DEFAULT_LG_K, approx_distinct
from retailscope.operators.checks import check_counts, failed_checks, later_copies
from retailscope.operators.joins import broadcast_if_small
from retailscope.operators.sales import AMOUNT_COLUMNS, DEFAULT_REGION_REPAIRS, unreadable_amount_reason

RAW_LINE_COLUMNS = (
    "order_id", "category", "sku", "item_category_id", "merchant_id",
    "updated_at", "sales_raw", "pieces", "return_raw", "cancel_raw",
)


def negative_returns(order_lines: DataFrame) -> DataFrame:
    """Raw lines whose return amount reads as a number below 0; unreadable text is skipped."""
    return order_lines.where(is_negative(comma_to_point("return_raw"))).select(*RAW_LINE_COLUMNS)


def order_lookup(order_lines: DataFrame, order_ids) -> DataFrame:
    """Raw lines of the given orders, amounts as stored, by order then time.

    ``order_ids`` is a list of ids or a DataFrame with an ``order_id`` column
    (for example the orders found by :func:`negative_returns`).
    """
    if isinstance(order_ids, DataFrame):
        ids = broadcast_if_small(order_ids.select("order_id").distinct())
        rows = order_lines.join(ids, "order_id", "left_semi")
    else:
        rows = order_lines.where(F.col("order_id").isin(list(order_ids)))
    return rows.select(
        "order_id", "sales_raw", "return_raw", "cancel_raw", "pieces", "category", "updated_at"
    ).orderBy("order_id", "updated_at")


def unnamed_merchant_rows(order_lines: DataFrame, merchants: DataFrame) -> DataFrame:
    """Raw lines with positive sales joined to raw merchant rows that give no name.

    Neither side is deduplicated: a merchant id with two NULL-name rows
    yields each of its lines twice. A NULL or unknown merchant id is kept.
    """
    lines = order_lines.where(is_positive(comma_to_point("sales_raw"))).withColumn("_sales", parse_comma_decimal("sales_raw"))
    joined = lines.join(broadcast_if_small(merchants.select("merchant_id", "merchant_name")), "merchant_id", "left")
    return joined.where(F.col("merchant_name").isNull())


def unnamed_merchant_sales(order_lines: DataFrame, merchants: DataFrame, k: int = 10) -> DataFrame:
    """Merchant ids selling without a usable name, the ``k`` largest by unrounded sales."""
    agg = unnamed_merchant_rows(order_lines, merchants).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("_sales").cast("double").alias("total_sales"),
    )
    return agg.orderBy(F.col("total_sales").desc_nulls_last(), F.col("merchant_id").asc_nulls_last()).limit(k)


def region_order_counts(order_customers: DataFrame, approximate: bool = False, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Distinct orders and customers per region (NULL a region), sorted by region.

    With ``approximate`` the counts come from HyperLogLog sketches: one
    compact sketch per region, no distinct shuffle of the ids.
    """
    if approximate:
        aggs = [
            approx_distinct("order_id", lg_k=lg_k).alias("order_count"),
            approx_distinct("customer_id", lg_k=lg_k).alias("customer_count"),
        ]
    else:
        aggs = [F.count_distinct("order_id").alias("order_count"), F.count_distinct("customer_id").alias("customer_count")]
    return order_customers.groupBy("region").agg(*aggs).orderBy(F.col("region").asc_nulls_last())


SALES_CHECKS = ("negative_return", "misspelt_region", "unnamed_merchant", "repeated_line", "unparseable_amount")


def sales_quarantine(
    order_lines: DataFrame,
    order_customers: DataFrame,
    merchants: DataFrame,
    region_repairs: dict[str, str] | None = None,
) -> DataFrame:
    """The raw rows behind each sales check, tagged by check, each with its ``row_count``.

    For repeated lines the copies beyond the first are the counted units.
    """
    repairs = DEFAULT_REGION_REPAIRS if region_repairs is None else region_repairs
    lines = order_lines.select(*RAW_LINE_COLUMNS)
    # Row-level checks of the lines in one pass: each line is tagged with the checks it fails.
    # The merchant check counts joined rows: a line with positive sales counts once per matching
    # merchant row without a name, or once when no merchant row matches (a NULL id included).
    nameless = merchants.groupBy("merchant_id").agg(
        F.count_if(F.col("merchant_name").isNull()).alias("_nameless_rows")
    )
    with_merchant = lines.join(broadcast_if_small(nameless), "merchant_id", "left")
    positive_sales = F.coalesce(is_positive(comma_to_point("sales_raw")), F.lit(False))
    unnamed_times = F.when(positive_sales, F.coalesce(F.col("_nameless_rows"), F.lit(1))).otherwise(F.lit(0))
    reason = unreadable_amount_reason()
    line_checks = {
        "negative_return": is_negative(comma_to_point("return_raw")),
        "unparseable_amount": reason.isNotNull(),
        "unnamed_merchant": unnamed_times,
    }

    def tagged(rows: DataFrame, checks: Column, table: str, *record: str | Column) -> DataFrame:
        return rows.select(F.inline(checks), F.lit(table).alias("source_table"), F.to_json(F.struct(*record)).alias("record"))

    failing = tagged(with_merchant, failed_checks(line_checks), "order_lines", *RAW_LINE_COLUMNS, reason.alias("reason"))
    misspelt = failed_checks({"misspelt_region": F.col("region").isin(list(repairs))})
    copies = failed_checks({"repeated_line": F.col("row_count")})
    return failing.unionByName(
        tagged(order_customers, misspelt, "order_customers", *order_customers.columns)
    ).unionByName(tagged(later_copies(lines, RAW_LINE_COLUMNS), copies, "order_lines", *RAW_LINE_COLUMNS))


__all__ = [
    "AMOUNT_COLUMNS", "SALES_CHECKS", "check_counts", "negative_returns", "order_lookup",
    "region_order_counts", "sales_quarantine", "unnamed_merchant_rows", "unnamed_merchant_sales",
]
