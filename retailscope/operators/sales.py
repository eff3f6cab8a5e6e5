"""The sales fact: cleaned, deduplicated and enriched order lines.

Raw order lines carry amounts as text with a decimal comma, repeats and near
copies. The fact parses the amounts to exact decimals, rounds them to cents,
makes lines distinct, and enriches each line with its customer and region,
brand, merchant name and item-category name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from retailscope.functions.dates import month_start
from retailscope.functions.labels import lookup
from retailscope.functions.numbers import MONEY, comma_to_point, is_plain_decimal, parse_comma_decimal
from retailscope.operators.joins import broadcast_if_small

AMOUNT_COLUMNS = ("sales_raw", "return_raw", "cancel_raw")

# Region names that arrive misspelt, and their correct form.
DEFAULT_REGION_REPAIRS: dict[str, str] = {"Kıy": "Kıyı"}

LINE_COLUMNS = (
    "category", "order_id", "sku", "item_category_id", "merchant_id",
    "updated_at", "sales", "pieces", "returns", "cancels",
)

NET = MONEY

# Order-to-customer tables up to this size are sent to every task instead of shuffling the lines.
SMALL_CUSTOMERS_BYTES = 10 * 1024 * 1024

FACT_SCHEMA = StructType([
    StructField("category", StringType()),
    StructField("order_id", StringType()),
    StructField("sku", StringType()),
    StructField("item_category_id", StringType()),
    StructField("merchant_id", StringType()),
    StructField("updated_at", TimestampNTZType()),
    StructField("sales", MONEY),
    StructField("pieces", LongType()),
    StructField("returns", MONEY),
    StructField("cancels", MONEY),
    StructField("net_sales", NET),
    StructField("customer_id", StringType()),
    StructField("region", StringType()),
    StructField("brand", StringType()),
    StructField("merchant_name", StringType()),
    StructField("item_category_name", StringType()),
    StructField("year", IntegerType()),
    StructField("month", IntegerType()),
    StructField("quarter", IntegerType()),
    StructField("year_month", DateType()),
    StructField("year_month_text", StringType()),
])

AMOUNT_FACT_COLUMNS = ("sales", "returns", "cancels", "net_sales")


def repair_values(df: DataFrame, column: str, mapping: dict[str, str]) -> DataFrame:
    """Replace whole-string matches of ``mapping``'s keys in ``column``.

    Matching is exact: case-sensitive and untrimmed. Other values and NULL are
    unchanged, so the row count is kept and applying it twice equals once.
    """
    c = F.col(column)
    fixed = F.coalesce(lookup(c, mapping), c) if mapping else c
    return df.withColumn(column, fixed)


def repair_regions(order_customers: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Order-to-customer rows with misspelt region names corrected."""
    return repair_values(order_customers, "region", DEFAULT_REGION_REPAIRS if mapping is None else mapping)


def unreadable_amount_reason():
    """Why a raw line cannot enter the fact, or NULL when every amount reads.

    An amount text that is present but is not a plain decimal number after
    its comma becomes a point (``''``, ``'1.234,56'``) makes the line invalid.
    """
    reason = None
    for name in AMOUNT_COLUMNS:
        bad = ~is_plain_decimal(comma_to_point(name))
        label = F.lit(f"unparseable {name}")
        reason = F.when(bad, label) if reason is None else reason.when(bad, label)
    return reason


def clean_lines(order_lines: DataFrame) -> DataFrame:
    """Valid raw lines with amounts parsed and rounded to cents, made distinct.

    Returns and cancellations are taken as absolute values; sales keep their
    sign. Deduplication follows rounding, so near copies that differ only in a
    third decimal collapse. The distinct is combined on the map side before
    its shuffle, so even a line stored millions of times leaves each task as
    one row.
    """
    typed = order_lines.where(unreadable_amount_reason().isNull()).select(
        "category", "order_id", "sku", "item_category_id", "merchant_id", "updated_at",
        parse_comma_decimal("sales_raw", MONEY).alias("sales"),
        "pieces",
        F.abs(parse_comma_decimal("return_raw", MONEY)).alias("returns"),
        F.abs(parse_comma_decimal("cancel_raw", MONEY)).alias("cancels"),
    )
    return typed.distinct()


def current_lines(lines: DataFrame) -> DataFrame:
    """The latest version of every order line, from cleaned ``lines``.

    A line is known by its order, SKU and merchant (null a merchant). A return
    or cancellation adds a version with a later ``updated_at``; summing all of
    them would count its sales twice. Rows that share the latest time stay. Adds
    ``net_sales``, ``first_updated_at`` and ``version_count``.
    """
    line = Window.partitionBy("order_id", "sku", "merchant_id")  # a line has few versions
    return (
        lines.withColumns({
            "first_updated_at": F.min("updated_at").over(line),
            "last_updated_at": F.max("updated_at").over(line),
            "version_count": F.size(F.collect_set("updated_at").over(line)).cast("long"),
        })
        .where("updated_at = last_updated_at")
        .select(
            "order_id", "category", "sku", "item_category_id", "merchant_id", "updated_at", "sales", "pieces", "returns", "cancels",
            (F.col("sales") - F.col("returns") - F.col("cancels")).cast(MONEY).alias("net_sales"), "first_updated_at", "version_count",
        )
    )


def invalid_lines(order_lines: DataFrame) -> DataFrame:
    """Raw lines that cannot enter the fact, with the reason."""
    return order_lines.withColumn("reason", unreadable_amount_reason()).where(F.col("reason").isNotNull())


def sales_fact(
    order_lines: DataFrame,
    order_customers: DataFrame,
    brands: DataFrame,
    merchants: DataFrame,
    item_categories: DataFrame,
) -> DataFrame:
    """Build the sales fact from raw lines and (already repaired) dimensions.

    Each dimension is made distinct on all its columns, not on its key, so a
    key with two different rows fans a line out into two rows. Joins are left
    joins on exact keys; NULL keys match nothing. Net sales are NULL when any
    amount is NULL. The merchant name falls back to the merchant id.
    """
    lines = clean_lines(order_lines)
    # Copies are combined map-side; the join then shuffles both sides by order id, where
    # adaptive execution splits an order id that turns out to be hot. Only the narrow
    # customer side is held in memory, so the lines need no sort. The same goes for brands
    # that are too many to broadcast.
    customers = order_customers.select("order_id", "customer_id", "region").distinct()
    customers = broadcast_if_small(customers.hint("shuffle_hash"), SMALL_CUSTOMERS_BYTES)
    brand_rows = broadcast_if_small(brands.select("sku", "brand").distinct().hint("shuffle_hash"))
    # the id fills in for a missing name first, so a merchant also stored under its id isn't doubled
    names = F.coalesce("merchant_name", "merchant_id").alias("merchant_name")
    merchant_rows = broadcast_if_small(merchants.select("merchant_id", names).distinct())
    category_rows = broadcast_if_small(
        item_categories.select("item_category_id", "item_category_name").distinct()
    )
    joined = (
        lines.join(customers, "order_id", "left")
        .join(brand_rows, "sku", "left")
        .join(merchant_rows, "merchant_id", "left")
        .join(category_rows, "item_category_id", "left")
    )
    ym = month_start("updated_at")
    return joined.select(
        *LINE_COLUMNS[:9],
        "cancels",
        (F.col("sales") - F.col("returns") - F.col("cancels")).cast(NET).alias("net_sales"),
        "customer_id",
        "region",
        "brand",
        F.coalesce("merchant_name", "merchant_id").alias("merchant_name"),
        "item_category_name",
        F.year("updated_at").alias("year"),
        F.month("updated_at").alias("month"),
        F.quarter("updated_at").alias("quarter"),
        ym.alias("year_month"),
        F.date_format(ym, "yyyy-MM").alias("year_month_text"),
    )


def fact_as_doubles(fact: DataFrame) -> DataFrame:
    """The fact with its exact decimal amounts presented as doubles."""
    return fact.select(*[
        F.col(c).cast("double").alias(c) if c in AMOUNT_FACT_COLUMNS else F.col(c)
        for c in fact.columns
    ])
