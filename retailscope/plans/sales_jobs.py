"""Sales jobs: build the sales fact once, then run reports over it.

Every job takes ``(spark, source_dir)``, where ``source_dir`` holds the raw
tables, and returns a DataFrame. Options such as ``category`` and ``year`` go
to the report of the same name. The fact is written once to the shared
folder, partitioned by year, and reports read it back: year filters then prune
whole partitions, and no report repeats the cleaning, deduplication and four
joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from retailscope.functions.dates import within
from retailscope.operators import baskets, customers, quality, repurchases, sales_reports, seasons, spelling, summaries
from retailscope.operators.sales import (
    DEFAULT_REGION_REPAIRS,
    FACT_SCHEMA,
    clean_lines,
    current_lines,
    fact_as_doubles,
    invalid_lines,
    repair_regions,
    sales_fact,
)
from retailscope.sources.storage import built_once, new_run_dir, read_written, write_table
from retailscope.sources.tables import ORDER_CUSTOMERS, ORDER_LINES, SALES_TABLES, read_sales_inputs, read_table, table_paths

FACT_DIR = "fact"
QUARANTINE_DIR = "quarantine"
REPAIRED_CUSTOMERS_DIR = "order_customers_repaired"


def build_sales_fact(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    region_repairs: dict[str, str] | None = None,
) -> dict[str, str]:
    """Write the repaired customer table, the quarantine of invalid lines and the fact.

    Returns the paths written. The fact is partitioned by year; quarantined
    lines keep their raw columns and carry the reason.
    """
    inputs = read_sales_inputs(spark, source_dir)
    repaired_path = f"{out_dir}/{REPAIRED_CUSTOMERS_DIR}"
    write_table(repair_regions(inputs["order_customers"], region_repairs), repaired_path)
    repaired = read_written(spark, repaired_path, ORDER_CUSTOMERS)
    quarantine_path = f"{out_dir}/{QUARANTINE_DIR}"
    write_table(invalid_lines(inputs["order_lines"]), quarantine_path)
    fact = sales_fact(inputs["order_lines"], repaired, inputs["brands"], inputs["merchants"], inputs["item_categories"])
    fact_path = f"{out_dir}/{FACT_DIR}"
    write_table(fact, fact_path, partition_by=("year",), compression="zstd")
    return {"fact": fact_path, "quarantine": quarantine_path, "order_customers": repaired_path}


def _built_dir(spark: SparkSession, source_dir: str) -> str:
    return built_once(spark, "sales_fact", table_paths(source_dir, *SALES_TABLES), lambda out: build_sales_fact(spark, source_dir, out))


def sales_fact_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact with exact decimal amounts, built once for each state of the source."""
    return read_written(spark, f"{_built_dir(spark, source_dir)}/{FACT_DIR}", FACT_SCHEMA)


def repaired_order_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order-to-customer table after the region repair, written as a new table."""

    def build(out: str) -> None:
        write_table(repair_regions(read_table(spark, source_dir, "order_customers")), out)

    path = built_once(spark, REPAIRED_CUSTOMERS_DIR, table_paths(source_dir, "order_customers"), build)
    return read_written(spark, path, ORDER_CUSTOMERS)


def invalid_line_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines kept out of the fact, with the reason."""
    schema = StructType(ORDER_LINES.fields + [StructField("reason", StringType())])
    return read_written(spark, f"{_built_dir(spark, source_dir)}/{QUARANTINE_DIR}", schema)


# --- jobs ---------------------------------------------------------------


def sales_fact_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean, deduplicate and enrich raw order lines into the sales fact."""
    return fact_as_doubles(sales_fact_table(spark, source_dir))


def region_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correct misspelt region names and write the corrected table as a new table."""
    return repaired_order_customers(spark, source_dir)


def region_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders and customers per region of the repaired order-to-customer table."""
    return quality.region_order_counts(repaired_order_customers(spark, source_dir))


def approx_region_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region order and customer counts from HLL sketches, for a quick scan."""
    return quality.region_order_counts(repaired_order_customers(spark, source_dir), approximate=True)


def negative_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines whose return amount is negative, for inspection."""
    return quality.negative_returns(read_table(spark, source_dir, "order_lines"))


def order_lookup(spark: SparkSession, source_dir: str, order_ids: Sequence[str] | None = None) -> DataFrame:
    """Raw lines of the given orders, or of every order that has a negative return, for inspection."""
    lines = read_table(spark, source_dir, "order_lines")
    return quality.order_lookup(lines, quality.negative_returns(lines) if order_ids is None else order_ids)


def unnamed_merchant_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merchant ids that sell without a usable name, by unrounded sales."""
    return quality.unnamed_merchant_sales(
        read_table(spark, source_dir, "order_lines"), read_table(spark, source_dir, "merchants")
    )


def sales_quality_checks(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count each sales data-quality problem; the rows behind them go to a quarantine table."""
    target = out_dir or new_run_dir(spark, "sales_quality_checks")
    quarantine = quality.sales_quarantine(
        read_table(spark, source_dir, "order_lines"),
        read_table(spark, source_dir, "order_customers"),
        read_table(spark, source_dir, "merchants"),
        DEFAULT_REGION_REPAIRS,
    )
    write_table(quarantine, target, partition_by=("check",))
    written = spark.read.parquet(target)
    return quality.check_counts(written, quality.SALES_CHECKS)


def gross_net_gap(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Region and category groups where returns and cancellations cut gross sales most."""
    return sales_reports.gross_net_gap(sales_fact_table(spark, source_dir), **options)


def merchant_cancel_rates(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Merchant names ranked by mean cancelled amount per line, with cancel rate."""
    return sales_reports.merchant_cancel_rates(sales_fact_table(spark, source_dir), **options)


def seasonal_cancellations(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Mean cancelled amount per region in winter and other months, for computers."""
    return sales_reports.seasonal_cancellations(sales_fact_table(spark, source_dir), **options)


def merchant_drilldown(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """The main merchant's sales, cancellations and returns by region and category."""
    return sales_reports.merchant_drilldown(sales_fact_table(spark, source_dir), **options)


def merchant_drilldown_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, cancellations and returns by region and category for every merchant."""
    return sales_reports.merchant_drilldown_all(sales_fact_table(spark, source_dir))


def monthly_growth(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Monthly net sales of pet-shop lines in 2018 with growth on the previous month."""
    return sales_reports.monthly_growth(sales_fact_table(spark, source_dir), **options)


def category_monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly net sales and growth for every category."""
    return sales_reports.category_monthly_growth(sales_fact_table(spark, source_dir))


def top_sku_customer_reach(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Distinct customers who bought one of the top mother-and-baby SKUs by pieces."""
    return sales_reports.top_sku_customer_reach(sales_fact_table(spark, source_dir), **options)


def top_skus_by_pieces(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Top SKUs of every category by pieces, with the customers each reached."""
    return sales_reports.top_skus_by_pieces(sales_fact_table(spark, source_dir), **options)


def brand_monthly_assortment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct SKUs, lines and gross sales per month and brand."""
    return sales_reports.brand_monthly_assortment(sales_fact_table(spark, source_dir))


def broad_assortment_months(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Months of 2019 in which some brand sold more than 20 distinct SKUs."""
    return sales_reports.broad_assortment_months(sales_fact_table(spark, source_dir), **options)


def top_region_per_item_category(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """For each computer item category, the region with most distinct orders."""
    return sales_reports.top_region_per_item_category(sales_fact_table(spark, source_dir), **options)


def top_brands_per_region(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Top three brands of each region by gross sales."""
    return sales_reports.top_brands_per_region(sales_fact_table(spark, source_dir), **options)


def sales_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline sales, order and customer figures per year and quarter."""
    return sales_reports.sales_kpis(sales_fact_table(spark, source_dir), by=("year", "quarter"))


def sales_kpis_by_month_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline sales, order and customer figures per month and region."""
    return sales_reports.sales_kpis(sales_fact_table(spark, source_dir), by=("year_month", "region"))


def category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-category figures with share of net sales and return and cancel rates."""
    return sales_reports.category_performance(sales_fact_table(spark, source_dir))


def category_return_rates_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly return and cancel rates per category, with the change from the previous month."""
    return sales_reports.category_rates_by_month(sales_fact_table(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-purchase month's customers who buy again n months later."""
    return customers.cohort_retention(sales_fact_table(spark, source_dir))


def cohort_retention_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cohort retention split by the region of each customer's first order."""
    return customers.cohort_retention_by_region(sales_fact_table(spark, source_dir))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and sales scores of every customer, for segmentation."""
    measures = customers.customer_measures(sales_fact_table(spark, source_dir))
    path = new_run_dir(spark, "customer_measures")
    write_table(measures, path)
    return customers.customer_rfm_scores(read_written(spark, path, measures.schema))


def repeat_customers(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Customers with at least two distinct orders in 2018."""
    return customers.repeat_customers(sales_fact_table(spark, source_dir), **options)


def yearly_repeat_customers(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Active and repeat customers in every year."""
    return customers.yearly_repeat_customers(sales_fact_table(spark, source_dir), **options)


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One lifetime row per customer: first and last purchase, orders, lines, net sales."""
    return customers.customer_summary(sales_fact_table(spark, source_dir))


def lapsed_customers(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Customers whose last purchase is exactly two calendar months before the latest date."""
    return customers.lapsed_customers(sales_fact_table(spark, source_dir), **options)


def new_vs_existing_customers(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Recently active customers split into new and existing, with a total row."""
    return customers.new_vs_existing_customers(sales_fact_table(spark, source_dir), **options)


def customer_type_trend(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """New and existing active customers for every month taken as the latest."""
    return customers.customer_type_trend(sales_fact_table(spark, source_dir), **options)



def skus_bought_together(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Pairs of SKUs bought in the same order, with support, confidence and lift."""
    return baskets.skus_bought_together(sales_fact_table(spark, source_dir), **options)


NAME_COLUMNS = {
    "category": "order_lines", "region": "order_customers", "brand": "brands", "merchant_name": "merchants", "item_category_name": "item_categories",
}


def misspelt_name_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names in the raw tables that look like misspellings of more common ones, to build a repair mapping from."""
    names = [read_table(spark, source_dir, table).select(F.lit(name).alias("column_name"), F.col(name).alias("name")) for name, table in NAME_COLUMNS.items()]
    return spelling.name_suggestions(reduce(DataFrame.union, names))


def current_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest version of every order line, so returned lines aren't counted twice."""
    return fact_as_doubles(current_lines(clean_lines(read_table(spark, source_dir, "order_lines"))))


def unusual_sales_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months in which a category sold far more or less than its trend and season let one expect."""
    return seasons.unusual_months(sales_fact_table(spark, source_dir))


def category_customer_overlap(spark: SparkSession, source_dir: str, first_month: str | None = None, last_month: str | None = None) -> DataFrame:
    """Customers that every two categories share in a range of months (``2019-01-01`` for January), from stored sketches."""

    def build(out: str) -> None:
        write_table(summaries.customer_sketches(sales_fact_table(spark, source_dir)), out)

    months = spark.read.parquet(built_once(spark, "category_customers", table_paths(source_dir, *SALES_TABLES), build))
    return summaries.customer_overlap(within(months, "year_month", first_month, last_month))


def repurchase_forecast(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test the forecast of repeat orders on the last 90 days, and write the one for the 90 days to come."""
    orders_dir, customers_dir = new_run_dir(spark, "customer_orders"), new_run_dir(spark, "last_orders")
    orders = repurchases.customer_orders(sales_fact_table(spark, source_dir)).select("customer_id", "ordered_at")
    write_table(orders, orders_dir, compression="zstd")
    orders = spark.read.parquet(orders_dir)
    latest = orders.agg(F.max("ordered_at")).first()[0]
    if latest is None:
        return spark.createDataFrame([], "customer_id string, bought boolean, probability double")
    cutoff = latest - timedelta(days=repurchases.HORIZON_DAYS)
    before = cutoff - timedelta(days=repurchases.HORIZON_DAYS)
    write_table(repurchases.last_orders(orders, latest=latest, cutoff=cutoff, before=before), customers_dir)  # read for both forecasts
    customers = spark.read.parquet(customers_dir)
    coming = repurchases.with_probability(customers, "latest", "cutoff", latest).select("customer_id", "probability")
    write_table(coming, out_dir or new_run_dir(spark, "repurchase_forecast"))
    tested = repurchases.with_probability(customers, "cutoff", "before", cutoff)
    return tested.select("customer_id", (F.col("latest") > F.lit(cutoff)).alias("bought"), "probability")
