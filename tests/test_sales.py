"""Sales fact and report properties on the project's tables and on small made-up rows."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from retailscope.operators import customers, quality, sales_reports
from retailscope.operators.sales import fact_as_doubles, repair_regions, sales_fact
from retailscope.plans import sales_jobs
from retailscope.sources.tables import BRANDS, ITEM_CATEGORIES, MERCHANTS, ORDER_CUSTOMERS, ORDER_LINES, read_sales_inputs


def _fact(inputs):
    return sales_fact(
        inputs["order_lines"], repair_regions(inputs["order_customers"]), inputs["brands"],
        inputs["merchants"], inputs["item_categories"],
    )


def test_duplicated_input_rows_leave_the_fact_unchanged(spark, small_dir):
    inputs = read_sales_inputs(spark, small_dir)
    doubled = {k: v.unionByName(v) for k, v in inputs.items()}
    a = sorted(map(tuple, fact_as_doubles(_fact(inputs)).collect()), key=str)
    b = sorted(map(tuple, fact_as_doubles(_fact(doubled)).collect()), key=str)
    assert a == b


def test_small_fact_rules(spark):
    t = dt.datetime(2019, 1, 31, 10)
    lines = spark.createDataFrame([
        ("o1", "Books", "k1", "ic1", "m1", t, "10,005", 1, "-2,50", "0"),    # rounds half up; return made positive
        ("o1", "Books", "k1", "ic1", "m1", t, "10,01", 1, "2,5", "0,00"),    # near copy of the line above
        ("o2", "Books", "k2", "ic1", "m9", t, "1.234,56", 1, "0", "0"),      # unreadable: leaves the fact
        ("o3", "Books", "k3", None, None, t, None, 2, "0", "0"),             # NULL sales: NULL net
    ], ORDER_LINES)
    customers_df = spark.createDataFrame([("o1", "c1", "Kıy"), ("o1", "c1", "Kıy")], ORDER_CUSTOMERS)
    brands = spark.createDataFrame([("k1", "B"), ("k1", "b2")], BRANDS)   # a SKU with two brands fans out
    merchants = spark.createDataFrame([("m1", None)], MERCHANTS)
    cats = spark.createDataFrame([("ic1", "Books - Sets")], ITEM_CATEGORIES)
    fact = fact_as_doubles(sales_fact(lines, repair_regions(customers_df), brands, merchants, cats)).collect()
    rows = sorted((r.order_id, r.brand or "", r.sales, r.returns, r.net_sales, r.region, r.merchant_name) for r in fact)
    assert rows == [
        ("o1", "B", 10.01, 2.5, 7.51, "Kıyı", "m1"),
        ("o1", "b2", 10.01, 2.5, 7.51, "Kıyı", "m1"),
        ("o3", "", None, 0.0, None, None, None),
    ]
    assert {r.year_month_text for r in fact} == {"2019-01"}


def test_fact_is_stored_compactly(spark, small_dir):
    """Most of the fact is ids, which the default codec leaves as long as they are."""
    files = sales_jobs.sales_fact_table(spark, small_dir).inputFiles()
    assert files and all(file.endswith(".zstd.parquet") for file in files)


def test_customer_reports_agree(spark, medium_dir):
    fact = sales_jobs.sales_fact_table(spark, medium_dir)
    split = {r.customer_type: r.customer_count for r in customers.new_vs_existing_customers(fact).collect()}
    assert split["Total"] == split.get("New", 0) + split.get("Existing", 0)
    latest = fact.agg(F.max("year_month")).first()[0]
    trend = customers.customer_type_trend(fact).where(F.col("as_of_month") == latest).first()
    assert (trend.total_customers, trend.new_customers) == (split["Total"], split.get("New", 0))
    yearly = {r.year: r.repeat_customers for r in customers.yearly_repeat_customers(fact).collect()}
    assert yearly[2018] == customers.repeat_customers(fact, year=2018).first().customer_count


def test_drilldown_all_contains_single_merchant(spark, medium_dir):
    fact = sales_jobs.sales_fact_table(spark, medium_dir)
    one = {tuple(r) for r in sales_reports.merchant_drilldown(fact, "shop-prime").collect()}
    all_rows = sales_reports.merchant_drilldown_all(fact).where(F.col("merchant_name") == "shop-prime").drop("merchant_name")
    assert one == {tuple(r) for r in all_rows.collect()}


def test_category_growth_agrees_with_single_category(spark, medium_dir):
    fact = sales_jobs.sales_fact_table(spark, medium_dir)
    single = sales_reports.monthly_growth(fact, "Pet Shop", 2018).collect()[1:]
    many = {
        r.year_month: r for r in sales_reports.category_monthly_growth(fact).where(F.col("category") == "Pet Shop").collect()
    }
    for r in single:
        assert (r.net_sales, r.previous_net_sales, r.growth_pct) == tuple(many[r.year_month][2:])


def test_approximate_counts_within_five_percent(spark, medium_dir):
    repaired = sales_jobs.repaired_order_customers(spark, medium_dir)
    exact = {r.region: r for r in quality.region_order_counts(repaired).collect()}
    approx = {r.region: r for r in quality.region_order_counts(repaired, approximate=True).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        for col in ("order_count", "customer_count"):
            assert abs(approx[k][col] - e[col]) <= 0.05 * e[col]


def test_quality_checks_always_list_every_check(spark, medium_dir):
    rows = sales_jobs.sales_quality_checks(spark, medium_dir).collect()
    assert [r.check for r in rows] == list(quality.SALES_CHECKS)
    counts = {r.check: r.row_count for r in rows}
    assert counts["negative_return"] == sales_jobs.negative_returns(spark, medium_dir).count()
    lines = spark.read.parquet(f"{medium_dir}/order_lines.parquet")
    assert counts["repeated_line"] == lines.count() - lines.distinct().count()


def test_region_repair_is_idempotent_and_keeps_rows(spark, medium_dir):
    raw = spark.read.schema(ORDER_CUSTOMERS).parquet(f"{medium_dir}/order_customers.parquet")
    once = repair_regions(raw)
    twice = repair_regions(once)
    assert once.count() == raw.count()
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.where(F.col("region") == "Kıy").count() == 0


def test_category_rates_by_month_on_small_rows(spark):
    schema = "category string, year_month date, sales decimal(20,2), returns decimal(20,2), cancels decimal(20,2)"
    m = dt.date

    def d(x):
        return None if x is None else decimal.Decimal(x)

    rows = [
        ("Books", m(2019, 1, 1), d("100"), d("10"), d("0")), ("Books", m(2019, 1, 1), d("100"), d("0"), d("20")),
        ("Books", m(2019, 3, 1), d("50"), d("5"), d("5")),     # February has no lines: compared with January
        ("Books", m(2019, 4, 1), d("0"), d("0"), d("0")),      # no gross sales: no rate, no change
        ("Books", m(2019, 5, 1), d("10"), d("1"), d("0")),     # previous month has no rate: no change
        (None, m(2019, 1, 1), d("3"), None, d("1")),           # a NULL category is a group
    ]
    got = [tuple(r) for r in sales_reports.category_rates_by_month(spark.createDataFrame(rows, schema)).collect()]
    assert got == [
        ("Books", m(2019, 1, 1), 2, 200.0, 10.0, 20.0, 5.0, 10.0, None, None),
        ("Books", m(2019, 3, 1), 1, 50.0, 5.0, 5.0, 10.0, 10.0, 5.0, 0.0),
        ("Books", m(2019, 4, 1), 1, 0.0, 0.0, 0.0, None, None, None, None),
        ("Books", m(2019, 5, 1), 1, 10.0, 1.0, 0.0, 10.0, 0.0, None, None),
        (None, m(2019, 1, 1), 1, 3.0, None, 1.0, None, 33.33, None, None),
    ]


def test_unnamed_merchant_check_counts_joined_rows(spark):
    t = dt.datetime(2019, 5, 1)

    def line(order, merchant, sales):
        return (order, "Books", "k1", "ic1", merchant, t, sales, 1, "0", "0")

    lines = spark.createDataFrame([
        line("o1", "m1", "5,00"),    # two nameless rows for m1: counted twice
        line("o2", "m2", "5,00"),    # one named and one nameless row: counted once
        line("o3", "m3", "5,00"),    # named: not counted
        line("o4", "m9", "5,00"),    # no merchant row: counted once
        line("o5", None, "5,00"),    # NULL id matches nothing: counted once
        line("o6", "m1", "0"),       # no positive sales: not counted
        line("o7", "m1", "1.234,56"),  # unreadable sales: not counted
    ], ORDER_LINES)
    merchants = spark.createDataFrame(
        [("m1", None), ("m1", None), ("m2", "Shop"), ("m2", None), ("m3", "Other")], MERCHANTS
    )
    customers_df = spark.createDataFrame([("o1", "c1", "Kıy")], ORDER_CUSTOMERS)
    quarantine = quality.sales_quarantine(lines, customers_df, merchants)
    counts = {r.check: r.row_count for r in quality.check_counts(quarantine, quality.SALES_CHECKS).collect()}
    assert counts == {"negative_return": 0, "misspelt_region": 1, "unnamed_merchant": 5, "repeated_line": 0,
                      "unparseable_amount": 1}
    reference = quality.unnamed_merchant_rows(lines, merchants).count()
    assert reference == 5


def test_cohort_retention_on_small_rows(spark):
    m = dt.date
    rows = [
        ("c1", m(2019, 1, 1)), ("c1", m(2019, 1, 1)), ("c1", m(2019, 3, 1)),   # repeats in a month count once
        ("c2", m(2019, 1, 1)), ("c2", m(2020, 1, 1)),                          # back after a year
        ("c3", m(2019, 2, 1)), ("c3", m(2019, 3, 1)),
        (None, m(2019, 1, 1)),                                                  # no customer: left out
    ]
    fact = spark.createDataFrame(rows, "customer_id string, year_month date")
    got = [tuple(r) for r in customers.cohort_retention(fact).collect()]
    assert got == [
        (m(2019, 1, 1), 0, 2, 2, 100.0), (m(2019, 1, 1), 2, 2, 1, 50.0), (m(2019, 1, 1), 12, 2, 1, 50.0),
        (m(2019, 2, 1), 0, 1, 1, 100.0), (m(2019, 2, 1), 1, 1, 1, 100.0),
    ]
