"""Changed source tables, hand-computed amounts, and customers who stopped buying."""

import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from retailscope.functions.numbers import MONEY, parse_comma_decimal
from retailscope.operators import quality
from retailscope.operators.customers import lapsed_customers
from retailscope.operators.marketplace import merchant_category_price_gaps_all, merchant_price_gaps_all, parse_offers
from retailscope.operators.sales import clean_lines, invalid_lines
from retailscope.plans import sales_jobs


def test_replaced_source_table_is_read_again(spark, tmp_path):
    path = str(tmp_path / "order_customers.parquet")
    rows = spark.createDataFrame([("o1", "c1", "Kıy"), ("o2", "c2", "Ege")], "order_id string, customer_id string, region string")
    rows.limit(1).write.parquet(path)
    assert [r.region for r in sales_jobs.region_repair(spark, str(tmp_path)).collect()] == ["Kıyı"]
    rows.write.mode("overwrite").parquet(path)
    assert sorted(r.region for r in sales_jobs.region_repair(spark, str(tmp_path)).collect()) == ["Ege", "Kıyı"]


def test_amounts_are_rounded_once_and_end_with_the_text(spark):
    texts = ["0,00499999999995", "0,005", "12,5", "12,5\n", "-1,005"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").orderBy("i")
    found = [None if r.v is None else str(r.v) for r in rows.select(parse_comma_decimal("t", MONEY).alias("v")).collect()]
    assert found == ["0.00", "0.01", "12.50", None, "-1.01"]


def test_customers_whose_last_purchase_is_two_months_old(spark):
    day = datetime.datetime
    rows = [
        ("a", "o1", day(2020, 1, 31), 10.0), ("a", "o2", day(2019, 5, 1), 2.5), ("b", "o3", day(2020, 3, 1), 5.0),
        ("c", "o4", day(2020, 1, 1), 99.0), ("d", "o5", day(2019, 12, 31), 1.0), ("b", "o6", day(2020, 1, 5), 1.0),
    ]
    fact = spark.createDataFrame(rows, "customer_id string, order_id string, updated_at timestamp_ntz, net_sales double")
    fact = fact.withColumn("net_sales", F.col("net_sales").cast("decimal(22,2)"))
    found = [(r.customer_id, str(r.last_purchase_date), r.months_since, r.order_count, r.lifetime_net_sales) for r in lapsed_customers(fact).collect()]
    assert found == [("c", "2020-01-01", 2, 1, 99.0), ("a", "2020-01-31", 2, 2, 12.5)]


def test_prices_keep_all_their_decimals(spark):
    columns = "merchant_name string, sku string, brand string, category_path string, price_pair string, stock_raw string, shipment_raw string, offered_at timestamp_ntz, loaded_at timestamp_ntz"
    now = datetime.datetime(2024, 3, 1)
    offers = spark.createDataFrame([("m", "s", "b", "c", "9.12345678;8.5", "1", "same day", now, now)], columns)
    assert float(parse_offers(offers).first().last_price) == 9.12345678


def test_only_its_own_sources_make_a_table_new(spark, tmp_path):
    rows = spark.createDataFrame([("o1", "c1", "Kıy")], "order_id string, customer_id string, region string")
    rows.write.parquet(str(tmp_path / "order_customers.parquet"))
    before = sales_jobs.region_repair(spark, str(tmp_path)).inputFiles()
    rows.write.parquet(str(tmp_path / "pages.parquet"))
    assert sales_jobs.region_repair(spark, str(tmp_path)).inputFiles() == before
    rows.write.mode("append").parquet(str(tmp_path / "order_customers.parquet"))
    assert sales_jobs.region_repair(spark, str(tmp_path)).inputFiles() != before


LINES = "order_id string, category string, sku string, item_category_id string, merchant_id string, updated_at timestamp_ntz, sales_raw string, pieces long, return_raw string, cancel_raw string"


def test_large_and_small_amounts_are_neither_lost_nor_changed(spark):
    amounts = ["1234567890123456789", "1234567890123456789012345678901234,56", "-0,00000000001", "x", None]
    day = datetime.datetime(2020, 1, 1)
    lines = spark.createDataFrame([(f"o{k}", "c", "s", "i", None, day, amount, 1, amount, "0") for k, amount in enumerate(amounts)], LINES)
    kept = {r.order_id: None if r.sales is None else str(r.sales) for r in clean_lines(lines).collect()}
    assert kept == {"o0": "1234567890123456789.00", "o1": "1234567890123456789012345678901234.56", "o2": "0.00", "o4": None}
    assert [r.order_id for r in invalid_lines(lines).collect()] == ["o3"]
    assert [r.order_id for r in quality.negative_returns(lines).collect()] == ["o2"]
    none = spark.createDataFrame([], "merchant_id string, merchant_name string")
    small = spark.createDataFrame([("o1", "c", "s", "i", "m", day, text, 1, "0", "0") for text in ("0,000000000001", "0,000000000002")], LINES)
    assert quality.unnamed_merchant_sales(small, none).first().total_sales == 3e-12
    too_long = lines.withColumn("sales_raw", F.lit("9" * 40))
    with pytest.raises(PySparkException, match="more whole digits"):
        clean_lines(too_long).collect()


def _offers(spark, rows):
    columns = "merchant_name string, sku string, brand string, category_path string, price_pair string, stock_raw string, shipment_raw string, offered_at timestamp_ntz, loaded_at timestamp_ntz"
    now = datetime.datetime(2024, 3, 1)
    return spark.createDataFrame([(name, "s", "b", "c:d:e", price, "1", "same day", now, now) for name, price in rows], columns)


def test_prices_with_many_digits_are_read(spark):
    offer = parse_offers(_offers(spark, [("m", "1234567890123456789;617283945061728394.5")])).first()
    assert (str(offer.last_price), offer.discount_pct) == ("1234567890123456789.000000000000", 50.0)


def test_half_a_cent_of_price_gap_rounds_up(spark):
    parsed = parse_offers(_offers(spark, [("a", "10.005;1"), ("b", "10;1")]))
    assert [(r.merchant_name, r.avg_price_gap) for r in merchant_price_gaps_all(parsed).orderBy("merchant_name").collect()] == [("a", 0.01), ("b", -0.01)]
    by_category = merchant_category_price_gaps_all(parsed).orderBy("merchant_name")
    assert [r.avg_price_gap for r in by_category.collect()] == [0.01, -0.01]
