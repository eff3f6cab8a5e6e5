"""Marketplace parsing rules and cross-report agreement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from retailscope.operators import marketplace as M
from retailscope.plans import marketplace_jobs
from retailscope.sources.tables import OFFERS


def test_parsing_rules(spark):
    t = dt.datetime(2024, 3, 1, 23, 59)
    rows = [
        ("Merchant A", "s1", "b", "a:b:c", "10.00;8.00", "12", "2-4 days", t, t),
        ("Merchant A", "s1", "b", "a:b:c", "10.00;8.00", "12", "2-4 days", t, t + dt.timedelta(hours=5)),  # redelivered
        ("Merchant B", "s1", "b", "a", "9,5;n/a", "12.0", "same day", t, t),
        ("Merchant C", "s1", "b", None, "0.00;0.00", "-1", None, t, t),
        ("Merchant D", "s1", "b", "a:b", "5.00", "n/a", "3 gün içinde kargoda", t, t),
        ("Merchant E", "s1", "b", "a:b:c", None, "1", "in 1 days", t, t),  # no price pair: dropped
    ]
    parsed = M.offers_as_doubles(M.parse_offers(spark.createDataFrame(rows, OFFERS))).collect()
    got = sorted(
        (r.merchant_name, r.category_l2, r.last_price, r.discounted_price, r.discount_pct, r.stock, r.shipment_days, r.period)
        for r in parsed
    )
    assert got == [
        ("Merchant A", "b", 10.0, 8.0, 20.0, 12, 2, "2024-03-01_P7"),
        ("Merchant B", None, None, None, 0.0, None, None, "2024-03-01_P7"),
        ("Merchant C", None, 0.0, 0.0, 0.0, -1, None, "2024-03-01_P7"),
        ("Merchant D", "b", 5.0, None, None, None, 3, "2024-03-01_P7"),
    ]


def test_all_merchant_reports_agree_with_focal_reports(spark, medium_dir):
    parsed = marketplace_jobs.parsed_offers(spark, medium_dir)
    index = M.period_price_index(parsed, "Merchant A")
    row = M.merchant_price_gaps_all(parsed).where(F.col("merchant_name") == "Merchant A").first()
    assert row.cells == index.count()
    assert row.sku_count == index.select("sku").distinct().count()
    shares = M.period_stock_share(parsed, "Merchant A")
    srow = M.merchant_stock_share_all(parsed).where(F.col("merchant_name") == "Merchant A").first()
    assert srow.cells == shares.count()
    portfolio = M.stock_position_portfolio(parsed, "Merchant A").collect()
    assert sum(r.sku_count for r in portfolio) == shares.select("sku").distinct().count()
    assert sum(r.cell_count for r in M.price_strategy_distribution(parsed).collect()) == index.count()


def test_results_survive_repartitioning(spark, medium_dir):
    parsed = marketplace_jobs.parsed_offers(spark, medium_dir)
    a = sorted(map(tuple, M.price_position(parsed).collect()))
    b = sorted(map(tuple, M.price_position(parsed.repartition(11, "merchant_name")).collect()))
    assert a == b


def test_approximate_activity_within_five_percent(spark, medium_dir):
    parsed = marketplace_jobs.parsed_offers(spark, medium_dir)
    exact = {r.merchant_name: r for r in M.merchant_activity(parsed).collect()}
    approx = {r.merchant_name: r for r in M.merchant_activity(parsed, approximate=True).collect()}
    assert exact.keys() == approx.keys()
    for name, e in exact.items():
        a = approx[name]
        assert (a.submissions, a.avg_last_price, a.total_stock) == (e.submissions, e.avg_last_price, e.total_stock)
        for col in ("sku_count", "periods_active", "days_active"):
            assert 0 <= a[col] and abs(a[col] - e[col]) <= 0.05 * e[col]


def test_every_merchant_price_position_on_small_rows(spark):
    t = dt.datetime(2024, 3, 2, 10)

    def offer(merchant, sku, pair):
        return (merchant, sku, "b", "a:b:c", pair, "1", "in 2 days", t, t)

    rows = [
        offer("Merchant A", "s1", "10.00;9.00"), offer("Merchant B", "s1", "12.00;12.00"), offer("Merchant C", "s1", "14.00"),
        offer("Merchant A", "s2", "5.00"), offer("Merchant B", "s2", "5.00"),          # a tie: both cheapest
        offer("Merchant A", "s3", "7.00"), offer(None, "s3", "9.00"),                  # one named merchant: not contested
        offer("Merchant A", "s4", "n/a;n/a"), offer("Merchant B", "s4", "3.00"), offer("Merchant D", "s4", "6.00"),
        offer(None, "s5", "1.00"), offer("Merchant A", "s5", "2.00"), offer("Merchant B", "s5", "4.00"),
    ]
    parsed = M.parse_offers(spark.createDataFrame(rows, OFFERS))
    got = [tuple(r) for r in M.merchant_price_position_all(parsed).collect()]
    # A NULL mean price falls through every comparison to above_average, as in the focal report;
    # the unnamed merchant's mean takes part in the SKU's minimum and mean.
    assert got == [
        ("Merchant A", "cheapest", 2, 50.0), ("Merchant A", "above_average", 1, 25.0),
        ("Merchant A", "below_average", 1, 25.0),
        ("Merchant B", "cheapest", 2, 50.0), ("Merchant B", "above_average", 1, 25.0), ("Merchant B", "average", 1, 25.0),
        ("Merchant C", "above_average", 1, 100.0),
        ("Merchant D", "above_average", 1, 100.0),
    ]
    for name in ("Merchant A", "Merchant B", "Merchant C", "Merchant D"):
        focal = sorted(tuple(r) for r in M.price_position(parsed, name).collect())
        assert focal == sorted(r[1:] for r in got if r[0] == name)


def test_every_merchant_price_position_matches_the_focal_report(spark, medium_dir):
    parsed = marketplace_jobs.parsed_offers(spark, medium_dir)
    everyone = [tuple(r) for r in M.merchant_price_position_all(parsed).collect()]
    names = sorted({r[0] for r in everyone})
    assert len(names) > 1
    for name in names:
        focal = sorted(tuple(r) for r in M.price_position(parsed, name).collect())
        assert focal == sorted(r[1:] for r in everyone if r[0] == name), name
