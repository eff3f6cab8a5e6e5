"""Page transitions, customer scores, cohorts by region and every-merchant category gaps, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from retailscope.operators import customers, funnel
from retailscope.operators import marketplace as M
from retailscope.plans import marketplace_jobs, stream_jobs
from retailscope.sources.storage import stream_dir
from retailscope.sources.tables import OFFERS, PAGE_VIEWS

START = dt.datetime(2024, 3, 1, 9)


def test_page_transitions_equal_a_walk_through_each_session(spark):
    rng = random.Random(3)
    views = set()
    for i in range(300):
        page = rng.choice(["Home", "home", "home ", "cart", "others", " ", "", None, " "])
        session = rng.choice(["s1", "s1", "s1", "s2", "s3", None])
        views.add((i % 250, session, page, START + dt.timedelta(minutes=rng.randrange(0, 600, 20))))
    names = PAGE_VIEWS.fieldNames()
    kinds = dict(zip(names, (f.dataType.simpleString() for f in PAGE_VIEWS.fields)))

    def row(event, session, page, at, copy):
        known = {"event_id": event if kinds["event_id"] == "bigint" else str(event), "session_id": session, "page": page, "event_time": at, "loaded_at": at + dt.timedelta(hours=copy)}
        return tuple(known.get(name) for name in names)

    rows = [row(*view, copy) for view in views for copy in range(1 + view[0] % 2)]
    sessions = defaultdict(list)
    for event, session, page, at in views:
        if session and page and page.strip():
            sessions[session].append((at, event, page.lower()))
    moves = Counter()
    for session, steps in sessions.items():
        pages = [page for _, _, page in sorted(steps)]
        moves.update((a, b, session) for a, b in zip(pages, [*pages[1:], None]))
    expected = Counter()
    for (a, b, _), n in moves.items():
        expected[a, b] += n
    found = funnel.page_transitions(spark.createDataFrame(rows, PAGE_VIEWS)).collect()
    assert {(r.from_page, r.to_page): r.view_count for r in found} == expected
    assert {(r.from_page, r.to_page): r.session_count for r in found} == Counter((a, b) for a, b, _ in moves)
    assert sum(r.view_count for r in found if r.to_page is None) == len(sessions)


def test_scores_count_the_customers_that_are_worse(spark):
    rng = random.Random(5)
    rows = [(f"c{i}", rng.choice([0, 3, 3, 40, 2000]), rng.randint(1, 4), rng.choice([None, -12.5, 0.0, 0.01, 999.99, 1000.0, rng.randint(0, 9999) / 1.0])) for i in range(83)]
    table = spark.createDataFrame(rows, "customer_id string, recency_days int, order_count long, net_sales double")
    found = customers.customer_rfm_scores(table.selectExpr("customer_id", "recency_days", "order_count", "cast(net_sales as decimal(32,2)) net_sales"))

    def score(values, own):
        return 1 + 5 * sum(value < own for value in values) // len(values)

    def sales(value):
        return float("-inf") if value is None else value

    expected = {
        name: (score([-r[1] for r in rows], -days), score([r[2] for r in rows], orders), score([sales(r[3]) for r in rows], sales(net)))
        for name, days, orders, net in rows
    }
    assert {r.customer_id: (r.recency_score, r.frequency_score, r.monetary_score) for r in found.collect()} == expected


def test_customers_stay_with_the_region_of_their_first_order(spark):
    rows = [
        ("a", "o1", "East", dt.datetime(2020, 1, 5)), ("a", "o2", "West", dt.datetime(2020, 3, 1)),
        ("b", "o3", None, dt.datetime(2020, 1, 9)), ("b", "o3", "East", dt.datetime(2020, 1, 9)),
        ("c", "o4", None, dt.datetime(2020, 1, 9)), (None, "o5", "East", dt.datetime(2020, 1, 1)),
    ]
    fact = spark.createDataFrame(rows, "customer_id string, order_id string, region string, updated_at timestamp_ntz")
    fact = fact.selectExpr("*", "trunc(to_date(updated_at), 'MM') AS year_month")
    found = {(r.region, r.months_later, r.cohort_size, r.active_customers, r.retention_pct) for r in customers.cohort_retention_by_region(fact).collect()}
    assert found == {("East", 0, 2, 2, 100.0), ("East", 2, 2, 1, 50.0), (None, 0, 1, 1, 100.0)}


def _offers(spark, *prices):
    rows = [(merchant, sku, "b", "a:b:c", pair, "1", "in 2 days", START, START) for merchant, sku, pair in prices]
    return M.parse_offers(spark.createDataFrame(rows, OFFERS))


def test_a_cent_makes_a_price_cheaper_and_a_tie_does_not(spark):
    parsed = _offers(
        spark, ("A", "s1", "9999999.99"), ("B", "s1", "10000000.00"),
        ("A", "s2", "28.56"), ("B", "s2", "29.67"), ("C", "s2", "27.45"),
    )
    assert {r.merchant_name: r.cheaper_cells for r in M.merchant_price_gaps_all(parsed).collect()} == {"A": 1, "B": 0, "C": 1}


def test_discounts_change_the_position(spark):
    parsed = _offers(
        spark, ("Merchant A", "s1", "10.00;5.00"), ("B", "s1", "8.00;8.00"), (None, "s1", "9.00;7.00"),
        ("Merchant A", "s2", "1.00;1.00"), (None, "s2", "2.00;2.00"),
    )
    rows = M.discounted_price_competition(parsed).collect()
    assert [(r.sku, r.merchant_count, r.focal_discounted_price, r.min_discounted_price, r.focal_discount_pct) for r in rows] == [("s1", 2, 5.0, 5.0, 50.0)]
    assert (rows[0].list_position, rows[0].discounted_position) == ("above_average", "cheapest")


def test_category_gaps_of_all_merchants_hold_the_focal_report(spark, medium_dir):
    parsed = marketplace_jobs.parsed_offers(spark, medium_dir)
    every = M.merchant_category_price_gaps_all(parsed).where("merchant_name = 'Merchant A' AND sku_count >= 5").drop("merchant_name").collect()
    assert {tuple(r) for r in M.category_price_gaps(parsed, k=1000).collect()} == {tuple(r) for r in every}


def test_a_stream_returns_to_its_folder_and_reads_only_new_files(spark, small_dir):
    first = stream_jobs.page_views_dedup_stream(spark, small_dir).count()
    assert stream_dir(spark, "page_views_dedup_stream", small_dir) == stream_dir(spark.newSession(), "page_views_dedup_stream", small_dir + "/")
    assert stream_jobs.page_views_dedup_stream(spark.newSession(), small_dir).count() == first
