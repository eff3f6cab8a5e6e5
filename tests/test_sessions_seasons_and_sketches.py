"""Rebuilt sessions, page effects, unusual months, sketches and intervals, against plain Python on made-up rows."""

import datetime
import math
import random
import time
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailscope.operators import experiments, journeys, repurchases, seasons, summaries, visits
from retailscope.plans import sales_jobs
from retailscope.sources.tables import PAGE_VIEWS

START = datetime.datetime(2024, 2, 28, 20)


@pytest.fixture(scope="module")
def views(spark):
    """Visits over several days with lost session ids, equal times and redelivered views."""
    rng = random.Random(8)
    rows, at = [], START
    for k in range(1200):
        at += datetime.timedelta(minutes=rng.choice([0, 1, 4, 9, 29]))
        rows.append((k, rng.choice(["v1", "v2", "v2", "v3", None]), rng.choice([None, None, f"s{k // 7}", f"s{k // 5}"]), None, "web", rng.choice(["home", "Home", "a", "b", "c", "a", " ", None]), at, at))
    rows += [(*row[:7], row[7] + datetime.timedelta(hours=2)) for row in rows[::9]]
    return rows, spark.createDataFrame(rows, PAGE_VIEWS).repartition(5)


def test_lost_session_ids_are_filled_in(views):
    rows, df = views
    unique, want = {row[:7] for row in rows}, set()
    by_visitor = defaultdict(list)
    for row in unique:
        by_visitor[row[1]].append(row)
    for visitor, own in by_visitor.items():
        times, start = sorted({row[6] for row in own}), {}
        for before, at in zip([None, *times], times):
            start[at] = at if before is None or at - before > datetime.timedelta(minutes=30) else start[before]
        for row in own:
            same = [x for x in own if start[x[6]] == start[row[6]] and x[2]]
            until, after = [x for x in same if x[6] <= row[6]], [x for x in same if x[6] > row[6]]
            found = row[2]
            if found is None and visitor is not None:
                micros = (start[row[6]] - datetime.datetime(1970, 1, 1)) // datetime.timedelta(microseconds=1)
                found = min(until, key=lambda x: (-(x[6] - START).total_seconds(), x[2]))[2] if until else min(after, key=lambda x: (x[6], x[2]))[2] if after else f"{visitor}_{micros}"
            want.add((*row[:2], found, *row[3:7], row[2] is None and found is not None))
    got = visits.rebuild_sessions(df).collect()
    assert len(got) == len(unique) and set(map(tuple, got)) == want


def test_effect_of_each_page(views):
    rows, df = views
    sessions = defaultdict(list)
    for row in {row[:7] for row in rows}:
        if row[2] and row[5] and row[5].strip():
            sessions[row[2]].append((row[6], row[0], row[5].lower()))
    paths = [[page for *_, page in sorted(own)] for own in sessions.values()]
    paths = [path[: path.index("home") + 1] if "home" in path else [*path, None] for path in paths]
    moves = defaultdict(lambda: defaultdict(int))
    for path in paths:
        for here, there in zip(["start", *path], path):
            moves[here][there] += 1

    def chance(without):
        reach = defaultdict(float, home=1.0)
        for _ in range(3000):
            for page in moves:
                reach[page] = sum(n * reach[to] for to, n in moves[page].items() if to not in (None, without)) / sum(moves[page].values())
        return 100 * reach["start"]

    got = {row.page: row for row in journeys.step_effect(df).collect()}
    assert set(got) == {page for path in paths for page in path} - {"home", None}
    for page, row in got.items():
        assert row.session_count == sum(page in path for path in paths)
        assert row.home_pct == pytest.approx(100 * sum("home" in path for path in paths) / len(paths)) == pytest.approx(chance("-"))
        assert row.home_pct_without == pytest.approx(chance(page))
        assert row.lost_sessions == pytest.approx((row.home_pct - row.home_pct_without) / 100 * len(paths), abs=0.006)


def test_months_far_from_trend_and_season(spark):
    rows = []
    for k in range(36):
        month = datetime.date(2017 + k // 12, k % 12 + 1, 1)
        sales = 1000.0 + 10 * k + 300 * (k % 12 == 11)
        rows += [("steady", month, sales), ("jump", month, sales + 5000 * (k == 20)), (None, month, None if k % 5 else 7.0)]
    rows = [row for row in rows if row[:2] != ("jump", datetime.date(2017, 3, 1))]  # a month without sales counts as 0
    found = seasons.unusual_months(spark.createDataFrame(rows, "category string, year_month date, net_sales double")).collect()
    assert len(found) == 108
    steady = [r for r in found if r.category == "steady"]
    assert all(r.net_sales == r.expected_sales and r.typical_gap == 0 and not r.unusual for r in steady)
    assert datetime.date(2018, 9, 1) in {r.year_month for r in found if r.category == "jump" and r.unusual}
    assert [r.net_sales for r in found if r.category == "jump" and r.year_month == datetime.date(2017, 3, 1)] == [0]


def test_customer_sketches_answer_any_months(spark):
    rng = random.Random(1)
    rows = [(c, datetime.date(2019, m, 1), f"c{rng.randint(a, b)}") for c, a, b in (("x", 0, 30000), ("y", 20000, 50000), ("z", 90000, 90005)) for m in (1, 2, 3) for _ in range(15000)]
    sketches = summaries.customer_sketches(spark.createDataFrame(rows, "category string, year_month date, customer_id string"))
    for months in ((1, 2, 3), (2,)):
        own = defaultdict(set)
        for category, month, customer in rows:
            if month.month in months:
                own[category].add(customer)
        found = summaries.customer_overlap(sketches.where(f"month(year_month) IN {(*months, 0)}")).collect()
        assert {(r.category_a, r.category_b) for r in found} == {("x", "y"), ("x", "z"), ("y", "z")}
        for r in found:
            a, b = own[r.category_a], own[r.category_b]
            assert abs(r.customers_a - len(a)) <= 0.05 * len(a) and abs(r.customers_b - len(b)) <= 0.05 * len(b)
            assert abs(r.shared_customers - len(a & b)) <= 0.05 * len(a | b)


def test_price_sketches_answer_any_days(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["p", "q", None]), datetime.datetime(2024, 3, rng.randint(1, 5)), rng.choice([round(rng.lognormvariate(3, 1), 2), 9.99, None])) for _ in range(20000)]
    found = summaries.price_quantiles(summaries.price_sketches(spark.createDataFrame(rows, "category_l1 string, day_bucket timestamp_ntz, last_price double")).where("day(day_bucket) > 2"))
    for row in found.collect():
        prices = np.array([p for c, day, p in rows if c == row.category_l1 and day.day > 2 and p is not None])
        assert row.offer_count == len(prices) and row.low_price <= row.median_price <= row.high_price
        for q, price in ((0.05, row.low_price), (0.5, row.median_price), (0.95, row.high_price)):
            assert price in prices and (prices < price).mean() <= q + 0.02 and (prices <= price).mean() >= q - 0.02


def test_interval_of_the_experiment(spark):
    kind = "arm string, total_users long, completed_users long"
    row = experiments.completion_interval(spark.createDataFrame([("control", 900, 300), ("variant", 400, 180)], kind)).first()
    s = 100 * math.sqrt(1 / 3 * 2 / 3 / 900 + 0.45 * 0.55 / 400)
    assert row.diff_points == pytest.approx(45 - 100 / 3)
    assert abs(row.low_points - (row.diff_points - 1.96 * s)) < 0.1 * s > abs(row.high_points - (row.diff_points + 1.96 * s))
    assert tuple(experiments.completion_interval(spark.createDataFrame([("control", 900, 300)], kind)).first()) == (None, None, None)


def test_forecast_of_repeat_orders(spark, medium_dir):
    rows = sales_jobs.repurchase_forecast(spark, medium_dir).toPandas()
    orders = repurchases.customer_orders(sales_jobs.sales_fact_table(spark, medium_dir)).toPandas()
    latest = orders.ordered_at.max()
    cutoff = latest - datetime.timedelta(days=90)
    last = orders[orders.ordered_at <= cutoff].groupby("customer_id").ordered_at.max()
    assert set(rows.customer_id) == set(last.index)
    assert (rows.bought == rows.customer_id.isin(orders[orders.ordered_at > cutoff].customer_id)).all()

    def ranked_right(score):
        ranks = score.rank()
        n, m = rows.bought.sum(), (~rows.bought).sum()
        return (ranks[rows.bought].sum() - n * (n + 1) / 2) / (n * m)

    assert ranked_right(rows.probability) >= ranked_right(rows.customer_id.map(last).astype("int64")) - 0.02
    assert abs(rows.probability.mean() - rows.bought.mean()) < 0.15 and rows.probability.between(0, 1).all()
    early = repurchases.customer_orders(sales_jobs.sales_fact_table(spark, medium_dir).where(F.col("updated_at") <= F.lit(cutoff)))
    again = repurchases.forecast(early, cutoff).toPandas().set_index("customer_id").probability
    assert (rows.set_index("customer_id").probability - again).abs().max() < 1e-12


def test_last_orders_up_to_several_times(spark):
    day = [datetime.datetime(2020, 1, d) for d in range(1, 6)]
    orders = spark.createDataFrame([("a", day[0]), ("a", day[2]), ("a", day[4]), ("b", day[3]), ("c", None)], "customer_id string, ordered_at timestamp_ntz")
    found = {row.customer_id: (row.late, row.early) for row in repurchases.last_orders(orders, late=day[3], early=day[2]).collect()}
    assert found == {"a": (day[2], day[2]), "b": (day[3], None), "c": (None, None)}


def test_a_visit_may_have_very_many_views(spark):
    """One robot's visit goes on for days; its only session id comes in the middle."""
    n, start = 300_000, "timestamp_ntz'2024-03-01 00:00:00'"
    df = spark.range(n).selectExpr(
        "id AS event_id", "'robot' AS anonymous_id", f"if(id = {n // 2}, 's', null) AS session_id", "cast(null AS string) AS member_id", "'web' AS channel",
        "'home' AS page", f"{start} + make_dt_interval(0, 0, 0, id) AS event_time", f"{start} AS loaded_at",
    )
    begun = time.monotonic()
    assert visits.rebuild_sessions(df).groupBy("session_id").count().collect() == [("s", n)]
    assert time.monotonic() - begun < 60


def test_only_visitors_with_lost_ids_are_put_in_order(spark):
    """Of 10,000 visitors only the first lacks an id; a few others may share its hash."""
    df = spark.range(30_000).selectExpr("concat('v', id % 10000) AS anonymous_id", "timestamp_ntz'2024-03-01 00:00:00' AS event_time", "if(id = 0, null, concat('s', id)) AS session_id")
    kept = [row.anonymous_id for row in visits.views_to_order(df).collect()]
    assert kept.count("v0") == 3 and len(kept) < 30
