"""Pairs of SKUs and times as the cheapest seller, against plain-Python versions on random rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from retailscope.operators.baskets import skus_bought_together
from retailscope.operators.price_leadership import cheapest_seller_time

START = dt.datetime(2024, 3, 30, 20)


def test_pairs_equal_a_count_over_all_orders(spark):
    rng = random.Random(5)
    lines = [(f"o{rng.randrange(60)}", rng.choice(["a", "b", "B", "c", "d", "e", None])) for _ in range(260)] + [(None, "a")]
    orders = defaultdict(set)
    for order, sku in lines:
        if order:
            orders[order].add(sku)
    single = Counter(s for skus in orders.values() for s in skus)
    both = Counter(p for skus in orders.values() for p in combinations(sorted(s for s in skus if s), 2))
    found = {(r.sku_a, r.sku_b): r for r in skus_bought_together(spark.createDataFrame(lines, "order_id string, sku string"), 12).collect()}
    assert {pair: r.order_count for pair, r in found.items()} == {pair: n for pair, n in both.items() if n >= 12}
    for (a, b), r in found.items():
        n = both[a, b]
        assert tuple(r)[3:] == pytest.approx((100 * n / len(orders), 100 * n / single[a], 100 * n / single[b], n * len(orders) / single[a] / single[b]))


def _minute_by_minute(offers):
    """Contested and cheapest minutes by merchant and SKU, from the prices that hold in each minute."""
    usable = [o for o in offers if o[0] is not None and o[2] is not None and o[2] > 0]
    end = max(at for *_, at in usable)
    contested, cheapest = Counter(), Counter()
    for sku in {o[1] for o in usable}:
        changes = defaultdict(list)
        for merchant, _, price, at in (o for o in usable if o[1] == sku):
            changes[at].append((merchant, price))
        prices, now = {}, START
        while now < end:
            at_once = defaultdict(list)
            for merchant, price in changes[now]:
                at_once[merchant].append(price)
            prices.update({m: min(p) for m, p in at_once.items()})
            if len(prices) >= 2:
                for merchant, price in prices.items():
                    contested[merchant, sku] += 1
                    cheapest[merchant, sku] += price == min(prices.values())
            now += dt.timedelta(minutes=1)
    return contested, cheapest


def test_cheapest_time_equals_a_minute_by_minute_walk(spark):
    rng = random.Random(8)
    offers = [
        (rng.choice(["m1", "m2", "m3", None]), rng.choice(["s1", "s1", "s2", None]), rng.choice([5.0, 5.0, 6.5, 7.0, 0.0, None]),
         START + dt.timedelta(minutes=rng.choice([0, 7, 1700, 3100]) + rng.randrange(0, 400, 5)))
        for _ in range(150)
    ] + [("alone", "s9", 1.0, START)]
    contested, cheapest = _minute_by_minute(offers)
    expected = {}
    for merchant in {m for m, _ in contested}:
        hours = [sum(n for (m, _), n in times.items() if m == merchant) / 60 for times in (contested, cheapest)]
        expected[merchant] = (sum(m == merchant for m, _ in contested), *hours, 100 * hours[1] / hours[0])
    schema = "merchant_name string, sku string, last_price double, offered_at timestamp_ntz"
    found = {r.merchant_name: tuple(r)[1:] for r in cheapest_seller_time(spark.createDataFrame(offers, schema)).collect()}
    assert found.keys() == expected.keys() and "alone" not in found
    for merchant, row in expected.items():
        assert found[merchant] == pytest.approx(row)


def test_no_offers_give_no_rows(spark):
    schema = "merchant_name string, sku string, last_price double, offered_at timestamp_ntz"
    assert cheapest_seller_time(spark.createDataFrame([], schema)).collect() == []
