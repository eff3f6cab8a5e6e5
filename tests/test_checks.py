"""Repeated and redelivered rows in the quarantines, on small rows with hand-computed results."""

from __future__ import annotations

import datetime as dt
import json

from retailscope.operators import funnel
from retailscope.operators import marketplace as M
from retailscope.operators.checks import check_counts, later_copies

NOON = dt.datetime(2024, 3, 1, 12)
FIVE_PAST = NOON + dt.timedelta(minutes=5)
TEN_PAST = NOON + dt.timedelta(minutes=10)


def test_only_copies_beyond_the_first_are_kept_whole(spark):
    rows = spark.createDataFrame([(1, 5), (1, 3), (1, 3), (1, None), (2, 1), (None, 7), (None, 7)], "k int, v int")
    assert sorted(map(str, (tuple(r) for r in later_copies(rows, ["k"]).collect()))) == ["(1, 3, 2)", "(1, 5, 1)", "(None, 7, 1)"]
    assert sorted(map(str, (tuple(r) for r in later_copies(rows, ["k", "v"]).collect()))) == ["(1, 3, 1)", "(None, 7, 1)"]


def test_a_row_stored_ten_million_times_is_counted_not_expanded(spark):
    rows = spark.range(10_000_000).selectExpr("'same' AS line")
    assert [tuple(r) for r in later_copies(rows, ["line"]).collect()] == [("same", 9_999_999)]


def test_redelivered_views_and_offers_keep_all_their_columns(spark):
    columns = "event_id bigint, anonymous_id string, session_id string, member_id string, channel string, page string, event_time timestamp_ntz, loaded_at timestamp_ntz"
    views = spark.createDataFrame([(1, "a", "s", "m", "app", "home", NOON, at) for at in (TEN_PAST, NOON, FIVE_PAST, FIVE_PAST)], columns)
    found = funnel.page_view_quarantine(views)
    records = {json.loads(r.record)["loaded_at"][11:16]: (json.loads(r.record)["page"], r.row_count) for r in found.collect()}
    assert records == {"12:05": ("home", 2), "12:10": ("home", 1)}
    assert {r.check: r.row_count for r in check_counts(found, funnel.PAGE_VIEW_CHECKS).collect() if r.row_count} == {"redelivered_view": 3}

    columns = "merchant_name string, sku string, brand string, category_path string, price_pair string, stock_raw string, shipment_raw string, offered_at timestamp_ntz, loaded_at timestamp_ntz"
    offers = spark.createDataFrame([("m", None, "b", "x:y:z", "2;1", "4", "3 days", NOON, at) for at in (NOON, FIVE_PAST, TEN_PAST)], columns)
    found = M.offer_quarantine(offers).collect()
    assert sorted((r.check, r.row_count, json.loads(r.record)["loaded_at"][11:16]) for r in found) == [("redelivered_row", 1, "12:05"), ("redelivered_row", 1, "12:10")]
