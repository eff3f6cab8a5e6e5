"""Funnel numbering and paths, including the split path for hot sessions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from retailscope.operators import funnel as FN
from retailscope.sources.tables import PAGE_VIEWS


def _views(spark, rows):
    return spark.createDataFrame(rows, PAGE_VIEWS)


def _brute_force_sequences(rows):
    """event_id -> sequence, computed in plain Python from the test rows."""
    first = {}
    for r in sorted(rows, key=lambda r: (r[7], str(r))):
        first.setdefault(r[0], r)
    kept = [r for r in first.values() if (r[5] or "").lower() in FN.PAGE_STEPS and r[5] is not None]
    by_session = {}
    for r in kept:
        by_session.setdefault(r[2], []).append(r)
    out = {}
    for items in by_session.values():
        for i, r in enumerate(sorted(items, key=lambda r: (r[6], r[0])), start=1):
            out[r[0]] = i
    return out


def _random_rows(n, sessions, seed=3):
    rng = random.Random(seed)
    pages = ["home", "Home", " home", "onboarding", "ONBOARDING", "select ilce", "selectmahalle", "cart", "", None]
    base = dt.datetime(2024, 2, 1)
    rows = []
    for i in range(n):
        t = base + dt.timedelta(seconds=rng.randrange(0, 3 * 3600))
        session = rng.choice(sessions)
        row = (i, f"v{rng.randrange(5)}", session, rng.choice([None, "", "u_1"]), rng.choice(["ios", "web"]),
               rng.choice(pages), t, t + dt.timedelta(seconds=5))
        rows.append(row)
        if rng.random() < 0.1:  # a redelivered copy, arriving later
            rows.append(row[:7] + (t + dt.timedelta(hours=2),))
    return rows


def test_sequences_match_brute_force_with_hot_sessions(spark):
    rows = _random_rows(600, ["s1", "s2", None, "s3"])
    views = _views(spark, rows)
    expected = _brute_force_sequences(rows)
    for threshold in (FN.HOT_SESSION_EVENTS, 20):  # 20 makes every session take the split path
        got = {r.event_id: r.event_sequence for r in FN.funnel_events(views, hot_session_events=threshold, bucket_seconds=600).collect()}
        assert got == expected


def test_hot_group_paths_equal_plain_paths(spark):
    rows = _random_rows(400, ["s1", None])
    events = FN.funnel_events(_views(spark, rows))
    plain = {tuple(r[:4]): r.path for r in FN.session_paths(events).collect()}
    split = {tuple(r[:4]): r.path for r in FN.session_paths(events, hot_group_events=5, bucket_steps=7).collect()}
    assert plain == split


def test_untrimmed_page_is_dropped_and_repeats_kept(spark):
    t = dt.datetime(2024, 2, 1, 10)
    rows = [
        (1, "v1", "s", None, "ios", "home", t, t),
        (2, "v1", "s", None, "ios", " home", t + dt.timedelta(seconds=1), t),
        (3, "v1", "s", None, "ios", "HOME", t + dt.timedelta(seconds=2), t),
    ]
    events = FN.funnel_events(_views(spark, rows))
    paths = FN.classify_paths(FN.session_paths(events)).collect()
    assert [(p.path, p.journey) for p in paths] == [("home -> home", "OTHER")]


def test_member_shares_null_without_members(spark):
    t = dt.datetime(2024, 2, 1, 10)
    rows = [(1, "v1", "s1", "", "ios", "home", t, t), (2, "v2", "s2", None, "web", "onboarding", t, t)]
    paths = FN.classify_paths(FN.session_paths(FN.funnel_events(_views(spark, rows))))
    dist = FN.funnel_distribution(paths).collect()
    assert {r.journey: (r.session_pct, r.user_pct, r.member_pct) for r in dist} == {
        "Start > Home": (50.0, 50.0, None),
        "Start > Onboarding > Exit": (50.0, 50.0, None),
    }
    text = FN.funnel_distribution_text(FN.funnel_distribution(paths)).collect()
    assert text[0].session_pct == "50%" and text[0].member_pct is None


def test_distribution_survives_repartitioning(spark):
    rows = _random_rows(500, [f"s{i}" for i in range(40)] + [None])
    views = _views(spark, rows)
    a = FN.funnel_distribution(FN.classify_paths(FN.session_paths(FN.funnel_events(views)))).collect()
    b = FN.funnel_distribution(FN.classify_paths(FN.session_paths(FN.funnel_events(views.repartition(13))))).collect()
    assert a == b
    assert abs(sum(r.session_pct for r in a) - 100) < 0.05
    assert F is not None


def test_step_conversion_on_small_events(spark):
    t = dt.datetime(2024, 2, 10, 12)

    def ev(i, session, channel, step, seq):
        return (i, "v1", session, None, channel, step, t + dt.timedelta(seconds=seq), seq)

    rows = [
        ev(1, "s1", "ios", "onboarding", 1), ev(2, "s1", "ios", "home", 2),
        ev(3, "s2", "ios", "home", 1), ev(4, "s2", "ios", "onboarding", 2),             # home only before onboarding
        ev(5, "s3", "ios", "onboarding", 1), ev(6, "s3", "ios", "address_selection", 2),
        ev(7, "s3", "ios", "onboarding", 3), ev(8, "s3", "ios", "home", 4),
        ev(9, "s4", "web", "home", 1),                                                  # never onboarded
        ev(10, None, "web", "onboarding", 1), ev(11, None, "web", "home", 2),           # the NULL session is one session
        ev(12, "s5", None, "onboarding", 1),                                            # a NULL channel is a channel
        ev(13, "s6", "ios", "onboarding", 1), ev(14, "s6", "web", "home", 2),           # counted per channel
    ]
    schema = "event_id bigint, anonymous_id string, session_id string, member_id string, channel string, " \
             "step string, event_time timestamp_ntz, event_sequence int"
    got = [tuple(r) for r in FN.step_conversion(spark.createDataFrame(rows, schema)).collect()]
    assert got == [
        ("ios", "address_selection", 4, 1, 25.0), ("ios", "home", 4, 2, 50.0), ("ios", "onboarding", 4, 1, 25.0),
        ("web", "address_selection", 1, 0, 0.0), ("web", "home", 1, 1, 100.0), ("web", "onboarding", 1, 0, 0.0),
        (None, "address_selection", 1, 0, 0.0), (None, "home", 1, 0, 0.0), (None, "onboarding", 1, 0, 0.0),
    ]
