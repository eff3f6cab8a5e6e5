"""Experiment readout against a plain-Python computation over the same page views."""

from __future__ import annotations

import math

from retailscope.functions.fingerprint import fingerprint64_values
from retailscope.operators import experiments as X
from retailscope.sources.tables import read_table


def _brute_force(rows):
    exposed, completed = {}, {}
    for visitor, page in rows:
        if visitor is None:
            continue
        exposed[visitor] = exposed.get(visitor, False) or page == "onboarding"
        completed[visitor] = completed.get(visitor, False) or page == "home"
    visitors = [v for v, e in exposed.items() if e]
    hashes = fingerprint64_values(visitors).tolist()
    arms = {}
    for v, h in zip(visitors, hashes):
        arm = "control" if h % 2 == 0 else "variant"
        n, x = arms.get(arm, (0, 0))
        arms[arm] = (n + 1, x + (1 if completed[v] else 0))
    return arms


def test_readout_and_test_match_brute_force(spark, medium_dir):
    views = read_table(spark, medium_dir, "page_views")
    arms = _brute_force([(r.anonymous_id, r.page) for r in views.select("anonymous_id", "page").collect()])
    readout = X.ab_completion(views)
    got = {r.arm: (r.total_users, r.completed_users, r.completion_pct) for r in readout.collect()}
    assert got == {a: (n, x, round(x * 100 / n, 2)) for a, (n, x) in arms.items()}

    (nc, xc), (nv, xv) = arms["control"], arms["variant"]
    pc, pv, p = xc / nc, xv / nv, (xc + xv) / (nc + nv)
    z = (pv - pc) / math.sqrt(p * (1 - p) * (1 / nc + 1 / nv))
    p_value = math.erfc(abs(z) / math.sqrt(2))
    result = X.ab_significance(readout).first()
    assert result.control_pct == round(pc * 100, 2) and result.variant_pct == round(pv * 100, 2)
    assert math.isclose(result.z_score, round(z, 4), abs_tol=1e-4)
    assert math.isclose(result.p_value, round(p_value, 4), abs_tol=1e-4)
    assert result.significant == (p_value < 0.05)


def test_empty_arm_gives_no_test(spark):
    readout = spark.createDataFrame([("control", 10, 4, 40.0)], "arm string, total_users bigint, completed_users bigint, completion_pct double")
    row = X.ab_significance(readout).first()
    assert row.control_pct == 40.0 and row.variant_pct is None
    assert row.z_score is None and row.p_value is None and row.significant is None
    assert X.experiment_decision(X.ab_significance(readout)).first().decision == X.KEEP_TESTING


def test_channel_readout_equals_the_readout_of_each_channel_alone(spark, medium_dir):
    from pyspark.sql import functions as F

    views = read_table(spark, medium_dir, "page_views")
    by_channel = X.ab_significance(X.ab_completion(views, by=("channel",)), by=("channel",)).collect()
    exposed = views.where(F.col("anonymous_id").isNotNull() & (F.col("page") == "onboarding"))
    channels = [r.channel for r in exposed.select("channel").distinct().collect()]
    # One row per channel with an exposed visitor; a channel without one has nothing to test.
    assert sorted(map(str, channels)) == sorted(str(r.channel) for r in by_channel)
    for row in by_channel:
        alone = views.where(F.col("channel").eqNullSafe(row.channel))
        expected = X.ab_significance(X.ab_completion(alone)).first()
        assert tuple(row)[1:] == tuple(expected), row.channel
