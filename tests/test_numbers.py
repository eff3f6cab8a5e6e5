"""Rounding of doubles: exact halves go away from zero, in agreement with the reference SQL's rule."""

from __future__ import annotations

import random

import duckdb

from retailscope.functions.numbers import dround


def test_halves_round_away_from_zero(spark):
    values = [530.79 / 6, 32.41 / 2, 2.675, -2.675, -0.001, 0.004999, 1e9 + 0.125, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(dround("x", 2)).collect()]
    assert got == [88.47, 16.21, 2.68, -2.68, 0.0, 0.0, 1000000000.13, None]
    assert str(got[4]) == "0.0"  # no negative zero


def test_rounding_matches_duckdb_on_random_means(spark):
    rng = random.Random(7)
    # Means of a few cent amounts, where exact halves are common.
    values = []
    for _ in range(20_000):
        n = rng.randint(1, 8)
        values.append(sum(rng.randint(-50_000, 500_000) for _ in range(n)) / 100 / n)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    ours = {r[0]: (r[1], r[2]) for r in df.select("i", dround("x", 2), dround("x", 3)).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INTEGER, x DOUBLE)")
    con.executemany("INSERT INTO t VALUES (?, ?)", list(enumerate(values)))
    theirs = {
        i: (a, b) for i, a, b in con.execute(
            "SELECT i, round(x::DECIMAL(38,9), 2)::DOUBLE, round(x::DECIMAL(38,9), 3)::DOUBLE FROM t"
        ).fetchall()
    }
    assert ours == theirs
