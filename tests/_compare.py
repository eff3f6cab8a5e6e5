"""Comparison of a Spark result with DuckDB rows, in any order or in the same one."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple(
        (0, "") if v is None else (1, f"{v:.6g}") if isinstance(v, float) else (1, str(v))
        for v in row
    )


def assert_same_rows(spark_rows, duck_rows, tolerance: float = 1e-9, ordered: bool = False) -> None:
    ours, theirs = ([tuple(_norm(v) for v in r) for r in rows] for rows in (spark_rows, duck_rows))
    if not ordered:
        ours, theirs = sorted(ours, key=_key), sorted(theirs, key=_key)
    assert len(ours) == len(theirs), f"row count {len(ours)} != {len(theirs)}"
    for a, b in zip(ours, theirs):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=tolerance), (a, b)
            else:
                assert x == y, (a, b)
