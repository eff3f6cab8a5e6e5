"""Join helpers with a checked broadcast.

A side is broadcast only when its size is proven small: the optimizer's size
estimate of its plan (for a file scan, the bytes on storage; a filter,
projection or ``distinct`` above it can only shrink it) must be under a bound.
Otherwise the join is left to the planner, where adaptive execution may still
broadcast it once the real size is known, or split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated plan size, in bytes, that is broadcast without asking.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df``'s plan, or None if unavailable."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``broadcast(df)`` when its estimated size is under ``limit_bytes``, else ``df``."""
    size = estimated_bytes(df)
    if size is not None and size <= limit_bytes:
        return F.broadcast(df)
    return df
