"""Parts of the data-quality checks: quarantined rows carry the check they fail and the number of rows they stand for."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def failed_checks(counts: dict[str, Column]) -> Column:
    """An array of ``check`` and ``row_count`` for a row, from a condition or a number for each check; NULL counts as none."""
    found = [
        F.struct(F.lit(name).alias("check"), F.coalesce(count.cast("bigint"), F.lit(0).cast("bigint")).alias("row_count"))
        for name, count in counts.items()
    ]
    return F.filter(F.array(*found), lambda c: c["row_count"] > 0)


def later_copies(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The stored rows beyond the first of each key, whole; equal ones are one row with their ``row_count``.

    The first row of a key is the smallest by the columns outside the key, in
    their order. Copies are counted before each shuffle and never expanded,
    so a row may be stored any number of times.
    """
    others = [c for c in rows.columns if c not in keys]
    stored = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("row_count"))
    if not others:
        return stored.withColumn("row_count", F.col("row_count") - 1).where(F.col("row_count") > 0)
    repeated = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.count(F.lit(1)).alias("_copies"), F.min(F.struct(*others)).alias("_first")
    ).where(F.col("_copies") > 1)
    same_key = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    is_first = F.struct(*others).eqNullSafe(F.col("_first")).cast("int")
    return (
        stored.join(repeated, same_key)
        .select(*rows.columns, (F.col("row_count") - is_first).alias("row_count"))
        .where(F.col("row_count") > 0)
    )


def check_counts(quarantine: DataFrame, checks: Iterable[str]) -> DataFrame:
    """One row per check, every check present, with the number of rows that fail it."""
    names = list(checks)
    counts = quarantine.agg(*[F.sum(F.when(F.col("check") == n, F.col("row_count"))).alias(f"c{i}") for i, n in enumerate(names)])
    rows = F.array(*[
        F.struct(F.lit(n).alias("check"), F.coalesce(f"c{i}", F.lit(0)).cast("bigint").alias("row_count"), F.lit(i).alias("ord"))
        for i, n in enumerate(names)
    ])
    return counts.select(F.inline(rows)).orderBy("ord").select("check", "row_count")
