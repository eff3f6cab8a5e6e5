"""Calendar helpers on zone-free dates and timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(ts)), "MM")


def month_boundaries(later, earlier) -> Column:
    """Calendar month boundaries crossed from ``earlier`` to ``later``.

    31 January to 1 March is 2: only the year and month count, not the day.
    """
    a, b = _col(later), _col(earlier)
    return (F.lit(12) * (F.year(a) - F.year(b)) + F.month(a) - F.month(b)).cast("int")


def hour_floor(ts) -> Column:
    """A zone-free timestamp truncated to the hour."""
    t = _col(ts)
    return F.to_date(t).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(t))


def day_floor(ts) -> Column:
    """A zone-free timestamp truncated to the day."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def within(df: DataFrame, column: str, first: str | None, last: str | None) -> DataFrame:
    """Rows whose date or time lies from ``first`` to ``last``, both included; None leaves that side open."""
    if first is not None:
        df = df.where(F.col(column) >= F.lit(first).cast(df.schema[column].dataType))
    if last is not None:
        df = df.where(F.col(column) <= F.lit(last).cast(df.schema[column].dataType))
    return df
