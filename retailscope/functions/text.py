"""Text formatting helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailscope.functions.numbers import dround


def percent_text(value) -> Column:
    """A share as dashboard text: 2 decimals, no trailing zeros, then ``%``.

    ``33.333`` -> ``'33.33%'``, ``50.0`` -> ``'50%'``, ``12.5`` -> ``'12.5%'``.
    NULL stays NULL.
    """
    v = F.col(value) if isinstance(value, str) else value
    fixed = F.format_number(dround(v, 2), 2)
    fixed = F.replace(fixed, F.lit(","), F.lit(""))
    trimmed = F.regexp_replace(F.regexp_replace(fixed, r"0+$", ""), r"\.$", "")
    trimmed = F.when(trimmed == "-0", F.lit("0")).otherwise(trimmed)
    return F.when(v.isNotNull(), F.concat(trimmed, F.lit("%")))
