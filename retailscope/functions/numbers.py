"""Number parsing and arithmetic as JVM-side column expressions.

Amounts are parsed to decimals and summed exactly; only results are turned
into doubles. Every helper returns a ``Column`` so that whole-stage codegen
keeps the work in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A whole number with optional sign.
PLAIN_INTEGER = r"\A[+-]?[0-9]+\z"

# Unrounded amounts: 20 whole digits and 18 decimals.
PARSE_TYPE = DecimalType(38, 18)
# Money after rounding to cents.
MONEY = DecimalType(38, 2)
# Prices keep twelve decimals, more than any feed writes.
PRICE = DecimalType(38, 12)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def comma_to_point(text) -> Column:
    """Decimal comma to decimal point (``'1234,56'`` -> ``'1234.56'``)."""
    return F.replace(_col(text), F.lit(","), F.lit("."))


def is_plain_decimal(text) -> Column:
    """True when the text is a plain decimal number; NULL for NULL text."""
    return _col(text).rlike(PLAIN_DECIMAL)


def is_negative(text) -> Column:
    """True for a plain decimal number below 0, of any length; NULL for NULL text."""
    return is_plain_decimal(text) & _col(text).rlike("^-.*[1-9]")


def is_positive(text) -> Column:
    """True for a plain decimal number above 0, of any length; NULL for NULL text."""
    return is_plain_decimal(text) & _col(text).rlike("^[^-]*[1-9]")


def parse_decimal(text, dtype: DecimalType = PARSE_TYPE) -> Column:
    """A plain decimal number as a decimal, rounded to its scale, NULL for anything else.

    A number with more whole digits than the type holds stops the job with an
    error, so no amount goes missing.
    """
    t = _col(text)
    too_large = F.raise_error(F.concat(F.lit(f"more whole digits than {dtype.simpleString()} holds: "), t))
    return F.when(t.rlike(PLAIN_DECIMAL), F.coalesce(t.try_cast(dtype), too_large.cast(dtype)))


def parse_comma_decimal(text, dtype: DecimalType = PARSE_TYPE) -> Column:
    """Like :func:`parse_decimal` after a decimal comma becomes a point."""
    return parse_decimal(comma_to_point(text), dtype)


def parse_integer(text) -> Column:
    """A whole number with optional sign as a long; NULL otherwise (``'12.0'`` too)."""
    t = _col(text)
    return F.when(t.rlike(PLAIN_INTEGER), t.try_cast("bigint"))


def money(amount) -> Column:
    """Round a decimal half away from zero to cents."""
    return F.round(_col(amount), 2).cast(MONEY)


# A double is first fixed to this many decimals, then rounded as a decimal.
ROUND_QUANTUM = DecimalType(38, 9)


def dround(x, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, half away from zero, as a double.

    The value is fixed to 9 decimals before rounding, so a mean whose double
    is 88.46499999999999 (exactly 88.465) rounds up, as the decimal it stands
    for does, and the result does not depend on how an engine rounds binary
    fractions.
    """
    return F.round(_col(x).cast("double").cast(ROUND_QUANTUM), digits).cast("double")


def exact_mean(amount) -> Column:
    """Mean of non-NULL values: exact decimal sum over count, as a double.

    Spark's decimal ``avg`` keeps only four extra digits; dividing the exact
    sum keeps full double precision.
    """
    a = _col(amount)
    return F.try_divide(F.sum(a).cast("double"), F.count(a).cast("double"))


def pct(numerator, denominator) -> Column:
    """``numerator / denominator * 100`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double") * F.lit(100.0), _col(denominator).cast("double"))


def safe_ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
