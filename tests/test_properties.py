"""Property tests: amount parsing and percent text against plain-Python versions of the same rules.

Each generated example is a batch of values checked in one Spark job.
"""

from __future__ import annotations

import decimal
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retailscope.functions.numbers import money, parse_comma_decimal
from retailscope.functions.text import percent_text

PLAIN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")

# Amount texts as the order feed stores them, with the odd forms it also holds.
amount_text = st.one_of(
    st.none(),
    st.just(""),
    st.from_regex(r"\A-?[0-9]{1,9},[0-9]{1,3}\Z"),
    st.from_regex(r"\A[0-9]{1,3}\.[0-9]{3},[0-9]{2}\Z"),
    st.from_regex(r"\A[+-]?[0-9]{0,6}[,.]?[0-9]{0,4}\Z"),
    st.text(alphabet="0123456789,.-+ ae", max_size=8),
)


def _expected_cents(text):
    if text is None:
        return None
    t = text.replace(",", ".")
    if not PLAIN.fullmatch(t):
        return None
    return decimal.Decimal(t).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)


settings.register_profile("spark", max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
settings.load_profile("spark")


@given(st.lists(amount_text, min_size=1, max_size=60))
def test_amount_parsing_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.cents for r in df.select("i", money(parse_comma_decimal("t")).alias("cents")).collect()}
    assert got == {i: _expected_cents(t) for i, t in enumerate(texts)}


def _expected_percent(v):
    if v is None:
        return None
    fixed = decimal.Decimal(repr(v)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    text = f"{fixed:.2f}".rstrip("0").rstrip(".")
    return ("0" if text == "-0" else text) + "%"


@given(st.lists(st.one_of(st.none(), st.integers(0, 1_000_000).map(lambda n: n / 1000)), min_size=1, max_size=60))
def test_percent_text_matches_plain_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = {r.i: r.text for r in df.select("i", percent_text("v").alias("text")).collect()}
    assert got == {i: _expected_percent(v) for i, v in enumerate(values)}
