"""Parsing expressions agree with plain-Python readings of the same rules on generated text."""

from __future__ import annotations

import re
from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cinelake.functions import parsing

LONG_MAX = 2**63 - 1
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.too_slow])

DECIMAL = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)")
HOURS_MINUTES = re.compile(r"([0-9]+)h ([0-9]+)min")
HOURS = re.compile(r"([0-9]+)h")
MINUTES = re.compile(r"([0-9]+)min")
YEAR_DATE = re.compile(r"([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2}))?)?")
REVIEW_DATE = re.compile(r"([0-9]{1,2}) (" + "|".join(parsing.MONTH_NAMES) + r") ([0-9]{4})")


def as_long(value: int) -> int | None:
    return value if -LONG_MAX - 1 <= value <= LONG_MAX else None


def py_decimal(text):
    if text is None or not DECIMAL.fullmatch(text.strip(" ")):
        return None
    return float(text.strip(" "))


def py_whole(text):
    if text is None or not DECIMAL.fullmatch(text.strip(" ")):
        return None
    trimmed = text.strip(" ")
    sign = "-" if trimmed.startswith("-") else ""
    digits = re.match(r"[+-]?([0-9]*)", trimmed).group(1) or "0"
    return as_long(int(sign + digits))


def py_runtime(text, any_form=False):
    if text is None:
        return None
    text = text.strip(" ") if any_form else text
    if m := HOURS_MINUTES.fullmatch(text):
        return as_long(60 * int(m.group(1)) + int(m.group(2)))
    if any_form and (m := HOURS.fullmatch(text)):
        return as_long(60 * int(m.group(1)))
    if any_form and (m := MINUTES.fullmatch(text)):
        return as_long(int(m.group(1)))
    return None


def py_year(text):
    m = YEAR_DATE.fullmatch(text) if text is not None else None
    if not m:
        return None
    try:
        return date(int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1)).year
    except ValueError:
        return None


def py_month(text):
    m = REVIEW_DATE.fullmatch(text) if text is not None else None
    if not m:
        return None
    month = parsing.MONTH_NAMES.index(m.group(2)) + 1
    try:
        date(int(m.group(3)), month, int(m.group(1)))
    except ValueError:
        return None
    return f"{m.group(3)}-{month:02d}"


def evaluate(spark, texts, expression):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r.v for r in df.select("i", expression(F.col("t")).alias("v")).orderBy("i").collect()]


numbers = st.one_of(
    st.from_regex(r"\A {0,2}[+-]?[0-9]{0,6}(\.[0-9]{0,4})? {0,2}\Z", fullmatch=True),
    st.text(alphabet=" +-.0123456789/eB\n\t", max_size=8),
    st.none(),
)
runtimes = st.one_of(
    st.from_regex(r"\A {0,1}[0-9]{1,4}h( {1,2}[0-9]{1,4}min)?\n? {0,1}\Z", fullmatch=True),
    st.from_regex(r"\A {0,1}[0-9]{1,4}min {0,1}\Z", fullmatch=True),
    st.text(alphabet="0123456789hmin \n", max_size=10),
    st.none(),
)
release_dates = st.one_of(
    st.from_regex(r"\A[12][0-9]{3}(-[0-9]{1,2}(-[0-9]{1,3})?)?\n?\Z", fullmatch=True),
    st.text(alphabet="0123456789- ", max_size=11),
    st.none(),
)
review_dates = st.one_of(
    st.from_regex(r"\A[0-9]{1,2} (January|February|April|May|December|may|Sept) [12][0-9]{3}\n?\Z", fullmatch=True),
    st.none(),
)


@SETTINGS
@given(st.lists(numbers, min_size=1, max_size=30))
def test_decimal_numbers_and_whole_parts(spark, texts):
    assert evaluate(spark, texts, parsing.decimal_number) == [py_decimal(t) for t in texts]
    assert evaluate(spark, texts, parsing.whole_number_part) == [py_whole(t) for t in texts]


@SETTINGS
@given(st.lists(runtimes, min_size=1, max_size=30))
def test_runtimes(spark, texts):
    assert evaluate(spark, texts, parsing.runtime_minutes) == [py_runtime(t) for t in texts]
    assert evaluate(spark, texts, parsing.runtime_minutes_any_form) == [py_runtime(t, True) for t in texts]
    groups = evaluate(spark, texts, lambda c: parsing.duration_group(parsing.runtime_minutes_any_form(c)))
    assert groups == [None if (m := py_runtime(t, True)) is None else -(-m // 15) * 15 for t in texts]


@SETTINGS
@given(st.lists(release_dates, min_size=1, max_size=30))
def test_release_years(spark, texts):
    assert evaluate(spark, texts, parsing.release_year) == [py_year(t) for t in texts]


@SETTINGS
@given(st.lists(review_dates, min_size=1, max_size=30))
def test_review_months(spark, texts):
    assert evaluate(spark, texts, parsing.review_month) == [py_month(t) for t in texts]
