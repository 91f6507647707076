"""Tests for business-day expressions against a day-by-day reference implementation."""

from datetime import date, timedelta

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from duewatch.functions.business_days import BusinessCalendar
from tests.builders import CALENDAR, day, make_df

AROUND_NEW_YEAR = st.dates(date(2000, 12, 10), date(2001, 1, 20))


def is_business_day(calendar_date, holidays):
    return calendar_date.weekday() < 5 and calendar_date not in holidays


def reference_count_business_days(start, end, holidays):
    if end < start:
        return -reference_count_business_days(end, start, holidays)
    return sum(
        is_business_day(start + timedelta(n + 1), holidays)
        for n in range((end - start).days)
    )


def reference_add_business_days(start, count, holidays):
    while count:
        start += timedelta(1)
        count -= is_business_day(start, holidays)
    return start


@settings(max_examples=6, deadline=None, database=None)
@given(holidays=st.lists(AROUND_NEW_YEAR, max_size=25), count=st.integers(1, 12))
@example(holidays=[], count=6)
@example(holidays=[date(2001, 1, 1), date(2001, 1, 2), date(9999, 12, 31)], count=6)
def test_business_day_arithmetic_matches_reference(spark, holidays, count):
    starts = [date(2000, 11, 1) + timedelta(n) for n in range(120)]
    starts += [date(1899, 12, 30), date(2102, 3, 4)]
    pairs = [
        (start, start + timedelta(offset))
        for start in starts
        for offset in (-17, -1, 0, 2, 45)
    ]
    calendar = BusinessCalendar(holidays)
    result_df = make_df(spark, pairs, "a date, b date").select(
        calendar.days_between(col("a"), col("b")), calendar.add_days(col("a"), count)
    )
    expected = [
        (
            reference_count_business_days(a, b, holidays),
            reference_add_business_days(a, count, holidays),
        )
        for a, b in pairs
    ]
    assert [tuple(row) for row in result_df.collect()] == expected


def test_null_date_returns_null(spark):
    df = make_df(spark, [(None, day("2023-03-01"))], "a date, b date")
    a, b = col("a"), col("b")
    result_df = df.select(
        CALENDAR.days_between(a, b),
        CALENDAR.days_between(b, a),
        CALENDAR.add_days(a, 6),
    )
    assert tuple(result_df.first()) == (None, None, None)


def test_add_days_requires_positive_count():
    with pytest.raises(ValueError, match="at least 1"):
        CALENDAR.add_days(None, 0)
