"""Business-day arithmetic as column expressions, valid for dates in any year.

Weekends are handled in closed form. The holiday adjustment is a step function of the date that is
embedded in the expression, so labelling invoices requires no join or shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    date_add,
    datediff,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    size,
    split,
)

_EPOCH_MONDAY = date(2001, 1, 1)

# Maximum span of the holiday lookup table, in days. Wider ranges fall back to a linear scan.
_MAX_TABLE_DAYS = 20_000


class BusinessCalendar:
    """Calendar of business days: Monday to Friday, excluding holidays."""

    def __init__(self, holidays: Iterable[date] = ()):
        weekday_holidays = sorted({day for day in holidays if day.weekday() < 5})
        self._holidays = np.array(weekday_holidays, dtype="datetime64[D]")

    @classmethod
    def from_table(cls, holidays: DataFrame) -> BusinessCalendar:
        """Build a calendar from ``holiday_date``, collecting at most one value per calendar day."""
        return cls(holidays.agg(collect_set("holiday_date")).first()[0])

    @property
    def fingerprint(self) -> str:
        """A hash that is equal for two calendars if and only if their business days match."""
        return hashlib.sha256(self._holidays.tobytes()).hexdigest()

    def days_between(self, start: Column, end: Column) -> Column:
        """Count business days in (start, end], or negate the count in (end, start] if end < start."""
        return (self._ordinal(end) - self._ordinal(start)).cast("int")

    def add_days(self, day: Column, n_days: int) -> Column:
        """Return the date ``n_days`` business days after ``day``."""
        if n_days < 1:
            raise ValueError("count must be at least 1")
        # A holiday delays the result for start dates up to `n_days` business days before it.
        window_starts = np.busday_offset(
            self._holidays, -n_days, roll="forward", holidays=self._holidays
        )
        day_number = _day_number(day)
        n_holidays = _net_count_at_most(
            day_number,
            up=_day_numbers(window_starts),
            down=_day_numbers(self._holidays),
        )
        weekdays_before = _weekdays_through(day_number) + n_holidays + (n_days - 1)
        target_day_number = weekdays_before + floor(weekdays_before / 5) * 2
        return date_add(lit(_EPOCH_MONDAY), target_day_number.cast("int"))

    def days_before(self, day: date, n_days: int) -> date:
        """Return the date ``n_days`` business days before the Python date ``day``."""
        return np.busday_offset(
            day, -n_days, roll="forward", holidays=self._holidays
        ).item()

    def _ordinal(self, day: Column) -> Column:
        day_number = _day_number(day)
        return _weekdays_through(day_number) - _net_count_at_most(
            day_number, up=_day_numbers(self._holidays)
        )


def _day_number(day: Column) -> Column:
    return datediff(day, lit(_EPOCH_MONDAY))


def _day_numbers(days: np.ndarray) -> list[int]:
    return (days - np.datetime64(_EPOCH_MONDAY)).astype(int).tolist()


def _weekdays_through(day_number: Column) -> Column:
    return floor(day_number / 7) * 5 + least(pmod(day_number, lit(7)) + 1, lit(5))


def _net_count_at_most(
    day_number: Column, up: Sequence[int], down: Sequence[int] = ()
) -> Column:
    """Count values <= ``day_number`` in ``up``, minus those in ``down``. Both must be sorted."""
    if not up:
        return lit(0)
    first_day = up[0] - 1
    last_day = max(*up, *down, up[0])
    if last_day - first_day > _MAX_TABLE_DAYS:
        return _count_at_most(up, day_number) - _count_at_most(down, day_number)
    days = np.arange(first_day, last_day + 1)
    lookup = np.searchsorted(up, days, side="right") - np.searchsorted(
        down, days, side="right"
    )
    index = least(greatest(day_number, lit(first_day)), lit(last_day)) - first_day
    return get(_int_array(lookup), index)


def _count_at_most(values: Sequence[int], upper_bound: Column) -> Column:
    if not values:
        return lit(0)
    return size(F.filter(_int_array(values), lambda value: value <= upper_bound))


def _int_array(values: Iterable[int]) -> Column:
    # A single string literal needs only one JVM call, and Catalyst constant-folds the split.
    return split(lit(",".join(map(str, values))), ",").cast("array<int>")
