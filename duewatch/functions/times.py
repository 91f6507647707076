"""Helpers for timezone-naive timestamps, the only timestamp type in the billing data."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring

from duewatch.schemas import TIMESTAMP


def timestamp_ntz_lit(value: date | datetime | str) -> Column:
    """Create a timestamp literal independent of session and host time zones. Dates use midnight."""
    return lit(str(value)).cast(TIMESTAMP)


def format_month(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(day.cast("string"), 1, 7)
