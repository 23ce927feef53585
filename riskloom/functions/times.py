"""Arithmetic on timezone-naive timestamps. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, date_format, lit, trunc

SECONDS_PER_DAY = 86_400


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a `timestamp_ntz` literal; `lit(timestamp)` would use the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def start_of_day(day: Column) -> Column:
    return day.cast("timestamp_ntz")


def month_start(column: str) -> Column:
    return trunc(col(column).cast("date"), "month")


def month_label(column: str) -> Column:
    """Format the month as a string, such as 2026-01."""
    return date_format(col(column).cast("date"), "yyyy-MM")


def days_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional 24-hour days."""
    return (end - start).cast("decimal(20,6)").cast("double") / SECONDS_PER_DAY
