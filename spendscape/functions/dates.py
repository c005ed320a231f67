"""Date arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    floor,
    last_day,
    month,
    trunc,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_DAY = 86_400


def utc_month(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the first day of its UTC calendar month."""
    epoch_days = floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    return trunc(date_from_unix_date(epoch_days), "month")


def half_year_end(date: Column | str) -> Column:
    """Return the last day of the half-year containing ``date``: 30 June or 31 December."""
    month_offset = when(month(date) <= 6, 5).otherwise(11)
    return last_day(add_months(trunc(date, "year"), month_offset))


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
