"""Date and time expressions. The session is expected to run in UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: str | dt.date) -> dt.date:
    """A calendar date from text (``yyyy-MM-dd``) or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_instant(value: str | dt.datetime) -> dt.datetime:
    """A naive UTC datetime from text (``yyyy-MM-dd HH:mm:ss``) or a datetime."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return as_instant(dt.datetime.fromisoformat(str(value).replace("Z", "+00:00")))


def ts_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.lit(as_instant(value)).cast("timestamp")


def midnight_days_before(as_of: str | dt.date, days: int) -> Column:
    """Midnight UTC ``days`` days before ``as_of``: the start of a "last N days" window.

    The window has no upper bound, so it spans N + 1 calendar dates and also
    counts rows dated after ``as_of``.
    """
    start = as_date(as_of) - dt.timedelta(days=days)
    return ts_lit(dt.datetime(start.year, start.month, start.day))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(ts)


def day_text(ts: Column | str) -> Column:
    """The UTC day of an instant as ``yyyy-MM-dd`` text."""
    return F.date_format(ts, "yyyy-MM-dd")


def month_text(ts: Column | str) -> Column:
    """The UTC month of an instant as ``yyyy-MM`` text."""
    return F.date_format(ts, "yyyy-MM")


def age_days(ts: Column | str, as_of: str | dt.date) -> Column:
    """Whole days from the UTC date of ``ts`` to ``as_of`` (negative for later dates)."""
    return F.datediff(F.lit(as_date(as_of)), F.to_date(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` as a double, microseconds kept."""
    return (F.unix_micros(F.col(end) if isinstance(end, str) else end)
            - F.unix_micros(F.col(start) if isinstance(start, str) else start)) / F.lit(1_000_000.0)
