"""UTC time buckets derived from epoch seconds by arithmetic.

Dates are computed from the integer seconds, never through the session time zone,
so a result does not change with ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
# 1970-01-01 was a Thursday: the first Sunday 00:00 UTC is 3 days later.
FIRST_SUNDAY_DAY = 3
DATE_RANGE = -719162, 2932896  # days of 0001-01-01 and 9999-12-31
HALF_WEEK_SHIFT = SECONDS_PER_WEEK // 2 - FIRST_SUNDAY_DAY * SECONDS_PER_DAY


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def rated_at(ts: str | Column = "ts") -> Column:
    """The instant ``ts`` seconds after the epoch, as a timestamp."""
    return F.timestamp_seconds(_c(ts))


def _date(day: Column) -> Column:
    """The date ``day`` days after 1970-01-01; null outside the years 1 to 9999."""
    return F.when(day.between(*DATE_RANGE), F.date_from_unix_date(day.try_cast("int")))


def utc_day(ts: str | Column = "ts") -> Column:
    """The UTC calendar date of an epoch-seconds value; null beyond the year 9999."""
    return _date(F.floor(_c(ts) / SECONDS_PER_DAY))


def utc_year(ts: str | Column = "ts") -> Column:
    """The UTC calendar year of an epoch-seconds value."""
    return F.year(utc_day(ts))


def nearest_sunday_week(ts: str | Column = "ts") -> Column:
    """The UTC date of the Sunday 00:00 nearest to the instant.

    An instant exactly half way (Wednesday 12:00 UTC) goes to the following Sunday.
    """
    k = F.floor((_c(ts) + HALF_WEEK_SHIFT) / SECONDS_PER_WEEK)
    return _date(k * 7 + FIRST_SUNDAY_DAY)
