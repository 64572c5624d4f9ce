"""Calendar buckets and time stamps.

All times are zone-less and mean UTC.  Conversions from epoch seconds add an
interval to the epoch instead of going through the session time zone, so the
result does not depend on where the job runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def sunday_week(ts: Column) -> Column:
    """Week of the year, 0 to 53: week 1 starts on the year's first Sunday.

    Days before the first Sunday are week 0, so a week spanning New Year is
    split into two buckets.  This is not ISO ``weekofyear``.
    """
    return F.floor((F.dayofyear(ts) + 7 - F.dayofweek(ts)) / 7).cast("int")


def week_start(ts: Column) -> Column:
    """The Sunday on or before the day of ``ts``."""
    d = F.to_date(ts)
    return F.date_sub(d, F.dayofweek(d) - 1)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds as a zone-less UTC timestamp."""
    return F.timestamp_add("SECOND", seconds, ts_literal("1970-01-01 00:00:00"))


def end_of_day(day: Column) -> Column:
    """The day's 23:59:59 stamp."""
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), F.lit(23), F.lit(59), F.lit(59)
    )


def ts_literal(value: str | dt.datetime) -> Column:
    """A zone-less timestamp literal."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def date_literal(value: str | dt.date) -> Column:
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")
