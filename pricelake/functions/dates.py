"""Day arithmetic on time-zone-less fetch timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def metric_day(ts: Column) -> Column:
    """The calendar date of a timestamp_ntz, with no time-zone shift."""
    return F.to_date(ts)


def previous_day(day: Column) -> Column:
    return F.date_sub(day, 1)


def day_start(day: dt.date) -> Column:
    """Midnight of a date as a timestamp_ntz literal."""
    return F.lit(day).cast(TimestampNTZType())


def on_days(ts: Column, first: dt.date, last: dt.date) -> Column:
    """ts falls on a day in [first, last]; written as a range for pushdown."""
    return (ts >= day_start(first)) & (ts < day_start(last + dt.timedelta(days=1)))


def ntz(value: dt.datetime) -> Column:
    """A timestamp_ntz literal, independent of the session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast(TimestampNTZType())


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
