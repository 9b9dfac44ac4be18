"""Timestamp helpers on ``timestamp_ntz`` columns (wall-clock, no zone arithmetic)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SS', optional fraction, any suffix ignored.
_START_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)"


def parse_wall_time(text: Column) -> Column:
    """Match start text as a timestamp_ntz, zone suffix dropped; NULL when unreadable."""
    date_part = F.regexp_extract(text, _START_TIME, 1)
    time_part = F.regexp_extract(text, _START_TIME, 2)
    return F.when(
        text.rlike(_START_TIME),
        F.concat_ws(" ", date_part, time_part).try_cast("timestamp_ntz"),
    )


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A timestamp_ntz literal (folded at planning time, so filters on it reach the scan)."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def as_date(value: dt.date | str) -> dt.date:
    """A date from a date or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def as_timestamp(value: dt.datetime | dt.date | str) -> dt.datetime:
    """A naive datetime from a datetime, a date (midnight) or ISO text."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    return dt.datetime.fromisoformat(str(value).replace("T", " ").rstrip("Z"))


# Last instant a daily run picks up: 23:59:59.999 (later stamps belong to no day).
DAY_END = dt.time(23, 59, 59, 999000)


def day_bounds(start: dt.date | str, end: dt.date | str | None = None) -> tuple[Column, Column]:
    """Inclusive upload-stamp bounds of the days start..end."""
    first = as_date(start)
    last = as_date(end) if end is not None else first
    return ntz(dt.datetime.combine(first, dt.time())), ntz(dt.datetime.combine(last, DAY_END))


def in_no_day(ts: Column) -> Column:
    """True for stamps strictly after 23:59:59.999 of their day."""
    return (
        (F.hour(ts) == 23)
        & (F.minute(ts) == 59)
        & (F.date_part(F.lit("SECOND"), ts) > F.lit(59.999).cast("decimal(8,6)"))
    )
