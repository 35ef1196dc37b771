"""Reading-time parsing and epoch arithmetic as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from windload.spec import READING_TIME_PATTERN


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_reading_time(text: str | Column) -> Column:
    """Day-first export time "dd MM yyyy HH:mm" as a UTC timestamp.

    Only the exact layout parses: two-digit day and month, four-digit year,
    24-hour clock, single spaces and no surrounding blanks. Anything else,
    including impossible dates such as 31 02, gives null rather than an error.
    The result does not depend on the session time zone.
    """
    t = _col(text)
    day, month, year, hour, minute = (t.substr(at, n).try_cast("int") for at, n in ((1, 2), (4, 2), (7, 4), (12, 2), (15, 2)))
    # Numbers are put together directly, as a general date parser takes most of the time of a scan.
    made = F.try_make_timestamp(year, month, day, hour, minute, F.lit(0), F.lit("UTC"))
    return F.when(t.rlike(READING_TIME_PATTERN), made)


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 UTC; independent of the session zone."""
    return F.unix_timestamp(_col(ts))


def from_epoch(epoch: str | Column) -> Column:
    """Epoch seconds back to a timestamp."""
    return F.timestamp_seconds(_col(epoch))


def floor_epoch(epoch: str | Column, width_s: int) -> Column:
    """Start of the tumbling window of width_s seconds holding epoch, aligned on 1970."""
    e = _col(epoch)
    return e - F.pmod(e, F.lit(width_s))


def utc_day(ts: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / 86400).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def minute_of_hour(ts: str | Column) -> Column:
    """Minute of the UTC hour of a timestamp, taken from epoch seconds."""
    return F.pmod(F.floor(epoch_seconds(ts) / 60), F.lit(60))
