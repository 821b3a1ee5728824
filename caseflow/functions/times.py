"""UTC date and time arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    struct,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    to_csv,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def midnight(day: date) -> datetime:
    """Return midnight UTC on ``day``. Comparing a timestamp column with it allows predicate pushdown."""
    return datetime.combine(day, time(), timezone.utc)


def months_before(timestamp: datetime, months: int) -> datetime:
    """Subtract calendar months from a timestamp, clamping to the last day of a shorter month."""
    return (timestamp - pd.DateOffset(months=months)).to_pydatetime()


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / (DAY // SECOND)).cast("int")
    )


def day_start(day: Column | str) -> Column:
    """Convert a date to its midnight UTC timestamp."""
    return timestamp_seconds(unix_date(day).cast("long") * (DAY // SECOND))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def floor_time(timestamp: Column | str, unit: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or other fixed-length ``unit``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(unit // MICROSECOND)))


def later(
    timestamp: Column | str, duration: timedelta, multiplier: Column | int = 1
) -> Column:
    """Add ``duration * multiplier`` of elapsed time. Unlike interval arithmetic, this ignores daylight saving."""
    offset_micros = lit(duration // MICROSECOND).cast("long") * multiplier
    return timestamp_micros(unix_micros(timestamp) + offset_micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def whole_units_between(
    start: Column | str, end: Column | str, unit: timedelta
) -> Column:
    """Return the number of whole units from ``start`` to ``end``, truncating any fraction."""
    return call_function("div", micros_between(start, end), lit(unit // MICROSECOND))


def as_seconds(micros_col: str) -> Column:
    """Convert a column of microseconds to fractional seconds."""
    return col(micros_col) / (SECOND // MICROSECOND)


def format_iso_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 with microsecond precision and a ``Z`` suffix."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
    return to_csv(
        struct(utc_ntz), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}
    )
