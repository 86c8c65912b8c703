"""Time arithmetic on zoneless timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def secs(start: Column, end: Column) -> Column:
    """Whole-second boundaries crossed from ``start`` to ``end``.

    Both ends are truncated to the second first, so 10:00:00.9 to 10:00:01.1 is one second.
    Negative when ``end`` is earlier; NULL when either end is NULL.
    """
    return F.timestamp_diff("SECOND", F.date_trunc("second", start), F.date_trunc("second", end))


def micros_of_day(ts: Column) -> Column:
    """Microseconds since midnight of the timestamp's own date."""
    return F.timestamp_diff("MICROSECOND", F.to_date(ts).cast("timestamp_ntz"), ts)


def at_time(day: Column, hhmmss: str) -> Column:
    """The zoneless timestamp of ``day`` at the clock time ``HH:mm:ss``."""
    return F.concat_ws(" ", day.cast("string"), F.lit(hhmmss)).cast("timestamp_ntz")
