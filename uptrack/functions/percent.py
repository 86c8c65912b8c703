"""Uptime percentages of a day, truncated to three decimals in exact integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from uptrack.functions.timecalc import SECONDS_PER_DAY


def _thousandths(seconds: Column) -> Column:
    """trunc(seconds * 100000 / 86400) toward zero, as a long.

    The quotient's fraction is a multiple of 1/86400, far above double rounding error for
    any day-sized input, so truncating the double quotient is exact.
    """
    return ((seconds.cast("long") * F.lit(100000)) / F.lit(SECONDS_PER_DAY)).cast("long")


def visibility(offline_seconds: Column) -> Column:
    """Online share of the day in percent: trunc((86400 - o) * 100000 / 86400) / 1000."""
    return _thousandths(F.lit(SECONDS_PER_DAY) - offline_seconds.cast("long")) / F.lit(1000.0)


def visibility_loss(offline_seconds: Column) -> Column:
    """Offline share of the day in percent: trunc(o * 100000 / 86400) / 1000."""
    return _thousandths(offline_seconds) / F.lit(1000.0)
