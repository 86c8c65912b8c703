"""Report windows: one (start, end) pair per report day, from the configured times of day."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from uptrack.functions.timecalc import at_time, micros_of_day

_CLOCK = re.compile(r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$")


class SettingsError(ValueError):
    """report_settings is missing, repeated, unparsable or describes an overnight window."""


def as_date(value) -> date:
    return value if isinstance(value, date) else date.fromisoformat(str(value)[:10])


@dataclass(frozen=True)
class ReportPeriod:
    """Report days ``first_day..last_day``, each from ``start_time`` to ``end_time``.

    Both ends are inclusive. The times come from the single report_settings row; the
    period is validated on the driver before any plan runs, so a bad settings row stops a
    job before it writes anything.
    """

    first_day: date
    last_day: date
    start_time: str
    end_time: str

    @property
    def n_days(self) -> int:
        return max((self.last_day - self.first_day).days + 1, 0)

    def days(self) -> list[date]:
        return [self.first_day + timedelta(days=i) for i in range(self.n_days)]

    def day_after(self) -> date:
        return self.last_day + timedelta(days=1)

    def frame(self, spark: SparkSession) -> DataFrame:
        """The windows as a DataFrame: day, start_date, end_date, is_sunday."""
        day = F.date_add(F.lit(self.first_day), F.col("id").cast("int"))
        return (
            spark.range(self.n_days)
            .select(day.alias("day"))
            .select(
                "day",
                at_time(F.col("day"), self.start_time).alias("start_date"),
                at_time(F.col("day"), self.end_time).alias("end_date"),
                (F.dayofweek("day") == 1).cast("int").alias("is_sunday"),
            )
        )

    @staticmethod
    def clock_micros(clock: str) -> int:
        """Microseconds after midnight of an ``HH:mm:ss`` clock time."""
        h, m, s = (int(p) for p in clock.split(":"))
        return ((h * 60 + m) * 60 + s) * 1_000_000

    @property
    def start_micros(self) -> int:
        return self.clock_micros(self.start_time)

    @property
    def end_micros(self) -> int:
        return self.clock_micros(self.end_time)

    def first_start(self) -> Column:
        return at_time(F.lit(self.first_day), self.start_time)

    def last_end(self) -> Column:
        return at_time(F.lit(self.last_day), self.end_time)

    def contains(self, ts: Column) -> Column:
        """True when ``ts`` lies in the window of its own calendar date, for a day in range.

        The outer bounds are literals on the raw column, so Parquet and JDBC scans get
        them pushed down; the time-of-day test is a plain expression, with no join.
        """
        tod = micros_of_day(ts)
        return (
            (ts >= self.first_start())
            & (ts <= self.last_end())
            & tod.between(self.start_micros, self.end_micros)
        )

    def window_of(self, day: Column, which: str) -> Column:
        return at_time(day, self.start_time if which == "start" else self.end_time)


def read_settings(settings: DataFrame) -> tuple[str, str]:
    """The configured (start, end) clock times; fails on a missing, repeated or bad row."""
    rows = settings.select("start_time", "end_time").limit(2).collect()
    if len(rows) != 1:
        raise SettingsError(f"report_settings must hold exactly one row, found {len(rows) or 'none'}")
    start, end = (str(v)[:8] if v is not None else "" for v in rows[0])
    for clock in (start, end):
        if not _CLOCK.match(clock):
            raise SettingsError(f"report_settings time {clock!r} is not HH:mm:ss")
    if start > end:
        raise SettingsError(f"overnight report window {start} to {end} is not supported")
    return start, end


def report_period(settings: DataFrame, first_day, last_day) -> ReportPeriod:
    start, end = read_settings(settings)
    return ReportPeriod(as_date(first_day), as_date(last_day), start, end)


def report_windows(settings: DataFrame, first_day, last_day) -> DataFrame:
    """One window per day from ``first_day`` to ``last_day``; none when first is after last."""
    return report_period(settings, first_day, last_day).frame(settings.sparkSession)


def window_filter(df: DataFrame, ts: str, period: ReportPeriod) -> DataFrame:
    """Rows whose ``ts`` lies in the window of its own date (both ends inclusive)."""
    return df.where(period.contains(F.col(ts)))


def pending_windows(
    windows: DataFrame, stored: DataFrame, date_column: str, k: int, newest: bool
) -> DataFrame:
    """The ``k`` newest (or oldest) window days that ``stored`` holds no row for."""
    if k < 1:
        raise ValueError("k must be a positive integer")
    done = stored.select(F.to_date(F.col(date_column)).alias("day")).distinct()
    missing = windows.join(done, "day", "left_anti")
    order = F.col("day").desc() if newest else F.col("day").asc()
    return missing.orderBy(order).limit(k)
