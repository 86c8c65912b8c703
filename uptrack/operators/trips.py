"""Trips: from engine on to engine off, with the way driven in between."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptrack.functions.geo import great_circle_m
from uptrack.functions.timecalc import secs
from uptrack.operators.periods import ReportPeriod
from uptrack.operators.places import valid_fixes
from uptrack.operators.spans import state_spans, with_fixes
from uptrack.operators.utilization import IGNITION


def _metres(start: str, end: str) -> F.Column:
    """Metres between two fixes; null if one is missing."""
    metres = great_circle_m(*(F.col(f"{fix}.{c}") for fix in (start, end) for c in ("latitude", "longitude")))
    return F.when(F.col(start).isNotNull() & F.col(end).isNotNull(), metres)


def trip_log(log: DataFrame, positions: DataFrame, period: ReportPeriod) -> DataFrame:
    """One row for each trip that begins in the period, also across midnight.

    A trip without end has a null ``ended_at`` and is measured up to the end of the last report
    window. The way is summed up inside hours first, then over the hours of a trip.
    """
    trip = ["start_event_id", "deviceid", "started_at", "ended_at", "until"]
    trips = state_spans(log, IGNITION).withColumn("until", F.coalesce("ended_at", period.last_end()))
    in_hour = Window.partitionBy("deviceid", "hour", "start_event_id").orderBy("fix.fixtime", "fix.id")
    hours = (
        with_fixes(trips, "started_at", "until", valid_fixes(positions, period))
        .withColumn("before", F.lag("fix").over(in_hour))
        .groupBy(*trip, "hour")
        .agg(
            F.sum(_metres("before", "fix")).alias("metres"),
            F.max("fix.speed").alias("max_speed"),
            F.count("fix").alias("fixes"),
            F.min("fix").alias("first"),
            F.max("fix").alias("last"),
        )
    )
    earlier = Window.partitionBy("start_event_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    return (
        hours.withColumn("before", F.last("last", ignorenulls=True).over(earlier))
        .groupBy(*trip)
        .agg(
            F.sum(F.coalesce("metres", F.lit(0.0)) + F.coalesce(_metres("before", "first"), F.lit(0.0))).alias("distance_m"),
            F.max("max_speed").alias("max_speed"),
            F.sum("fixes").alias("fixes"),
        )
        .select(
            "start_event_id", "deviceid", "started_at", "ended_at", secs(F.col("started_at"), F.col("until")).alias("seconds"),
            "distance_m", "max_speed", "fixes",
        )
    )
