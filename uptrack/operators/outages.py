"""How many trackers of a company were offline at the same moment.

Every lost connection adds one and every return takes one away. The running sum over these
changes is the number offline, and its peak tells a network failure from single faults.

The sum runs inside minutes first. Each minute is then one row with its total and its own peak,
and a second sum runs over at most 1440 of them, so no task holds a company's whole day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptrack.operators.availability import status_transitions, timeline
from uptrack.operators.events import OFFLINE
from uptrack.operators.fleet import with_days
from uptrack.operators.periods import ReportPeriod


def offline_changes(log: DataFrame, roster: DataFrame, period: ReportPeriod) -> DataFrame:
    """``deviceid``, ``day``, ``at`` and ``change``: +1 when a tracker goes offline, -1 when it is back.

    One that is offline as the day's window opens counts from then on.
    """
    is_offline = (F.col("type") == OFFLINE).cast("int")
    inside = status_transitions(log).where(F.col("day").between(F.lit(period.first_day), F.lit(period.last_day)))
    inside = inside.where(F.col("prev_type").isNotNull()).select(
        "deviceid", "day", F.col("servertime").alias("at"), (is_offline - (F.col("prev_type") == OFFLINE).cast("int")).alias("change")
    )
    days = timeline(log, roster, period)
    before = F.coalesce((F.col("prior.type") == OFFLINE).cast("int"), F.lit(0))
    at_start = days.select("deviceid", "day", F.col("start_date").alias("at"), before.alias("change"))
    first = days.where(F.col("first_type").isNotNull()).select(
        "deviceid", "day", F.col("first_time").alias("at"), ((F.col("first_type") == OFFLINE).cast("int") - before).alias("change")
    )
    return inside.union(at_start).union(first).where("change != 0")


def simultaneous_outages(log: DataFrame, roster: DataFrame, period: ReportPeriod) -> DataFrame:
    """Per company and day: trackers, how many were offline at the window's start, at most and on
    average, and the first moment of that peak.

    ``log`` must cover the period; it may start earlier, for more lookback.
    """
    members = roster.select("company_id", "deviceid").distinct()
    fleets = with_days(members.groupBy("company_id").agg(F.count(F.lit(1)).alias("trackers")), period)
    start, end = period.window_of(F.col("day"), "start"), period.window_of(F.col("day"), "end")
    changes = offline_changes(log, roster, period).join(members, "deviceid").select("company_id", "day", "at", "change")
    opening = fleets.select("company_id", "day", start.alias("at"), F.lit(0).alias("change"))  # also without any outage
    moments = changes.union(opening).groupBy("company_id", "day", "at").agg(F.sum("change").alias("change"))

    minute = Window.partitionBy("company_id", "day", "minute").orderBy("at")
    summed = moments.withColumn("minute", F.date_trunc("minute", "at")).withColumn("offline", F.sum("change").over(minute))
    microseconds_left = F.timestamp_diff("MICROSECOND", F.col("at"), end)
    minutes = summed.groupBy("company_id", "day", "minute").agg(
        F.sum("change").alias("total"),
        F.max(F.struct("offline", (-F.unix_micros(F.col("at").cast("timestamp"))).alias("earliest"), "at")).alias("peak"),
        F.sum(F.when(F.col("at") == start, F.col("change"))).alias("at_start"),
        F.sum(F.col("change") * microseconds_left).alias("microseconds"),
    )
    earlier = Window.partitionBy("company_id", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    peak = F.struct((F.coalesce(F.sum("total").over(earlier), F.lit(0)) + F.col("peak.offline")).alias("offline"), "peak.earliest", "peak.at")
    days = minutes.withColumn("peak", peak).groupBy("company_id", "day").agg(
        F.sum("at_start").alias("offline_at_start"), F.max("peak").alias("peak"), F.sum("microseconds").alias("microseconds")
    )
    length = F.timestamp_diff("MICROSECOND", start, end)
    return fleets.join(days, ["company_id", "day"]).select(
        "company_id", "day", "trackers", "offline_at_start", F.col("peak.offline").alias("peak_offline"), F.col("peak.at").alias("peak_at"),
        F.try_divide("microseconds", length).alias("mean_offline"),
    )
