"""Daily vehicle utilization: how long each vehicle's ignition was on, and its trips.

Engine-on time is measured exactly like offline time, with ignitionOn opening the state
and ignitionOff closing it: head, middle and tail spells inside the report window, and a
whole day when the ignition was left on and the day has no ignition event. A tracker that
sent nothing at all on a day adds no engine time to it: its last state says nothing then.

Trackers in one vehicle watch the same engine, so the vehicle takes the longest time and the
most trips that any of them saw.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptrack.functions.percent import visibility_loss
from uptrack.operators.availability import TwoState, offline_terms
from uptrack.operators.periods import ReportPeriod

IGNITION = TwoState(opens="ignitionOn", closes="ignitionOff")


def vehicle_utilization(log: DataFrame, dimensions: DataFrame, period: ReportPeriod) -> DataFrame:
    """Per vehicle (of ``report_dimensions``) and report day: engine_on_seconds, utilization
    (percent of the day, truncated to three decimals) and trips (ignitionOn events)."""
    devices = dimensions.select("deviceid").distinct()
    on = offline_terms(log, devices, period, IGNITION).select("deviceid", "day", "offline_duration")
    is_trip = (F.col("type") == IGNITION.opens) & period.contains(F.col("servertime"))
    heard = log.groupBy("deviceid", F.to_date("servertime").alias("day")).agg(
        F.count_distinct(F.when(is_trip, F.col("id"))).alias("trips")
    )
    vehicles = dimensions.select("deviceid", "vehicle_id", "company_id", "registration_num")
    seconds = F.when(F.col("trips").isNull(), 0).otherwise(F.col("offline_duration"))
    return (
        on.join(heard, ["deviceid", "day"], "left")
        .join(vehicles, "deviceid")
        .groupBy("vehicle_id", "company_id", "registration_num", "day")
        .agg(
            F.max(seconds).cast("long").alias("engine_on_seconds"),
            F.coalesce(F.max("trips"), F.lit(0)).cast("long").alias("trips"),
        )
        .withColumn("utilization", visibility_loss(F.col("engine_on_seconds")))
        .select("vehicle_id", "company_id", "registration_num", "day", "engine_on_seconds", "utilization", "trips")
    )
