"""Harsh driving by driver: who was at the wheel when each alarm was raised.

An alarm belongs to the driver of its tracker's latest driver change. Alarms and changes are put
in order inside hours; what is still open at the start of an hour comes from a running maximum
over the tracker's hours. So no task holds more than an hour of one tracker's events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptrack.functions.attributes import alarm_kind, string_member
from uptrack.operators.events import ALARM, HARSH_KINDS
from uptrack.operators.periods import ReportPeriod

DRIVER_CHANGED = "driverChanged"
DRIVER_PATH = "$.driverUniqueId"
#: Columns of the report that count one kind of alarm each.
KIND_COLUMNS = dict(zip(HARSH_KINDS, ("hard_acceleration", "hard_braking", "hard_cornering")))


def alarms_with_driver(log: DataFrame, period: ReportPeriod) -> DataFrame:
    """Harsh-driving alarms of the period with ``driver_code``, null if nobody is known.

    ``log`` must cover the period; the further it goes back, the earlier changes are known.
    """
    events = log.where(F.col("type").isin(ALARM, DRIVER_CHANGED)).select("id", "type", "deviceid", "servertime", "attributes").distinct()
    is_alarm = F.col("type") == ALARM
    change = F.struct("servertime", "id", string_member(F.col("attributes"), DRIVER_PATH).alias("driver_code"))
    marked = events.select(
        "id", "deviceid", "servertime", F.date_trunc("hour", "servertime").alias("hour"), is_alarm.alias("is_alarm"),
        F.when(is_alarm, alarm_kind(F.col("attributes"))).alias("alarm_type"), F.when(~is_alarm, change).alias("change"),
    ).where(~F.col("is_alarm") | (F.col("alarm_type").isin(*HARSH_KINDS) & period.contains(F.col("servertime"))))

    up_to_alarm = Window.partitionBy("deviceid", "hour").orderBy("servertime", "is_alarm").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("deviceid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = marked.groupBy("deviceid", "hour").agg(F.max("change").alias("last")).select("deviceid", "hour", F.max("last").over(earlier).alias("before"))
    latest = F.coalesce(F.col("in_hour"), F.col("before"))
    return (
        marked.withColumn("in_hour", F.max("change").over(up_to_alarm))
        .where("is_alarm")
        .join(hours, ["deviceid", "hour"])
        .select("id", "deviceid", "servertime", "alarm_type", latest["driver_code"].alias("driver_code"))
    )


def driver_safety_report(log: DataFrame, drivers: DataFrame, period: ReportPeriod) -> DataFrame:
    """Harsh-driving alarms of the period per driver code, with the driver who has it."""
    kinds = [F.count_if(F.col("alarm_type") == kind).alias(name) for kind, name in KIND_COLUMNS.items()]
    counts = alarms_with_driver(log, period).groupBy("driver_code").agg(
        F.count(F.lit(1)).alias("alarms"), *kinds, F.count_distinct("deviceid").alias("devices")
    )
    holders = drivers.groupBy("driver_code").agg(F.min(F.struct("driver_id", "company_id", "full_name")).alias("driver"))
    return counts.join(holders, "driver_code", "left").select(
        "driver_code", "driver.driver_id", "driver.company_id", "driver.full_name", "alarms", *KIND_COLUMNS.values(), "devices"
    )
