"""Data-quality views over the sources: what the reports silently drop or repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptrack.operators.periods import ReportPeriod

EVENT_COLUMNS = [
    "id", "type", "eventtime", "deviceid", "positionid", "geofenceid", "attributes", "maintenanceid",
]


def duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Event ids stored more than once, with the number of copies and whether all agree.

    Ids alone are counted first, so only the rows of repeated ids are compared, which are few.
    Their copies are identical exactly when the smallest and greatest whole row agree
    (NULL-safe), so rows are never compared pairwise.
    """
    row = F.struct(*EVENT_COLUMNS)
    repeated = events.groupBy("id").count().where("count > 1").select(F.col("id").alias("_id"))
    copies = events.join(repeated, F.col("id").eqNullSafe(F.col("_id")), "left_semi")
    grouped = copies.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(row).alias("_lo"),
        F.max(row).alias("_hi"),
        F.max(F.struct("eventtime", "deviceid")).alias("_latest"),
    )
    return grouped.select(
        "id",
        "copies",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
        F.col("_latest.deviceid").alias("deviceid"),
        F.col("_latest.eventtime").alias("eventtime"),
    )


def dangling_position_refs(events: DataFrame, positions: DataFrame) -> DataFrame:
    """Events whose positionid matches no stored position (one row per event id)."""
    return (
        events.where(F.col("positionid").isNotNull())
        .join(positions.select(F.col("id").alias("positionid")), "positionid", "left_anti")
        .select("id", "deviceid", "type", "eventtime", "positionid")
        .distinct()
    )


def unregistered_event_devices(
    events: DataFrame, devices: DataFrame, device_map: DataFrame
) -> DataFrame:
    """Trackers sending events but missing from the registry or the device-to-vehicle map."""
    per_device = events.groupBy("deviceid").agg(
        F.count_distinct("id").alias("events"),
        F.min("eventtime").alias("first_eventtime"),
        F.max("eventtime").alias("last_eventtime"),
    )
    registered = devices.select(F.col("id").alias("deviceid")).distinct().withColumn(
        "registered", F.lit(True)
    )
    mapped = device_map.select("deviceid").distinct().withColumn("mapped", F.lit(True))
    flagged = per_device.join(registered, "deviceid", "left").join(mapped, "deviceid", "left")
    return flagged.select(
        "deviceid",
        F.coalesce("registered", F.lit(False)).alias("registered"),
        F.coalesce("mapped", F.lit(False)).alias("mapped"),
        "events",
        "first_eventtime",
        "last_eventtime",
    ).where(~F.col("registered") | ~F.col("mapped"))


def map_conflicts(device_map: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Devices with two or more map rows: repeats, several vehicles, unknown vehicles.

    Aggregated per (device, vehicle) first, then per device, so only the company count
    remains a distinct count and Spark needs no Expand."""
    known = vehicles.select(F.col("vehicle_id").alias("vehicleid"), "company_id")
    per_pair = device_map.groupBy("deviceid", "vehicleid").agg(F.count(F.lit(1)).alias("rows"))
    rows = per_pair.join(known, "vehicleid", "left")
    return rows.groupBy("deviceid").agg(
        F.sum("rows").cast("long").alias("map_rows"),
        F.count(F.lit(1)).alias("vehicles"),
        F.count("company_id").alias("known_vehicles"),
        F.count_distinct("company_id").alias("companies"),
    ).where(F.col("map_rows") >= 2).select(
        "deviceid",
        "map_rows",
        "vehicles",
        (F.col("map_rows") - F.col("vehicles")).alias("repeated_rows"),
        "known_vehicles",
        "companies",
    )


def vehicle_type_conflicts(vehicle_zones: DataFrame) -> DataFrame:
    """Vehicles with two or more vehicle_zones rows, and the type the report uses."""
    return vehicle_zones.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("type_rows"),
        F.count_distinct("vehicle_type").alias("distinct_types"),
        F.min("vehicle_type").alias("chosen_type"),
    ).where(F.col("type_rows") >= 2)


def silent_roster_devices(
    roster: DataFrame, log: DataFrame, events: DataFrame, period: ReportPeriod
) -> DataFrame:
    """Roster devices with no log row in the period, and when they were last heard before."""
    per_device = roster.groupBy("deviceid").agg(F.count_distinct("company_id").alias("companies"))
    silent = per_device.join(log.select("deviceid").distinct(), "deviceid", "left_anti")
    cutoff = F.lit(period.first_day).cast("timestamp_ntz")
    earlier = (
        events.where(F.col("eventtime") < cutoff)
        .groupBy("deviceid")
        .agg(F.max("eventtime").alias("last_event_before"))
    )
    return silent.join(earlier, "deviceid", "left").select(
        "deviceid", "companies", "last_event_before"
    )
