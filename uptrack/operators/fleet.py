"""Who is measured: the roster of devices per active company, and report dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptrack.operators.periods import ReportPeriod

ACTIVE_STATUS = 1
TEXT_LIMIT = 100  # zone and sub_zone are reported as their first 100 characters


def active_company_ids(companies: DataFrame) -> DataFrame:
    return companies.where(F.col("company_status") == ACTIVE_STATUS).select("company_id").distinct()


def fleet_roster(
    devices: DataFrame, device_map: DataFrame, vehicles: DataFrame, companies: DataFrame
) -> DataFrame:
    """Distinct (company_id, zone, deviceid) of registered devices fitted in vehicles of
    active companies. Zone is kept exactly as stored; a device in two zones gives two rows.

    The dimension joins are left to the planner: with AQE, a side whose measured size
    falls under the broadcast threshold is broadcast, and larger ones are shuffled.
    """
    fitted = device_map.select("deviceid", "vehicleid").join(
        vehicles.select(F.col("vehicle_id").alias("vehicleid"), "company_id", "zone"), "vehicleid"
    )
    return (
        fitted.join(active_company_ids(companies), "company_id", "left_semi")
        .join(devices.select(F.col("id").alias("deviceid")), "deviceid", "left_semi")
        .select("company_id", "zone", "deviceid")
        .distinct()
    )


def with_days(df: DataFrame, period: ReportPeriod) -> DataFrame:
    """Each row once per report day, generated in place (no join, no shuffle)."""
    days = F.sequence(F.lit(period.first_day), F.lit(period.last_day))
    if period.n_days == 0:
        return df.withColumn("day", F.lit(None).cast("date")).where(F.lit(False))
    return df.withColumn("day", F.explode(days))


def device_day_spine(roster: DataFrame, period: ReportPeriod) -> DataFrame:
    """Every roster row on every report day, with the day's window."""
    return with_days(roster, period).select(
        "company_id",
        "zone",
        "deviceid",
        "day",
        period.window_of(F.col("day"), "start").alias("start_date"),
        period.window_of(F.col("day"), "end").alias("end_date"),
    )


def vehicle_types(vehicle_zones: DataFrame) -> DataFrame:
    """The reported type of each vehicle: its smallest non-NULL type in code-point order."""
    return vehicle_zones.groupBy("vehicle_id").agg(F.min("vehicle_type").alias("vehicle_type"))


def report_dimensions(
    devices: DataFrame, device_map: DataFrame, vehicles: DataFrame, vehicle_zones: DataFrame
) -> DataFrame:
    """Distinct (deviceid, vehicle_id) pairs of registered devices and rostered vehicles,
    with the vehicle's company, registration, zone, sub-zone and type. Company status is
    not checked."""
    pairs = (
        device_map.select("deviceid", F.col("vehicleid").alias("vehicle_id"))
        .distinct()
        .join(devices.select(F.col("id").alias("deviceid")), "deviceid", "left_semi")
    )
    return (
        pairs.join(vehicles, "vehicle_id")
        .join(vehicle_types(vehicle_zones), "vehicle_id", "left")
        .select(
            "deviceid",
            "vehicle_id",
            "company_id",
            "registration_num",
            F.substring("zone", 1, TEXT_LIMIT).alias("zone"),
            F.substring("sub_zone", 1, TEXT_LIMIT).alias("sub_zone"),
            "vehicle_type",
        )
    )


def pending_companies(companies: DataFrame, period: ReportPeriod, analysis: DataFrame) -> DataFrame:
    """Active company-days of the period that the stored analysis holds no row for."""
    done = analysis.select("company_id", F.to_date("report_date").alias("day")).distinct()
    return with_days(active_company_ids(companies), period).join(
        done, ["company_id", "day"], "left_anti"
    ).select("company_id", "day")
