"""Declared schemas of the source tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql.types import StructType

SOURCE_SCHEMAS = {
    "tc_events": (
        "id BIGINT, type STRING, eventtime TIMESTAMP_NTZ, deviceid BIGINT, positionid BIGINT, "
        "geofenceid BIGINT, attributes STRING, maintenanceid BIGINT"
    ),
    "tc_positions": (
        "id BIGINT, deviceid BIGINT, protocol STRING, servertime TIMESTAMP_NTZ, "
        "fixtime TIMESTAMP_NTZ, valid BOOLEAN, latitude DOUBLE, longitude DOUBLE, speed DOUBLE, "
        "course DOUBLE, address STRING"
    ),
    "devices": "id BIGINT, uniqueid STRING, name STRING, model STRING, disabled BOOLEAN",
    "device_vehicle_map": "deviceid BIGINT, vehicleid BIGINT",
    "company_vehicles_new": (
        "vehicle_id BIGINT, company_id BIGINT, registration_num STRING, zone STRING, sub_zone STRING"
    ),
    "vehicle_zones": "vehicle_id BIGINT, zone STRING, vehicle_type STRING",
    "active_companies": "company_id BIGINT, company_name STRING, company_status INT",
    "point_of_interest": (
        "poi_id BIGINT, company_id BIGINT, name STRING, category STRING, latitude DOUBLE, "
        "longitude DOUBLE, radius_m DOUBLE"
    ),
    "company_drivers": (
        "driver_id BIGINT, company_id BIGINT, driver_code STRING, full_name STRING, active BOOLEAN"
    ),
    "report_settings": "start_time STRING, end_time STRING",
}

EVENT_LOG = (
    "id BIGINT, type STRING, servertime TIMESTAMP_NTZ, deviceid BIGINT, positionid BIGINT, "
    "geofenceid BIGINT, attributes STRING, maintenanceid BIGINT, event_latitude DOUBLE, "
    "event_longitude DOUBLE, address STRING, log_date DATE"
)
VISIBILITY_LOSS_ANALYSIS = (
    "company_id BIGINT, report_date TIMESTAMP_NTZ, deviceid BIGINT, zone STRING, "
    "offline_duration BIGINT, power_cut INT"
)
TBL_VISIBILITY = (
    "cnt BIGINT, report_date TIMESTAMP_NTZ, registration_num STRING, zone STRING, "
    "sub_zone STRING, vehicle_type STRING, visibility DOUBLE, visibility_loss DOUBLE, "
    "offline_duration BIGINT, year INT, month INT, day INT, week_num INT, count BIGINT, "
    "is_sunday STRING, week_desc STRING, company_id BIGINT"
)
ECO_DRIVING = (
    "id BIGINT, type STRING, servertime TIMESTAMP_NTZ, deviceid BIGINT, positionid BIGINT, "
    "geofenceid BIGINT, alarm_type STRING, latitude DOUBLE, longitude DOUBLE, address STRING, "
    "report_date DATE"
)
FLEET_HISTORY = (
    "deviceid BIGINT, vehicle_id BIGINT, company_id BIGINT, registration_num STRING, zone STRING, "
    "sub_zone STRING, vehicle_type STRING, valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ"
)
WINDOWS = "day DATE, start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ, is_sunday INT"


def struct(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def columns(ddl: str) -> list[str]:
    """Column names of a flat DDL string (no session needed)."""
    return [part.split()[0] for part in ddl.split(",")]
