"""Twice-daily refresh of the warehouse copies of the operational reference tables.

Each refresh replaces its target as a whole (see ``refresh_snapshot``): readers see the old
or the new copy, never a mix. Rows are copied exactly, repeats and NULLs included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from uptrack.operators import fleet, history
from uptrack.schemas import FLEET_HISTORY, SOURCE_SCHEMAS
from uptrack.sources.sinks import read_snapshot, refresh_snapshot
from uptrack.sources.tables import Sources, read_table

# Refresh tasks in run order: (task, source table, warehouse table).
REFERENCE_TASKS = (
    ("company_vehicle_new", "company_vehicles_new", "company_vehicles_new"),
    ("company_vehicle_inactive", "company_vehicle_inactive", "company_vehicle_inactive"),
    ("device_vehicle_map", "device_vehicle_map", "device_vehicle_map"),
    ("point_of_interest", "point_of_interest", "point_of_interest"),
    ("devices", "devices", "devices"),
    ("company_info", "company_info", "company_info"),
    ("company_vehicles", "company_vehicles", "company_vehicles"),
    ("third_party_logistics", "third_party_logistics", "third_party_logistics"),
    ("company_drivers", "company_drivers", "company_drivers"),
)


def _read_source(spark: SparkSession, location: str, source: str) -> DataFrame:
    if source in SOURCE_SCHEMAS:
        return read_table(spark, location, source)
    return spark.read.parquet(f"{location.rstrip('/')}/{source}.parquet")


def refresh_table(spark: SparkSession, location: str, warehouse: str, source: str, target: str) -> DataFrame:
    """Replace ``target`` with the rows of ``source``; returns the target after the refresh."""
    df = _read_source(spark, location, source)
    path = f"{warehouse.rstrip('/')}/{target}"
    refresh_snapshot(df, path)
    return read_snapshot(spark, path, df.schema)


def refresh_reference_tables(spark: SparkSession, location: str, warehouse: str) -> DataFrame:
    """Run the nine refreshes one after another; a missing source is reported, not fatal.

    Returns task, source, rows (after the refresh) and status for each task.
    """
    results = []
    for task, source, target in REFERENCE_TASKS:
        try:
            refreshed = refresh_table(spark, location, warehouse, source, target)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            results.append((task, source, None, "source missing"))
            continue
        results.append((task, source, refreshed.count(), "refreshed"))
    return spark.createDataFrame(results, "task STRING, source STRING, rows BIGINT, status STRING").select(
        "task", "source", "rows", F.col("status")
    )


def fleet_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored history of which vehicle and company each tracker belonged to."""
    return read_snapshot(spark, f"{warehouse.rstrip('/')}/fleet_history", FLEET_HISTORY)


def refresh_fleet_history(spark: SparkSession, location: str, warehouse: str, refreshed_at) -> DataFrame:
    """Bring the stored fleet history up to date with the reference tables; returns it.

    Readers see the history before or after the refresh. If it fails, the old one stays.
    """
    s = Sources(spark, location)
    current = fleet.report_dimensions(s.devices, s.device_map, s.vehicles, s.vehicle_zones)
    updated = history.update_history(fleet_history(spark, warehouse), current, refreshed_at)
    refresh_snapshot(updated, f"{warehouse.rstrip('/')}/fleet_history")
    return fleet_history(spark, warehouse)
