"""Visits of vehicles to their company's points of interest.

A fix can only be at a place in its own or a neighbouring grid cell, so fixes meet places through
an equi-join on company and cell, and the exact distance decides.

A visit is an unbroken run of a tracker's fixes. Fixes are numbered and runs are found inside
hours; runs that end with one hour's last fix and go on with the next one's first are then
joined. So no task holds more than an hour of one tracker's fixes, even if it sends a
third of them all, or one row for each hour that it stays at a place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptrack.functions.geo import cell, cells_within, great_circle_m
from uptrack.functions.timecalc import secs
from uptrack.operators.periods import ReportPeriod
from uptrack.session import dealt_out

#: Degrees; about the size of the largest usual places, which then touch few cells.
CELL = 0.05


def valid_fixes(positions: DataFrame, period: ReportPeriod) -> DataFrame:
    """Valid fixes taken on the days of the period. The bounds reach the scan."""
    first, after = (F.lit(str(d)).cast("timestamp_ntz") for d in (period.first_day, period.day_after()))
    return positions.where(F.col("valid") & (F.col("fixtime") >= first) & (F.col("fixtime") < after))


def numbered_fixes(fixes: DataFrame) -> DataFrame:
    """``fixes`` with ``hour`` and ``seq``, their number among the tracker's fixes in time order."""
    fixes = dealt_out(fixes.withColumn("hour", F.date_trunc("hour", "fixtime")), "deviceid", "hour")
    in_hour = Window.partitionBy("deviceid", "hour").orderBy("fixtime", "id")
    earlier = Window.partitionBy("deviceid").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        fixes.groupBy("deviceid", "hour")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("deviceid", "hour", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    )
    return (
        fixes.withColumn("place_in_hour", F.row_number().over(in_hour))
        .join(offsets, ["deviceid", "hour"])
        .withColumn("seq", F.col("offset") + F.col("place_in_hour"))
        .drop("offset", "place_in_hour")
    )


def _runs(rows: DataFrame, within: list[str], first: str, last: str) -> DataFrame:
    """``rows`` with ``run``: equal where one row's ``first`` follows the ``last`` of the row before."""
    order = Window.partitionBy(*within).orderBy(first)
    breaks = F.coalesce(F.lag(last).over(order) + 1 != F.col(first), F.lit(True))
    return rows.withColumn("breaks", breaks.cast("int")).withColumn("run", F.sum("breaks").over(order))


def place_visits(positions: DataFrame, places: DataFrame, dimensions: DataFrame, period: ReportPeriod) -> DataFrame:
    """One row for each visit of a tracker to a place of a company that it works for."""
    members = dimensions.select("company_id", "deviceid").distinct()
    fixes = valid_fixes(positions, period).select("id", "deviceid", "fixtime", "latitude", "longitude")
    fixes = numbered_fixes(fixes.join(members.select("deviceid").distinct(), "deviceid", "left_semi"))
    near = places.select(
        "poi_id", "company_id", "radius_m", F.col("latitude").alias("place_lat"), F.col("longitude").alias("place_lon"),
        F.inline(cells_within(F.col("latitude"), F.col("longitude"), F.col("radius_m"), CELL)),
    )
    there = great_circle_m(F.col("latitude"), F.col("longitude"), F.col("place_lat"), F.col("place_lon")) <= F.col("radius_m")
    at_place = (
        fixes.withColumns({"cell_lat": cell(F.col("latitude"), CELL), "cell_lon": cell(F.col("longitude"), CELL)})
        .join(members, "deviceid")
        .join(near, ["company_id", "cell_lat", "cell_lon"])
        .where(there)
        .select("poi_id", "company_id", "deviceid", "hour", "seq", "id", "fixtime")
    )
    visit = ["poi_id", "company_id", "deviceid"]
    in_hour = _runs(at_place, [*visit, "hour"], "seq", "seq").groupBy(*visit, "hour", "run").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min_by("id", "seq").alias("first_id"),
        F.min("fixtime").alias("first_time"),
        F.max("fixtime").alias("last_time"),
    )
    whole = _runs(dealt_out(in_hour.drop("run"), *visit), visit, "first_seq", "last_seq").groupBy(*visit, "run").agg(
        F.min_by("first_id", "first_seq").alias("first_position_id"),
        F.min("first_time").alias("arrived_at"),
        F.max("last_time").alias("last_seen_at"),
        F.sum(F.col("last_seq") - F.col("first_seq") + 1).alias("fixes"),
    )
    return whole.select(
        "poi_id", "first_position_id", "company_id", "deviceid", "arrived_at", "last_seen_at",
        secs(F.col("arrived_at"), F.col("last_seen_at")).alias("seconds"), "fixes",
    )
