"""Where trackers lose their connection.

Many trackers that lose it in one area point to a gap in the network; one that loses it everywhere is
faulty itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptrack.operators.availability import TwoState
from uptrack.operators.events import OFFLINE, ONLINE
from uptrack.operators.periods import ReportPeriod
from uptrack.operators.places import valid_fixes
from uptrack.operators.spans import state_spans

CELLS_PER_DEGREE = 10
#: A lost connection lies at the tracker's latest fix, unless that is older than this.
LONGEST_AGE = "INTERVAL 60 MINUTES"


def with_latest_fix(losses: DataFrame, fixes: DataFrame) -> DataFrame:
    """``losses`` (``start_event_id``, ``deviceid``, ``started_at``) with ``fix``, the tracker's latest one
    up to then, null if there is none or it is too old.

    A loss is laid among the fixes of its own hour and of the hour before. There it takes the one in
    front of it, so it never meets all the others, however many a busy tracker sends.
    """
    hour = F.date_trunc("hour", "started_at")
    hours = F.explode(F.array(hour, hour - F.expr("INTERVAL 1 HOUR")))
    asked = losses.select("deviceid", F.col("started_at").alias("time"), hours.alias("hour"), "start_event_id", F.lit(True).alias("is_loss"))
    taken = fixes.where("deviceid is not null").select(
        "deviceid", F.col("fixtime").alias("time"), F.date_trunc("hour", "fixtime").alias("hour"), "id", "latitude", "longitude", F.lit(False).alias("is_loss")
    )
    fix = F.when(~F.col("is_loss"), F.struct(F.col("time").alias("fixtime"), "id", "latitude", "longitude"))
    order = Window.partitionBy("deviceid", "hour").orderBy("time", "is_loss", "id", "latitude", "longitude")
    latest = F.last(fix, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = asked.unionByName(taken, allowMissingColumns=True).withColumn("fix", latest).where("is_loss")
    recent = F.when(F.col("fix.fixtime") >= F.col("time") - F.expr(LONGEST_AGE), F.col("fix"))
    return found.groupBy("start_event_id", "deviceid").agg(F.max(recent).alias("fix"))


def coverage_dead_zones(log: DataFrame, positions: DataFrame, period: ReportPeriod) -> DataFrame:
    """Per map cell with fixes: lost connections, fixes, the trackers of both, and losses per fix.

    Losses without a recent fix share one row without a cell, so that none goes missing.
    """
    fixes = valid_fixes(positions, period)
    outages = state_spans(log, TwoState(opens=OFFLINE, closes=ONLINE))
    placed = with_latest_fix(outages.select("start_event_id", "deviceid", "started_at"), fixes)

    def per_tracker(rows: DataFrame, place: str, losses: int) -> DataFrame:
        cells = [F.floor(F.col(f"{place}{c}") * CELLS_PER_DEGREE).alias(name) for c, name in (("latitude", "cell_lat"), ("longitude", "cell_lon"))]
        return rows.select("deviceid", *cells, F.lit(losses).alias("losses"), F.lit(1 - losses).alias("fixes"))

    counts = per_tracker(placed, "fix.", 1).union(per_tracker(fixes, "", 0))
    trackers = counts.groupBy("cell_lat", "cell_lon", "deviceid").agg(F.sum("losses").alias("losses"), F.sum("fixes").alias("fixes"))
    return (
        trackers.groupBy("cell_lat", "cell_lon")
        .agg(
            F.sum("losses").alias("losses"),
            F.count_if(F.col("losses") > 0).alias("lost_trackers"),
            F.sum("fixes").alias("fixes"),
            F.count_if(F.col("fixes") > 0).alias("trackers"),
        )
        .withColumn("loss_rate", F.try_divide(F.col("losses"), F.col("fixes")))
    )
