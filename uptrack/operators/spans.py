"""Stretches of time per tracker, such as trips and outages, and the fixes taken during them.

Spans may last for months, and one tracker may send a third of all rows. So events are compared
with their neighbours inside hours, where only the first and the last of each hour also meet across
hours, and spans meet fixes hour by hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptrack.operators.availability import TwoState


def with_neighbour(events: DataFrame, column: str, offset: int, name: str) -> DataFrame:
    """``events`` with ``name``: the ``column`` of the tracker's next event (``offset`` 1) or of the
    one before (-1), by time, then id. ``events`` hold their ``hour``."""
    in_hour = Window.partitionBy("deviceid", "hour").orderBy("servertime", "id")
    value = F.struct(F.col(column).alias("value"))  # never null itself, so null tells that there is no neighbour
    is_edge = F.lag(F.lit(1)).over(in_hour).isNull() | F.lead(F.lit(1)).over(in_hour).isNull()
    across = Window.partitionBy("deviceid", F.when(~F.col("_is_edge"), F.col("hour"))).orderBy("servertime", "id")
    return (
        events.withColumns({"_inside": F.lead(value, offset).over(in_hour), "_is_edge": is_edge})
        .withColumn(name, F.coalesce("_inside", F.lead(value, offset).over(across))["value"])
        .drop("_inside", "_is_edge")
    )


def state_spans(log: DataFrame, state: TwoState) -> DataFrame:
    """When each tracker was in the opened ``state``: ``start_event_id``, ``deviceid``,
    ``started_at`` and ``ended_at``, null if it never left the state.

    Repeated events of one type, and copies of an event, neither start nor end anything.
    """
    events = log.where(F.col("type").isin(*state.types)).select(
        "id", "deviceid", "servertime", F.date_trunc("hour", "servertime").alias("hour"), (F.col("type") == state.opens).alias("opens")
    )
    changes = with_neighbour(events, "opens", -1, "was_open").where(F.col("opens") != F.coalesce("was_open", F.lit(False)))
    return with_neighbour(changes, "servertime", 1, "ended_at").where("opens").select(
        F.col("id").alias("start_event_id"), "deviceid", F.col("servertime").alias("started_at"), "ended_at"
    )


def with_fixes(spans: DataFrame, since: str, until: str, fixes: DataFrame) -> DataFrame:
    """``spans``, once for each ``fix`` that their tracker took from ``since`` to ``until``, both
    included, with its ``hour``. Each hour of a span without fixes gives one row with a null ``fix``."""
    hours = F.sequence(F.date_trunc("hour", since), F.date_trunc("hour", until), F.expr("INTERVAL 1 HOUR"))
    taken = fixes.select(
        F.col("deviceid").alias("_deviceid"), F.date_trunc("hour", "fixtime").alias("_hour"),
        F.struct("fixtime", "id", "latitude", "longitude", "speed").alias("fix"),
    )
    same = (F.col("deviceid") == F.col("_deviceid")) & (F.col("hour") == F.col("_hour")) & F.col("fix.fixtime").between(F.col(since), F.col(until))
    return spans.withColumn("hour", F.explode(hours)).join(taken, same, "left").drop("_deviceid", "_hour")
