"""The event log: tracker events of the report windows with their GPS position."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptrack.functions.attributes import alarm_kind, has_alarm_kind, unreadable_reason
from uptrack.operators.periods import ReportPeriod, window_filter
from uptrack.schemas import EVENT_LOG, columns

ONLINE = "deviceOnline"
OFFLINE = "deviceUnknown"
STATUS_TYPES = (ONLINE, OFFLINE)
ALARM = "alarm"
POWER_CUT = "powerCut"
# Alarm kinds of the harsh-driving report, matched exactly (case and spelling).
HARSH_KINDS = ("hardAcceleration", "hardBraking", "hardCornering")

LOG_COLUMNS = columns(EVENT_LOG)


def enrich_events(events: DataFrame, positions: DataFrame) -> DataFrame:
    """Events with their position (left outer join on positionid), one row per event id.

    Events without a positionid never enter the join: NULL keys would all hash to one
    shuffle partition, and most status events carry none. The located half is shuffled by
    positionid for the join and its de-duplication on (positionid, id) reuses that
    partitioning, since copies of an event are equal in every column; so each event row
    crosses the network once. Because copies are equal in every column, ``distinct``
    removes them with a hash aggregate (``dropDuplicates`` on the id would carry the other
    columns through ``first`` and force a sort of every event).
    """
    fixes = positions.select(
        F.col("id").alias("_position_id"),
        F.col("latitude").alias("event_latitude"),
        F.col("longitude").alias("event_longitude"),
        F.col("address"),
    )
    located = (
        events.where(F.col("positionid").isNotNull())
        .join(fixes, F.col("positionid") == F.col("_position_id"), "left")
        .drop("_position_id")
        .distinct()
    )
    unlocated = (
        events.where(F.col("positionid").isNull())
        .distinct()
        .select(
            "*",
            F.lit(None).cast("double").alias("event_latitude"),
            F.lit(None).cast("double").alias("event_longitude"),
            F.lit(None).cast("string").alias("address"),
        )
    )
    both = located.unionByName(unlocated)
    return both.select(
        "id",
        "type",
        F.col("eventtime").alias("servertime"),
        "deviceid",
        "positionid",
        "geofenceid",
        "attributes",
        "maintenanceid",
        "event_latitude",
        "event_longitude",
        "address",
        F.to_date("eventtime").alias("log_date"),
    )


def positions_in_range(events: DataFrame, positions: DataFrame) -> DataFrame:
    """The positions whose id lies between the smallest and largest positionid of ``events``.

    Position ids follow receipt time, so for a short period this range is a thin slice of
    the table and the filter, pushed into the Parquet scan, skips the other row groups. One
    scalar aggregate over the events' positionid column decides the range.
    """
    low, high = events.agg(F.min("positionid"), F.max("positionid")).first()
    if low is None:
        return positions.where(F.lit(False))
    return positions.where(F.col("id").between(low, high))


def ingest_events(
    events: DataFrame, positions: DataFrame, period: ReportPeriod, prune_positions: bool = False
) -> DataFrame:
    """The event-log rows of a period: events inside the window of their own date, located.

    Depends only on the period and the tables, so reruns and overlapping periods give the
    same rows for the same days. ``prune_positions`` reads only the position-id range the
    period's events refer to; worth it when the period is short next to the table.
    """
    windowed = window_filter(events, "eventtime", period)
    if prune_positions:
        positions = positions_in_range(windowed, positions)
    return enrich_events(windowed, positions)


def windowed_events(events: DataFrame, period: ReportPeriod) -> DataFrame:
    """Events inside the window of their own date, in the log's layout but without positions
    and still holding re-delivered copies. Enough for every measure that needs no
    location; operators that count events drop the copies themselves."""
    return window_filter(events, "eventtime", period).select(
        "id",
        "type",
        F.col("eventtime").alias("servertime"),
        "deviceid",
        "positionid",
        "geofenceid",
        "attributes",
        "maintenanceid",
        F.to_date("eventtime").alias("log_date"),
    )


def status_events(log: DataFrame, types: Iterable[str] = STATUS_TYPES) -> DataFrame:
    """Events of the state-changing ``types`` (default online and offline) with their
    calendar day; other types never change state."""
    return log.where(F.col("type").isin(*list(types))).select(
        "id", "deviceid", "type", "servertime", F.to_date("servertime").alias("day")
    )


def alarm_events(
    log: DataFrame, kinds: Iterable[str] | None = None, with_location: bool = True
) -> DataFrame:
    """Alarm rows with the kind read from their JSON attributes (NULL when unreadable)."""
    location = ["event_latitude", "event_longitude"] if with_location else []
    alarms = log.where(F.col("type") == ALARM).select(
        "id",
        "deviceid",
        "servertime",
        alarm_kind(F.col("attributes")).alias("alarm_type"),
        F.to_date("servertime").alias("report_date"),
        *location,
    )
    if kinds is not None:
        alarms = alarms.where(F.col("alarm_type").isin(*list(kinds)))
    return alarms


def harsh_driving_rows(log: DataFrame, kinds: Iterable[str] = HARSH_KINDS) -> DataFrame:
    """Harsh-driving alarms in the layout of the eco_driving table."""
    return (
        log.where((F.col("type") == ALARM) & has_alarm_kind(F.col("attributes"), kinds))
        .select(
            "id",
            "type",
            "servertime",
            "deviceid",
            "positionid",
            "geofenceid",
            alarm_kind(F.col("attributes")).alias("alarm_type"),
            F.col("event_latitude").alias("latitude"),
            F.col("event_longitude").alias("longitude"),
            "address",
            F.to_date("servertime").alias("report_date"),
        )
    )


def malformed_alarms(log: DataFrame) -> DataFrame:
    """Alarm rows whose attributes hold no readable kind, with the first reason that applies."""
    return (
        log.where(F.col("type") == ALARM)
        .withColumn("reason", unreadable_reason(F.col("attributes")))
        .where(F.col("reason").isNotNull())
        .select("id", "deviceid", "servertime", "attributes", "reason")
    )


def merge_event_log(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert by event id: batch rows win; stored rows whose id is not in the batch stay."""
    kept = stored.join(batch.select("id"), "id", "left_anti")
    return batch.select(*LOG_COLUMNS).unionByName(kept.select(*LOG_COLUMNS))
