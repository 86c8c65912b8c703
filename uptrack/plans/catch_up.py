"""Bring all stored tables up to date after late or corrected events arrived.

A changed event changes its own day. If it changes a tracker's last status of the day, it also
changes later days: all silent ones, and the next one with a status event, whose first gap
depends on the status before. Later days don't notice. Only these days are computed
and written again; the others stay as they were stored.

What changed is written down before the table in question is replaced: the changed events before
the log, the changed rows before the analysis. A run that finds such notes goes on from them, so
a stop between any two tables leaves nothing outdated. The notes are emptied at the end.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from uptrack.operators import availability, events
from uptrack.operators.periods import ReportPeriod, report_period
from uptrack.plans.runs import Warehouse, refresh_day_tables, uptime_rows
from uptrack.schemas import VISIBILITY_LOSS_ANALYSIS, columns
from uptrack.sources.sinks import (
    PARTITION_COLUMN,
    materialize,
    overwrite_days,
    read_snapshot,
    refresh_snapshot,
    stored_days,
)
from uptrack.sources.tables import Sources, as_sources

CHANGED_EVENTS = "day DATE, id BIGINT, deviceid BIGINT"
CHANGED_ANALYSIS = "day DATE, company_id BIGINT, zone STRING, deviceid BIGINT"


class _Notes:
    """Changes found by this run and by earlier ones that did not finish."""

    def __init__(self, wh: Warehouse, name: str, ddl: str):
        self.spark, self.path, self.ddl = wh.spark, wh.path(f"_catch_up/{name}"), ddl

    def read(self) -> DataFrame:
        return read_snapshot(self.spark, self.path, self.ddl)

    def add(self, changes: DataFrame) -> DataFrame:
        refresh_snapshot(self.read().union(changes.select(*columns(self.ddl))).distinct(), self.path)
        return self.read()

    def clear(self) -> None:
        refresh_snapshot(self.read().where(F.lit(False)), self.path)


def _days(rows: DataFrame) -> list[date]:
    return sorted(r[0] for r in rows.select("day").distinct().collect())


def changed_events(batch: DataFrame, log: DataFrame) -> DataFrame:
    """Rows of ``batch`` that ``log`` lacks or holds otherwise, as ``new``, with the logged row as ``old``."""
    row = F.struct(*events.LOG_COLUMNS)
    old = log.select("id", row.alias("old"))
    return batch.select("id", row.alias("new")).join(old, "id", "left").where(~F.col("new").eqNullSafe(F.col("old")))


def affected_device_days(touched: DataFrame, last_statuses: DataFrame, last_day: date) -> DataFrame:
    """``deviceid`` and ``day`` wherever a change on one of the ``touched`` device-days can show,
    up to ``last_day``.

    The window holds a tracker's days, never its events.
    """
    statuses = last_statuses.select("deviceid", F.to_date("servertime").alias("day"), F.lit(False).alias("touched"))
    days = touched.select("deviceid", "day", F.lit(True).alias("touched")).union(statuses)
    later = Window.partitionBy("deviceid").orderBy(F.unix_date("day")).rangeBetween(1, Window.unboundedFollowing)
    next_status = F.min(F.when(~F.col("touched"), F.col("day"))).over(later)
    reach = days.withColumn("until", F.least(next_status, F.lit(last_day))).where(F.col("touched") & (F.col("day") <= F.col("until")))
    return reach.select("deviceid", F.explode(F.sequence("day", "until")).alias("day")).distinct()


def _update_log(sources: Sources, period: ReportPeriod, wh: Warehouse, notes: _Notes) -> DataFrame:
    """Upsert the period's events into the stored log; returns the changed events."""
    batch = events.ingest_events(sources.events, sources.positions, period, prune_positions=True)
    changed = materialize(changed_events(batch, wh.log()))
    sides = changed.select(F.explode(F.array("new", "old")).alias("row")).where("row is not null")
    found = sides.select(F.col("row.log_date").alias("day"), "row.id", "row.deviceid")
    rewritten = _days(found)
    noted = notes.add(found)
    if rewritten:
        kept = wh.log(days=rewritten).join(changed, "id", "left_anti").select(*events.LOG_COLUMNS)
        overwrite_days(materialize(kept.union(changed.select("new.*"))), wh.path("lost_visibility_log"), "log_date", rewritten)
    if outdated := _days(noted):
        refresh_day_tables(wh, outdated)
    return noted


def _update_analysis(period: ReportPeriod, wh: Warehouse, changed: DataFrame, notes: _Notes) -> DataFrame:
    """Correct the stored analysis wherever ``changed`` events show; returns its changed rows."""
    last_day = stored_days(wh.spark, wh.path("visibility_loss_analysis")).agg(F.max(PARTITION_COLUMN)).first()[0]
    if last_day is None:
        return notes.read()
    affected = materialize(affected_device_days(changed.select("deviceid", "day").distinct(), wh.last_statuses(), last_day))
    days = _days(affected)
    if not days:
        return notes.read()
    span = ReportPeriod(days[0], days[-1], period.start_time, period.end_time)
    devices = affected.select("deviceid").distinct()
    # Of the days that are not computed again, the last status says all that the others need.
    others = wh.last_statuses(until=days[-1]).where(~F.to_date("servertime").isin(days))
    log = wh.log(days=days).unionByName(others, allowMissingColumns=True).join(devices, "deviceid", "left_semi")
    metrics = availability.device_day_metrics(log, devices, span).join(affected, ["deviceid", "day"], "left_semi")
    new = metrics.select("deviceid", "day", F.struct("offline_duration", "power_cut").alias("new"))

    stored = wh.analysis(days=days).withColumn("day", F.to_date("report_date"))
    differs = F.coalesce(F.col("new") != F.struct("offline_duration", "power_cut"), F.lit(False))
    compared = materialize(stored.join(new, ["deviceid", "day"], "left").withColumn("differs", differs))
    noted = notes.add(compared.where("differs"))
    rewritten = _days(compared.where("differs"))
    if rewritten:
        corrected = compared.where(F.col("day").isin(rewritten)).withColumns(
            {c: F.coalesce(f"new.{c}", c) for c in ("offline_duration", "power_cut")}
        )
        overwrite_days(
            corrected.select(*columns(VISIBILITY_LOSS_ANALYSIS)), wh.path("visibility_loss_analysis"), "report_date", rewritten
        )
    return noted


def _rebuild_reports(sources: Sources, wh: Warehouse, days: list[date]) -> None:
    """Both reports of ``days`` anew from the stored log and analysis."""
    overwrite_days(events.harsh_driving_rows(wh.log(days=days)), wh.path("eco_driving"), "report_date", days)
    overwrite_days(uptime_rows(sources, days, wh), wh.path("tbl_visibility"), "report_date", days)


def catch_up_late_events(spark: SparkSession, location: str, warehouse: str, first_day, last_day) -> DataFrame:
    """Take over events of the period that are new or corrected, and correct every stored day
    that they change, also after the period.

    Returns ``day``, ``changed_events`` and ``changed_analysis`` for each changed day; a second
    call returns none. The analysis keeps its rows: who was measured on a day stays as stored.
    """
    sources = as_sources(spark, location)
    period = report_period(sources.settings, first_day, last_day)
    wh = Warehouse(spark, warehouse)
    event_notes, analysis_notes = _Notes(wh, "events", CHANGED_EVENTS), _Notes(wh, "analysis", CHANGED_ANALYSIS)

    changed = _update_log(sources, period, wh, event_notes)
    corrected = _update_analysis(period, wh, changed, analysis_notes)
    by_event = changed.groupBy("day").agg(F.count_distinct("id").alias("changed_events"))
    by_row = corrected.groupBy("day").agg(F.count(F.lit(1)).alias("changed_analysis"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("changed_events", "changed_analysis")]
    result = materialize(by_event.join(by_row, "day", "full").select("day", *counts))
    if days := _days(result):
        _rebuild_reports(sources, wh, days)
    event_notes.clear()
    analysis_notes.clear()
    return result
