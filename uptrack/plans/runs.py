"""Runs that write the warehouse tables: the daily run, backfills, resumes and repairs.

Every step is idempotent, so a run can be retried or resumed after a stop:

* the event log replaces whole days (dynamic partition overwrite), so reloading a day
  never duplicates it;
* the offline analysis appends only the (company, day) pairs it does not hold yet;
* the uptime and harsh-driving reports append only rows dated after their latest day;
* a repair overwrites one day in every table and leaves the others untouched.

All work is distributed; the driver only sees settings, dates, and row counts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptrack.operators import availability, events, fleet, reports
from uptrack.operators.periods import ReportPeriod, as_date, report_period
from uptrack.schemas import ECO_DRIVING, EVENT_LOG, TBL_VISIBILITY, VISIBILITY_LOSS_ANALYSIS
from uptrack.sources.sinks import (
    PARTITION_COLUMN,
    append_rows,
    ensure_table,
    incremental_append,
    materialize,
    overwrite_days,
    read_stored,
    stored_days,
)
from uptrack.sources.tables import Sources, as_sources

QUARANTINE = "id BIGINT, deviceid BIGINT, servertime TIMESTAMP_NTZ, attributes STRING, reason STRING"
LAST_STATUSES = "id BIGINT, type STRING, deviceid BIGINT, servertime TIMESTAMP_NTZ"
# The warehouse tables and their declared schemas.
TABLES = {
    "lost_visibility_log": EVENT_LOG,
    "visibility_loss_analysis": VISIBILITY_LOSS_ANALYSIS,
    "tbl_visibility": TBL_VISIBILITY,
    "eco_driving": ECO_DRIVING,
    "alarm_quarantine": QUARANTINE,
    "last_statuses": LAST_STATUSES,
}


@dataclass(frozen=True)
class Warehouse:
    """The written tables, one Parquet folder each under ``root``."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        for table, ddl in TABLES.items():
            ensure_table(self.spark, self.path(table), ddl)

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def log(self, since=None, until=None, days=None) -> DataFrame:
        return read_stored(self.spark, self.path("lost_visibility_log"), EVENT_LOG, since, until, days)

    def analysis(self, since=None, until=None, days=None) -> DataFrame:
        return read_stored(
            self.spark, self.path("visibility_loss_analysis"), VISIBILITY_LOSS_ANALYSIS, since, until, days
        )

    def uptime(self) -> DataFrame:
        return read_stored(self.spark, self.path("tbl_visibility"), TBL_VISIBILITY)

    def harsh(self) -> DataFrame:
        return read_stored(self.spark, self.path("eco_driving"), ECO_DRIVING)

    def quarantine(self, since=None, until=None) -> DataFrame:
        return read_stored(self.spark, self.path("alarm_quarantine"), QUARANTINE, since, until)

    def last_statuses(self, since=None, until=None) -> DataFrame:
        return read_stored(self.spark, self.path("last_statuses"), LAST_STATUSES, since, until)


def _log_between(wh: Warehouse, first: date, last: date) -> DataFrame:
    """Stored log rows of ``first..last``, read from those day partitions only."""
    return wh.log(first, last)


def _analysed_log(wh: Warehouse, since: date | None, period: ReportPeriod) -> DataFrame:
    """What the offline analysis of a period reads: the period's stored log, and of every earlier
    day from ``since`` on (None: all that are stored) each device's last status only."""
    earlier = wh.last_statuses(since, period.first_day - timedelta(days=1))
    return _log_between(wh, period.first_day, period.last_day).unionByName(
        earlier.withColumn("log_date", F.to_date("servertime")), allowMissingColumns=True
    )


# ---- steps --------------------------------------------------------------------------------

def quarantine_alarms(log: DataFrame, days: list[date], wh: Warehouse) -> int:
    """Replace the quarantined alarms of ``days`` by those of ``log``; returns how many."""
    return overwrite_days(events.malformed_alarms(log).distinct(), wh.path("alarm_quarantine"), "servertime", days)


def refresh_day_tables(wh: Warehouse, days: list[date]) -> None:
    """Take the quarantined alarms and last statuses of ``days`` anew from the stored log."""
    log = wh.log(days=days)
    quarantine_alarms(log, days, wh)
    overwrite_days(availability.last_status_of_day(log), wh.path("last_statuses"), "servertime", days)


def load_event_log(sources: Sources, period: ReportPeriod, wh: Warehouse) -> DataFrame:
    """Load the period's events into the day-partitioned log, replacing those days, quarantine
    alarms whose kind is unreadable and keep each device's last status of the day. Returns rows
    loaded per day."""
    batch = events.ingest_events(sources.events, sources.positions, period, prune_positions=True)
    days = period.days()
    overwrite_days(batch, wh.path("lost_visibility_log"), "log_date", days)
    refresh_day_tables(wh, days)
    return (
        _log_between(wh, period.first_day, period.last_day)
        .groupBy("log_date")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def load_missing_days(sources: Sources, period: ReportPeriod, wh: Warehouse) -> None:
    """Load the days of the period that the stored log lacks, so that an analysis never takes them
    for days without events. Loaded days stay as they are."""
    days = stored_days(wh.spark, wh.path("lost_visibility_log")).distinct()
    stored = {r[0] for r in days.where(F.col(PARTITION_COLUMN).between(F.lit(period.first_day), F.lit(period.last_day))).collect()}
    missing = [d for d in period.days() if d not in stored]
    if missing:
        batch = events.ingest_events(sources.events, sources.positions, period, prune_positions=True)
        overwrite_days(batch.where(F.col("log_date").isin(missing)), wh.path("lost_visibility_log"), "log_date", missing)
        refresh_day_tables(wh, missing)


def upsert_event_log(sources: Sources, period: ReportPeriod, wh: Warehouse) -> int:
    """Upsert the period's events into the stored log by event id; returns the rows of the
    days rewritten.

    Only affected days are rewritten: the days of the new rows and the days where their
    ids were stored before (a corrected event may have moved to another day). Their new
    content, the stored rows whose id is not in the batch plus the batch, is checkpointed
    before the overwrite, since it is read from the table being replaced. Repeating the
    same upsert leaves the table unchanged.
    """
    batch = materialize(events.ingest_events(sources.events, sources.positions, period, prune_positions=True))
    stored = wh.log()
    moved = stored.join(batch.select("id"), "id", "left_semi").select("log_date")
    days = [r[0] for r in batch.select("log_date").union(moved).distinct().collect()]
    if not days:
        return 0
    affected = stored.where(F.col("log_date").isin(days))
    merged = materialize(events.merge_event_log(affected, batch))
    rows = overwrite_days(merged, wh.path("lost_visibility_log"), "log_date", days)
    refresh_day_tables(wh, days)
    return rows


def pending_analysis_rows(
    sources: Sources, period: ReportPeriod, log_first_day: date | None, wh: Warehouse
) -> DataFrame:
    """``missing_analysis_rows`` by the stored log from ``log_first_day`` on (None: all of it)."""
    return missing_analysis_rows(sources, period, _analysed_log(wh, log_first_day, period), wh)


def missing_analysis_rows(sources: Sources, period: ReportPeriod, log: DataFrame, wh: Warehouse) -> DataFrame:
    """Offline-analysis rows of the period whose (company, day) the stored table lacks,
    computed from ``log`` and cut from the stored table's lineage."""
    stored = wh.analysis(period.first_day, period.last_day)
    pending = materialize(fleet.pending_companies(sources.companies, period, stored))
    roster = fleet.fleet_roster(sources.devices, sources.device_map, sources.vehicles, sources.companies)
    roster = roster.join(pending.select("company_id").distinct(), "company_id", "left_semi")
    rows = availability.visibility_loss_analysis(log, roster, period)
    keyed = rows.withColumn("day", F.to_date("report_date"))
    return materialize(keyed.join(pending, ["company_id", "day"], "left_semi").drop("day"))


def append_analysis(rows: DataFrame, wh: Warehouse) -> int:
    return append_rows(rows, wh.path("visibility_loss_analysis"), "report_date")


def uptime_rows(sources: Sources, days: list[date], wh: Warehouse) -> DataFrame:
    """Uptime-report rows of ``days``, ranked and counted over all stored analysis."""
    dims = fleet.report_dimensions(sources.devices, sources.device_map, sources.vehicles, sources.vehicle_zones)
    return reports.visibility_report_rows(wh.analysis(days=days), dims, history=wh.analysis())


def append_uptime_report(sources: Sources, period: ReportPeriod, wh: Warehouse) -> int:
    """Append the uptime report of the period's stored analysis past the table's latest day."""
    rows = uptime_rows(sources, period.days(), wh)
    return incremental_append(rows, wh.path("tbl_visibility"), TBL_VISIBILITY, "report_date", since=period.first_day)


def append_harsh_report(period: ReportPeriod, wh: Warehouse) -> int:
    """Append the period's harsh-driving alarms past the table's latest day."""
    harsh = events.harsh_driving_rows(_log_between(wh, period.first_day, period.last_day))
    return incremental_append(harsh, wh.path("eco_driving"), ECO_DRIVING, "report_date", since=period.first_day)


# ---- runs ---------------------------------------------------------------------------------

def daily_run(spark: SparkSession, location: str, warehouse: str, run_date=None) -> DataFrame:
    """The once-a-day run for the report day before ``run_date`` (default: today).

    Loads the day's events, analyses offline time, then appends the uptime and
    harsh-driving reports. Returns the rows each table gained in this run; rerunning a
    day that succeeded adds nothing, and rerunning after a stop adds only what is missing.
    """
    run_day = as_date(run_date) if run_date is not None else date.today()
    day = run_day - timedelta(days=1)
    sources = as_sources(spark, location)
    period = report_period(sources.settings, day, day)  # fails here, before any write
    wh = Warehouse(spark, warehouse)

    before_log = wh.log(day, day).count()
    load_event_log(sources, period, wh)
    log_rows = wh.log(day, day).count() - before_log
    analysis_rows = append_analysis(pending_analysis_rows(sources, period, None, wh), wh)
    report_rows = append_uptime_report(sources, period, wh)
    harsh_rows = append_harsh_report(period, wh)
    return spark.createDataFrame(
        [
            ("lost_visibility_log", log_rows),
            ("visibility_loss_analysis", analysis_rows),
            ("tbl_visibility", report_rows),
            ("eco_driving", harsh_rows),
        ],
        "table_name STRING, rows BIGINT",
    )


def backfill_days(
    spark: SparkSession, location: str, warehouse: str, first_day, last_day
) -> DataFrame:
    """Fill every day of the range missing from the offline analysis in one run, then
    extend both reports once. Returns the analysis rows added (none on a repeat call)."""
    sources = as_sources(spark, location)
    period = report_period(sources.settings, first_day, last_day)
    wh = Warehouse(spark, warehouse)
    load_event_log(sources, period, wh)
    done_days = wh.analysis(period.first_day, period.last_day).select(
        F.to_date("report_date").alias("day")
    ).distinct()
    pending_days = period.frame(spark).select("day").join(done_days, "day", "left_anti")
    rows = pending_analysis_rows(sources, period, period.first_day, wh)
    added = materialize(
        rows.withColumn("day", F.to_date("report_date"))
        .join(pending_days, "day", "left_semi")
        .drop("day")
    )
    append_analysis(added, wh)
    append_uptime_report(sources, period, wh)
    append_harsh_report(period, wh)
    return added


def resume_after_stop(
    spark: SparkSession, location: str, warehouse: str, first_day, last_day, log_first_day=None
) -> DataFrame:
    """Finish an offline analysis that stopped part-way: compute and append only the
    active company-days the stored table lacks. Returns the rows added."""
    sources = as_sources(spark, location)
    period = report_period(sources.settings, first_day, last_day)
    log_first = as_date(log_first_day) if log_first_day is not None else period.first_day
    wh = Warehouse(spark, warehouse)
    load_missing_days(sources, replace(period, first_day=log_first), wh)
    rows = pending_analysis_rows(sources, period, log_first, wh)
    append_analysis(rows, wh)
    return rows


def repair_late_day(spark: SparkSession, location: str, warehouse: str, day) -> DataFrame:
    """Reload one day after late events arrived and overwrite that day in every table.

    The log of the day is rebuilt from the current sources; the day's analysis is
    recomputed with lookback over all stored days; its harsh-driving rows are
    recomputed without the incremental filter; its uptime rows are rebuilt from the new
    analysis. Other days are not touched. Returns the rebuilt log rows of the day.
    """
    d = as_date(day)
    sources = as_sources(spark, location)
    period = report_period(sources.settings, d, d)
    wh = Warehouse(spark, warehouse)

    load_event_log(sources, period, wh)

    roster = fleet.fleet_roster(sources.devices, sources.device_map, sources.vehicles, sources.companies)
    analysis = materialize(
        availability.visibility_loss_analysis(_analysed_log(wh, None, period), roster, period)
    )
    overwrite_days(analysis, wh.path("visibility_loss_analysis"), "report_date", [d])

    harsh = materialize(events.harsh_driving_rows(_log_between(wh, d, d)))
    overwrite_days(harsh, wh.path("eco_driving"), "report_date", [d])

    uptime = materialize(uptime_rows(sources, [d], wh))
    overwrite_days(uptime, wh.path("tbl_visibility"), "report_date", [d])
    return _log_between(wh, d, d)
