"""Jobs over a folder of source tables: each takes ``(spark, location, ...)`` and returns
the DataFrame it computes. Only those that name a ``warehouse`` write tables.

``location`` holds one Parquet table per source (``tc_events.parquet`` and so on). The
caller chooses the report days, ``first_day`` to ``last_day``; no job reads events to find them. The stateful runs that write tables are in ``plans.runs``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uptrack.operators import (
    availability,
    companions,
    coverage,
    drivers,
    events,
    fleet,
    history,
    outages,
    places,
    quality,
    reports,
    summaries,
    trips,
    utilization,
)
from uptrack.operators.periods import (
    ReportPeriod,
    as_date,
    pending_windows,
    report_period,
)
from uptrack.plans import refresh, runs
from uptrack.schemas import ECO_DRIVING, EVENT_LOG, TBL_VISIBILITY, VISIBILITY_LOSS_ANALYSIS
from uptrack.session import fresh_location
from uptrack.sources.sinks import append_newer_rows, incremental_rows, materialize, overwrite_days, read_stored
from uptrack.sources.tables import Sources, source_scan
from uptrack.streaming.ingest import run_event_log_stream, run_harsh_driving_stream
from uptrack.streaming.outage_alerts import outage_alerts, start_outage_stream

LOGGER = logging.getLogger(__name__)


@dataclass
class Context:
    """The sources of one location and the report period of one job."""

    sources: Sources
    period: ReportPeriod
    log_period: ReportPeriod

    @property
    def spark(self) -> SparkSession:
        return self.sources.spark

    def log(self) -> DataFrame:
        """The event log of the log period: windowed, de-duplicated and located."""
        return events.ingest_events(self.sources.events, self.sources.positions, self.log_period)

    def status_log(self) -> DataFrame:
        """The log without positions (copies not yet removed): for location-free measures."""
        return events.windowed_events(self.sources.events, self.log_period)

    def roster(self) -> DataFrame:
        s = self.sources
        return fleet.fleet_roster(s.devices, s.device_map, s.vehicles, s.companies)

    def dimensions(self) -> DataFrame:
        s = self.sources
        return fleet.report_dimensions(s.devices, s.device_map, s.vehicles, s.vehicle_zones)

    def analysis(self) -> DataFrame:
        return availability.visibility_loss_analysis(self.status_log(), self.roster(), self.period)

    def report_rows(self) -> DataFrame:
        return reports.visibility_report_rows(materialize(self.analysis()), self.dimensions())

    def harsh_rows(self) -> DataFrame:
        return events.harsh_driving_rows(self.log())


def context(
    spark: SparkSession, location: str, first_day, last_day, log_first_day=None
) -> Context:
    """The sources of ``location`` and the report period of one job."""
    sources = Sources(spark, location)
    period = report_period(sources.settings, first_day, last_day)
    log_period = period if log_first_day is None else replace(period, first_day=as_date(log_first_day))
    return Context(sources, period, log_period)


# ---- periods, sources and the event log -------------------------------------------------

def report_windows(spark, location, first_day, last_day) -> DataFrame:
    """One report window per day of the period: day, start_date, end_date, is_sunday."""
    ctx = context(spark, location, first_day, last_day)
    return ctx.period.frame(spark)


def scan_events(spark, location, start, end) -> DataFrame:
    """Stored events of a time window, copies kept."""
    return source_scan(spark, location, start, end)


def event_log(spark, location, first_day, last_day) -> DataFrame:
    """The event log of the period: events inside their own day's window, with their position,
    one row per id."""
    return context(spark, location, first_day, last_day).log()


def alarm_events(spark, location, first_day, last_day, kinds=None) -> DataFrame:
    """Alarm events of the period with the kind read from their JSON attributes (NULL when
    unreadable), optionally only the given kinds."""
    return events.alarm_events(context(spark, location, first_day, last_day).log(), kinds)


def malformed_alarm_attributes(spark, location, first_day, last_day) -> DataFrame:
    """Alarm events of the period whose attributes hold no readable kind, with the first reason
    that applies."""
    log = context(spark, location, first_day, last_day).status_log()
    return events.malformed_alarms(log).distinct()


# ---- fleet ----------------------------------------------------------------------------

def fleet_roster(spark, location) -> DataFrame:
    """Distinct (company_id, zone, deviceid) of registered devices fitted in vehicles of active
    companies."""
    s = Sources(spark, location)
    return fleet.fleet_roster(s.devices, s.device_map, s.vehicles, s.companies)


def device_day_spine(spark, location, first_day, last_day) -> DataFrame:
    """Every roster row on every report day, with the day's window."""
    ctx = context(spark, location, first_day, last_day)
    return fleet.device_day_spine(ctx.roster(), ctx.period)


def report_dimensions(spark, location) -> DataFrame:
    """Each (device, vehicle) pair with the vehicle's company, registration, zone, sub-zone and
    type as reported."""
    s = Sources(spark, location)
    return fleet.report_dimensions(s.devices, s.device_map, s.vehicles, s.vehicle_zones)


def pending_companies(spark, location, first_day, last_day, analysis_path=None) -> DataFrame:
    """Active company-days of the period that the stored analysis (default: none) does not hold
    yet."""
    ctx = context(spark, location, first_day, last_day)
    stored = read_stored(spark, analysis_path, VISIBILITY_LOSS_ANALYSIS)
    return fleet.pending_companies(ctx.sources.companies, ctx.period, stored)


def pending_report_days(
    spark, location, first_day, last_day, k=7, newest=True, stored_path=None,
    date_column="report_date",
) -> DataFrame:
    """The k newest (or oldest) report days of the period that a stored table (default: none)
    lacks."""
    ctx = context(spark, location, first_day, last_day)
    stored = read_stored(spark, stored_path, VISIBILITY_LOSS_ANALYSIS)
    return pending_windows(ctx.period.frame(spark), stored, date_column, k, newest)


# ---- offline analysis -------------------------------------------------------------------

def status_transitions(spark, location, first_day, last_day) -> DataFrame:
    """Online and offline events numbered per device and calendar day, with the previous
    status."""
    return availability.status_transitions(context(spark, location, first_day, last_day).status_log())


def device_day_bounds(spark, location, first_day, last_day) -> DataFrame:
    """First and last online/offline status of each device-day that has any, with the count."""
    return availability.device_day_bounds(context(spark, location, first_day, last_day).status_log())


def offline_intervals(spark, location, first_day, last_day) -> DataFrame:
    """Each closed offline spell inside a day: when the connection was lost and when it came
    back."""
    log = context(spark, location, first_day, last_day).status_log()
    return availability.offline_intervals(availability.status_transitions(log))


def last_status_before(spark, location, first_day, last_day, log_first_day=None) -> DataFrame:
    """Each roster device's last online/offline status before each report day's window opened."""
    ctx = context(spark, location, first_day, last_day, log_first_day)
    return availability.last_status_before(ctx.status_log(), ctx.roster(), ctx.period)


def offline_terms(spark, location, first_day, last_day, log_first_day=None) -> DataFrame:
    """Head gap, mid gaps, tail gap and silent day of each roster device and report day, and
    their sum."""
    ctx = context(spark, location, first_day, last_day, log_first_day)
    return availability.offline_terms(ctx.status_log(), ctx.roster(), ctx.period).drop("start_date")


def power_cut_flag(spark, location, first_day, last_day) -> DataFrame:
    """Whether each roster device raised a power-cut alarm inside each report day's window, and
    how many."""
    ctx = context(spark, location, first_day, last_day)
    return availability.power_cut_flag(ctx.status_log(), ctx.roster(), ctx.period)


def visibility_loss_analysis(spark, location, first_day, last_day, log_first_day=None) -> DataFrame:
    """Offline seconds and power-cut flag of every roster device and report day."""
    return context(spark, location, first_day, last_day, log_first_day).analysis()


def device_current_status(spark, location, as_of) -> DataFrame:
    """Each tracker's connection status at ``as_of``, since when, and seconds
    offline."""
    s = Sources(spark, location)
    return availability.device_current_status(s.events, as_of)


# ---- reports ------------------------------------------------------------------------------

def visibility_percent(spark, location, first_day, last_day) -> DataFrame:
    """Online and offline percentages of each analysis row, truncated to three decimals."""
    return reports.visibility_percent(context(spark, location, first_day, last_day).analysis())


def visibility_report(spark, location, first_day, last_day, target_path=None) -> DataFrame:
    """Uptime-report rows of the period dated after a stored report's latest day (default: no
    stored report, so all)."""
    ctx = context(spark, location, first_day, last_day)
    target = read_stored(spark, target_path, TBL_VISIBILITY)
    return incremental_rows(ctx.report_rows(), target, "report_date")


def registration_rank(spark, location, first_day, last_day) -> DataFrame:
    """Each registration's row count in the uptime report and its rank (cnt) over the whole
    report."""
    ctx = context(spark, location, first_day, last_day)
    pairs = reports.report_pairs(ctx.analysis(), ctx.dimensions())
    return reports.registration_ranks(pairs)


def repeat_outage_count(spark, location, first_day, last_day) -> DataFrame:
    """Per device: uptime-report rows with a full-day outage, and that number when at least
    two."""
    ctx = context(spark, location, first_day, last_day)
    pairs = reports.report_pairs(ctx.analysis(), ctx.dimensions())
    return reports.repeat_outage_counts(pairs)


def eco_driving_report(spark, location, first_day, last_day, target_path=None) -> DataFrame:
    """Harsh-driving alarms of the period dated after a stored table's latest day
    (default: no stored table, so all)."""
    ctx = context(spark, location, first_day, last_day)
    target = read_stored(spark, target_path, ECO_DRIVING)
    return reports.eco_driving_report(ctx.harsh_rows(), target)


def missed_late_alarms(spark, location, first_day, last_day, stored_path=None) -> DataFrame:
    """Harsh acceleration, braking and cornering alarms of the period dated after a stored
    table's latest day (default: all)."""
    ctx = context(spark, location, first_day, last_day)
    stored = read_stored(spark, stored_path, ECO_DRIVING)
    return reports.missed_late_alarms(ctx.harsh_rows(), stored)


def company_daily_visibility(spark, location, first_day, last_day) -> DataFrame:
    """Per company and day: devices measured, offline time, mean visibility, full outages
    and power cuts."""
    return reports.company_daily_visibility(context(spark, location, first_day, last_day).analysis())


def zone_weekly_visibility(spark, location, first_day, last_day) -> DataFrame:
    """Mean visibility per company, zone and week of the month."""
    ctx = context(spark, location, first_day, last_day)
    return reports.zone_weekly_visibility(reports.labelled_pairs(ctx.analysis(), ctx.dimensions()))


def sunday_visibility_split(spark, location, first_day, last_day) -> DataFrame:
    """Mean visibility per company on Sundays and on other days."""
    ctx = context(spark, location, first_day, last_day)
    return reports.sunday_visibility_split(reports.labelled_pairs(ctx.analysis(), ctx.dimensions()))


def vehicle_uptime_summary(spark, location, first_day, last_day) -> DataFrame:
    """Per vehicle: days reported, mean visibility, full-outage days and power-cut days."""
    ctx = context(spark, location, first_day, last_day)
    return reports.vehicle_uptime_summary(ctx.analysis(), ctx.dimensions())


def harsh_driving_daily_counts(spark, location, first_day, last_day) -> DataFrame:
    """Harsh acceleration, braking and cornering alarms per device and day."""
    return reports.harsh_driving_daily_counts(context(spark, location, first_day, last_day).harsh_rows())


def harsh_driving_vehicle_weekly(spark, location, first_day, last_day) -> DataFrame:
    """Weekly harsh-driving alarms per vehicle and kind."""
    ctx = context(spark, location, first_day, last_day)
    return reports.harsh_driving_vehicle_weekly(ctx.harsh_rows(), ctx.dimensions())


def alarm_kind_daily_counts(spark, location, first_day, last_day) -> DataFrame:
    """Alarms per day and kind, unreadable kinds included, with the devices raising them."""
    log = context(spark, location, first_day, last_day).status_log()
    alarms = events.alarm_events(log, with_location=False).distinct()
    return reports.alarm_kind_daily_counts(alarms)


def event_type_daily_counts(spark, location, first_day, last_day) -> DataFrame:
    """Logged events per day and type, with devices and known positions."""
    return reports.event_type_daily_counts(context(spark, location, first_day, last_day).log())


def fleet_roster_summary(spark, location, first_day, last_day) -> DataFrame:
    """Per company and zone: roster devices, silent ones and disabled ones."""
    ctx = context(spark, location, first_day, last_day)
    return reports.fleet_roster_summary(ctx.roster(), ctx.status_log(), ctx.sources.devices)


def power_cut_events(spark, location, first_day, last_day) -> DataFrame:
    """Every power-cut alarm with its place and the vehicles of its tracker."""
    ctx = context(spark, location, first_day, last_day)
    return reports.power_cut_events(ctx.log(), ctx.dimensions())


# ---- data quality -----------------------------------------------------------------------

def duplicate_event_ids(spark, location) -> DataFrame:
    """Event ids delivered more than once, with their number of copies."""
    return quality.duplicate_event_ids(Sources(spark, location).events)


def dangling_position_refs(spark, location) -> DataFrame:
    """Events whose position the positions table does not hold."""
    s = Sources(spark, location)
    return quality.dangling_position_refs(s.events, s.positions)


def unregistered_event_devices(spark, location) -> DataFrame:
    """Trackers that send events but are not registered or not in any vehicle."""
    s = Sources(spark, location)
    return quality.unregistered_event_devices(s.events, s.devices, s.device_map)


def map_conflicts(spark, location) -> DataFrame:
    """Devices with repeated, several or unknown vehicles in the device-to-vehicle map."""
    s = Sources(spark, location)
    return quality.map_conflicts(s.device_map, s.vehicles)


def vehicle_type_conflicts(spark, location) -> DataFrame:
    """Vehicles with repeated or contradictory type rows, and the type reports use."""
    return quality.vehicle_type_conflicts(Sources(spark, location).vehicle_zones)


def silent_roster_devices(spark, location, first_day, last_day) -> DataFrame:
    """Roster devices without any event in the period, with when they were last heard."""
    ctx = context(spark, location, first_day, last_day)
    return quality.silent_roster_devices(ctx.roster(), ctx.status_log(), ctx.sources.events, ctx.period)


# ---- runs over a warehouse (a fresh one under the shared folder unless given) ----------------

def _warehouse(spark, warehouse):
    """The given warehouse folder, or a new one under the session's shared folder."""
    return warehouse or fresh_location(spark, "warehouse")


def load_event_log(spark, location, first_day, last_day, warehouse=None) -> DataFrame:
    """Write the event log of the period by day, replacing days loaded before; returns its rows.
    The number of events of every day is logged."""
    ctx = context(spark, location, first_day, last_day)
    wh = runs.Warehouse(spark, _warehouse(spark, warehouse))
    for day, rows in runs.load_event_log(ctx.sources, ctx.period, wh).orderBy("log_date").collect():
        LOGGER.info("%s: %d events loaded", day, rows)
    return wh.log(ctx.period.first_day, ctx.period.last_day)


def upsert_event_log(spark, location, first_day, last_day, warehouse=None) -> DataFrame:
    """Upsert the period's events into the stored log by id; returns the whole log."""
    ctx = context(spark, location, first_day, last_day)
    wh = runs.Warehouse(spark, _warehouse(spark, warehouse))
    runs.upsert_event_log(ctx.sources, ctx.period, wh)
    return wh.log()


def quarantine_alarms(spark, location, first_day, last_day, warehouse=None) -> DataFrame:
    """Set aside the period's alarms with unreadable kinds, replacing those stored for its days;
    returns them."""
    ctx = context(spark, location, first_day, last_day)
    wh = runs.Warehouse(spark, _warehouse(spark, warehouse))
    runs.quarantine_alarms(ctx.status_log(), ctx.period.days(), wh)
    return wh.quarantine(ctx.period.first_day, ctx.period.last_day)


def store_analysis(spark, location, first_day, last_day, log_first_day=None, warehouse=None) -> DataFrame:
    """Append the offline analysis of every company and day of the period that is not stored yet;
    returns the stored analysis of the period."""
    ctx = context(spark, location, first_day, last_day, log_first_day)
    wh = runs.Warehouse(spark, _warehouse(spark, warehouse))
    runs.append_analysis(runs.missing_analysis_rows(ctx.sources, ctx.period, ctx.status_log(), wh), wh)
    return wh.analysis(ctx.period.first_day, ctx.period.last_day)


def extend_uptime_report(spark, location, first_day, last_day, warehouse=None) -> DataFrame:
    """Append the period's uptime-report rows dated after the stored report's latest day; returns
    them."""
    ctx = context(spark, location, first_day, last_day)
    path = f"{_warehouse(spark, warehouse)}/tbl_visibility"
    return append_newer_rows(ctx.report_rows(), path, TBL_VISIBILITY, "report_date", ctx.period.first_day)


def extend_harsh_report(spark, location, first_day, last_day, warehouse=None) -> DataFrame:
    """Append the period's harsh-driving alarms dated after the stored table's latest day; returns
    them."""
    ctx = context(spark, location, first_day, last_day)
    path = f"{_warehouse(spark, warehouse)}/eco_driving"
    return append_newer_rows(ctx.harsh_rows(), path, ECO_DRIVING, "report_date", ctx.period.first_day)


def alarm_quarantine(
    spark, location, first_day, last_day, load_first_day=None, load_last_day=None, warehouse=None
) -> DataFrame:
    """Load the event log of some days (default: those to read), then return the alarms with
    unreadable kinds that are stored for ``first_day`` to ``last_day``."""
    ctx = context(spark, location, load_first_day or first_day, load_last_day or last_day)
    wh = runs.Warehouse(spark, _warehouse(spark, warehouse))
    runs.load_event_log(ctx.sources, ctx.period, wh)
    stored = wh.quarantine(as_date(first_day), as_date(last_day))
    return stored.select(F.to_date("servertime").alias("log_date"), "id", "deviceid", "servertime", "attributes", "reason")


def daily_run(spark, location, run_date, warehouse=None) -> DataFrame:
    """The once-a-day run for the report day before ``run_date``; returns rows per table."""
    return runs.daily_run(spark, location, _warehouse(spark, warehouse), run_date)


def backfill_days(spark, location, first_day, last_day, warehouse=None) -> DataFrame:
    """Backfill the analysis (and reports) for every pending day of the period."""
    ctx = context(spark, location, first_day, last_day)
    return runs.backfill_days(
        spark, location, _warehouse(spark, warehouse), ctx.period.first_day, ctx.period.last_day
    )


def refresh_company_vehicle_new(spark, location, warehouse=None) -> DataFrame:
    """Replace the stored vehicle roster with the source table."""
    return refresh.refresh_table(spark, location, _warehouse(spark, warehouse), "company_vehicles_new", "company_vehicles_new")


def refresh_device_vehicle_map(spark, location, warehouse=None) -> DataFrame:
    """Replace the stored device-to-vehicle map with the source table."""
    return refresh.refresh_table(spark, location, _warehouse(spark, warehouse), "device_vehicle_map", "device_vehicle_map")


def refresh_devices(spark, location, warehouse=None) -> DataFrame:
    """Replace the stored device registry with the source table."""
    return refresh.refresh_table(spark, location, _warehouse(spark, warehouse), "devices", "devices")


def refresh_reference_tables(spark, location, warehouse=None) -> DataFrame:
    """Refresh every reference table that has a source, one after another."""
    return refresh.refresh_reference_tables(spark, location, _warehouse(spark, warehouse))


def streaming_event_log(spark, location, warehouse=None, max_files_per_trigger=None) -> DataFrame:
    """Run the event-log stream over every available event file; returns the stored log."""
    return run_event_log_stream(
        spark, location, _warehouse(spark, warehouse), max_files_per_trigger=max_files_per_trigger
    )


def streaming_harsh_driving(spark, location, warehouse=None, max_files_per_trigger=None) -> DataFrame:
    """Run the harsh-driving stream over every available event file; returns the table."""
    return run_harsh_driving_stream(
        spark, location, _warehouse(spark, warehouse), max_files_per_trigger=max_files_per_trigger
    )


def vehicle_utilization(spark, location, first_day, last_day) -> DataFrame:
    """Daily engine-on seconds, utilization and trips of every vehicle with a tracker."""
    ctx = context(spark, location, first_day, last_day)
    return utilization.vehicle_utilization(ctx.status_log(), ctx.dimensions(), ctx.period)


def refresh_task(spark, location, task, warehouse=None) -> DataFrame:
    """Run one reference-table refresh by task name (see ``refresh.REFERENCE_TASKS``), e.g.
    ``company_drivers``; fails if its source table is not in ``location``."""
    sources = {name: (source, target) for name, source, target in refresh.REFERENCE_TASKS}
    source, target = sources[task]
    return refresh.refresh_table(spark, location, _warehouse(spark, warehouse), source, target)


def outage_streaks(spark, location, first_day, last_day) -> DataFrame:
    """Runs of consecutive full-outage days of every roster device in the period."""
    return reports.outage_streaks(context(spark, location, first_day, last_day).analysis())


def late_arrivals(spark, location, first_day, last_day) -> DataFrame:
    """Per day of the period: logged events and those that arrived after the next day's."""
    log = context(spark, location, first_day, last_day).status_log()
    return reports.late_arrivals(log.select("id", "log_date").distinct())


def point_of_interest_visits(spark, location, first_day, last_day) -> DataFrame:
    """When each company's vehicles were at its points of interest, and for how long."""
    ctx = context(spark, location, first_day, last_day)
    places_of_interest = ctx.sources.table("point_of_interest")
    return places.place_visits(ctx.sources.positions, places_of_interest, ctx.dimensions(), ctx.period)


def driver_safety_report(spark, location, first_day, last_day, log_first_day=None) -> DataFrame:
    """Harsh-driving alarms per driver, by who was at the wheel at the time."""
    ctx = context(spark, location, first_day, last_day, log_first_day)
    return drivers.driver_safety_report(ctx.status_log(), ctx.sources.table("company_drivers"), ctx.period)


def fleet_history(spark, location, refreshed_at, warehouse=None) -> DataFrame:
    """Update the stored history of which vehicle and company each tracker belonged to."""
    return refresh.refresh_fleet_history(spark, location, _warehouse(spark, warehouse), refreshed_at)


def historical_uptime_report(spark, location, first_day, last_day, fleet_of_days, log_first_day=None) -> DataFrame:
    """Uptime of each tracker and day under the vehicle and company it had then, by a history such
    as ``refresh.fleet_history`` reads."""
    ctx = context(spark, location, first_day, last_day, log_first_day)
    return history.uptime_by_fleet_of_day(ctx.status_log(), fleet_of_days, ctx.sources.companies, ctx.period)


def simultaneous_outages(spark, location, first_day, last_day, log_first_day=None) -> DataFrame:
    """Per company and day: how many trackers were offline at the same moment at worst, and when."""
    ctx = context(spark, location, first_day, last_day, log_first_day)
    return outages.simultaneous_outages(ctx.status_log(), ctx.roster(), ctx.period)


def summarise_days(spark, location, first_day, last_day, warehouse=None) -> str:
    """Store a summary of the offline analysis for each company and day of the period, in place of
    those stored before; returns the table's path."""
    ctx = context(spark, location, first_day, last_day)
    path = f"{_warehouse(spark, warehouse)}/offline_summaries"
    overwrite_days(summaries.daily_summaries(materialize(ctx.analysis())), path, "day", ctx.period.days())
    return path


def offline_range_statistics(spark, location, first_day, last_day, from_day=None, to_day=None, warehouse=None) -> DataFrame:
    """Summarise the period by day, then tell typical and extreme offline times per company for
    ``from_day`` to ``to_day`` (default: the period) from the stored summaries alone."""
    path = summarise_days(spark, location, first_day, last_day, warehouse)
    asked = read_stored(spark, path, summaries.SUMMARY, as_date(from_day or first_day), as_date(to_day or last_day))
    return summaries.range_statistics(asked)


def live_outage_alerts(spark, location, first_day, min_minutes=60, warehouse=None, max_files_per_trigger=None) -> DataFrame:
    """Take all waiting event files into the outage stream; returns the alerts as of its latest event."""
    target = _warehouse(spark, warehouse)
    start_outage_stream(spark, location, target, first_day, max_files_per_trigger).awaitTermination()
    return outage_alerts(spark, target, min_minutes)


def trackers_travelling_together(spark, location, first_day, last_day) -> DataFrame:
    """Pairs of trackers that are always in the same place at the same time."""
    ctx = context(spark, location, first_day, last_day)
    return companions.trackers_travelling_together(places.valid_fixes(ctx.sources.positions, ctx.period), ctx.sources.device_map)


def trip_log(spark, location, first_day, last_day) -> DataFrame:
    """Every trip of every tracker, from engine on to engine off: when, how far and how fast."""
    ctx = context(spark, location, first_day, last_day)
    return trips.trip_log(ctx.status_log(), ctx.sources.positions, ctx.period)


def coverage_dead_zones(spark, location, first_day, last_day) -> DataFrame:
    """Map cells with the connections that trackers lost there, next to the fixes they took."""
    ctx = context(spark, location, first_day, last_day)
    return coverage.coverage_dead_zones(ctx.status_log(), ctx.sources.positions, ctx.period)
