"""Every job equals its DuckDB reference SQL on the shared test tables."""

from __future__ import annotations

from inspect import signature

import pytest

from oracle import diff, duck_rows
from uptrack.plans import jobs
from uptrack.plans.reference_sql import REFERENCE_SQL

TIMES = {
    "first_day": "2026-10-01",
    "last_day": "2026-11-30",
    "start": "2026-10-01 00:00:00",
    "end": "2026-11-30 23:59:59",
    "as_of": "2026-11-30 23:59:59",
    "run_date": "2026-12-01",
}

JOBS = {
    "report_windows": jobs.report_windows,
    "source_scan": jobs.scan_events,
    "ingest_events": jobs.load_event_log,
    "merge_event_log": jobs.upsert_event_log,
    "alarm_events": jobs.alarm_events,
    "malformed_alarm_attributes": jobs.quarantine_alarms,
    "fleet_roster": jobs.fleet_roster,
    "device_day_spine": jobs.device_day_spine,
    "report_dimensions": jobs.report_dimensions,
    "pending_companies": jobs.pending_companies,
    "pending_windows": jobs.pending_report_days,
    "status_transitions": jobs.status_transitions,
    "device_day_bounds": jobs.device_day_bounds,
    "offline_intervals": jobs.offline_intervals,
    "last_status_before": jobs.last_status_before,
    "offline_terms": jobs.offline_terms,
    "power_cut_flag": jobs.power_cut_flag,
    "visibility_loss_analysis": jobs.store_analysis,
    "device_current_status": jobs.device_current_status,
    "visibility_percent": jobs.visibility_percent,
    "visibility_report": jobs.extend_uptime_report,
    "registration_rank": jobs.registration_rank,
    "repeat_outage_count": jobs.repeat_outage_count,
    "eco_driving_report": jobs.extend_harsh_report,
    "incremental_append": jobs.extend_harsh_report,
    "company_daily_visibility": jobs.company_daily_visibility,
    "zone_weekly_visibility": jobs.zone_weekly_visibility,
    "sunday_visibility_split": jobs.sunday_visibility_split,
    "vehicle_uptime_summary": jobs.vehicle_uptime_summary,
    "harsh_driving_daily_counts": jobs.harsh_driving_daily_counts,
    "harsh_driving_vehicle_weekly": jobs.harsh_driving_vehicle_weekly,
    "alarm_kind_daily_counts": jobs.alarm_kind_daily_counts,
    "event_type_daily_counts": jobs.event_type_daily_counts,
    "fleet_roster_summary": jobs.fleet_roster_summary,
    "power_cut_events": jobs.power_cut_events,
    "duplicate_event_ids": jobs.duplicate_event_ids,
    "dangling_position_refs": jobs.dangling_position_refs,
    "unregistered_event_devices": jobs.unregistered_event_devices,
    "map_conflicts": jobs.map_conflicts,
    "vehicle_type_conflicts": jobs.vehicle_type_conflicts,
    "silent_roster_devices": jobs.silent_roster_devices,
    "daily_run": jobs.daily_run,
    "backfill_days": jobs.backfill_days,
    "refresh_company_vehicle_new": jobs.refresh_company_vehicle_new,
    "refresh_device_vehicle_map": jobs.refresh_device_vehicle_map,
    "refresh_devices": jobs.refresh_devices,
    "streaming_ingest_events": jobs.streaming_event_log,
    "streaming_eco_driving": jobs.streaming_harsh_driving,
    "vehicle_utilization_report": jobs.vehicle_utilization,
    "outage_streaks": jobs.outage_streaks,
    "late_arrivals": jobs.late_arrivals,
}

# The measure and its parts are also checked on the larger and the deliberately dirty copy.
CORE = [
    "ingest_events", "status_transitions", "last_status_before", "offline_terms", "power_cut_flag",
    "visibility_loss_analysis", "visibility_report", "eco_driving_report", "malformed_alarm_attributes",
    "duplicate_event_ids", "vehicle_utilization_report", "outage_streaks", "late_arrivals",
]


def _check(spark, location, name):
    job = JOBS[name]
    chosen = {k: v for k, v in TIMES.items() if k in signature(job).parameters}
    df = job(spark, str(location), **chosen)
    names, expected = duck_rows(str(location), REFERENCE_SQL[name])
    assert df.columns == names
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem


def test_every_reference_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_small(spark, data_dir, name):
    _check(spark, data_dir / "sf0.001", name)


@pytest.mark.parametrize("name", CORE)
@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_matches_reference_core(spark, data_dir, copy, name):
    _check(spark, data_dir / copy, name)
