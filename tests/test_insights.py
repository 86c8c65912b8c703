"""Visits, drivers, simultaneous outages, fleet history and range statistics."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from oracle import diff, duck_rows, normalize
from uptrack.functions.geo import cell, cells_within, great_circle_m
from uptrack.operators import companions, drivers, history, places, trips
from uptrack.operators.periods import ReportPeriod
from uptrack.plans import jobs, refresh
from uptrack.plans.insight_sql import INSIGHT_SQL
from uptrack.schemas import EVENT_LOG, FLEET_HISTORY, SOURCE_SCHEMAS

DAYS = ("2026-10-01", "2026-11-30")


@pytest.mark.parametrize("copy", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(INSIGHT_SQL))
def test_matches_reference(spark, data_dir, copy, name):
    location = str(data_dir / copy)
    df = getattr(jobs, name)(spark, location, *DAYS)
    names, expected = duck_rows(location, INSIGHT_SQL[name])
    assert df.columns == names
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem


def test_cells_hold_every_place_within_reach(spark):
    # Made-up circles, some over a pole or the 180th meridian, and places around them.
    rng = random.Random(6)
    rows = []
    for _ in range(3000):
        lat, lon, radius = rng.choice([rng.uniform(-90, 90), 89.95, -89.9, 0.0]), rng.choice([rng.uniform(-180, 180), 179.99, -180.0]), rng.uniform(100, 20000)
        reach = math.degrees(radius / 6371000)
        other = max(-90.0, min(90.0, lat + rng.uniform(-reach, reach)))
        around = lon + rng.uniform(-1.2, 1.2) * reach / max(math.cos(math.radians(lat)), 0.001)
        rows.append((lat, lon, radius, other, (around + 180) % 360 - 180))
    size = 0.5
    c = F.col
    found = spark.createDataFrame(rows, "lat double, lon double, r double, lat2 double, lon2 double").where(
        great_circle_m(c("lat"), c("lon"), c("lat2"), c("lon2")) <= c("r")
    )
    own = F.struct(cell(c("lat2"), size).alias("cell_lat"), cell(c("lon2"), size).alias("cell_lon"))
    missed = found.where(~F.array_contains(cells_within(c("lat"), c("lon"), c("r"), size), own))
    assert found.count() > 500 and missed.isEmpty()


def test_visits_go_on_over_hours_and_midnight(spark):
    # Made-up fixes of one busy tracker, one each minute; it leaves the place for one fix, and an invalid fix breaks nothing.
    start = datetime(2024, 1, 6, 22, 30)
    fixes = [(i, 100, "p", start, start + timedelta(minutes=i), i != 50, 0.5 if i in (50, 120) else 0.0, 0.0, 0.0, 0.0, None) for i in range(200)]
    positions = spark.createDataFrame(fixes, SOURCE_SCHEMAS["tc_positions"])
    place = spark.createDataFrame([(7, 1, None, None, 0.0, 0.001, 500.0), (8, 2, None, None, 0.0, 0.0, 500.0)], SOURCE_SCHEMAS["point_of_interest"])
    dimensions = spark.createDataFrame([(100, 1, 1), (100, 2, 1)], "deviceid BIGINT, vehicle_id BIGINT, company_id BIGINT")
    period = ReportPeriod(date(2024, 1, 6), date(2024, 1, 7), "00:00:00", "23:59:59")
    found = places.place_visits(positions, place, dimensions, period).collect()
    assert sorted((r.poi_id, r.first_position_id, r.seconds, r.fixes) for r in found) == [(7, 0, 119 * 60, 119), (7, 121, 78 * 60, 79)]


def test_driver_changed_days_before_and_at_the_same_time(spark):
    # Made-up events: driver A from days before, B at the very time of an alarm, then one without a code.
    def event(i, kind, time, attributes, device=1):
        return (i, kind, datetime.fromisoformat(time), device, None, None, attributes, None, None, None, None, None)

    log = spark.createDataFrame(
        [
            event(1, "driverChanged", "2024-01-01 08:00:00", '{"driverUniqueId":"A"}'),
            event(2, "alarm", "2024-01-05 09:00:00", '{"alarm":"hardBraking"}'),
            event(9, "alarm", "2024-01-05 10:00:00", '{"alarm":"hardBraking"}'),
            event(11, "driverChanged", "2024-01-05 10:00:00", '{"driverUniqueId":"B"}'),
            event(10, "driverChanged", "2024-01-05 10:00:00", '{"driverUniqueId":"C"}'),
            event(12, "driverChanged", "2024-01-05 10:30:00", '{"driverUniqueId":7}'),
            event(13, "alarm", "2024-01-05 11:00:00", '{"alarm":"hardCornering"}'),
            event(14, "alarm", "2024-01-05 11:00:00", '{"alarm":"hardCornering"}', 2),
        ],
        EVENT_LOG,
    )
    period = ReportPeriod(date(2024, 1, 5), date(2024, 1, 5), "00:00:00", "23:59:59")
    found = drivers.alarms_with_driver(log.union(log), period).collect()
    assert {r.id: r.driver_code for r in found} == {2: "A", 9: "B", 13: None, 14: None} and len(found) == 4


def _ignition(spark, events):
    """(id, is on, time[, tracker]) -> event log rows."""
    rows = [(i, "ignitionOn" if on else "ignitionOff", datetime.fromisoformat(t), *(device or [1]), *[None] * 8) for i, on, t, *device in events]
    return spark.createDataFrame(rows, EVENT_LOG)


def test_trips_over_hours_without_fixes_and_at_one_moment(spark):
    # Made-up events: a trip over midnight with repeats, two within one moment, one without end, and an end without start.
    log = _ignition(spark, [
        (1, False, "2024-01-05 08:00:00"), (2, True, "2024-01-05 09:30:00.9"), (3, True, "2024-01-05 09:40:00"), (4, True, "2024-01-05 23:00:00"),
        (5, False, "2024-01-06 01:00:00.1"), (6, False, "2024-01-06 02:00:00"), (7, True, "2024-01-06 03:00:00"), (8, False, "2024-01-06 03:00:00"),
        (9, True, "2024-01-06 03:00:00"), (10, False, "2024-01-06 04:00:00"), (11, True, "2024-01-06 22:59:59"), (12, True, "2024-01-06 05:00:00", 2),
    ])
    times = ["2024-01-05 09:00:00", "2024-01-05 09:35:00", "2024-01-05 09:50:00", "2024-01-06 00:10:00", "2024-01-06 03:00:00"]
    fixes = [(i, 1, "p", None, datetime.fromisoformat(t), True, 0.0, float(i), 10.0 * i, 0.0, None) for i, t in enumerate(times)]
    fixes.append((9, 1, "p", None, datetime(2024, 1, 5, 9, 40), False, 50.0, 50.0, 999.0, 0.0, None))
    period = ReportPeriod(date(2024, 1, 5), date(2024, 1, 6), "00:00:00", "23:59:59")
    found = trips.trip_log(log.union(log), spark.createDataFrame(fixes, SOURCE_SCHEMAS["tc_positions"]), period).collect()
    degree = math.radians(1) * 6371000
    assert {r.start_event_id: (r.ended_at is None, r.seconds, round(r.distance_m / degree, 6), r.max_speed, r.fixes) for r in found} == {
        2: (False, 15 * 3600 + 1800, 2.0, 30.0, 3), 7: (False, 0, 0.0, 40.0, 1), 9: (False, 3600, 0.0, 40.0, 1),
        11: (True, 3600, 0.0, None, 0), 12: (True, 19 * 3600 - 1, 0.0, None, 0),
    }
    assert len(found) == 5


def test_two_trackers_in_one_vehicle_are_found(spark):
    # Made-up fixes: 1 and 2 drive together, 3 is near them half of the time, 4 only meets them nine times.
    start = datetime(2024, 1, 1, 8)
    rows = [(100 * k + i, k, start + timedelta(minutes=i, seconds=4 * k), 10 + 0.01 * i + (0.05 if k == 3 and i % 2 else 0), 20.0) for k in (1, 2, 3, 4) for i in range(9 if k == 4 else 40)]
    fixes = spark.createDataFrame(rows, "id BIGINT, deviceid BIGINT, fixtime TIMESTAMP_NTZ, latitude DOUBLE, longitude DOUBLE")
    mapped = spark.createDataFrame([(1, 5), (2, 6), (1, 6)], "deviceid BIGINT, vehicleid BIGINT")
    found = companions.trackers_travelling_together(fixes, mapped)
    assert [tuple(r) for r in found.collect()] == [(1, 2, 40, 40, True)]


def _fleet(spark, rows):
    """(device, vehicle, company, zone) -> current dimension rows."""
    full = [(d, v, c, None, z, None, "van") for d, v, c, z in rows]
    return spark.createDataFrame(full, FLEET_HISTORY.rsplit(", valid_from", 1)[0])


def test_fleet_history(spark):
    stored = spark.createDataFrame([], FLEET_HISTORY)
    steps = [
        ("2024-01-01 00:00:00", [(1, 1, 5, None), (2, 2, 5, "north")]),
        ("2024-01-02 00:00:00", [(1, 1, 5, None), (2, 2, 5, "North")]),
        ("2024-01-02 00:00:00", [(1, 1, 5, None), (2, 2, 6, "north")]),
        ("2024-01-03 00:00:00", [(2, 2, 6, "north")]),
    ]
    for at, rows in steps:
        stored = history.update_history(stored, _fleet(spark, rows), at)
        again = history.update_history(stored, _fleet(spark, rows), at)
        assert normalize(again.collect()) == normalize(stored.collect())
    days = {(r.deviceid, r.company_id, r.zone, r.valid_from.day, r.valid_to and r.valid_to.day) for r in stored.collect()}
    assert days == {(1, 5, None, 1, 3), (2, 5, "north", 1, 2), (2, 6, "north", 2, None)}
    with pytest.raises(ValueError):
        history.update_history(stored, _fleet(spark, []), "2024-01-02 12:00:00")


def test_failed_refresh_keeps_stored_history(spark, data_dir, scratch):
    location = str(data_dir / "sf0.001")
    first = normalize(jobs.fleet_history(spark, location, "2026-12-01 00:00:00", scratch).collect())
    assert first and first == normalize(jobs.fleet_history(spark, location, "2026-12-02 00:00:00", scratch).collect())
    with pytest.raises(ValueError):
        jobs.fleet_history(spark, location, "2026-11-01 00:00:00", scratch)
    assert normalize(refresh.fleet_history(spark, scratch).collect()) == first


def test_uptime_stays_with_the_company_of_the_day(spark, data_dir):
    location = str(data_dir / "sf0.001")
    current = jobs.report_dimensions(spark, location)
    plain = {(r.deviceid, r.report_date.date()): r.offline_duration for r in jobs.visibility_loss_analysis(spark, location, *DAYS).collect()}
    moved = datetime(2026, 11, 10, 12)
    company = jobs.fleet_roster(spark, location).agg(F.min("company_id"), F.max("company_id")).first()
    begin, end = F.lit("2026-10-05 00:00:00").cast("timestamp_ntz"), F.lit(moved)
    before = current.withColumns({"company_id": F.lit(company[0]), "valid_from": begin, "valid_to": end.cast("timestamp_ntz")})
    after = current.withColumns({"company_id": F.lit(company[1]), "valid_from": end.cast("timestamp_ntz"), "valid_to": F.lit(None).cast("timestamp_ntz")})
    found = jobs.historical_uptime_report(spark, location, *DAYS, before.union(after)).collect()
    days = defaultdict(set)
    for r in found:
        days[r.deviceid, r.vehicle_id].add(r.report_date.date())
        assert r.company_id == company[r.report_date.date() >= moved.date()]
        assert r.offline_duration == plain.get((r.deviceid, r.report_date.date()), r.offline_duration)
    assert all(len(d) == 57 and min(d) == date(2026, 10, 5) for d in days.values()) and len(days) == current.count()


@pytest.mark.parametrize("asked", [DAYS, ("2026-10-20", "2026-10-20"), ("2026-11-03", "2026-11-20")])
def test_range_statistics_are_close(spark, data_dir, asked):
    location = str(data_dir / "sf0.01")
    first, last = map(date.fromisoformat, asked)
    rows = defaultdict(list)
    for r in jobs.visibility_loss_analysis(spark, location, *DAYS).collect():
        if first <= r.report_date.date() <= last:
            for company in (r.company_id, None):
                rows[company].append((r.deviceid, r.offline_duration))
    found = {r.company_id: r for r in jobs.offline_range_statistics(spark, location, *DAYS, *asked).collect()}
    assert found.keys() == rows.keys()
    for company, of_company in rows.items():
        r, times = found[company], [t for _, t in of_company]
        assert r.device_days == len(times)
        for number, exact in ((r.trackers, {d for d, _ in of_company}), (r.offline_trackers, {d for d, t in of_company if t})):
            assert abs(number - len(exact)) <= max(1, 0.05 * len(exact))
        for value, q in ((r.median_offline, 0.5), (r.p90_offline, 0.9), (r.p99_offline, 0.99)):
            assert value in times
            assert sum(t < value for t in times) / len(times) <= q + 0.02
            assert sum(t <= value for t in times) / len(times) >= q - 0.02


def test_summaries_of_a_day_are_replaced(spark, data_dir, scratch):
    location = str(data_dir / "sf0.001")
    results = [
        normalize(jobs.offline_range_statistics(spark, location, *days, *DAYS, warehouse=scratch).collect())
        for days in (("2026-10-01", "2026-10-04"), ("2026-10-02", "2026-10-04"), ("2026-10-01", "2026-10-02"))
    ]
    assert results[0] == results[1] == results[2]
