"""Hand-derived cases for the offline measure, percentages, calendar and edge cases.

All rows here are made up for the tests. The report day is Sunday 2024-01-07, with the
window 00:00:00 to 23:59:59; U is deviceUnknown, O is deviceOnline and "prior" is the
last status before the window.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from uptrack.functions.calendar import calendar_columns
from uptrack.operators import availability, events, fleet, reports
from uptrack.operators.periods import ReportPeriod, SettingsError, report_period
from uptrack.schemas import SOURCE_SCHEMAS

DAY = date(2024, 1, 7)
PERIOD = ReportPeriod(DAY, DAY, "00:00:00", "23:59:59")
LOG_PERIOD = ReportPeriod(date(2024, 1, 1), DAY, "00:00:00", "23:59:59")
U, O = "deviceUnknown", "deviceOnline"


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_events(spark, rows):
    """rows: (id, type, time, deviceid[, attributes]) -> tc_events DataFrame."""
    full = [
        (r[0], r[1], ts(r[2]), r[3], None, None, r[4] if len(r) > 4 else None, None) for r in rows
    ]
    return spark.createDataFrame(full, SOURCE_SCHEMAS["tc_events"])


def roster_of(spark, devices):
    return spark.createDataFrame([(1, "north", d) for d in devices], "company_id BIGINT, zone STRING, deviceid BIGINT")


# Events of each case, one device per case (device id = case number).
CASES = {
    1: [(O, "2024-01-06 12:00:00"), (U, "2024-01-07 10:00:00"), (O, "2024-01-07 10:30:00")],
    2: [(U, "2024-01-06 12:00:00"), (O, "2024-01-07 01:00:00")],
    3: [(O, "2024-01-06 12:00:00"), (U, "2024-01-07 22:00:00")],
    4: [(U, "2024-01-04 12:00:00")],
    5: [(O, "2024-01-06 12:00:00")],
    6: [],
    7: [(O, "2024-01-07 01:00:00")],
    8: [(O, "2024-01-06 12:00:00"), (U, "2024-01-07 08:00:00"), (U, "2024-01-07 09:00:00"),
        (O, "2024-01-07 10:00:00")],
    9: [(U, "2024-01-06 12:00:00"), (U, "2024-01-07 06:00:00"), (O, "2024-01-07 07:00:00")],
    10: [(U, "2024-01-06 12:00:00"), (O, "2024-01-07 01:00:00"), (U, "2024-01-07 10:00:00"),
         (O, "2024-01-07 10:30:00"), (U, "2024-01-07 22:00:00")],
    11: [(O, "2024-01-06 12:00:00"), (U, "2024-01-07 10:00:00"), ("alarm", "2024-01-07 10:15:00"),
         (O, "2024-01-07 10:30:00")],
    12: [(O, "2024-01-06 12:00:00"), (U, "2024-01-07 00:00:00")],
}
# case: (head, mid, tail, silent, offline, visibility, visibility_loss)
EXPECTED = {
    1: (0, 1800, 0, 0, 1800, 97.916, 2.083),
    2: (3600, 0, 0, 0, 3600, 95.833, 4.166),
    3: (0, 0, 7199, 0, 7199, 91.667, 8.332),
    4: (0, 0, 0, 86400, 86400, 0.0, 100.0),
    5: (0, 0, 0, 0, 0, 100.0, 0.0),
    6: (0, 0, 0, 0, 0, 100.0, 0.0),
    7: (0, 0, 0, 0, 0, 100.0, 0.0),
    8: (0, 3600, 0, 0, 3600, 95.833, 4.166),
    9: (0, 3600, 0, 0, 3600, 95.833, 4.166),
    10: (3600, 1800, 7199, 0, 12599, 85.417, 14.582),
    11: (0, 1800, 0, 0, 1800, 97.916, 2.083),
    12: (0, 0, 86399, 0, 86399, 0.001, 99.998),
}


@pytest.fixture(scope="module")
def golden_events(spark):
    rows, next_id = [], 1
    for device, evs in CASES.items():
        for kind, when in evs:
            rows.append((next_id, kind, when, device, '{"alarm":"overspeed"}' if kind == "alarm" else None))
            next_id += 1
    return make_events(spark, rows)


def test_offline_terms_and_percentages(spark, golden_events):
    log = events.windowed_events(golden_events, LOG_PERIOD)
    roster = roster_of(spark, CASES)
    terms = {
        r.deviceid: (r.head_gap, r.mid_gaps, r.tail_gap, r.silent_day, r.offline_duration)
        for r in availability.offline_terms(log, roster, PERIOD).collect()
    }
    analysis = availability.visibility_loss_analysis(log, roster, PERIOD)
    pct = {
        r.deviceid: (r.offline_duration, r.visibility, r.visibility_loss)
        for r in reports.visibility_percent(analysis).collect()
    }
    for case, expected in EXPECTED.items():
        assert terms[case] == expected[:5], case
        assert pct[case] == (expected[4], expected[5], expected[6]), case


def test_report_date_is_window_start(spark, golden_events):
    log = events.windowed_events(golden_events, LOG_PERIOD)
    rows = availability.visibility_loss_analysis(log, roster_of(spark, [1]), PERIOD).collect()
    assert [r.report_date for r in rows] == [datetime(2024, 1, 7, 0, 0, 0)]


def test_copies_and_row_order_do_not_change_the_measure(spark, golden_events):
    doubled = golden_events.unionByName(golden_events).repartition(7)
    log = events.windowed_events(doubled, LOG_PERIOD)
    got = {r.deviceid: r.offline_duration for r in availability.visibility_loss_analysis(log, roster_of(spark, CASES), PERIOD).collect()}
    assert got == {case: e[4] for case, e in EXPECTED.items()}


@pytest.mark.parametrize(
    "rows, expected",
    [
        # Second boundaries are counted: 10:00:00.9 to 10:00:01.1 is one second.
        ([(1, U, "2024-01-07 10:00:00.900000", 1), (2, O, "2024-01-07 10:00:01.100000", 1)], 1),
        # Equal instants are ordered by id: U then O gives a zero-second gap.
        ([(1, U, "2024-01-07 10:00:00", 1), (2, O, "2024-01-07 10:00:00", 1)], 0),
        # An alarm at the prior status's instant does not multiply gaps.
        ([(1, O, "2024-01-06 12:00:00", 1), (2, "alarm", "2024-01-06 12:00:00", 1, '{"alarm":"sos"}'),
          (3, U, "2024-01-07 10:00:00", 1), (4, O, "2024-01-07 10:30:00", 1)], 1800),
    ],
)
def test_edge_cases(spark, rows, expected):
    log = events.windowed_events(make_events(spark, rows), LOG_PERIOD)
    got = availability.visibility_loss_analysis(log, roster_of(spark, [1]), PERIOD).collect()
    assert [r.offline_duration for r in got] == [expected]


def test_duplicated_map_row_measures_device_once(spark):
    ev = make_events(spark, [(1, O, "2024-01-06 12:00:00", 5), (2, U, "2024-01-07 10:00:00", 5),
                             (3, O, "2024-01-07 10:30:00", 5)])
    devices = spark.createDataFrame([(5, "x", None, None, False)], SOURCE_SCHEMAS["devices"])
    dmap = spark.createDataFrame([(5, 50), (5, 50)], SOURCE_SCHEMAS["device_vehicle_map"])
    vehicles = spark.createDataFrame([(50, 1, "A1", "z", "s")], SOURCE_SCHEMAS["company_vehicles_new"])
    companies = spark.createDataFrame([(1, "c", 1)], SOURCE_SCHEMAS["active_companies"])
    roster = fleet.fleet_roster(devices, dmap, vehicles, companies)
    log = events.windowed_events(ev, LOG_PERIOD)
    got = availability.visibility_loss_analysis(log, roster, PERIOD).collect()
    assert [(r.deviceid, r.offline_duration) for r in got] == [(5, 1800)]


def test_power_cut_at_window_edges_counts(spark):
    attrs = '{"alarm":"powerCut"}'
    ev = make_events(spark, [
        (1, "alarm", "2024-01-07 00:00:00", 1, attrs),
        (2, "alarm", "2024-01-07 23:59:59", 2, attrs),
        (3, "alarm", "2024-01-07 23:59:59.500000", 3, attrs),  # after the window end
        (4, "alarm", "2024-01-07 12:00:00", 4, '{"alarm":"PowerCut"}'),
        (5, "alarm", "2024-01-07 12:00:00", 5, '{"alarm":"powerCut"'),
    ])
    log = events.windowed_events(ev, LOG_PERIOD)
    got = {r.deviceid: (r.power_cut, r.n_power_cuts) for r in availability.power_cut_flag(log, roster_of(spark, [1, 2, 3, 4, 5]), PERIOD).collect()}
    assert got == {1: (1, 1), 2: (1, 1), 3: (0, 0), 4: (0, 0), 5: (0, 0)}


@pytest.mark.parametrize(
    "day, week_num, label, desc",
    [
        (date(2023, 12, 31), 6, "SUNDAYS", "Dec- wk:6"),
        (date(2024, 1, 6), 1, "OTHER DAYS", "Jan- wk:1"),
        (date(2024, 1, 7), 2, "SUNDAYS", "Jan- wk:2"),
        (date(2024, 2, 29), 5, "OTHER DAYS", "Feb- wk:5"),
        (date(2024, 9, 1), 1, "SUNDAYS", "Sep- wk:1"),
    ],
)
def test_calendar(spark, day, week_num, label, desc):
    cal = calendar_columns(F.col("d"))
    row = spark.createDataFrame([(day,)], "d DATE").select(
        cal["week_num"].alias("w"), cal["is_sunday"].alias("s"), cal["week_desc"].alias("k")
    ).first()
    assert (row.w, row.s, row.k) == (week_num, label, desc)


@pytest.mark.parametrize(
    "rows",
    [[], [("00:00:00", "23:59:59"), ("01:00:00", "23:00:00")], [("22:00:00", "06:00:00")], [("25:00:00", "23:59:59")]],
)
def test_bad_settings_fail(spark, rows):
    settings = spark.createDataFrame(rows, SOURCE_SCHEMAS["report_settings"])
    with pytest.raises(SettingsError):
        report_period(settings, DAY, DAY)


def test_windows_use_first_eight_characters(spark):
    settings = spark.createDataFrame([("00:00:00.0000000", "23:59:59.0000000")], SOURCE_SCHEMAS["report_settings"])
    rows = report_period(settings, date(2024, 1, 6), date(2024, 1, 7)).frame(spark).collect()
    assert [(r.day, r.start_date, r.end_date, r.is_sunday) for r in rows] == [
        (date(2024, 1, 6), datetime(2024, 1, 6), datetime(2024, 1, 6, 23, 59, 59), 0),
        (date(2024, 1, 7), datetime(2024, 1, 7), datetime(2024, 1, 7, 23, 59, 59), 1),
    ]
    assert report_period(settings, date(2024, 1, 8), date(2024, 1, 7)).frame(spark).count() == 0


def test_registration_rank_and_repeat_outages(spark):
    rows = spark.createDataFrame(
        [("A", 1, 86400), ("A", 1, 86400), ("B", 2, 86400), (None, 3, 0), ("B", 2, 10), ("C", 4, 86400),
         ("C", 4, 86400), ("C", 4, 86400)],
        "registration_num STRING, deviceid BIGINT, offline_duration BIGINT",
    )
    ranks = {r.registration_num: (r.report_rows, r.cnt) for r in reports.registration_ranks(rows).collect()}
    assert ranks == {None: (1, 1), "A": (2, 2), "B": (2, 4), "C": (3, 6)}
    outages = {r.deviceid: (r.full_outage_rows, r["count"]) for r in reports.repeat_outage_counts(rows).collect()}
    assert outages == {1: (2, 2), 2: (1, 0), 3: (0, 0), 4: (3, 3)}


@pytest.mark.parametrize(
    "attributes, kind, reason",
    [
        ('{"alarm":"powerCut"}', "powerCut", None),
        ('{"alarm" : "hardBraking", "extra": 1}', "hardBraking", None),
        (None, None, "null_text"),
        ("", None, "not_json"),
        ('{"alarm":"powerCut"', None, "not_json"),
        ("{alarm:powerCut}", None, "not_json"),
        ("null", None, "not_object"),
        ("[1, 2]", None, "not_object"),
        ('{"Alarm":"powerCut"}', None, "no_alarm"),
        ('{"alarm":5}', None, "not_string"),
        ('{"alarm":{"kind":"x"}}', None, "not_string"),
        ('{"alarm":null}', None, "not_string"),
    ],
)
def test_alarm_kind_parsing(spark, attributes, kind, reason):
    ev = make_events(spark, [(1, "alarm", "2024-01-07 10:00:00", 1, attributes)])
    log = events.windowed_events(ev, PERIOD)
    got = events.alarm_events(log, with_location=False).first()
    assert got.alarm_type == kind
    bad = events.malformed_alarms(log).collect()
    assert [r.reason for r in bad] == ([] if reason is None else [reason])


def test_zone_is_cut_to_100_characters(spark):
    long_zone = "z" * 120
    dims = fleet.report_dimensions(
        spark.createDataFrame([(1, "u", None, None, False)], SOURCE_SCHEMAS["devices"]),
        spark.createDataFrame([(1, 10), (1, 10)], SOURCE_SCHEMAS["device_vehicle_map"]),
        spark.createDataFrame([(10, 7, "R", long_zone, None)], SOURCE_SCHEMAS["company_vehicles_new"]),
        spark.createDataFrame([(10, "a", "truck"), (10, "a", "Truck"), (10, "a", None)], SOURCE_SCHEMAS["vehicle_zones"]),
    ).collect()
    assert len(dims) == 1 and dims[0].zone == "z" * 100 and dims[0].vehicle_type == "Truck"


def test_registration_rank_matches_brute_force_across_partitions(spark):
    import random

    rng = random.Random(7)
    # Made-up registrations with repeats, case and space variants, non-ASCII text and NULLs.
    pool = [None, "", " A1", "A1", "a1", "Ä9", "B 2", "zz"] + [f"R{rng.randint(0, 400):03d}" for _ in range(300)]
    values = [rng.choice(pool) for _ in range(1500)]
    rows = spark.createDataFrame([(v,) for v in values], "registration_num STRING")
    got = {r.registration_num: (r.report_rows, r.cnt) for r in reports.registration_ranks(rows, partitions=7).collect()}

    def key(v):
        return (0, "") if v is None else (1, v)

    expected = {}
    for v in set(values):
        expected[v] = (values.count(v), 1 + sum(1 for w in values if key(w) < key(v)))
    assert got == expected


def test_hot_device_day_matches_brute_force(spark):
    """Made-up dense day for one device: thousands of status events, many in the same
    minute, equal instants, re-delivered copies; checked against a plain Python walk."""
    import random
    from datetime import timedelta

    rng = random.Random(11)
    base = datetime(2024, 1, 7)
    rows, events_by_id = [], {}
    for event_id in range(1, 3001):
        at = base + timedelta(seconds=rng.randint(0, 86398), microseconds=rng.choice([0, 0, 999999, 500000]))
        kind = rng.choice([U, O, O])
        events_by_id[event_id] = (at, kind)
        rows.append((event_id, kind, at.isoformat(sep=" "), 1))
        if event_id % 97 == 0:
            rows.append((event_id, kind, at.isoformat(sep=" "), 1))  # a re-delivered copy
    # Equal instants: a second event at the time of an existing one.
    at, _ = events_by_id[5]
    rows.append((5000, O, at.isoformat(sep=" "), 1))
    events_by_id[5000] = (at, O)
    log = events.windowed_events(make_events(spark, rows), PERIOD)

    ordered = sorted(events_by_id.items(), key=lambda kv: (kv[1][0], kv[0]))
    def whole_seconds(a, b):
        return int((b.replace(microsecond=0) - a.replace(microsecond=0)).total_seconds())
    mid = sum(
        whole_seconds(p[1][0], c[1][0])
        for p, c in zip(ordered, ordered[1:])
        if p[1][1] == U and c[1][1] == O
    )
    transitions = {r.id: (r.seq, r.prev_type, r.is_last) for r in availability.status_transitions(log).collect()}
    expected = {
        eid: (i + 1, ordered[i - 1][1][1] if i else None, i == len(ordered) - 1)
        for i, (eid, _) in enumerate(ordered)
    }
    assert transitions == expected
    facts = availability.day_facts(log).collect()
    assert len(facts) == 1
    f = facts[0]
    assert (f.n_status, f.mid_gaps, f.first_id, f.last_id) == (len(ordered), mid, ordered[0][0], ordered[-1][0])


def _brute_force_offline(history, period):
    """Plain-Python reading of the offline rules for one device: {day: seconds}."""
    from datetime import timedelta

    def whole(a, b):
        return int((b.replace(microsecond=0) - a.replace(microsecond=0)).total_seconds())

    out = {}
    for d in period.days():
        start = datetime.combine(d, datetime.strptime(period.start_time, "%H:%M:%S").time())
        end = datetime.combine(d, datetime.strptime(period.end_time, "%H:%M:%S").time())
        before = [e for e in history if e[1] < start]
        prior = max(before, key=lambda e: (e[1], e[0]))[2] if before else None
        day = sorted((e for e in history if e[1].date() == d), key=lambda e: (e[1], e[0]))
        total = 0
        if not day:
            total = 86400 if prior == U else 0
        else:
            if day[0][2] == O and prior == U:
                total += whole(start, day[0][1])
            total += sum(whole(a[1], b[1]) for a, b in zip(day, day[1:]) if a[2] == U and b[2] == O)
            if day[-1][2] == U:
                total += whole(day[-1][1], end)
        out[d] = total
    return out


def test_offline_rules_with_a_late_window_start_match_brute_force(spark):
    """Made-up histories over a week for a few devices; window 06:00-22:00; the log also
    holds events outside the window, so a day's events before 06:00 are prior to it."""
    import random
    from datetime import timedelta

    rng = random.Random(3)
    period = ReportPeriod(date(2024, 1, 3), date(2024, 1, 6), "06:00:00", "22:00:00")
    rows, histories, next_id = [], {}, 1
    for device in range(1, 9):
        history = []
        for _ in range(rng.randint(0, 40)):
            at = datetime(2024, 1, 1) + timedelta(seconds=rng.randint(0, 6 * 86400 - 1))
            kind = rng.choice([U, O, "alarm"])
            history.append((next_id, at, kind))
            rows.append((next_id, kind, at.isoformat(sep=" "), device))
            next_id += 1
        histories[device] = [h for h in history if h[2] in (U, O)]
    raw = make_events(spark, rows).select(
        "id", "type", F.col("eventtime").alias("servertime"), "deviceid", "positionid", "geofenceid",
        "attributes", "maintenanceid", F.to_date("eventtime").alias("log_date"),
    )
    got = {
        (r.deviceid, r.day): r.offline_duration
        for r in availability.offline_terms(raw, roster_of(spark, histories), period).collect()
    }
    expected = {
        (device, d): seconds
        for device, history in histories.items()
        for d, seconds in _brute_force_offline(history, period).items()
    }
    assert got == expected
