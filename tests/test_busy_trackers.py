"""Jobs whose figures must not grow faster than their tables, though one tracker sends a large share of all rows."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from uptrack.functions.attributes import unreadable_reason
from uptrack.operators import companions, coverage, history, places, reports
from uptrack.operators.periods import ReportPeriod
from uptrack.schemas import EVENT_LOG, FLEET_HISTORY, VISIBILITY_LOSS_ANALYSIS


def _plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_lost_connections_take_the_latest_fix_without_meeting_the_others(spark, capsys):
    # Made-up losses and fixes; two fixes at one time, one just in time, one too old, one after the loss, one tracker without any.
    at = datetime.fromisoformat
    losses = spark.createDataFrame(
        [(1, 1, at("2024-01-05 10:20:00")), (2, 1, at("2024-01-05 11:10:00")), (3, 1, at("2024-01-05 12:10:00.001")), (4, 2, at("2024-01-05 10:20:00")), (5, None, at("2024-01-05 10:20:00"))],
        "start_event_id BIGINT, deviceid BIGINT, started_at TIMESTAMP_NTZ",
    )
    fixes = spark.createDataFrame(
        [(11, 1, at("2024-01-05 09:50:00"), 1.0), (13, 1, at("2024-01-05 10:10:00"), 3.0), (12, 1, at("2024-01-05 10:10:00"), 2.0), (14, 1, at("2024-01-05 11:10:00"), 4.0),
         (15, 1, at("2024-01-05 12:11:00"), 5.0), (16, None, at("2024-01-05 10:00:00"), 6.0)],
        "id BIGINT, deviceid BIGINT, fixtime TIMESTAMP_NTZ, latitude DOUBLE",
    ).withColumn("longitude", F.lit(0.0))
    found = coverage.with_latest_fix(losses, fixes)
    assert {r.start_event_id: r.fix and r.fix.id for r in found.collect()} == {1: 13, 2: 14, 3: None, 4: None, 5: None}
    assert "Join" not in _plan(found, capsys)


def test_few_fixes_are_looked_for_in_more_than_one_stretch_of_time(spark):
    reach = companions.SECONDS_APART * 1_000_000
    seconds = spark.range(3600).select((F.col("id") * 1_000_000).alias("time"))
    stretches = seconds.select(F.size(companions.stretches_within(F.col("time"), reach)).alias("n"))
    assert stretches.agg(F.avg("n")).first()[0] < 1.5


def test_trackers_meet_over_the_end_of_a_stretch(spark):
    # Made-up fixes: each of tracker 1 at a full minute, and one of tracker 2 ten seconds before it.
    start = datetime(2024, 1, 1, 8)
    rows = [(100 * k + i, k, start + timedelta(minutes=i, seconds=-10 * (k - 1)), 10.0, 20.0) for k in (1, 2) for i in range(12)]
    fixes = spark.createDataFrame(rows, "id BIGINT, deviceid BIGINT, fixtime TIMESTAMP_NTZ, latitude DOUBLE, longitude DOUBLE")
    found = companions.trackers_travelling_together(fixes, spark.createDataFrame([], "deviceid BIGINT, vehicleid BIGINT"))
    assert [tuple(r) for r in found.collect()] == [(1, 2, 12, 12, False)]


def test_tracker_days_are_spread_over_all_parts(spark, capsys):
    period = ReportPeriod(date(2024, 1, 5), date(2024, 1, 6), "00:00:00", "23:59:59")
    fleet = spark.createDataFrame([], FLEET_HISTORY)
    companies = spark.createDataFrame([], "company_id BIGINT, company_status INT")
    plan = _plan(history.uptime_by_fleet_of_day(spark.createDataFrame([], EVENT_LOG), fleet, companies, period), capsys)
    assert plan.count("REPARTITION_BY_NUM") == 2  # the history's days, and the days with their status


def test_fixes_are_spread_by_hour(spark, capsys):
    fixes = spark.createDataFrame([], "id BIGINT, deviceid BIGINT, fixtime TIMESTAMP_NTZ")
    assert "hashpartitioning(deviceid" in (plan := _plan(places.numbered_fixes(fixes), capsys)) and "REPARTITION_BY_NUM" in plan


def test_uptime_rows_are_spread_over_all_parts(spark, capsys):
    vehicles = spark.createDataFrame([], "deviceid BIGINT, company_id BIGINT, registration_num STRING, zone STRING, sub_zone STRING, vehicle_type STRING")
    plan = _plan(reports.visibility_report_rows(spark.createDataFrame([], VISIBILITY_LOSS_ANALYSIS), vehicles), capsys)
    assert plan.count("REPARTITION_BY_NUM") == 1


def test_the_text_of_an_alarm_is_parsed_once(spark, capsys):
    plan = _plan(spark.range(1).select(unreadable_reason(F.col("id").cast("string"))), capsys)
    assert plan.count("parseJson") == 2  # in a list and as a member
