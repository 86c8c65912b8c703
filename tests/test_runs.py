"""Runs that write tables: reruns add nothing, resumes and repairs end like a clean run,
streams survive restarts, refreshes replace tables whole."""

from __future__ import annotations

from datetime import date, timedelta

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from oracle import normalize
from uptrack.operators import availability, events
from uptrack.operators.periods import report_period
from uptrack.plans import jobs, runs
from uptrack.sources.sinks import (
    append_rows,
    incremental_append,
    incremental_rows,
    overwrite_days,
    read_snapshot,
    read_stored,
    refresh_snapshot,
)
from uptrack.session import configure
from uptrack.functions.attributes import alarm_kind, has_alarm_kind
from uptrack.sources.tables import Sources
from uptrack.schemas import ECO_DRIVING

KEY = ["company_id", "zone", "deviceid", "report_date"]


@pytest.fixture(scope="module")
def small(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def last_day(spark, small):
    return date(2026, 11, 30)


def _counts(df):
    return {r.table_name: r.rows for r in df.collect()}


def test_daily_run_rerun_adds_nothing(spark, small, scratch, last_day):
    run_date = last_day + timedelta(days=1)
    first = _counts(runs.daily_run(spark, small, scratch, run_date))
    again = _counts(runs.daily_run(spark, small, scratch, run_date))
    assert first["lost_visibility_log"] > 0 and first["visibility_loss_analysis"] > 0
    assert set(again.values()) == {0}
    wh = runs.Warehouse(spark, scratch)
    assert wh.log().count() == first["lost_visibility_log"]
    assert wh.analysis().count() == wh.analysis().select(*KEY).distinct().count()


def test_daily_run_resumes_after_a_stop(spark, small, scratch, tmp_path_factory, last_day):
    run_date = last_day + timedelta(days=1)
    clean_dir = str(tmp_path_factory.mktemp("clean"))
    runs.daily_run(spark, small, clean_dir, run_date)
    clean = runs.Warehouse(spark, clean_dir)

    # A run that stopped after loading the log and analysing one company.
    sources = Sources(spark, small)
    period = report_period(sources.settings, last_day, last_day)
    wh = runs.Warehouse(spark, scratch)
    runs.load_event_log(sources, period, wh)
    rows = runs.pending_analysis_rows(sources, period, last_day, wh)
    one_company = rows.agg(F.min("company_id")).first()[0]
    runs.append_analysis(rows.where(F.col("company_id") == one_company), wh)

    resumed = _counts(runs.daily_run(spark, small, scratch, run_date))
    assert resumed["lost_visibility_log"] == 0
    for table in ("log", "analysis", "uptime", "harsh"):
        assert normalize(getattr(wh, table)().collect()) == normalize(getattr(clean, table)().collect()), table


def test_backfill_fills_only_pending_days(spark, small, scratch, last_day):
    first_day = last_day - timedelta(days=4)
    added = runs.backfill_days(spark, small, scratch, first_day, last_day)
    expected = jobs.visibility_loss_analysis(spark, small, first_day, last_day)
    assert normalize(added.collect()) == normalize(expected.collect())
    assert runs.backfill_days(spark, small, scratch, first_day, last_day).count() == 0
    wh = runs.Warehouse(spark, scratch)
    assert wh.analysis().count() == expected.count()
    assert wh.uptime().count() > 0


def test_multi_day_analysis_equals_single_days(spark, small, last_day):
    first_day = last_day - timedelta(days=3)
    together = jobs.visibility_loss_analysis(spark, small, first_day, last_day).collect()
    apart = []
    for i in range(4):
        d = first_day + timedelta(days=i)
        apart += jobs.visibility_loss_analysis(spark, small, d, d, log_first_day=first_day).collect()
    assert normalize(together) == normalize(apart)


def test_offline_duration_bounds(spark, small):
    rows = jobs.visibility_loss_analysis(spark, small, "2026-10-01", "2026-11-30")
    stats = rows.agg(F.min("offline_duration"), F.max("offline_duration")).first()
    assert 0 <= stats[0] and stats[1] <= 86400


def test_resume_after_stop_completes_without_duplicates(spark, small, scratch, last_day):
    first_day = last_day - timedelta(days=2)
    sources = Sources(spark, small)
    period = report_period(sources.settings, first_day, last_day)
    wh = runs.Warehouse(spark, scratch)
    runs.load_event_log(sources, period, wh)
    full = runs.pending_analysis_rows(sources, period, first_day, wh)
    partial = full.where(F.to_date("report_date") < F.lit(last_day))
    runs.append_analysis(partial, wh)

    added = runs.resume_after_stop(spark, small, scratch, first_day, last_day)
    assert normalize(added.collect()) == normalize(full.subtract(partial).collect())
    assert runs.resume_after_stop(spark, small, scratch, first_day, last_day).count() == 0
    assert normalize(wh.analysis().collect()) == normalize(full.collect())


def test_resume_loads_log_days_that_were_never_stored(spark, small, scratch, last_day):
    first_day, middle = last_day - timedelta(days=5), last_day - timedelta(days=3)
    jobs.store_analysis(spark, small, first_day, middle, warehouse=scratch)  # stores no log
    runs.resume_after_stop(spark, small, scratch, first_day, last_day)
    once = jobs.visibility_loss_analysis(spark, small, first_day, last_day)
    assert normalize(runs.Warehouse(spark, scratch).analysis().collect()) == normalize(once.collect())


def test_repair_late_day_overwrites_only_that_day(spark, small, scratch, last_day):
    first_day, day = last_day - timedelta(days=3), last_day - timedelta(days=1)
    sources = Sources(spark, small)
    # The tables as they stood when the day was first loaded: events that arrived later
    # (higher ids) are not there yet.
    cutoff = sources.events.where(F.to_date("eventtime") <= F.lit(day)).agg(F.max("id")).first()[0]
    early = sources.with_table("tc_events", sources.events.where(F.col("id") <= cutoff - 40))
    runs.backfill_days(spark, early, scratch, first_day, last_day)
    wh = runs.Warehouse(spark, scratch)
    before = {t: getattr(wh, t)().collect() for t in ("log", "analysis", "harsh")}

    rebuilt = runs.repair_late_day(spark, small, scratch, day)
    period = report_period(sources.settings, day, day)
    assert normalize(rebuilt.collect()) == normalize(events.ingest_events(sources.events, sources.positions, period).collect())
    for table, column in (("log", "log_date"), ("analysis", "report_date"), ("harsh", "report_date")):
        other_days = [r for r in getattr(wh, table)().collect() if _day(r[column]) != day]
        assert normalize(other_days) == normalize([r for r in before[table] if _day(r[column]) != day]), table
    assert wh.analysis().count() == wh.analysis().select(*KEY).distinct().count()


def _day(value):
    return value if type(value) is date else value.date()


def test_incremental_rows(spark):
    batch = spark.createDataFrame(
        [(1, date(2024, 1, 6)), (2, date(2024, 1, 7)), (3, date(2024, 1, 8))], "id BIGINT, report_date DATE"
    )
    empty = spark.createDataFrame([], "id BIGINT, report_date DATE")
    assert incremental_rows(batch, empty, "report_date").count() == 3
    target = spark.createDataFrame([(9, date(2024, 1, 7))], "id BIGINT, report_date DATE")
    assert [r.id for r in incremental_rows(batch, target, "report_date").collect()] == [3]


def test_append_of_empty_batch_writes_nothing(spark, scratch):
    empty = spark.createDataFrame([], ECO_DRIVING)
    assert append_rows(empty, scratch + "/eco", "report_date") == 0
    assert read_stored(spark, scratch + "/eco", ECO_DRIVING).count() == 0


def test_refresh_replaces_whole_table(spark, small, scratch):
    source = Sources(spark, small).device_map
    path = scratch + "/map"
    spark.createDataFrame([(1, 2)], source.schema).write.parquet(path + "/data/version=1")  # uncommitted
    refresh_snapshot(source, path)
    refresh_snapshot(source, path)
    got = read_snapshot(spark, path, source.schema).collect()
    assert normalize(got) == normalize(source.collect())


def test_incremental_append_reads_only_recent_days(spark, scratch):
    ddl = "id BIGINT, report_date DATE"
    path = scratch + "/target"
    stored = spark.createDataFrame([(1, date(2024, 1, 5)), (2, date(2024, 1, 10))], ddl)
    append_rows(stored, path, "report_date")
    batch = spark.createDataFrame([(i, date(2024, 1, i)) for i in range(7, 13)], ddl)
    assert incremental_append(batch, path, ddl, "report_date", since=date(2024, 1, 7)) == 2
    assert sorted(r.id for r in read_stored(spark, path, ddl).collect()) == [1, 2, 11, 12]
    recent = read_stored(spark, path, ddl, since=date(2024, 1, 7))
    assert "PartitionFilters: [isnotnull(partition_date" in recent._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.id for r in recent.collect()) == [2, 11, 12]


def test_upsert_event_log_replaces_by_id(spark, small, scratch, last_day):
    sources = Sources(spark, small)
    first_day = last_day - timedelta(days=2)
    wh = runs.Warehouse(spark, scratch)
    # Stored first: the log as loaded before two events were corrected (made-up change:
    # one event's type and one event's time, which moves it to the day before).
    period = report_period(sources.settings, first_day, last_day)
    original = events.ingest_events(sources.events, sources.positions, period)
    ids = [r.id for r in original.where(F.col("log_date") == F.lit(last_day)).orderBy("id").limit(2).collect()]
    corrected_events = sources.events.withColumn(
        "type", F.when(F.col("id") == ids[0], F.lit("deviceMoving")).otherwise(F.col("type"))
    ).withColumn(
        "eventtime",
        F.when(F.col("id") == ids[1], F.col("eventtime") - F.expr("INTERVAL 1 DAY")).otherwise(F.col("eventtime")),
    )
    runs.load_event_log(sources, period, wh)
    corrected = sources.with_table("tc_events", corrected_events)
    runs.upsert_event_log(corrected, period, wh)
    expected = events.ingest_events(corrected_events, sources.positions, period)
    assert normalize(wh.log().collect()) == normalize(expected.collect())
    runs.upsert_event_log(corrected, period, wh)
    assert normalize(wh.log().collect()) == normalize(expected.collect())
    statuses = availability.last_status_of_day(wh.log())
    assert normalize(wh.last_statuses().collect()) == normalize(statuses.collect()) != {}


def test_refresh_reference_tables_reports_every_task(spark, small, scratch):
    from uptrack.plans.refresh import REFERENCE_TASKS, refresh_reference_tables

    result = {r.task: (r.rows, r.status) for r in refresh_reference_tables(spark, small, scratch).collect()}
    assert list(result) == [task for task, _, _ in REFERENCE_TASKS]
    sources = Sources(spark, small)
    for task, table in (("company_vehicle_new", "company_vehicles_new"), ("device_vehicle_map", "device_vehicle_map"), ("devices", "devices")):
        assert result[task] == (sources.table(table).count(), "refreshed")
        copy = read_snapshot(spark, f"{scratch}/{table}", sources.table(table).schema)
        assert normalize(copy.collect()) == normalize(sources.table(table).collect())
    missing = [task for task, (_, status) in result.items() if status == "source missing"]
    absent = [t for t, table, _ in REFERENCE_TASKS if not Path(small, f"{table}.parquet").exists()]
    assert missing == absent


def test_daily_runs_add_up_to_one_long_run(spark, small, scratch, last_day):
    """Each run looks back over what earlier runs stored, for statuses and outage counts."""
    days = [last_day - timedelta(days=k) for k in (2, 1, 0)]
    for day in days:
        runs.daily_run(spark, small, scratch, day + timedelta(days=1))
    wh = runs.Warehouse(spark, scratch)
    once = jobs.visibility_loss_analysis(spark, small, days[0], last_day)
    assert wh.analysis().exceptAll(once).isEmpty() and once.exceptAll(wh.analysis()).isEmpty()
    last = F.to_date("report_date") == F.lit(last_day)
    report = jobs.visibility_report(spark, small, days[0], last_day).where(last)
    assert normalize(wh.uptime().where(last).collect()) == normalize(report.collect())


def test_overwriting_empties_days_without_new_rows(spark, scratch):
    rows = spark.createDataFrame([(1, date(2024, 1, 1)), (2, date(2024, 1, 2)), (3, date(2024, 1, 3))], "id INT, day DATE")
    path = f"{scratch}/table"
    append_rows(rows, path, "day")
    overwrite_days(rows.where("id = 1"), path, "day", [date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 9)])
    assert sorted(r.id for r in read_stored(spark, path, "id INT, day DATE").collect()) == [1, 3]


def test_only_whole_json_texts_hold_a_kind(spark):
    configure(spark)
    texts = ['{"alarm":"sos"}', '{"alarm":"sos"} rest', '{"alarm":"sos"}]', '{"alarm":"sos"}}', '{"alarm":"sos"},1', '{"a":1,"a":2,"alarm":"sos"}']
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    assert [r[1] for r in frame.select("i", alarm_kind(F.col("t"))).orderBy("i").collect()] == ["sos", None, None, None, None, "sos"]


def test_alarm_kinds_are_found_however_they_are_spelled(spark):
    configure(spark)
    texts = ['{"alarm":"sos"}', r'{"al\u0061rm":"s\u006fs"}', '{"alarm":"sos "}', '{"alarm":["sos"]}', '{"alarm":"other","x":"sos"}', None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    assert [r.i for r in frame.where(has_alarm_kind(F.col("t"), ["sos", "towing"])).orderBy("i").collect()] == [0, 1]


def test_quarantine_is_read_back_by_day(spark, data_dir, scratch, last_day):
    location, first_day = str(data_dir / "odd"), last_day - timedelta(days=20)
    expected = jobs.malformed_alarm_attributes(spark, location, first_day, last_day)
    for _ in range(2):
        found = jobs.alarm_quarantine(spark, location, first_day, last_day, warehouse=scratch)
        assert normalize(found.drop("log_date").collect()) == normalize(expected.collect()) != []
    assert jobs.alarm_quarantine(spark, location, "2026-10-01", "2026-10-02", first_day, last_day, scratch).isEmpty()


@pytest.mark.parametrize(
    "table, job", [("log", jobs.load_event_log), ("log", jobs.upsert_event_log), ("quarantine", jobs.quarantine_alarms), ("analysis", jobs.store_analysis)]
)
def test_storing_a_period_twice_changes_nothing(spark, data_dir, scratch, last_day, table, job):
    wh = runs.Warehouse(spark, scratch)
    for _ in range(2):
        returned = job(spark, str(data_dir / "odd"), last_day - timedelta(days=20), last_day, warehouse=scratch)
        stored = normalize(getattr(wh, table)().collect())
        assert normalize(returned.collect()) == stored != {}
        assert sum(stored.values()) == returned.distinct().count()


@pytest.mark.parametrize("table, job", [("uptime", jobs.extend_uptime_report), ("harsh", jobs.extend_harsh_report)])
def test_reports_grow_by_newer_days_only(spark, small, scratch, last_day, table, job):
    wh = runs.Warehouse(spark, scratch)
    first_day, middle = last_day - timedelta(days=20), last_day - timedelta(days=10)
    early = job(spark, small, first_day, middle, warehouse=scratch).collect()
    late = job(spark, small, first_day, last_day, warehouse=scratch).collect()
    assert early and late and min(_day(r.report_date) for r in late) > max(_day(r.report_date) for r in early)
    assert job(spark, small, first_day, last_day, warehouse=scratch).isEmpty()
    assert normalize(getattr(wh, table)().collect()) == normalize(early + late)
