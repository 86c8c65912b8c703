"""Catching up with late events gives what a load of all events would have given."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from oracle import diff, normalize
from uptrack.plans import catch_up, runs
from uptrack.sources.tables import Sources

FIRST, LAST, STORED_TO = date(2026, 11, 1), date(2026, 11, 9), date(2026, 11, 14)
TABLES = ("log", "analysis", "uptime", "harsh", "quarantine", "last_statuses")


@pytest.fixture(scope="module")
def sources(spark, data_dir):
    return Sources(spark, str(data_dir / "sf0.001"))


@pytest.fixture(scope="module")
def complete(spark, sources, tmp_path_factory):
    """All tables of a load that had every event, as sorted-out rows."""
    path = str(tmp_path_factory.mktemp("complete"))
    runs.backfill_days(spark, sources, path, FIRST, STORED_TO)
    wh = runs.Warehouse(spark, path)
    return {t: [tuple(r) for r in getattr(wh, t)().collect()] for t in TABLES}


def _changed(sources):
    """The events before the late ones arrived. Made up: one in nine is late, one in nine had
    another type, and one in nine stood a day later; all of them up to ``LAST``."""
    kind, in_period = F.pmod(F.xxhash64("id"), F.lit(9)), F.to_date("eventtime").between(F.lit(FIRST), F.lit(LAST - timedelta(days=1)))
    rows = sources.events.where(~(in_period & (kind == 0)))
    other_type = F.when(F.col("type") == "deviceOnline", "deviceUnknown").otherwise("deviceMoving")
    rows = rows.withColumn("moves", in_period & (kind == 2)).withColumns(
        {
            "type": F.when(in_period & (kind == 1), other_type).otherwise(F.col("type")),
            "eventtime": F.when(F.col("moves"), F.col("eventtime") + F.expr("INTERVAL 1 DAY")).otherwise(F.col("eventtime")),
        }
    )
    return sources.with_table("tc_events", rows.select(*sources.events.columns))


@pytest.mark.parametrize("stop_at", [None, "overwrite_days", "_update_analysis", "_rebuild_reports"])
def test_equals_full_load(spark, sources, scratch, complete, monkeypatch, stop_at):
    runs.backfill_days(spark, _changed(sources), scratch, FIRST, STORED_TO)
    before = normalize(runs.Warehouse(spark, scratch).analysis().collect())
    if stop_at:  # right before the step, and once more after its first table
        real = getattr(catch_up, stop_at)
        for done_first in (False, True):

            def stop(*args, **kwargs):
                if done_first:
                    real(*args, **kwargs)
                raise InterruptedError

            monkeypatch.setattr(catch_up, stop_at, stop)
            with pytest.raises(InterruptedError):
                catch_up.catch_up_late_events(spark, sources, scratch, FIRST, LAST)
        monkeypatch.setattr(catch_up, stop_at, real)
    changes = {r.day: r for r in catch_up.catch_up_late_events(spark, sources, scratch, FIRST, LAST).collect()}
    # cnt and count of unchanged days stay as stored, so reports are compared on changed days only.
    wh = runs.Warehouse(spark, scratch)
    for table in TABLES:
        found, expected = getattr(wh, table)().collect(), complete[table]
        if table == "uptime":
            found, expected = ([r for r in rows if r[1].date() in changes] for rows in (found, expected))
        assert not diff([tuple(r) for r in found], expected), table
    after = normalize(wh.analysis().collect())
    assert sum(r.changed_analysis for r in changes.values()) == sum((before - after).values()) > 0
    assert all(r.changed_events or r.changed_analysis for r in changes.values())
    assert catch_up.catch_up_late_events(spark, sources, scratch, FIRST, LAST).isEmpty()


def test_silent_days_inherit_a_changed_status(spark):
    day = date(2024, 1, 1)
    touched = spark.createDataFrame([(1, day), (2, day), (3, day)], "deviceid BIGINT, day DATE")
    statuses = spark.createDataFrame(
        [(1, "2024-01-01 05:00:00"), (1, "2024-01-03 05:00:00"), (1, "2024-01-05 05:00:00"), (3, "2024-01-02 01:00:00")],
        "deviceid BIGINT, servertime STRING",
    ).withColumn("servertime", F.col("servertime").cast("timestamp_ntz"))
    found = catch_up.affected_device_days(touched, statuses, date(2024, 1, 4)).collect()
    assert sorted((r.deviceid, r.day.day) for r in found) == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3), (2, 4), (3, 1), (3, 2)]
