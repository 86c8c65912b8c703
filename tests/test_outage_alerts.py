"""The outage stream ends with the same alerts however its events arrive."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from oracle import diff, duck_rows
from uptrack.plans import jobs
from uptrack.plans.insight_sql import OUTAGE_ALERTS_SQL
from uptrack.schemas import SOURCE_SCHEMAS
from uptrack.sources.tables import Sources


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
def test_matches_reference(spark, data_dir, copy):
    location = str(data_dir / copy)
    df = jobs.live_outage_alerts(spark, location, "2026-10-01")
    names, expected = duck_rows(location, OUTAGE_ALERTS_SQL)
    assert df.columns == names and expected
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert not problem, problem


def test_order_of_arrival_and_restarts_change_nothing(spark, data_dir, tmp_path):
    """Events arrive in random order as four files, with copies; the stream restarts after two."""
    location, feed = str(data_dir / "sf0.001"), tmp_path / "tc_events.parquet"
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(4))
    events = Sources(spark, location).events

    def arrive(k):
        copies = events.where(part == 0).limit(30)
        events.where(part == k).union(copies).coalesce(1).write.mode("append").parquet(str(feed))

    for step in ((0, 1), (2, 3)):
        for k in step:
            arrive(k)
        found = jobs.live_outage_alerts(spark, str(tmp_path), "2026-10-01", warehouse=str(tmp_path / "wh"), max_files_per_trigger=1)
    _, expected = duck_rows(location, OUTAGE_ALERTS_SQL)
    assert not diff([tuple(r) for r in found.collect()], expected)


def test_alerts_are_raised_by_other_trackers_and_withdrawn(spark, tmp_path):
    # Made-up events: tracker 1 is lost at 8; tracker 2 shows that it is 9; later tracker 1 turns out to have been back at 8:30.
    feed = str(tmp_path / "tc_events.parquet")

    def alerts(*rows):
        full = [(i, kind, datetime.fromisoformat(f"2024-01-01 {time}"), device, None, None, None, None) for i, kind, time, device in rows]
        spark.createDataFrame(full, SOURCE_SCHEMAS["tc_events"]).coalesce(1).write.mode("append").parquet(feed)
        found = jobs.live_outage_alerts(spark, str(tmp_path), "2024-01-01", warehouse=str(tmp_path / "wh"))
        return [(r.lost_event_id, r.online_at) for r in found.collect()]

    assert alerts((1, "deviceUnknown", "08:00:00", 1)) == []
    assert alerts((2, "deviceMoving", "08:59:59", 2)) == []
    assert alerts((3, "deviceMoving", "09:00:00", 2)) == [(1, None)]
    assert alerts((4, "deviceOnline", "08:30:00", 1)) == []
    assert alerts((5, "deviceUnknown", "07:00:00", 1), (6, "deviceOnline", "10:00:00", 1)) == [(5, datetime(2024, 1, 1, 8, 30))]
