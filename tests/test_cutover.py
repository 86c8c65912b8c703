"""Comparing the stored tables of old and new jobs."""

from __future__ import annotations

from datetime import date, datetime

from oracle import normalize
from uptrack.plans import cutover
from uptrack.schemas import VISIBILITY_LOSS_ANALYSIS
from uptrack.sources.sinks import append_rows, read_stored

DAYS = [date(2024, 1, 1), date(2024, 1, 2), date(2024, 1, 3)]
TABLE = "visibility_loss_analysis"


def _store(spark, root, rows):
    """Made-up analysis rows: (day, tracker, zone, offline seconds)."""
    full = [(1, datetime(2024, 1, day), device, zone, seconds, 0) for day, device, zone, seconds in rows]
    append_rows(spark.createDataFrame(full, VISIBILITY_LOSS_ANALYSIS), f"{root}/{TABLE}", "report_date")


def _check(spark, *folders):
    found = cutover.cutover_check(spark, *folders, DAYS).collect()
    return {(r.table_name, r.day.day): (r.old_rows, r.new_rows, r.only_old, r.only_new) for r in found}


def test_rows_have_one_partner_each(spark, scratch):
    old, new, results = (f"{scratch}/{name}" for name in ("old", "new", "results"))
    same = (1, 1, None, 5)
    _store(spark, old, [same, same, same, (1, 2, "north", 0), (2, 1, "a", None), (4, 1, "a", 1)])
    _store(spark, new, [same, (1, 2, "North", 0), (2, 1, "a", None), (3, 1, "a", 7), (3, 1, "a", 7)])
    stored = [normalize(read_stored(spark, f"{root}/{TABLE}", VISIBILITY_LOSS_ANALYSIS).collect()) for root in (old, new)]

    assert _check(spark, old, new, results) == {(TABLE, 1): (4, 2, 3, 1), (TABLE, 2): (1, 1, 0, 0), (TABLE, 3): (0, 2, 0, 2)}
    rows = cutover.differences(spark, results, TABLE, DAYS[0], DAYS[-1]).collect()
    assert {(r.side, r.report_date.day, r.deviceid, r.zone, r.copies) for r in rows} == {
        ("old", 1, 1, None, 2), ("old", 1, 2, "north", 1), ("new", 1, 2, "North", 1), ("new", 3, 1, "a", 2)
    }
    # The next check replaces what was found, and neither side has changed.
    assert _check(spark, old, old, results) == {(TABLE, 1): (4, 4, 0, 0), (TABLE, 2): (1, 1, 0, 0)}
    assert cutover.differences(spark, results, TABLE, DAYS[0], DAYS[-1]).isEmpty()
    assert stored == [normalize(read_stored(spark, f"{root}/{TABLE}", VISIBILITY_LOSS_ANALYSIS).collect()) for root in (old, new)]
