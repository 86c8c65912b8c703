"""Engine time per vehicle and day, worked out by hand on made-up events."""

from __future__ import annotations

from datetime import date, datetime

from uptrack.operators.periods import report_period
from uptrack.operators.utilization import vehicle_utilization


def test_engine_time_of_vehicles(spark):
    settings = spark.createDataFrame([("00:00:00", "23:59:59")], "start_time string, end_time string")
    period = report_period(settings, date(2024, 5, 1), date(2024, 5, 3))
    seen = [
        (1, "ignitionOn", 1, 23, 0), (1, "ignitionOff", 2, 1, 0),  # over midnight
        (2, "ignitionOn", 1, 10, 0), (2, "ignitionOff", 1, 10, 10), (2, "ignitionOn", 1, 10, 20), (2, "ignitionOff", 1, 10, 30),
        (3, "ignitionOn", 1, 12, 0), (3, "deviceMoving", 3, 9, 0),  # nothing sent on the second day
    ]
    rows = [(i, kind, datetime(2024, 5, day, hour, minute), device) for i, (device, kind, day, hour, minute) in enumerate(seen)]
    log = spark.createDataFrame(rows, "id long, type string, servertime timestamp_ntz, deviceid long")
    # The first two trackers are in one vehicle.
    fitted = spark.createDataFrame([(1, 10, 5, "A"), (2, 10, 5, "A"), (3, 11, 5, "B")], "deviceid long, vehicle_id long, company_id long, registration_num string")
    found = {(r.vehicle_id, r.day.day): (r.engine_on_seconds, r.trips) for r in vehicle_utilization(log, fitted, period).collect()}
    assert found == {
        (10, 1): (3599, 2), (10, 2): (3600, 0), (10, 3): (0, 0),
        (11, 1): (43199, 1), (11, 2): (0, 0), (11, 3): (86400, 0),
    }
