"""Sources (declared schemas, JDBC) and the physical plans the jobs produce."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import normalize
from uptrack.plans import jobs
from uptrack.sources.tables import SchemaMismatch, jdbc_events, source_scan, validate_schema
from uptrack.schemas import SOURCE_SCHEMAS

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_schema_validation_rejects_missing_and_mistyped_columns(spark):
    good = spark.createDataFrame([], SOURCE_SCHEMAS["devices"])
    assert validate_schema(good, SOURCE_SCHEMAS["devices"], "devices").columns == good.columns
    with pytest.raises(SchemaMismatch, match="missing column disabled"):
        validate_schema(good.drop("disabled"), SOURCE_SCHEMAS["devices"], "devices")
    with pytest.raises(SchemaMismatch, match="id is string"):
        validate_schema(good.withColumn("id", F.col("id").cast("string")), SOURCE_SCHEMAS["devices"], "devices")


def test_jdbc_window_scan_round_trip(spark, data_dir):
    """Events written to an in-memory embedded Derby database read back in parallel slices."""
    location = str(data_dir / "sf0.001")
    url = "jdbc:derby:memory:uptrack_tests;create=true"
    events = source_scan(spark, location, "2000-01-01 00:00:00", "2100-01-01 00:00:00")
    events.write.jdbc(url, "tc_events", mode="overwrite", properties=DERBY)
    start, end = "2026-10-05 00:00:00", "2026-10-20 23:59:59"
    got = jdbc_events(spark, url, start, end, num_partitions=4, column_sql='"eventtime"', properties=DERBY)
    assert got.rdd.getNumPartitions() == 4
    assert normalize(got.collect()) == normalize(source_scan(spark, location, start, end).collect())


def test_event_window_reaches_the_scan(spark, data_dir):
    plan = _plan(jobs.scan_events(spark, str(data_dir / "sf0.001"), "2026-10-01", "2026-11-30 23:59:59"))
    assert "PushedFilters: [IsNotNull(eventtime), GreaterThanOrEqual(eventtime" in plan


def test_flagship_plan(spark, data_dir):
    df = jobs.visibility_loss_analysis(spark, str(data_dir / "sf0.001"), "2026-10-01", "2026-11-30")
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # Status events are read with only the columns the measure needs; attributes only for alarms.
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "tc_events" in line]
    assert len(scans) == 2
    assert any("ReadSchema: struct<id:bigint,type:string,eventtime:timestamp_ntz,deviceid:bigint>" in s for s in scans)


def test_jobs_pin_the_session_time_zone(spark, data_dir):
    """Second differences go through the session time zone even for zoneless timestamps;
    the jobs set UTC, so a gap across a daylight-saving change keeps its real length."""
    from uptrack.functions.timecalc import secs
    from uptrack.sources.tables import Sources

    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        Sources(spark, str(data_dir / "sf0.001"))
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        row = spark.sql(
            "SELECT timestamp_ntz'2024-03-10 01:30:00' AS a, timestamp_ntz'2024-03-10 03:30:00' AS b"
        ).select(secs(F.col("a"), F.col("b")).alias("s")).first()
        assert row.s == 7200
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_hot_position_is_split_and_result_exact(spark):
    """Made-up events: a third reference one position. With broadcasts off and low skew
    thresholds the position join is split across tasks; the log stays exact."""
    from uptrack.operators.events import enrich_events

    rows = []
    for i in range(1, 3001):
        pos = 7 if i % 3 == 0 else i  # every third event points at position 7
        rows.append((i, "deviceMoving", None, i % 50, pos, None, None, None))
    rows += rows[:30]  # re-delivered copies
    events = spark.createDataFrame(rows, SOURCE_SCHEMAS["tc_events"]).withColumn(
        "eventtime", F.lit("2024-01-07 10:00:00").cast("timestamp_ntz")
    )
    positions = spark.createDataFrame(
        [(p, 1, "p", None, None, True, float(p), -float(p), 0.0, 0.0, f"a{p}") for p in range(1, 3001)],
        SOURCE_SCHEMAS["tc_positions"],
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        log = enrich_events(events, positions)
        got = {r.id: (r.positionid, r.event_latitude, r.address) for r in log.collect()}
        final_plan = log._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(got) == 3000
    assert got == {i: ((7 if i % 3 == 0 else i), float(7 if i % 3 == 0 else i), f"a{7 if i % 3 == 0 else i}") for i in range(1, 3001)}
    assert "skew=true" in final_plan
