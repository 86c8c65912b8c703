"""The uptime and harsh-driving reports and the summaries built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from uptrack.functions.calendar import SUNDAY_LABEL, calendar_columns
from uptrack.functions.percent import visibility, visibility_loss
from uptrack.functions.timecalc import SECONDS_PER_DAY
from uptrack.functions.attributes import alarm_kind
from uptrack.operators.events import ALARM, HARSH_KINDS, POWER_CUT
from uptrack.session import dealt_out
from uptrack.sources.sinks import incremental_rows, latest_date, materialize

REPORT_COLUMNS = [
    "cnt", "report_date", "registration_num", "zone", "sub_zone", "vehicle_type", "visibility",
    "visibility_loss", "offline_duration", "year", "month", "day", "week_num", "count",
    "is_sunday", "week_desc", "company_id",
]
REPEAT_OUTAGE_MIN = 2  # full outages are counted only from the second one


def visibility_percent(analysis: DataFrame) -> DataFrame:
    """Online and offline percentages of each analysis row (denominator 86400, truncated)."""
    o = F.col("offline_duration")
    return analysis.select(
        "company_id",
        "zone",
        "deviceid",
        "report_date",
        "offline_duration",
        visibility(o).alias("visibility"),
        visibility_loss(o).alias("visibility_loss"),
    )


def report_pairs(analysis: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Each analysis row with each vehicle of its device in the same company."""
    return analysis.drop("zone").join(dimensions, ["deviceid", "company_id"])


def registration_ranks(rows: DataFrame, weight: Column | None = None, partitions: int | None = None) -> DataFrame:
    """cnt of each registration_num: 1 + rows whose registration sorts strictly before it,
    NULL first, code-point order; equal values share a rank and leave gaps.

    ``weight`` says how many report rows a row stands for, by default one.

    A distributed prefix count, so no single task sees every registration:

    1. rows are reduced to one count per registration (partial aggregation);
    2. the registrations are range-partitioned in rank order (equal values always land in
       the same partition) and checkpointed with their partition id, so the ids cannot
       change if a stage is recomputed;
    3. each partition ranks its own registrations with a running sum, and adds the row
       total of all earlier partitions, taken from a table with one row per partition.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col("registration_num").asc_nulls_first()
    per_key = rows.groupBy("registration_num").agg(F.sum(F.lit(1) if weight is None else weight).alias("report_rows"))
    ranged = materialize(
        per_key.repartitionByRange(n, order).withColumn("_part", F.spark_partition_id())
    )
    # One row per range partition: bounded by the partition count, so broadcast is safe.
    totals = ranged.groupBy("_part").agg(F.sum("report_rows").alias("_part_rows"))
    earlier_parts = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", F.coalesce(F.sum("_part_rows").over(earlier_parts), F.lit(0)).alias("_offset")
    )
    earlier_keys = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = F.coalesce(F.sum("report_rows").over(earlier_keys), F.lit(0))
    return ranged.join(F.broadcast(offsets), "_part").select(
        "registration_num",
        "report_rows",
        (F.col("_offset") + local + 1).cast("long").alias("cnt"),
    )


def full_outage() -> Column:
    """1 for a row of the analysis that was offline all day, else 0."""
    return (F.col("offline_duration") == SECONDS_PER_DAY).cast("long")


def repeat_outage_counts(rows: DataFrame, outages: Column | None = None) -> DataFrame:
    """Per deviceid: rows with a full-day outage, and that number when at least 2, else 0.

    ``outages`` says how many such rows a row stands for, by default as its offline time says.
    """
    full = full_outage() if outages is None else outages
    return rows.groupBy("deviceid").agg(F.sum(full).alias("full_outage_rows")).select(
        "deviceid",
        "full_outage_rows",
        F.when(F.col("full_outage_rows") >= REPEAT_OUTAGE_MIN, F.col("full_outage_rows"))
        .otherwise(0)
        .cast("long")
        .alias("count"),
    )


def labelled_pairs(analysis: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Each analysis row with each of its vehicles, its visibility and its calendar labels: what
    summaries by week or weekday need of the uptime report, without its ranks and counts."""
    calendar = calendar_columns(F.col("report_date"))
    labels = [calendar[name].alias(name) for name in ("year", "month", "week_num", "is_sunday", "week_desc")]
    return report_pairs(analysis, dimensions).select(
        "company_id", "zone", "report_date", "offline_duration",
        visibility(F.col("offline_duration")).alias("visibility"), *labels,
    )


def visibility_report_rows(analysis: DataFrame, dimensions: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Uptime-report rows of ``analysis`` before the incremental date filter.

    ``cnt`` and ``count`` are computed over every row of ``history`` (by default ``analysis``),
    which is first reduced to one row for each company and device. They are joined to the vehicles,
    so the rows of all days go through one join, dealt out over all parts of a shuffle.
    """
    totals = (analysis if history is None else history).groupBy("company_id", "deviceid").agg(
        F.count(F.lit(1)).alias("report_rows"), F.sum(full_outage()).alias("full_outages")
    )
    known = materialize(
        totals.join(dimensions, ["deviceid", "company_id"]).select("deviceid", "registration_num", "report_rows", "full_outages")
    )
    ranks = registration_ranks(known, F.col("report_rows")).select(F.col("registration_num").alias("_reg"), "cnt")
    outages = repeat_outage_counts(known, F.col("full_outages")).select("deviceid", "count")
    ranked = (
        dimensions.join(ranks, dimensions["registration_num"].eqNullSafe(ranks["_reg"]))
        .drop("_reg")
        .join(outages, "deviceid", "left")
    )
    o = F.col("offline_duration")
    calendar = calendar_columns(F.col("report_date"))
    return (
        report_pairs(dealt_out(analysis, "deviceid", "company_id"), ranked)
        .select(
            "cnt",
            "report_date",
            "registration_num",
            "zone",
            "sub_zone",
            "vehicle_type",
            visibility(o).alias("visibility"),
            visibility_loss(o).alias("visibility_loss"),
            "offline_duration",
            calendar["year"].alias("year"),
            calendar["month"].alias("month"),
            calendar["day"].alias("day"),
            calendar["week_num"].alias("week_num"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            calendar["is_sunday"].alias("is_sunday"),
            calendar["week_desc"].alias("week_desc"),
            "company_id",
        )
    )


def visibility_report(analysis: DataFrame, dimensions: DataFrame, target: DataFrame) -> DataFrame:
    """Uptime-report rows dated after the target's latest report_date (all when empty)."""
    return incremental_rows(visibility_report_rows(analysis, dimensions), target, "report_date")


def eco_driving_report(harsh_rows: DataFrame, target: DataFrame) -> DataFrame:
    """Harsh-driving rows dated after the target's latest report_date (all when empty)."""
    return incremental_rows(harsh_rows, target, "report_date")


def missed_late_alarms(harsh_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Harsh-driving rows the incremental load skipped: not stored, yet dated on or before
    the stored table's latest report_date."""
    hwm = latest_date(stored, "report_date")
    if hwm is None:
        return harsh_rows.where(F.lit(False))
    return harsh_rows.where(F.col("report_date") <= F.lit(hwm)).join(
        stored.select("id"), "id", "left_anti"
    )


# ---- summaries -----------------------------------------------------------------------

def company_daily_visibility(analysis: DataFrame) -> DataFrame:
    """Per company and day: measured rows and devices, offline time, mean visibility,
    devices with a full outage and devices with a power cut.

    Two aggregation levels instead of several distinct counts: first one row per
    (company, day, device) with its flags, then plain sums; Spark needs no Expand and both
    levels aggregate partially before their shuffle.
    """
    full = (F.col("offline_duration") == SECONDS_PER_DAY).cast("int")
    per_device = analysis.groupBy(
        "company_id", F.to_date("report_date").alias("day"), "deviceid"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("offline_duration").alias("offline"),
        F.sum(visibility(F.col("offline_duration"))).alias("visibility_sum"),
        F.max(full).alias("full"),
        F.max("power_cut").alias("cut"),
    )
    return per_device.groupBy("company_id", "day").agg(
        F.sum("rows").cast("long").alias("device_rows"),
        F.count(F.lit(1)).alias("devices"),
        F.sum("offline").cast("long").alias("offline_seconds"),
        (F.sum("visibility_sum") / F.sum("rows")).alias("mean_visibility"),
        F.sum("full").cast("long").alias("full_outage_devices"),
        F.sum("cut").cast("long").alias("power_cut_devices"),
    )


def zone_weekly_visibility(report_rows: DataFrame) -> DataFrame:
    """Weekly uptime per company and zone, by the report's Sunday-based week of the month."""
    full = (F.col("offline_duration") == SECONDS_PER_DAY).cast("long")
    sunday = (F.col("is_sunday") == SUNDAY_LABEL).cast("long")
    return report_rows.groupBy("company_id", "zone", "year", "month", "week_num").agg(
        F.min("week_desc").alias("week_desc"),
        F.count(F.lit(1)).alias("report_rows"),
        F.avg("visibility").alias("mean_visibility"),
        F.min("visibility").alias("min_visibility"),
        F.sum("offline_duration").cast("long").alias("offline_seconds"),
        F.sum(full).alias("full_outage_rows"),
        F.sum(sunday).alias("sunday_rows"),
    ).select(
        "company_id", "zone", "year", "month", "week_num", "week_desc", "report_rows",
        "mean_visibility", "min_visibility", "offline_seconds", "full_outage_rows", "sunday_rows",
    )


def sunday_visibility_split(report_rows: DataFrame) -> DataFrame:
    """Mean uptime per company on Sundays versus other days."""
    full = (F.col("offline_duration") == SECONDS_PER_DAY).cast("long")
    return report_rows.groupBy("company_id", "is_sunday").agg(
        F.count(F.lit(1)).alias("report_rows"),
        F.count_distinct(F.to_date("report_date")).alias("report_days"),
        F.avg("visibility").alias("mean_visibility"),
        F.sum(full).alias("full_outage_rows"),
    )


def vehicle_uptime_summary(analysis: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Per vehicle over the period: days reported, offline time, mean visibility,
    full-outage days and power-cut days (two aggregation levels: vehicle-day, then vehicle)."""
    pairs = report_pairs(analysis, dimensions)
    full = (F.col("offline_duration") == SECONDS_PER_DAY).cast("int")
    # A vehicle has one company and registration, so grouping by them adds no rows.
    per_day = pairs.groupBy(
        "vehicle_id", "company_id", "registration_num", F.to_date("report_date").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("offline_duration").alias("offline"),
        F.sum(visibility(F.col("offline_duration"))).alias("visibility_sum"),
        F.max(full).alias("full"),
        F.max("power_cut").alias("cut"),
    )
    return per_day.groupBy("vehicle_id", "company_id", "registration_num").agg(
        F.count(F.lit(1)).alias("report_days"),
        F.sum("offline").cast("long").alias("offline_seconds"),
        (F.sum("visibility_sum") / F.sum("rows")).alias("mean_visibility"),
        F.sum("full").cast("long").alias("full_outage_days"),
        F.sum("cut").cast("long").alias("power_cut_days"),
    )


def harsh_driving_daily_counts(harsh_rows: DataFrame) -> DataFrame:
    return harsh_rows.groupBy("deviceid", "report_date", "alarm_type").agg(
        F.count(F.lit(1)).alias("events")
    )


def harsh_driving_vehicle_weekly(harsh_rows: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Weekly harsh-driving counts per vehicle, split by kind."""
    paired = harsh_rows.select("deviceid", "report_date", "alarm_type").join(
        dimensions.select("deviceid", "vehicle_id", "company_id", "registration_num"), "deviceid"
    )
    calendar = calendar_columns(F.col("report_date"))
    kind_counts = [
        F.sum((F.col("alarm_type") == kind).cast("long")).alias(name)
        for kind, name in zip(HARSH_KINDS, ("hard_acceleration", "hard_braking", "hard_cornering"))
    ]
    return (
        paired.groupBy(
            "vehicle_id",
            "company_id",
            "registration_num",
            calendar["year"].alias("year"),
            calendar["month"].alias("month"),
            calendar["week_num"].alias("week_num"),
        )
        .agg(*kind_counts)
        .select(
            "vehicle_id", "company_id", "registration_num", "year", "month", "week_num",
            "hard_acceleration", "hard_braking", "hard_cornering",
            (F.col("hard_acceleration") + F.col("hard_braking") + F.col("hard_cornering")).alias(
                "total"
            ),
        )
    )


def alarm_kind_daily_counts(alarms: DataFrame) -> DataFrame:
    return alarms.groupBy("report_date", "alarm_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("deviceid").alias("devices")
    )


def event_type_daily_counts(log: DataFrame) -> DataFrame:
    return log.groupBy("log_date", "type").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("deviceid").alias("devices"),
        F.count("event_latitude").alias("with_position"),
    )


def fleet_roster_summary(roster: DataFrame, log: DataFrame, devices: DataFrame) -> DataFrame:
    """Per company and zone of the roster: devices, devices silent in the log, disabled ones.

    Roster rows are distinct (company, zone, device) and each flag table has one row per
    device, so plain counts and sums are exact."""
    reporting = log.select("deviceid").distinct().withColumn("_heard", F.lit(1))
    disabled = devices.where(F.col("disabled")).select(
        F.col("id").alias("deviceid")
    ).distinct().withColumn("_disabled", F.lit(1))
    flagged = roster.join(reporting, "deviceid", "left").join(disabled, "deviceid", "left")
    return flagged.groupBy("company_id", "zone").agg(
        F.count(F.lit(1)).alias("roster_devices"),
        F.sum(F.when(F.col("_heard").isNull(), 1).otherwise(0)).cast("long").alias("silent_devices"),
        F.sum(F.coalesce(F.col("_disabled"), F.lit(0))).cast("long").alias("disabled_devices"),
    )


def power_cut_events(log: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Each power-cut alarm with its location and every vehicle its tracker is fitted in;
    an alarm of a device without a vehicle keeps one row with NULL vehicle columns."""
    cuts = log.where(
        (F.col("type") == ALARM) & (alarm_kind(F.col("attributes")) == POWER_CUT)
    ).select(
        "id", "deviceid", "servertime", F.to_date("servertime").alias("report_date"),
        "event_latitude", "event_longitude", "address",
    )
    return cuts.join(
        dimensions.select("deviceid", "vehicle_id", "company_id", "registration_num"),
        "deviceid",
        "left",
    ).select(
        "id", "deviceid", "servertime", "report_date", "event_latitude", "event_longitude",
        "address", "vehicle_id", "company_id", "registration_num",
    )


def outage_streaks(analysis: DataFrame) -> DataFrame:
    """Runs of consecutive full-outage days per device: first_day, last_day and days.

    Gaps and islands over device-days: a day minus its rank among the device's outage
    days is constant within a run. The window holds one device's outage days, never its
    events.
    """
    outage_days = (
        analysis.where(F.col("offline_duration") == SECONDS_PER_DAY)
        .select("deviceid", F.to_date("report_date").alias("day"))
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("deviceid").orderBy("day"))
    islands = outage_days.withColumn("island", F.date_sub(F.col("day"), rank.cast("int")))
    return islands.groupBy("deviceid", "island").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
    ).drop("island")


def late_arrivals(log: DataFrame) -> DataFrame:
    """Per log day: events, and how many arrived late, after the next day's events had
    begun to arrive (event ids follow arrival). Days with late events are the ones a
    repair would change.

    The first arriving id of each day is one row per calendar day, a table bounded by the
    number of days, so it is broadcast to the events.
    """
    first_ids = log.groupBy("log_date").agg(F.min("id").alias("next_first_id")).select(
        F.date_sub("log_date", 1).alias("log_date"), "next_first_id"
    )
    flagged = log.join(F.broadcast(first_ids), "log_date", "left")
    late = F.col("next_first_id").isNotNull() & (F.col("id") > F.col("next_first_id"))
    return flagged.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(late.cast("long")).alias("late_events"),
    )
