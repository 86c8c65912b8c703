"""Offline seconds and power cuts per device and day.

For one device and day with status events e1..en (online O / offline U, in time order)
and ``prior``, the device's last status before the window opened:

* head gap:   secs(start, e1) when e1 is O and prior is U;
* mid gaps:   secs(e[i-1], e[i]) for every adjacent U then O;
* tail gap:   secs(en, end) when en is U;
* silent day: 86400 when the day has no status event and prior is U.

``offline_duration`` is their sum. In U, U, O only the second U opens a gap.

Plan shape: status events are read once and shuffled once, by (device, day, minute),
for the ordered window, reduced there to one row per bucket, and stitched into one row of
facts per device-day by a small window over at most 1440 buckets. Everything else is
derived from those facts: the day's terms, and the prior status. For the prior, each day
contributes its last status before the window start (to its own day) and its last status
after it (to the next day); a running maximum then walks a device's *days*, never its
events, so a device that sends a third of all events costs no more in the day-level steps
than any other, and no step ever groups a device's whole history.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from uptrack.functions.attributes import has_alarm_kind
from uptrack.functions.timecalc import SECONDS_PER_DAY, micros_of_day, secs
from uptrack.operators.events import ALARM, OFFLINE, ONLINE, POWER_CUT, status_events
from uptrack.operators.fleet import with_days
from uptrack.operators.periods import ReportPeriod
from uptrack.session import dealt_out


@dataclass(frozen=True)
class TwoState:
    """A two-state signal: events of type ``opens`` start the measured state and events of
    type ``closes`` end it; other event types never change the state."""

    opens: str
    closes: str

    @property
    def types(self) -> tuple[str, str]:
        return (self.opens, self.closes)


# Offline spells: a lost connection opens one, the device coming back online closes it.
OFFLINE_SPELL = TwoState(opens=OFFLINE, closes=ONLINE)


# Each device-day is cut into buckets of this length for the ordered window, so that no
# window partition holds more than one device-minute of events, however hot the device.
BUCKET_UNIT = "minute"


def _bucketed_events(log: DataFrame, state: TwoState) -> DataFrame:
    """Status events numbered inside their (device, day, minute) bucket, copies removed.

    Re-delivered copies of an event are equal in every column, so they share a bucket and
    sort next to each other; they are dropped inside the same shuffle and sort.
    """
    order = Window.partitionBy("deviceid", "day", "bucket").orderBy("servertime", "id")
    ordered = status_events(log, state.types).withColumn(
        "bucket", F.date_trunc(BUCKET_UNIT, F.col("servertime"))
    )
    unique = ordered.withColumn("_prev_id", F.lag("id").over(order)).where(
        F.col("_prev_id").isNull() | (F.col("_prev_id") != F.col("id"))
    )
    return unique.select(
        "id",
        "deviceid",
        "day",
        "bucket",
        "type",
        "servertime",
        F.row_number().over(order).alias("local_seq"),
        F.lag("type").over(order).alias("local_prev_type"),
        F.lag("servertime").over(order).alias("local_prev_time"),
        F.lead("id").over(order).isNull().alias("local_last"),
    )


def _bucket_facts(bucketed: DataFrame, start_micros: int, state: TwoState) -> DataFrame:
    """One row per (device, day, bucket), stitched to the bucket before it.

    The per-bucket aggregate reuses the window's partitioning and order. A second, small
    window over a device-day's buckets (at most 1440 rows) attaches the previous bucket's
    last event, the number of events in earlier buckets and whether the bucket is the last.
    """
    event = F.struct("servertime", "id", "type")
    closed = (F.col("type") == state.closes) & (F.col("local_prev_type") == state.opens)
    early = micros_of_day(F.col("servertime")) < start_micros
    per_bucket = bucketed.groupBy("deviceid", "day", "bucket").agg(
        F.max(F.when(F.col("local_seq") == 1, event)).alias("first_event"),
        F.max(F.when(F.col("local_last"), event)).alias("last_event"),
        F.max(F.when(early, event)).alias("last_before_start"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(closed, secs(F.col("local_prev_time"), F.col("servertime"))).otherwise(0))
        .alias("inner_gaps"),
    )
    order = Window.partitionBy("deviceid", "day").orderBy("bucket")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(
        "*",
        F.lag("last_event").over(order).alias("prev_bucket_last"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("seq_offset"),
        F.lead("bucket").over(order).isNull().alias("last_bucket"),
    )


def status_transitions(log: DataFrame, state: TwoState = OFFLINE_SPELL) -> DataFrame:
    """Status events numbered per device and calendar day, with the previous status.

    Events are ordered inside minute buckets and the buckets stitched together: an
    event's number is its number in the bucket plus the events of earlier buckets, and the
    first event of a bucket takes the last event of the bucket before as its previous one.
    """
    bucketed = _bucketed_events(log, state)
    stitch = _bucket_facts(bucketed, 0, state).select(
        "deviceid", "day", "bucket", "prev_bucket_last", "seq_offset", "last_bucket"
    )
    first_in_bucket = F.col("local_seq") == 1
    return bucketed.join(stitch, ["deviceid", "day", "bucket"]).select(
        "id",
        "deviceid",
        "day",
        (F.col("seq_offset") + F.col("local_seq")).cast("long").alias("seq"),
        "type",
        "servertime",
        F.when(first_in_bucket, F.col("prev_bucket_last.type"))
        .otherwise(F.col("local_prev_type"))
        .alias("prev_type"),
        F.when(first_in_bucket, F.col("prev_bucket_last.servertime"))
        .otherwise(F.col("local_prev_time"))
        .alias("prev_servertime"),
        (F.col("local_last") & F.col("last_bucket")).alias("is_last"),
    )


def day_facts(log: DataFrame, start_micros: int = 0, state: TwoState = OFFLINE_SPELL) -> DataFrame:
    """One row per device-day with status events: its first and last status, the count of
    status events, the sum of its opening-then-closing gaps, and (as structs of servertime,
    id, type) its last status overall and its last status before ``start_micros`` after
    midnight.

    Built from minute buckets: gaps inside a bucket, plus the gap across each pair of
    neighbouring buckets (last event of one, first of the next).
    """
    buckets = _bucket_facts(_bucketed_events(log, state), start_micros, state)
    across = F.when(
        (F.col("first_event.type") == state.closes) & (F.col("prev_bucket_last.type") == state.opens),
        secs(F.col("prev_bucket_last.servertime"), F.col("first_event.servertime")),
    ).otherwise(0)
    facts = buckets.groupBy("deviceid", "day").agg(
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        F.max("last_before_start").alias("last_before_start"),
        F.sum("n").cast("long").alias("n_status"),
        F.sum(F.col("inner_gaps") + across).cast("long").alias("mid_gaps"),
    )
    return facts.select(
        "deviceid",
        "day",
        "last_event",
        "last_before_start",
        F.col("first_event.type").alias("first_type"),
        F.col("first_event.servertime").alias("first_time"),
        F.col("first_event.id").alias("first_id"),
        F.col("last_event.type").alias("last_type"),
        F.col("last_event.servertime").alias("last_time"),
        F.col("last_event.id").alias("last_id"),
        "n_status",
        "mid_gaps",
    )


def device_day_bounds(log: DataFrame) -> DataFrame:
    """First and last status of each device-day that has any, with the status count."""
    return day_facts(log).select(
        "deviceid",
        "day",
        "first_type",
        "first_time",
        "first_id",
        "last_type",
        "last_time",
        "last_id",
        "n_status",
    )


def offline_intervals(transitions: DataFrame) -> DataFrame:
    """Each closed offline spell inside a day: the U that opened it and the O that closed it."""
    return transitions.where(
        (F.col("type") == ONLINE) & (F.col("prev_type") == OFFLINE)
    ).select(
        F.col("id").alias("online_event_id"),
        "deviceid",
        "day",
        F.col("prev_servertime").alias("offline_from"),
        F.col("servertime").alias("online_at"),
        secs(F.col("prev_servertime"), F.col("servertime")).alias("seconds"),
    )


def timeline(
    log: DataFrame, roster: DataFrame, period: ReportPeriod, state: TwoState = OFFLINE_SPELL
) -> DataFrame:
    """Per distinct roster device and report day: the day's window, its status facts (NULL
    when it has none) and ``prior``, the latest status before the window start as a struct
    of (servertime, id, type), with unlimited lookback over the days ``log`` covers.

    Status events are read and shuffled once. A day's events before its window start are
    prior to that day; its last event at or after the start is prior to every later day.
    Each device gets one row per report day plus a lookback slot, the day before the
    period, into which all earlier days fall; one left join brings in the facts, and two
    running maxima over the device's rows (ordered by slot) give the prior. The window is
    over device-days, never over a device's events.
    """
    start = period.start_micros
    lookback = period.first_day - timedelta(days=1)
    facts = (
        day_facts(log, start, state)
        .where(F.col("day") <= F.lit(period.last_day))
        .withColumn("slot", F.greatest(F.col("day"), F.lit(lookback)))
    )
    slots = F.explode(F.sequence(F.lit(lookback), F.lit(period.last_day)))
    spine = roster.select("deviceid").distinct().select("deviceid", slots.alias("slot"))
    rows = dealt_out(spine.join(facts, ["deviceid", "slot"], "left"), "deviceid")
    to_later = F.when(micros_of_day(F.col("last_event.servertime")) >= start, F.col("last_event"))
    earlier = Window.partitionBy("deviceid").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("deviceid").orderBy("slot").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prior = F.greatest(F.max(to_later).over(earlier), F.max("last_before_start").over(so_far))
    return (
        rows.withColumn("prior", prior)
        .where(F.col("slot") >= F.lit(period.first_day))
        .withColumn("day", F.col("slot"))
        .drop("slot")
        .withColumn("start_date", period.window_of(F.col("day"), "start"))
        .withColumn("end_date", period.window_of(F.col("day"), "end"))
    )


def _prior_columns() -> list:
    return [
        F.col("prior.type").alias("last_status"),
        F.col("prior.servertime").alias("last_status_time"),
        F.col("prior.id").alias("last_status_id"),
    ]


def power_cut_counts(log: DataFrame, period: ReportPeriod) -> DataFrame:
    """Per (deviceid, day): distinct power-cut alarms inside the day's window (ends inclusive)."""
    return (
        log.where((F.col("type") == ALARM) & period.contains(F.col("servertime")))
        .where(has_alarm_kind(F.col("attributes"), [POWER_CUT]))
        .groupBy("deviceid", F.to_date("servertime").alias("day"))
        .agg(F.count_distinct("id").alias("n_power_cuts"))
    )


def roster_device_days(roster: DataFrame, period: ReportPeriod) -> DataFrame:
    """Distinct roster devices on every report day, with the day's window."""
    return with_days(roster.select("deviceid").distinct(), period).select(
        "deviceid",
        "day",
        period.window_of(F.col("day"), "start").alias("start_date"),
        period.window_of(F.col("day"), "end").alias("end_date"),
    )


def offline_terms(
    log: DataFrame, roster: DataFrame, period: ReportPeriod, state: TwoState = OFFLINE_SPELL
) -> DataFrame:
    """The four terms of the seconds spent in the measured state (by default: offline) per
    roster device and report day, and their sum.

    ``log`` must cover the period (it may start earlier, for more lookback).
    """
    rows = timeline(log, roster, period, state)
    prior_u = F.col("prior.type") == state.opens
    head = F.when(
        (F.col("first_type") == state.closes) & prior_u, secs(F.col("start_date"), F.col("first_time"))
    ).otherwise(0)
    tail = F.when(
        F.col("last_type") == state.opens, secs(F.col("last_time"), F.col("end_date"))
    ).otherwise(0)
    silent = F.when(F.col("n_status").isNull() & prior_u, F.lit(SECONDS_PER_DAY)).otherwise(0)
    terms = rows.select(
        "deviceid",
        "day",
        "start_date",
        head.cast("long").alias("head_gap"),
        F.coalesce(F.col("mid_gaps"), F.lit(0)).cast("long").alias("mid_gaps"),
        tail.cast("long").alias("tail_gap"),
        silent.cast("long").alias("silent_day"),
    )
    return terms.withColumn(
        "offline_duration",
        F.col("head_gap") + F.col("mid_gaps") + F.col("tail_gap") + F.col("silent_day"),
    )


def power_cut_flag(log: DataFrame, roster: DataFrame, period: ReportPeriod) -> DataFrame:
    """Per roster device and report day: power_cut (0/1) and the number of power cuts."""
    device_days = roster_device_days(roster, period).select("deviceid", "day")
    counts = power_cut_counts(log, period)
    return device_days.join(counts, ["deviceid", "day"], "left").select(
        "deviceid",
        "day",
        (F.coalesce(F.col("n_power_cuts"), F.lit(0)) > 0).cast("int").alias("power_cut"),
        F.coalesce(F.col("n_power_cuts"), F.lit(0)).cast("long").alias("n_power_cuts"),
    )


def device_day_metrics(log: DataFrame, roster: DataFrame, period: ReportPeriod) -> DataFrame:
    """Offline seconds and power-cut flag of every distinct roster device and report day."""
    terms = offline_terms(log, roster, period)
    cuts = power_cut_counts(log, period)
    return terms.join(cuts, ["deviceid", "day"], "left").select(
        "deviceid",
        "day",
        "start_date",
        "offline_duration",
        (F.coalesce(F.col("n_power_cuts"), F.lit(0)) > 0).cast("int").alias("power_cut"),
    )


def visibility_loss_analysis(log: DataFrame, roster: DataFrame, period: ReportPeriod) -> DataFrame:
    """Offline seconds and power-cut flag for every roster row and report day.

    Device metrics are computed once per device-day and then attached to each of the
    device's roster rows (a device in two zones gets both). ``report_date`` is the day's
    window start.
    """
    return roster.join(device_day_metrics(log, roster, period), "deviceid").select(
        "company_id",
        F.col("start_date").alias("report_date"),
        "deviceid",
        "zone",
        "offline_duration",
        "power_cut",
    )


def last_status_before(log: DataFrame, roster: DataFrame, period: ReportPeriod) -> DataFrame:
    """The last status before each report day's window, per roster device."""
    return timeline(log, roster, period).select("deviceid", "day", *_prior_columns())


def last_status_of_day(log: DataFrame) -> DataFrame:
    """Each device's last online or offline event of every day, all that later days need of it."""
    latest = (
        status_events(log, OFFLINE_SPELL.types)
        .groupBy("deviceid", F.to_date("servertime").alias("day"))
        .agg(F.max(F.struct("servertime", "id", "type")).alias("s"))
    )
    return latest.select("s.id", "s.type", "deviceid", "s.servertime")


def device_current_status(events: DataFrame, as_of) -> DataFrame:
    """Each tracker's status at ``as_of``: the latest online/offline event at or before it
    (ties: highest id), since when it holds, and the seconds offline so far."""
    moment = F.lit(str(as_of)).cast("timestamp_ntz")
    latest = (
        events.where(F.col("type").isin(ONLINE, OFFLINE) & (F.col("eventtime") <= moment))
        .groupBy("deviceid")
        .agg(F.max(F.struct("eventtime", "id", "type")).alias("s"))
    )
    return latest.select(
        "deviceid",
        F.col("s.type").alias("status"),
        F.col("s.eventtime").alias("since"),
        F.col("s.id").alias("status_id"),
        F.when(F.col("s.type") == OFFLINE, secs(F.col("s.eventtime"), moment))
        .otherwise(0)
        .cast("long")
        .alias("offline_seconds"),
    )
