"""A dated history of the fleet, and uptime by the fleet of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from uptrack.functions.percent import visibility, visibility_loss
from uptrack.operators.availability import device_day_metrics
from uptrack.operators.fleet import active_company_ids
from uptrack.operators.periods import ReportPeriod
from uptrack.session import dealt_out


def update_history(history: DataFrame, current: DataFrame, refreshed_at) -> DataFrame:
    """The ``history`` of report dimensions after a refresh at ``refreshed_at``.

    Rows without an end stay open as long as ``current`` holds an equal row, nulls, case and
    spaces included. All others end now; one that began at this very time is dropped. Rows
    that ``current`` holds anew begin now. Earlier ends are never touched, and an unchanged
    fleet changes nothing. Fails if the history knows a later time.
    """
    moment = F.lit(str(refreshed_at)).cast("timestamp_ntz")
    later = history.agg(F.max(F.greatest("valid_from", "valid_to")).alias("latest")).where(F.col("latest") > moment).first()
    if later:
        raise ValueError(f"the fleet history already holds {later.latest}, which is after {refreshed_at}")
    names = [c for c in history.columns if c not in ("valid_from", "valid_to")]
    is_open = F.col("valid_to").isNull()
    before = history.where(is_open).select(F.struct(*names).alias("before"), "valid_from")
    now = current.select(F.struct(*names).alias("now"))
    same = [F.col(f"before.{c}").eqNullSafe(F.col(f"now.{c}")) for c in names]
    begins, ends = F.col("before").isNull(), F.col("now").isNull()
    open_or_ended = (
        before.join(now, same, "full")
        .where(~ends | (F.col("valid_from") != moment))
        .select(
            F.coalesce("before", "now").alias("row"),
            F.when(begins, moment).otherwise(F.col("valid_from")).alias("valid_from"),
            F.when(ends, moment).alias("valid_to"),
        )
    )
    return history.where(~is_open).unionByName(open_or_ended.select("row.*", "valid_from", "valid_to"))


def uptime_by_fleet_of_day(log: DataFrame, history: DataFrame, companies: DataFrame, period: ReportPeriod) -> DataFrame:
    """Uptime of every tracker and day, with the vehicle and company that it belonged to at the
    end of that day's window.

    Each history row is laid out over its own days, so it meets the days' figures in an
    equi-join. ``log`` must cover the period; it may start earlier, for more lookback.
    """
    first = F.greatest(F.to_date("valid_from"), F.lit(period.first_day))
    last = F.least(F.coalesce(F.to_date("valid_to"), F.lit(period.last_day)), F.lit(period.last_day))
    window_end = period.window_of(F.col("report_day"), "end")
    of_day = (
        history.join(active_company_ids(companies), "company_id", "left_semi")
        .where(first <= last)
        .withColumn("report_day", F.explode(F.sequence(first, last)))
        .where((F.col("valid_from") <= window_end) & F.coalesce(F.col("valid_to") > window_end, F.lit(True)))
    )
    metrics = device_day_metrics(log, history.select("deviceid").distinct(), period)
    offline = F.col("offline_duration")
    # Laid out, the history is far larger than Spark takes it to be: too large to be broadcast.
    return dealt_out(of_day, "deviceid", "report_day").hint("merge").join(metrics.withColumnRenamed("day", "report_day"), ["deviceid", "report_day"]).select(
        "deviceid", "vehicle_id", F.col("start_date").alias("report_date"), "company_id", "registration_num", "zone",
        "sub_zone", "vehicle_type", "offline_duration", visibility(offline).alias("visibility"), visibility_loss(offline).alias("visibility_loss"),
    )
