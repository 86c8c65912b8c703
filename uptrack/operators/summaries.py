"""Small daily summaries that answer questions about any range of days.

A summary holds sketches of a company's offline times and trackers on one day. Sketches of several
days merge into one of the same size, with the same error, so a year costs as many small rows as it
has days. Each day also has a summary of all companies together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY = (
    "day DATE, company_id BIGINT, all_companies BOOLEAN, device_days BIGINT, trackers BINARY, "
    "offline_trackers BINARY, offline_times BINARY"
)
#: Size of the quantile sketches: ranks are wrong by less than half a percent.
QUANTILE_SIZE = 800
#: Binary logarithm of the buckets for distinct trackers: counts are wrong by less than 3 %.
DISTINCT_SIZE = 14
QUANTILES = {"median_offline": 0.5, "p90_offline": 0.9, "p99_offline": 0.99}


def daily_summaries(analysis: DataFrame) -> DataFrame:
    """One summary for each company and day of the offline analysis, and one of each day for all."""
    rows = analysis.select(F.to_date("report_date").alias("day"), "company_id", "deviceid", "offline_duration")
    offline = F.when(F.col("offline_duration") > 0, F.col("deviceid"))
    figures = [
        F.count(F.lit(1)).alias("device_days"),
        F.hll_sketch_agg("deviceid", DISTINCT_SIZE).alias("trackers"),
        F.hll_sketch_agg(offline, DISTINCT_SIZE).alias("offline_trackers"),
        F.kll_sketch_agg_bigint("offline_duration", QUANTILE_SIZE).alias("offline_times"),
    ]
    by_company = rows.groupBy("day", "company_id").agg(F.lit(False).alias("all_companies"), *figures)
    by_day = rows.groupBy("day").agg(F.lit(None).cast("long").alias("company_id"), F.lit(True).alias("all_companies"), *figures)
    return by_company.unionByName(by_day)


def range_statistics(summaries: DataFrame) -> DataFrame:
    """Device-days, trackers and offline times per company over all ``summaries``, and with a null
    ``company_id`` of all companies together."""
    merged = summaries.groupBy("company_id", "all_companies").agg(
        F.sum("device_days").alias("device_days"),
        F.hll_sketch_estimate(F.hll_union_agg("trackers")).alias("trackers"),
        F.hll_sketch_estimate(F.hll_union_agg("offline_trackers")).alias("offline_trackers"),
        F.kll_merge_agg_bigint("offline_times", QUANTILE_SIZE).alias("times"),
    )
    quantiles = [F.kll_sketch_get_quantile_bigint("times", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("company_id", "device_days", "trackers", "offline_trackers", *quantiles)
