"""Pairs of trackers that are always in the same place at the same time.

Two trackers in one vehicle send their fixes close together. Fixes meet through an equi-join on
short stretches of time and grid cells, which leaves pairs that were close at least once. How
often a pair could have been close is only looked up for those that were close often enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptrack.functions.geo import cell, cells_within, great_circle_m
from uptrack.sources.sinks import materialize

SECONDS_APART, METRES_APART = 10, 300.0
LEAST_TOGETHER, LEAST_SHARE = 10, 0.9
#: Seconds and degrees; several times the distances, so that most fixes touch one stretch and one cell.
#: Every further one that they touch is another row to shuffle.
STRETCH, CELL = 60, 0.05


def _stretch(micros: Column) -> Column:
    return F.floor(micros / (STRETCH * 1_000_000))


def stretches_within(micros: Column, reach: int) -> Column:
    """All stretches of time that lie at most ``reach`` before or after, as an array."""
    return F.sequence(_stretch(micros - reach), _stretch(micros + reach))


def trackers_travelling_together(fixes: DataFrame, device_map: DataFrame) -> DataFrame:
    """Pairs of trackers in ``fixes`` that are nearly always close when both send.

    ``compared`` counts the first one's fixes with one of the second at about that time,
    ``together`` those with one close by. ``mapped_together`` tells whether ``device_map`` has
    both in one vehicle.
    """
    micros = F.unix_micros(F.col("fixtime").cast("timestamp"))
    step = SECONDS_APART * 1_000_000
    own = fixes.select("id", "deviceid", "latitude", "longitude", micros.alias("time"), _stretch(micros).alias("stretch"))
    first = own.select(
        F.col("deviceid").alias("deviceid_1"), "id", F.col("time").alias("time_1"), "stretch", F.col("latitude").alias("lat_1"), F.col("longitude").alias("lon_1"),
        cell(F.col("latitude"), CELL).alias("cell_lat"), cell(F.col("longitude"), CELL).alias("cell_lon"),
    )
    around = F.explode(stretches_within(F.col("time"), step)).alias("stretch")
    second = own.select(F.col("deviceid").alias("deviceid_2"), "time", "latitude", "longitude", around)
    same_time = F.abs(F.col("time") - F.col("time_1")) <= step

    reached = second.select("*", F.inline(cells_within(F.col("latitude"), F.col("longitude"), F.lit(METRES_APART), CELL)))
    close = great_circle_m(F.col("lat_1"), F.col("lon_1"), F.col("latitude"), F.col("longitude")) <= METRES_APART
    together = (
        first.join(reached, ["stretch", "cell_lat", "cell_lon"])
        .where((F.col("deviceid_1") < F.col("deviceid_2")) & same_time & close)
        .select("deviceid_1", "deviceid_2", "id")
        .distinct()
        .groupBy("deviceid_1", "deviceid_2")
        .agg(F.count(F.lit(1)).alias("together"))
    )
    pairs = materialize(together.where(F.col("together") >= LEAST_TOGETHER))

    both = first.select("deviceid_1", "id", "time_1", "stretch").join(pairs, "deviceid_1")
    compared = (
        both.alias("a")
        .join(second.select("deviceid_2", "time", "stretch").alias("b"), (F.col("a.deviceid_2") == F.col("b.deviceid_2")) & (F.col("a.stretch") == F.col("b.stretch")) & same_time, "left_semi")
        .groupBy("deviceid_1", "deviceid_2", "together")
        .agg(F.count(F.lit(1)).alias("compared"))
        .where(F.col("together") >= LEAST_SHARE * F.col("compared"))
    )
    fitted = device_map.select("vehicleid", F.col("deviceid").alias("deviceid_1")).distinct()
    mapped = fitted.join(fitted.withColumnRenamed("deviceid_1", "deviceid_2"), "vehicleid").where("deviceid_1 < deviceid_2")
    mapped = mapped.select("deviceid_1", "deviceid_2", F.lit(True).alias("mapped")).distinct()
    return compared.join(mapped, ["deviceid_1", "deviceid_2"], "left").select(
        "deviceid_1", "deviceid_2", "compared", "together", F.coalesce("mapped", F.lit(False)).alias("mapped_together")
    )
