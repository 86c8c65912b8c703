"""Distances on the earth, taken as a sphere, and grid cells for joins by place."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371000.0
FULL_CIRCLE = 360


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Metres between two places given in degrees."""
    rise = F.sin(F.radians(lat2 - lat1) / 2)
    run = F.sin(F.radians(lon2 - lon1) / 2)
    half_chord = rise * rise + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * run * run
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half_chord, F.lit(1.0))))


def cell(degrees: Column, size: float) -> Column:
    """Number of the grid cell of ``size`` degrees that a latitude or longitude falls into."""
    return F.floor(degrees / size)


def cells_within(latitude: Column, longitude: Column, radius_m: Column, size: float) -> Column:
    """All cells that a circle can touch, as an array of ``cell_lat`` and ``cell_lon``.

    Cells go on around the globe, so a circle may cross the 180th meridian. One that holds a pole
    touches every longitude.
    """
    angle = F.radians(F.degrees(radius_m / EARTH_RADIUS_M) + 1e-9)  # rounding never leaves out a cell
    reach = F.degrees(angle)
    holds_pole = F.abs(latitude) + reach >= 90
    width = F.when(holds_pole, F.lit(180.0)).otherwise(F.degrees(F.asin(F.least(F.sin(angle) / F.cos(F.radians(latitude)), F.lit(1.0)))))
    rows = F.sequence(cell(latitude - reach, size), cell(latitude + reach, size))
    columns = F.array_distinct(
        F.transform(
            F.sequence(cell(longitude - width, size), cell(longitude + width, size)),
            lambda c: F.pmod(c + round(FULL_CIRCLE / 2 / size), F.lit(round(FULL_CIRCLE / size))) - round(FULL_CIRCLE / 2 / size),
        )
    )
    return F.flatten(F.transform(rows, lambda r: F.transform(columns, lambda c: F.struct(r.alias("cell_lat"), c.alias("cell_lon")))))
