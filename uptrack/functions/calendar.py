"""Calendar labels of the uptime report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the report's is_sunday column.
SUNDAY_LABEL = "SUNDAYS"
OTHER_DAY_LABEL = "OTHER DAYS"


def week_of_month(day: Column) -> Column:
    """Week of the month, weeks starting on Sunday: the 1st is in week 1 (1 to 6)."""
    first_weekday = F.dayofweek(F.trunc(day, "MM"))  # Sunday = 1
    return ((F.dayofmonth(day) + first_weekday - 2) / 7).cast("int") + 1


def sunday_label(day: Column) -> Column:
    return F.when(F.dayofweek(day) == 1, F.lit(SUNDAY_LABEL)).otherwise(F.lit(OTHER_DAY_LABEL))


def week_label(day: Column) -> Column:
    """For example ``Jan- wk:2``."""
    return F.concat(F.date_format(day, "MMM"), F.lit("- wk:"), week_of_month(day).cast("string"))


def calendar_columns(day: Column) -> dict[str, Column]:
    """year, month, day, week_num, is_sunday and week_desc of a date or timestamp."""
    return {
        "year": F.year(day),
        "month": F.month(day),
        "day": F.dayofmonth(day),
        "week_num": week_of_month(day),
        "is_sunday": sunday_label(day),
        "week_desc": week_label(day),
    }
