"""Column expressions shared by the operators; all are built-in Spark functions."""

from uptrack.functions.attributes import alarm_kind, unreadable_reason
from uptrack.functions.calendar import calendar_columns, sunday_label, week_label, week_of_month
from uptrack.functions.percent import visibility, visibility_loss
from uptrack.functions.timecalc import SECONDS_PER_DAY, at_time, micros_of_day, secs

__all__ = [
    "SECONDS_PER_DAY",
    "alarm_kind",
    "at_time",
    "calendar_columns",
    "micros_of_day",
    "secs",
    "sunday_label",
    "unreadable_reason",
    "visibility",
    "visibility_loss",
    "week_label",
    "week_of_month",
]
