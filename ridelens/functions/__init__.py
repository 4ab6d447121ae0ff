"""Column expressions: calendar fields, durations, distances and labels.

All are native Spark expressions, so they run inside whole-stage code
generation and never leave the JVM.
"""

from ridelens.functions.calendar import (
    hour_text,
    month_abbr,
    month_position,
    sunday_week,
    weekday_name,
    weekday_position,
    year_text,
)
from ridelens.functions.geo import haversine_m
from ridelens.functions.durations import from_wall_clock_micros, minutes_between, wall_clock_micros

__all__ = [
    "from_wall_clock_micros",
    "wall_clock_micros",
    "hour_text",
    "month_abbr",
    "month_position",
    "sunday_week",
    "weekday_name",
    "weekday_position",
    "year_text",
    "haversine_m",
    "minutes_between",
]
