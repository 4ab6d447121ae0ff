"""Calendar, duration and distance columns for trip rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.columns import ENRICHED_COLUMNS, TRIP_COLUMNS
from ridelens.functions import (
    haversine_m,
    hour_text,
    minutes_between,
    month_abbr,
    sunday_week,
    weekday_name,
    year_text,
)


def enrich_trips(trips: DataFrame) -> DataFrame:
    """Append year, month, week, weekday, hour, hour_end, used_time and distance.

    All fields read the start time as wall clock; ``hour_end`` reads the end
    time. ``used_time`` is signed minutes to 2 decimals, ``distance`` the
    great-circle metres between start and end points (null if a point is
    missing). The projection is one narrow stage: no shuffle.
    """
    derived = [
        year_text("started_at").alias("year"),
        month_abbr("started_at").alias("month"),
        sunday_week("started_at").alias("week"),
        weekday_name("started_at").alias("weekday"),
        hour_text("started_at").alias("hour"),
        hour_text("ended_at").alias("hour_end"),
        minutes_between("started_at", "ended_at").alias("used_time"),
        haversine_m("start_lat", "start_lng", "end_lat", "end_lng").alias("distance"),
    ]
    return trips.select(*[F.col(c) for c in TRIP_COLUMNS], *derived).select(*ENRICHED_COLUMNS)


def positive_duration(enriched: DataFrame) -> DataFrame:
    """Keep trips whose duration is positive; null durations go too."""
    return enriched.where(F.col("used_time") > 0)
