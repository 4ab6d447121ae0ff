"""How many bikes are out, and how many each station will need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.columns import WEEKDAYS_FROM_SUNDAY
from ridelens.functions import from_wall_clock_micros, wall_clock_micros
from ridelens.operators.dedupe import file_month, latest_per_ride
from ridelens.plans import pipeline

HOUR = 3_600_000_000  # microseconds

FORECAST_DAYS = 28
# Weeks before the forecast that it learns from.
RECENT_WEEKS = 8
# The usual week of all stations counts as so many weeks of a station's own.
SHARED_WEEKS = 4


def _current_rides(trips: DataFrame) -> DataFrame:
    """Start, end and bike type of each ride's latest delivery, if its duration is positive.

    The smallest of these structures is the row of the latest file and end;
    ties go to the earliest start, then to the first bike type.
    """
    row = F.struct(
        (-F.coalesce(file_month().try_cast("int"), F.lit(0))).alias("file"),
        (-wall_clock_micros("ended_at")).alias("end"),
        wall_clock_micros("started_at").alias("start"),
        "rideable_type",
    )
    rides = trips.where(F.col("ride_id").isNotNull()).groupBy("ride_id").agg(F.min(row).alias("ride"))
    return rides.select("ride.start", (-F.col("ride.end")).alias("end"), "ride.rideable_type").where("end > start")


def _hour_of(moment: Column) -> Column:
    return moment - F.pmod(moment, F.lit(HOUR))


def bikes_in_use_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clock hour and bike type: the most bikes out at once, and the minutes they are out.

    A ride is out from its start up to, but not including, its end. Rides are
    reduced to the change in bikes at each moment, so a ride of several days
    costs no more than a short one. Changes add up within their hour first;
    only the totals per hour are then added up along the calendar.
    """
    rides = _current_rides(pipeline.trips(spark, data_dir))
    changes = F.array(F.struct(F.col("start").alias("moment"), F.lit(1).alias("change")),
                      F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change")))
    moments = rides.select("rideable_type", F.inline(changes)).groupBy("rideable_type", "moment").agg(
        F.sum("change").alias("change")).withColumn("hour", _hour_of(F.col("moment")))
    within_hour = Window.partitionBy("rideable_type", "hour").orderBy("moment")
    hours = moments.withColumn("more", F.sum("change").over(within_hour)).groupBy("rideable_type", "hour").agg(
        F.sum("change").alias("change"),
        F.max("more").alias("most_more"),
        F.bool_or(F.col("moment") == F.col("hour")).alias("changes_at_once"),
        F.sum(F.col("change") * (F.col("hour") + HOUR - F.col("moment"))).alias("more_time"),
    )
    calendar = Window.partitionBy("rideable_type").orderBy("hour")
    hours = hours.select(
        "*",
        (F.sum("change").over(calendar) - F.col("change")).alias("before"),
        F.sum("change").over(calendar).alias("after"),
        F.lead("hour").over(calendar).alias("next"),
    )
    # The bikes out before the hour count for it unless they change at its very first moment.
    peak = F.greatest(F.col("before") + F.col("most_more"), F.when(~F.col("changes_at_once"), F.col("before")))
    this_hour = F.struct(F.col("hour").alias("at"), peak.alias("peak_in_use"),
                         (F.col("before") * HOUR + F.col("more_time")).alias("time"))
    # Up to the next hour with a change, the same bikes stay out.
    quiet = F.when((F.col("after") > 0) & (F.col("next") > F.col("hour") + HOUR), F.transform(
        F.sequence(F.col("hour") + HOUR, F.col("next") - HOUR, F.lit(HOUR)),
        lambda at: F.struct(at.alias("at"), F.col("after").alias("peak_in_use"), (F.col("after") * HOUR).alias("time")),
    ))
    every_hour = hours.select("rideable_type", F.inline(F.concat(F.array(this_hour), F.coalesce(quiet, F.array()))))
    return every_hour.where(F.col("peak_in_use") > 0).select(
        from_wall_clock_micros("at").alias("hour_start"), "rideable_type", "peak_in_use",
        (F.col("time") / F.lit(60_000_000.0)).alias("bike_minutes"))


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected trip starts of every station on each of the 28 days after the last recorded start."""
    return forecast_starts(latest_per_ride(pipeline.trips(spark, data_dir)))


def forecast_starts(rides: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Expected starts per station and day for the ``days`` days after the last start in ``rides``.

    A station's usual Monday is the mean of its last eight, drawn towards its
    own daily mean times the Monday share of all stations: stations with few
    rides then follow the common week. Stations without recent starts are
    expected to have none. Weather is left out, as it is not known that far ahead.
    """
    starts = rides.where(F.col("start_station_name").isNotNull() & (F.col("ended_at") > F.col("started_at"))).groupBy(
        F.col("start_station_name").alias("station_name"), F.to_date("started_at").alias("date")
    ).agg(F.count(F.lit(1)).alias("starts"))
    last = starts.agg(F.max("date").alias("last"))
    recent = F.when(F.datediff("last", "date") < 7 * RECENT_WEEKS, F.col("starts")).otherwise(0)
    by_weekday = starts.crossJoin(F.broadcast(last)).groupBy("station_name", "last").agg(
        *[F.sum(F.when(F.dayofweek("date") == i, recent).otherwise(0)).alias(name)
          for i, name in enumerate(WEEKDAYS_FROM_SUNDAY, start=1)])
    week = F.array(*WEEKDAYS_FROM_SUNDAY)
    stations = by_weekday.select("station_name", "last", week.alias("own"),
                                 sum(F.col(name) for name in WEEKDAYS_FROM_SUNDAY).alias("total"))
    common = by_weekday.agg(*[F.sum(name).alias(name) for name in WEEKDAYS_FROM_SUNDAY]).select(
        week.alias("common"), sum(F.col(name) for name in WEEKDAYS_FROM_SUNDAY).alias("common_total"))
    ahead = stations.crossJoin(F.broadcast(common)).select(
        "*", F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", days))).alias("date"))
    day = F.dayofweek("date") - 1
    usual = F.coalesce(F.try_divide(F.col("total") * F.get("common", day), F.col("common_total")), F.lit(0.0))
    expected = (F.get("own", day) + usual * (SHARED_WEEKS / RECENT_WEEKS)) / (RECENT_WEEKS + SHARED_WEEKS)
    return ahead.select("station_name", "date", expected.alias("expected_starts"))
