"""Rides against the weather of their day."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.plans.pipeline import cleaned
from ridelens.session import write_table
from ridelens.sources.tables import read_daily_weather

ROUTE_AND_RIDER = ["start_station_name", "end_station_name", "member_casual"]


def route_duration_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride minutes per route and rider type on dry and rainy days, and how they follow the temperature.

    Leisure rides get shorter or vanish in bad weather, commutes hardly
    change. Trips of days without a report count in ``trips`` alone. The
    correlation is null where minutes or temperature do not vary.
    """
    # One row per day, so the table stays small however many trips there are.
    weather = F.broadcast(read_daily_weather(spark, data_dir))
    trips = cleaned(spark, data_dir).join(weather, F.to_date("started_at") == F.col("weather_date"), "left")
    minutes, temperature, rain = F.col("used_time"), F.col("mean_temp_c"), F.col("rain_mm")
    with_temperature = F.when(temperature.isNotNull(), minutes)
    varied = (F.min(temperature) < F.max(temperature)) & (F.min(with_temperature) < F.max(with_temperature))
    # F.corr fails on a group without variation, so the division is left to the groups that have some.
    correlation = F.try_divide(
        F.covar_pop(minutes, temperature), F.stddev_pop(with_temperature) * F.stddev_pop(temperature))
    return trips.groupBy(*ROUTE_AND_RIDER).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(rain == 0).alias("dry_trips"),
        F.count_if(rain > 0).alias("rain_trips"),
        F.median(F.when(rain == 0, minutes)).alias("dry_median_minutes"),
        F.median(F.when(rain > 0, minutes)).alias("rain_median_minutes"),
        F.avg(temperature).alias("trip_mean_temp_c"),
        F.when(varied, correlation).alias("temperature_correlation"),
    )


EFFECTS = ("member_casual string, days bigint, intercept double, per_degree double, per_mm double, "
           "weekend double, r_squared double")


def _fit_daily_rides(days: pd.DataFrame) -> pd.DataFrame:
    """Least squares of one rider type's daily rides on temperature, rain and weekend; nulls if not unique."""
    causes = days[["mean_temp_c", "rain_mm", "weekend"]].to_numpy(float)
    rides = days["rides"].to_numpy(float)
    centre, spread = causes.mean(axis=0), causes.std(axis=0)
    fit = [None] * 5
    # Centred and scaled, so that the rank does not depend on the units.
    scaled = (causes - centre) / np.where(spread > 0, spread, 1)
    if np.linalg.matrix_rank(scaled, tol=1e-9 * np.sqrt(len(days))) == causes.shape[1]:
        slopes = np.linalg.lstsq(scaled, rides - rides.mean(), rcond=None)[0] / spread
        left = rides - rides.mean() - (causes - centre) @ slopes
        varied = np.ptp(rides) > 0
        r_squared = 1 - (left @ left) / np.sum((rides - rides.mean()) ** 2) if varied else None
        fit = [rides.mean() - centre @ slopes, *slopes, r_squared]
    return pd.DataFrame([[days["member_casual"].iloc[0], len(days), *fit]], columns=[
        "member_casual", "days", "intercept", "per_degree", "per_mm", "weekend", "r_squared"])


def ridership_weather_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """How temperature, rain and weekends explain the daily rides of each rider type.

    A linear fit over the days with trips and a full weather report; a rider
    type without trips on such a day counts 0 rides. Trips are reduced to one
    count per day and rider type before the fit, which sees one row per day.
    """
    weather = read_daily_weather(spark, data_dir).where("mean_temp_c IS NOT NULL AND rain_mm IS NOT NULL")
    counts = cleaned(spark, data_dir).groupBy(F.to_date("started_at").alias("weather_date"), "member_casual").agg(
        F.count(F.lit(1)).alias("rides"))
    counts = write_table(counts.join(weather, "weather_date"), spark, "daily_rides")
    riders = counts.agg(F.collect_set("member_casual").alias("riders"))
    every_day = counts.select("weather_date", "mean_temp_c", "rain_mm").distinct().crossJoin(F.broadcast(riders)).select(
        "weather_date", "mean_temp_c", "rain_mm", F.explode("riders").alias("member_casual"),
        F.dayofweek("weather_date").isin(1, 7).cast("double").alias("weekend"))
    daily = every_day.join(counts.select("weather_date", "member_casual", "rides"),
                           ["weather_date", "member_casual"], "left").fillna(0, ["rides"])
    return daily.groupBy("member_casual").applyInPandas(_fit_daily_rides, EFFECTS)
