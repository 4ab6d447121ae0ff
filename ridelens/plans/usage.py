"""When and where members and casual riders ride: shares, series, pivots and station tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions import month_position, percent_label, rounded_share, weekday_position
from ridelens.operators.shares import end_label, grouped_counts, month_pivot, rank_within, share_table
from ridelens.operators.stats import value_counts
from ridelens.plans.pipeline import cleaned

RIDER = "member_casual"
BIKE = "rideable_type"


def rider_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and share per rider type, with the bar label and its height."""
    t = share_table(cleaned(spark, data_dir), [RIDER])
    return t.select(
        RIDER, "count", F.col("share").alias("percent"),
        percent_label(F.col("share")).alias("label"), (F.col("share") / 2).alias("label_y"),
    )


def _share_within_rider(df: DataFrame, period: str) -> DataFrame:
    return share_table(df, [period, RIDER], scope=[RIDER])


def monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per start month within each rider type with the month's share, busiest first."""
    t = _share_within_rider(cleaned(spark, data_dir), "month")
    t = rank_within(t, [RIDER], [F.desc("count"), month_position(F.col("month"))])
    return t.select(RIDER, "month", "count", "percent", F.col("position").cast("int"))


def _text_sorted_share(df: DataFrame, period: str, tie) -> DataFrame:
    t = _share_within_rider(df, period)
    t = rank_within(t, [RIDER], [F.desc("percent"), tie])
    return t.select(period, RIDER, "count", "percent", F.col("position").cast("int"))


def _count_sorted_share(df: DataFrame, period: str, tie) -> DataFrame:
    t = _share_within_rider(df, period)
    t = rank_within(t, [RIDER], [F.desc("count"), tie])
    return t.select(period, RIDER, "count", "percent", F.col("position").cast("int"))


def hourly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per start hour within each rider type, ranked by the percent text (9% above 10%)."""
    return _text_sorted_share(cleaned(spark, data_dir), "hour", F.asc("hour"))


def hourly_share_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per start hour within each rider type, ranked by trip count."""
    return _count_sorted_share(cleaned(spark, data_dir), "hour", F.asc("hour"))


def weekday_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per weekday within each rider type, ranked by the percent text."""
    return _text_sorted_share(cleaned(spark, data_dir), "weekday", weekday_position(F.col("weekday")))


def weekday_share_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per weekday within each rider type, ranked by trip count."""
    return _count_sorted_share(cleaned(spark, data_dir), "weekday", weekday_position(F.col("weekday")))


def weekday_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per weekday and rider type with each cell's share of all cleaned trips."""
    t = share_table(cleaned(spark, data_dir), ["weekday", RIDER])
    return t.select("weekday", RIDER, "count", "percent")


def monthly_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per start month and rider type, months pooled across years."""
    return grouped_counts(cleaned(spark, data_dir), ["month", RIDER])


def monthly_rides_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per start year, month and rider type, years kept apart."""
    return grouped_counts(cleaned(spark, data_dir), ["year", "month", RIDER])


def weekly_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per year, Sunday-based week and rider type."""
    return grouped_counts(cleaned(spark, data_dir), ["year", "week", RIDER])


def end_hour_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per end hour and rider type: when bikes come back."""
    return grouped_counts(cleaned(spark, data_dir), ["hour_end", RIDER])


def _count_series(df: DataFrame, period: str, last: str) -> DataFrame:
    counts = grouped_counts(df, [period, RIDER, BIKE])
    return counts.select(period, RIDER, BIKE, "count", end_label(period, last))


def _median_series(df: DataFrame, period: str, last: str) -> DataFrame:
    # Medians of many groups at once: distinct durations are counted first, so few rows reach the medians.
    keys = [period, RIDER, BIKE]
    med = value_counts(df, keys, "used_time").groupBy(*keys).agg(
        F.percentile("used_time", 0.5, F.col("_n")).alias("median_used_time"))
    return med.select(RIDER, period, BIKE, "median_used_time", end_label(period, last))


def monthly_rides_by_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per month, rider and bike type, labelled at December."""
    return _count_series(cleaned(spark, data_dir), "month", "Dec")


def monthly_median_by_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median minutes per month, rider and bike type, labelled at December."""
    return _median_series(cleaned(spark, data_dir), "month", "Dec")


def weekday_rides_by_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per weekday, rider and bike type, labelled at Sunday."""
    return _count_series(cleaned(spark, data_dir), "weekday", "Sunday")


def weekday_median_by_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median minutes per weekday, rider and bike type, labelled at Sunday."""
    return _median_series(cleaned(spark, data_dir), "weekday", "Sunday")


def hourly_rides_by_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per start hour, rider and bike type, labelled at hour 23."""
    return _count_series(cleaned(spark, data_dir), "hour", "23")


def hourly_median_by_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median minutes per start hour, rider and bike type, labelled at hour 23."""
    return _median_series(cleaned(spark, data_dir), "hour", "23")


def monthly_count_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider and bike type by twelve month columns of trip counts (null where none)."""
    return month_pivot(cleaned(spark, data_dir), [RIDER, BIKE], F.count(F.lit(1)))


def monthly_median_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider and bike type by twelve month columns of median minutes (null where none)."""
    return month_pivot(cleaned(spark, data_dir), [RIDER, BIKE], F.median("used_time"))


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-to-station trip counts per rider type."""
    return grouped_counts(cleaned(spark, data_dir), ["start_station_name", "end_station_name", RIDER])


def top_start_stations_by_rider(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` busiest start stations of each rider type (ties by name)."""
    counts = grouped_counts(cleaned(spark, data_dir), [RIDER, "start_station_name"])
    ranked = rank_within(counts, [RIDER], [F.desc("count"), F.asc("start_station_name")])
    return ranked.where(F.col("position") <= top).select(
        RIDER, F.col("position").cast("int"), "start_station_name", "count"
    )


def station_daily_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips started per station, calendar day and rider type."""
    df = cleaned(spark, data_dir).withColumn("start_date", F.to_date("started_at"))
    return grouped_counts(df, ["start_station_name", "start_date", RIDER])


def station_usage_by_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station name and rider type, trips starting and ending there.

    Each trip contributes one start row and one end row; a single grouped
    aggregation adds them up, so no join of two aggregates is needed.
    """
    trips = cleaned(spark, data_dir).select("start_station_name", "end_station_name", RIDER)
    ends = F.array(
        F.struct(F.col("start_station_name").alias("station_name"), F.lit(1).alias("s"), F.lit(0).alias("e")),
        F.struct(F.col("end_station_name").alias("station_name"), F.lit(0).alias("s"), F.lit(1).alias("e")),
    )
    stops = trips.select(RIDER, F.inline(ends))
    return stops.groupBy("station_name", RIDER).agg(
        F.sum("s").cast("bigint").alias("starts"), F.sum("e").cast("bigint").alias("ends")
    )
