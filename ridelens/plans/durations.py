"""Ride-duration reports: summaries, medians, histograms and outliers.

Everything reads the cleaned trips and counts repeated rows each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.columns import CASUAL, DOCKED, MEMBER
from ridelens.functions import month_abbr, percent_label, rounded_share, shortest_decimal, weekday_name
from ridelens.operators.histogram import centred_histogram
from ridelens.operators.outliers import box_stats, flag_outside, hinge_fences, outside_fences, quartile_fences
from ridelens.operators.shares import grouped_counts, rank_within
from ridelens.operators.stats import binned_summary, summary_stats
from ridelens.plans.pipeline import cleaned

BIKE_RIDER = ["rideable_type", "member_casual"]


def duration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bike and rider type: sd, mean, median, max, min and IQR of ride minutes, count and share.

    The central comparison of members and casual riders. One grouped
    aggregation (partial per task, then one small shuffle) computes every
    statistic; the share divides by the total of the grouped counts.
    """
    stats = summary_stats(cleaned(spark, data_dir), BIKE_RIDER, "used_time")
    # The window holds one row per bike and rider type, and spares a second pass over the trips.
    with_total = stats.withColumn("_total", F.sum("count").over(Window.partitionBy(F.lit(0))))
    return with_total.select(
        *BIKE_RIDER,
        "sd_used_time", "mean_used_time", "median_used_time", "maximum_used_time",
        "minimum_used_time", "interquartile_used_time", "count",
        percent_label(rounded_share(F.col("count"), F.col("_total"))).alias("percent"),
    )


def _median_by(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.median("used_time").alias("median"))


def median_by_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median ride minutes of members and casual riders with the chart caption."""
    med = _median_by(cleaned(spark, data_dir), ["member_casual"])
    caption = (
        F.when(F.col("member_casual") == MEMBER, F.lit("Member Median = "))
        .when(F.col("member_casual") == CASUAL, F.lit("Casual Median = "))
    )
    label = F.concat(caption, F.lit(" "), shortest_decimal(F.col("median")))
    return med.select("member_casual", "median", label.alias("label"))


def median_by_bike_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median ride minutes per bike and rider type with the chart's label text."""
    med = _median_by(cleaned(spark, data_dir), BIKE_RIDER)
    label = F.concat(F.col("member_casual"), F.lit(" median \n "), shortest_decimal(F.col("median")))
    return med.select(*BIKE_RIDER, "median", label.alias("label"))


def histogram_by_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride minutes from 0 to 160 per rider type in the 40 bins the distribution chart draws."""
    return centred_histogram(cleaned(spark, data_dir), ["member_casual"], "used_time")


def histogram_by_bike_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride minutes from 0 to 160 per bike and rider type in 40 bins."""
    return centred_histogram(cleaned(spark, data_dir), BIKE_RIDER, "used_time")


def duration_quartile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global quartiles of ride minutes and the outlier fences built from them."""
    return quartile_fences(cleaned(spark, data_dir), "used_time")


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips outside the global fences, upper fence built from the first quartile."""
    trips = cleaned(spark, data_dir)
    return outside_fences(trips, quartile_fences(trips, "used_time"), "used_time", "lower_fence", "upper_fence")


def duration_outliers_tukey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned trips outside the usual quartile fences (upper fence q3 + 1.5 IQR)."""
    trips = cleaned(spark, data_dir)
    return outside_fences(trips, quartile_fences(trips, "used_time"), "used_time", "lower_fence",
                          "tukey_upper_fence")


def duration_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of ride minutes per rider type."""
    return box_stats(cleaned(spark, data_dir), ["member_casual"], "used_time")


def duration_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned trip, what the point layers draw, with the global outlier flag."""
    trips = cleaned(spark, data_dir).select("ride_id", "member_casual", "rideable_type", "used_time")
    fences = quartile_fences(trips, "used_time")
    return flag_outside(trips, fences, "used_time", "lower_fence", "upper_fence")


def _casual_docked(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir).where(
        (F.col("rideable_type") == DOCKED) & (F.col("member_casual") == CASUAL)
    )


def _segment_fences(segment: DataFrame) -> DataFrame:
    fences = hinge_fences(segment.withColumn("_segment", F.lit(1)), ["_segment"], "used_time")
    return fences.drop("_segment", "outliers")


def segment_hinge_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey hinges and fences of ride minutes for casual riders on docked bikes.

    Always one row: an empty segment gives n 0 and nulls.
    """
    fences = _segment_fences(_casual_docked(spark, data_dir))
    one = spark.range(1).select(F.lit(1).alias("_one"))
    return one.join(F.broadcast(fences.withColumn("_one", F.lit(1))), "_one", "left").select(
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "lower_hinge", "median", "upper_hinge", "lower_fence", "upper_fence",
    )


def segment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casual docked-bike trips whose minutes lie outside the segment's hinge fences."""
    segment = _casual_docked(spark, data_dir)
    return outside_fences(segment, _segment_fences(segment), "used_time", "lower_fence", "upper_fence")


def segment_outlier_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of outlying casual docked-bike trips (0 when none)."""
    return segment_outliers(spark, data_dir).agg(F.count(F.lit(1)).alias("count"))


def segment_outlier_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes of the outlying casual docked-bike trips, most frequent first, all of them."""
    routes = grouped_counts(segment_outliers(spark, data_dir), ["start_station_name", "end_station_name"])
    return rank_within(
        routes, [], [F.desc("count"), F.asc("start_station_name"), F.asc("end_station_name")]
    ).withColumn("position", F.col("position").cast("int"))


def segment_outlier_end_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct end stations of the outlying casual docked-bike trips."""
    return segment_outliers(spark, data_dir).select("end_station_name").distinct()


def segment_outlier_end_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the outlying casual docked-bike trips end, by end month and end weekday."""
    ends = segment_outliers(spark, data_dir).select(
        month_abbr("ended_at").alias("end_month"), weekday_name("ended_at").alias("end_weekday")
    )
    return grouped_counts(ends, ["end_month", "end_weekday"])


def hinge_outliers_all_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hinges, fences and hinge-outlier counts for every bike and rider type segment."""
    return hinge_fences(cleaned(spark, data_dir), BIKE_RIDER, "used_time")


def distance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bike and rider type: trips, trips with a distance, mean, median and max metres, zero-length trips.

    Nearly every ride has a distance of its own, so everything comes from counts per metre.
    """
    found = binned_summary(cleaned(spark, data_dir), BIKE_RIDER, "distance", width=1.0)
    return found.select(
        *BIKE_RIDER, F.col("rows").alias("trips"), F.col("values").alias("with_distance"),
        F.col("mean").alias("mean_distance"), F.col("median").alias("median_distance"),
        F.col("maximum").alias("max_distance"), F.col("zeros").alias("zero_distance"))
