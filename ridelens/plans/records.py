"""Delivered trip records as a data team audits them: repeats, re-deliveries and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.columns import TRIP_COLUMNS
from ridelens.functions import wall_clock_micros
from ridelens.operators.dedupe import drop_exact_repeats, file_month, latest_per_ride, merge_latest_into
from ridelens.operators.drift import column_drift
from ridelens.plans import pipeline
from ridelens.session import table_location, write_table


def dedupe_exact_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct delivered trip record once (all 14 columns compared, null equal to null)."""
    return drop_exact_repeats(pipeline.trips(spark, data_dir))


def upsert_trips_by_ride_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the trip records into the persistent one-row-per-ride table and return it.

    The latest delivery wins. The table lives under the session's
    checkpoint folder, keyed by the input folder, so running the merge again
    finds the earlier table and leaves it unchanged.
    """
    target = table_location(spark, "trips_by_ride_id", data_dir)
    return merge_latest_into(spark, pipeline.trips(spark, data_dir), target)


def late_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file, rows that started before (late) or after (early) the file's month."""
    df = pipeline.trips(spark, data_dir)
    start_month = F.concat(F.lpad(F.year("started_at").cast("string"), 4, "0"),
                           F.lpad(F.month("started_at").cast("string"), 2, "0"))
    file_month = F.substring("src_file", 1, 6)
    return df.groupBy("src_file").agg(
        F.first(file_month).alias("file_month"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(start_month < file_month, F.lit(1))).alias("late_rows"),
        F.count(F.when(start_month > file_month, F.lit(1))).alias("early_rows"),
    )


def duplicate_ride_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride ids on more than one row, with copies, distinct versions and the files they came in.

    The repeated ids are found from the id column alone and written; Spark
    then knows their size and broadcasts them to the full rows if they are few.
    """
    trips = pipeline.trips(spark, data_dir).where(F.col("ride_id").isNotNull())
    repeated = trips.groupBy("ride_id").count().where(F.col("count") > 1).select("ride_id")
    repeated = write_table(repeated, spark, "repeated_ride_ids")
    versions = trips.join(repeated, "ride_id", "left_semi").groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return versions.groupBy("ride_id").agg(
        F.sum("_copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.array_sort(F.collect_set("src_file")).alias("src_files"),
    )


def monthly_figures_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides and ride minutes per start month and rider type, as each monthly delivery left them.

    A delivery's version of a ride replaces the earlier one, so it adds its
    own figures and takes away those of the version before. These changes are
    few per month once added up; running totals over the deliveries then
    give the figures without building the table of rides for each delivery.
    """
    trips = pipeline.trips(spark, data_dir)
    # Within a delivery, the latest end wins, then the earliest start, then the first rider type.
    row = F.struct((-wall_clock_micros("ended_at")).alias("end"), "started_at", "member_casual")
    versions = trips.where(F.col("ride_id").isNotNull()).groupBy("ride_id", file_month().alias("delivery")).agg(
        F.min(row).alias("ride"))
    next_version = F.lead("delivery").over(Window.partitionBy("ride_id").orderBy("delivery"))
    time = -F.col("ride.end") - wall_clock_micros("ride.started_at")
    changes = F.array(
        F.struct(F.col("delivery").alias("delivery"), F.lit(1).alias("rides"), F.col("time").alias("time")),
        F.struct(F.col("replaced_in").alias("delivery"), F.lit(-1).alias("rides"), (-F.col("time")).alias("time")),
    )
    group = ["start_month", "member_casual"]
    changed = versions.select(
        F.substring(F.col("ride.started_at").cast("string"), 1, 7).alias("start_month"), "ride.member_casual",
        "delivery", next_version.alias("replaced_in"), time.alias("time"),
    ).where("time > 0").select(*group, F.inline(changes)).where(F.col("delivery").isNotNull()).groupBy(
        *group, "delivery").agg(F.sum("rides").alias("rides"), F.sum(F.col("time").cast("decimal(30,0)")).alias("time"))
    so_far = Window.partitionBy(*group).orderBy("delivery")
    totals = changed.select(
        *group, F.col("delivery").alias("since"), F.lead("delivery").over(so_far).alias("until"),
        F.sum("rides").over(so_far).alias("rides"), F.sum("time").over(so_far).alias("time"))
    # Every delivery repeats the totals that it did not change.
    deliveries = trips.agg(F.collect_set(file_month()).alias("deliveries"))
    unchanged = F.filter("deliveries", lambda d: (d >= F.col("since")) & F.coalesce(d < F.col("until"), F.lit(True)))
    return totals.where(F.col("rides") > 0).crossJoin(F.broadcast(deliveries)).select(
        F.explode(unchanged).alias("delivery"), *group, "rides",
        (F.col("time").cast("double") / F.lit(60_000_000.0)).alias("ride_minutes"))


def delivery_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each monthly delivery against all earlier ones, column by column: gaps, new codes or names, and shifted values."""
    return column_drift(
        pipeline.enriched(spark, data_dir).withColumn("delivery", file_month()), "delivery",
        ["rideable_type", "member_casual", "start_station_name", "start_station_id", "end_station_name", "end_station_id"],
        ["start_lat", "start_lng", "end_lat", "end_lng", "used_time"])
