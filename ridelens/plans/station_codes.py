"""The station codes of the trip files matched to the station list, which numbers stations differently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions import haversine_m
from ridelens.operators.nearest import nearest_stations
from ridelens.operators.stats import binned_median
from ridelens.plans import pipeline
from ridelens.session import write_table
from ridelens.sources.tables import read_station_directory

# About a centimetre: a station's measured points spread over thousands of such bins.
BIN_DEGREES = 1e-7


def plain_name(name: str) -> Column:
    """A station name without case and outer white space."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def _uses(trips: DataFrame) -> DataFrame:
    """Name and point of each start and each end that has a station code."""
    ends = [F.struct(*[F.col(f"{end}_{column}").alias(alias) for column, alias in [
        ("station_id", "station_code"), ("station_name", "station_name"), ("lat", "latitude"), ("lng", "longitude")]])
        for end in ("start", "end")]
    return trips.select(F.inline(F.array(*ends))).where(F.col("station_code").isNotNull())


def located_codes(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """Every station code with its number of uses, its most frequent name, and the median point of its uses."""
    # The names and both medians, which count before they rank, read this narrow table instead of the trips.
    uses = write_table(_uses(trips), spark, "station_uses")
    names = uses.groupBy("station_code", "station_name").agg(F.count(F.lit(1)).alias("uses"))
    by_frequency = F.struct(-F.col("uses"), "station_name")
    codes = names.groupBy("station_code").agg(
        F.min(F.when(F.col("station_name").isNotNull(), by_frequency))["station_name"].alias("station_name"),
        F.sum("uses").alias("uses"))
    located = uses.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    for axis in ("latitude", "longitude"):
        middle = binned_median(located, ["station_code"], axis, BIN_DEGREES).withColumnRenamed("median", axis)
        codes = codes.join(middle, "station_code", "left")
    # One row per station code from here on.
    return write_table(codes, spark, "station_codes")


def station_code_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station code of the trips with its usual name and point, and its entry in the station list.

    Of the listed stations with the code's name, the nearest is taken; if none has it, the
    nearest of all. ``matched_by`` tells which, and is null if neither name nor point leads anywhere.
    """
    codes = located_codes(spark, pipeline.trips(spark, data_dir))
    stations = read_station_directory(spark, data_dir).select(
        "station_id", "station_name", "latitude", "longitude")
    listed = stations.select(plain_name("station_name").alias("plain_name"), "station_id",
                             F.col("latitude").alias("listed_lat"), F.col("longitude").alias("listed_lng"))
    distance = haversine_m("latitude", "longitude", "listed_lat", "listed_lng")
    by_name = codes.join(listed, plain_name("station_name") == F.col("plain_name")).groupBy("station_code").agg(
        F.min(F.struct(distance.alias("distance_m"), "station_id")).alias("named"))
    named = codes.join(by_name, "station_code", "left")
    points = named.where(F.col("named").isNull() & F.col("latitude").isNotNull()).select(
        F.col("latitude").alias("point_lat"), F.col("longitude").alias("point_lng")).distinct()
    nearest = nearest_stations(points, stations).select(
        "point_lat", "point_lng", F.struct("distance_m", "station_id").alias("near"))
    at_point = F.col("named").isNull() & (F.col("latitude") == F.col("point_lat")) & (
        F.col("longitude") == F.col("point_lng"))
    found = F.coalesce("named", "near")
    return named.join(nearest, at_point, "left").select(
        "station_code", "station_name", "uses", "latitude", "longitude", found["station_id"].alias("station_id"),
        F.when(F.col("named").isNotNull(), "name").when(F.col("near").isNotNull(), "point").alias("matched_by"),
        found["distance_m"].alias("distance_m"))
