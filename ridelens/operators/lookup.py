"""Matching trips to directory stations by their exact start point.

The station list is small and does not grow with the trips, so the lookup
broadcasts it and the trips never shuffle; that also keeps the busiest
start point (a large share of all rows) from landing in one task. The
size is checked first: above ``max_broadcast_rows`` the lookup becomes an
ordinary equi-join, which adaptive execution splits when a point is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Station lists up to this many rows are broadcast to every task.
MAX_BROADCAST_STATIONS = 1_000_000

LOOKUP_ID = "lookup_station_id"
LOOKUP_NAME = "lookup_station_name"


def _lookup_side(stations: DataFrame, max_broadcast_rows: int) -> DataFrame:
    side = stations.select(
        F.col("latitude").alias("_lookup_lat"),
        F.col("longitude").alias("_lookup_lng"),
        F.col("station_id").alias(LOOKUP_ID),
        F.col("station_name").alias(LOOKUP_NAME),
    )
    if stations.count() <= max_broadcast_rows:
        return F.broadcast(side)
    return side


def match_start_stations(
    trips: DataFrame, stations: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_STATIONS
) -> DataFrame:
    """Left-join every trip to each station at exactly its start point.

    A trip appears once per matching station, or once with null
    ``lookup_station_id`` and ``lookup_station_name``. Null start points
    match nothing.
    """
    side = _lookup_side(stations, max_broadcast_rows)
    cond = (F.col("start_lat") == F.col("_lookup_lat")) & (F.col("start_lng") == F.col("_lookup_lng"))
    return trips.join(side, cond, "left").drop("_lookup_lat", "_lookup_lng")


def station_lookup_join(
    trips: DataFrame, stations: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_STATIONS
) -> DataFrame:
    """Full outer match of trips and stations by exact start point.

    Matched and unmatched trips come from the broadcast left join. Stations
    no trip starts at are found by an anti-join against the set of matched
    station ids, which is pre-aggregated per task and bounded by the
    number of stations, so the full join never shuffles the trips.
    """
    matched = match_start_stations(trips, stations, max_broadcast_rows)
    used = matched.where(F.col(LOOKUP_ID).isNotNull()).select(F.col(LOOKUP_ID).alias("station_id")).distinct()
    unused = stations.join(used, "station_id", "left_anti")
    station_rows = unused.select(
        *[
            (F.col("latitude") if c == "start_lat" else F.col("longitude") if c == "start_lng"
             else F.lit(None).cast(t)).alias(c)
            for c, t in trips.dtypes
        ],
        F.col("station_id").alias(LOOKUP_ID),
        F.col("station_name").alias(LOOKUP_NAME),
    )
    return matched.unionByName(station_rows)


def fill_start_names(trips: DataFrame, stations: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_STATIONS) -> DataFrame:
    """Fill a missing start name with the name of the station at the start point.

    Stations sharing a point repeat the trip once per station, as an exact
    point lookup does.
    """
    matched = match_start_stations(trips, stations, max_broadcast_rows)
    return matched.withColumn(
        "start_station_name", F.coalesce(F.col("start_station_name"), F.col(LOOKUP_NAME))
    ).drop(LOOKUP_ID, LOOKUP_NAME)


def one_station_per_point(stations: DataFrame) -> DataFrame:
    """Keep, at each exact point, only the station with the lowest numeric id."""
    w = Window.partitionBy("latitude", "longitude").orderBy(
        F.col("station_id").cast("decimal(38,0)"), F.col("station_id")
    )
    return stations.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def coordinate_collisions(directory: DataFrame) -> DataFrame:
    """Directory points held by more than one station, with their ids and names.

    Ids are listed ascending and names in the same order.
    """
    return (
        directory.groupBy("latitude", "longitude")
        .agg(
            F.count(F.lit(1)).alias("stations"),
            F.array_sort(F.collect_list(F.struct("station_id", "station_name"))).alias("_members"),
        )
        .where(F.col("stations") > 1)
        .select(
            "latitude",
            "longitude",
            "stations",
            F.col("_members.station_id").alias("station_ids"),
            F.col("_members.station_name").alias("station_names"),
        )
    )
