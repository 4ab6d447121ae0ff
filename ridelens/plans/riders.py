"""How casual riders and members differ: how certain it is, on equal routes, in company, and by area."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.columns import CASUAL, MEMBER, UNKNOWN_STATION_NAME
from ridelens.functions import weekday_name
from ridelens.operators.communities import find_areas, modularity
from ridelens.operators.companions import rides_with_companions
from ridelens.operators.dedupe import current_rides
from ridelens.operators.hubs import walk_shares
from ridelens.operators.median_intervals import median_difference_intervals
from ridelens.plans import pipeline

TOGETHER_SECONDS = 120


def rider_difference_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bike type, the casual riders' median minutes less the members', with its 95 percent bootstrap interval."""
    return median_difference_intervals(
        pipeline.cleaned(spark, data_dir), "rideable_type", "member_casual", CASUAL, MEMBER, "used_time")


def rides_taken_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rider type and weekday, how many rides have a member, or a casual rider, leave and arrive with them."""
    rides = current_rides(pipeline.trips(spark, data_dir),
                          ["started_at", "member_casual", "start_station_id", "end_station_id"])
    rides = rides.where((F.col("ended_at") > F.col("started_at")) & F.col("start_station_id").isNotNull()
                        & F.col("end_station_id").isNotNull()).withColumn("weekday", weekday_name("started_at"))
    found = rides_with_companions(rides, ["start_station_id", "end_station_id"], "member_casual", TOGETHER_SECONDS, ["weekday"])

    def of(kind: str):
        return F.coalesce(F.sum(F.when(F.col("companion") == kind, F.col("rides"))), F.lit(0))

    return found.groupBy(F.col("kind").alias("member_casual"), "weekday").agg(
        F.sum(F.when(F.col("companion").isNull(), F.col("rides"))).alias("rides"),
        of(MEMBER).alias("with_member"), of(CASUAL).alias("with_casual"))


def _known_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return pipeline.cleaned(spark, data_dir).where(F.col("end_station_name") != UNKNOWN_STATION_NAME)


def same_route_rider_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much longer casual riders take than members with the same bike type, on any route and on the same one.

    Rides are counted per distinct duration first, so every comparison is a running count.
    """
    def rides(kind: str):
        return F.count_if(F.col("member_casual") == kind)

    counts = _known_routes(spark, data_dir).groupBy(
        "rideable_type", "start_station_name", "end_station_name", "used_time").agg(
        rides(CASUAL).alias("casual"), rides(MEMBER).alias("members"))

    def compared(keys: list[str], casual: str, members: str, minutes: str) -> tuple:
        """Peers' number, and sums over casual rides: of the minutes beyond the peers' mean, and of the share they exceed."""
        group = Window.partitionBy(*keys)
        peers = F.sum(members).over(group)
        shorter = F.sum(members).over(group.orderBy("used_time")) - F.col(members) / 2
        mean = F.try_divide(F.sum(minutes).over(group), peers)
        return peers, F.col(casual) * (F.col("used_time") - mean), F.try_divide(F.col(casual) * shorter, peers)

    member_minutes = F.col("members") * F.col("used_time")
    route = compared(["rideable_type", "start_station_name", "end_station_name"], "casual", "members", "minutes")
    routes = counts.withColumn("minutes", member_minutes).select(
        "rideable_type", "used_time", "members", "minutes", "casual",
        *[c.alias(n) for c, n in zip(route, ["peers", "route_gap", "route_longer"])])
    has_peer = F.col("peers") > 0
    times = routes.groupBy("rideable_type", "used_time").agg(
        F.sum("members").alias("members"), F.sum("minutes").alias("minutes"),
        F.sum(F.when(has_peer, F.col("casual")).otherwise(0)).alias("casual"),
        *[F.sum(F.when(has_peer, F.col(c)).otherwise(0)).alias(c) for c in ("route_gap", "route_longer")])
    _, gap, longer = compared(["rideable_type"], "casual", "members", "minutes")
    total = times.select("*", gap.alias("bike_gap"), longer.alias("bike_longer")).groupBy("rideable_type").agg(
        F.sum("casual").alias("casual_rides"),
        *[F.try_divide(F.sum(c), F.sum("casual")).alias(name) for c, name in [
            ("bike_gap", "bike_gap_minutes"), ("bike_longer", "bike_longer_share"),
            ("route_gap", "route_gap_minutes"), ("route_longer", "route_longer_share")]])
    return total.where("casual_rides > 0")


def _route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _known_routes(spark, data_dir).groupBy("member_casual", "start_station_name", "end_station_name").agg(
        F.count(F.lit(1)).alias("rides"))


def _numbered_stations(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The station names of routes, ascending, and the number of each route's start and end among them."""
    ends = pa.chunked_array([*table["start_station_name"].chunks, *table["end_station_name"].chunks])
    names, places = np.unique(ends.to_numpy(), return_inverse=True)
    return names, *places.reshape(2, -1)


def _areas(table: pa.Table) -> pa.Table:
    """The areas of one rider type, named after their first station."""
    names, start, end = _numbered_stations(table)
    traffic = np.zeros((len(names), len(names)))
    np.add.at(traffic, (start, end), table["rides"].to_numpy())
    traffic = (traffic + traffic.T) / (2 * traffic.sum())
    areas = find_areas(traffic)
    # Names ascend, so an area's first one comes first.
    first = np.unique(areas, return_index=True)[1]
    return pa.table({
        "member_casual": pa.repeat(table["member_casual"][0], len(names)), "station_name": pa.array(names, pa.string()),
        "area": pa.array(names[first[areas]], pa.string()), "modularity": np.full(len(names), modularity(traffic, areas))})


def service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas of stations within which each rider type mostly travels.

    Rides become counts per route, so a rider type's network, which one task
    divides, grows with the number of stations and not with the rides.
    """
    return _route_counts(spark, data_dir).groupBy("member_casual").applyInArrow(
        _areas, "member_casual string, station_name string, area string, modularity double")


def _hubs(table: pa.Table) -> pa.Table:
    """The stations of one rider type with their share of an endless ride's stops."""
    names, start, end = _numbered_stations(table)
    rides = table["rides"].to_numpy()
    return pa.table({
        "member_casual": pa.repeat(table["member_casual"][0], len(names)), "station_name": pa.array(names, pa.string()),
        "departures": np.bincount(start, rides, len(names)).astype(np.int64),
        "arrivals": np.bincount(end, rides, len(names)).astype(np.int64),
        "stop_share": walk_shares(start, end, rides, len(names))})


def hub_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations ranked, per rider type, by how often someone who rides on and on would stop there.

    A station counts for more when it is reached from busy stations, so hubs of
    the network stand out from stations with many rides to and fro. As for the
    areas, one task holds a rider type's counts per route, not its rides.
    """
    stops = _route_counts(spark, data_dir).groupBy("member_casual").applyInArrow(
        _hubs, "member_casual string, station_name string, departures bigint, arrivals bigint, stop_share double")
    # Shares that differ by rounding alone are ties.
    order = Window.partitionBy("member_casual").orderBy(F.round("stop_share", 10).desc(), "station_name")
    return stops.withColumn("place", F.row_number().over(order))
