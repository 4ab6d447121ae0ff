"""Nearest directory station to a point, exactly, by great-circle distance.

Trips are first reduced to their distinct start points. Points and
stations are placed on the unit sphere and bucketed into cubes of a 3-D
grid; each point meets only the stations in its own and the 26 adjacent
cubes, through an equi-join on the cube numbers against the size-checked,
broadcast station list. A station outside those 27 cubes lies at least one
cube edge away in a straight line (chord) from the point, so a best
candidate closer than one edge is the true nearest station. Points not yet
proven so (far from every station) go round again on a grid with cubes
four times larger, until the cubes span the sphere and every station is a
candidate. The distinct points, and after each round the points still
open, are written to the shared checkpoint folder, so every round reads
stored points, never the trips or an earlier round's plan.

Chord length and great-circle distance grow together, so the station
with the shortest chord is the one with the shortest distance; ties go to
the lowest station id.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.columns import EARTH_RADIUS_M
from ridelens.functions import haversine_m
from ridelens.session import write_table

# Cube edge of the first round, in metres of straight-line distance. Any
# value gives exact answers; it only sets how many rounds run. Bike-share
# stations are rarely over 2 km from a place in the service area, so most
# points are settled in the first round, each meeting a few dozen stations.
FIRST_CUBE_M = 2000.0
# Each further round multiplies the cube edge by this factor.
CUBE_GROWTH = 4.0
# Station lists up to this many rows are broadcast to the point join.
MAX_BROADCAST_STATIONS = 2_000_000

# The 27 cube offsets of a cube and its neighbours.
_NEIGHBOURS = list(itertools.product((-1, 0, 1), repeat=3))
_AXES = ("x", "y", "z")


def _unit_vector(lat: Column, lng: Column, prefix: str) -> list[Column]:
    phi, lmb = F.radians(lat), F.radians(lng)
    return [
        (F.cos(phi) * F.cos(lmb)).alias(f"{prefix}x"),
        (F.cos(phi) * F.sin(lmb)).alias(f"{prefix}y"),
        F.sin(phi).alias(f"{prefix}z"),
    ]


def _cube(value: str, edge: float) -> Column:
    return F.floor(F.col(value) / F.lit(edge)).cast("long")


def _chord(prefix_a: str, prefix_b: str) -> Column:
    return F.sqrt(sum(F.pow(F.col(f"{prefix_a}{a}") - F.col(f"{prefix_b}{a}"), 2) for a in _AXES))


def _round(points: DataFrame, stations: DataFrame, edge: float, broadcast: bool) -> DataFrame:
    """Best candidate per point among the stations of the point's 27 neighbouring cubes."""
    cubes = stations.select("*", *[_cube(f"s{a}", edge).alias(f"c{a}") for a in _AXES])
    if broadcast:
        cubes = F.broadcast(cubes)
    offsets = F.array(*[
        F.struct(*[F.lit(d).alias(f"d{a}") for a, d in zip(_AXES, off)]) for off in _NEIGHBOURS
    ])
    probes = points.select("*", F.inline(offsets)).select(
        "point_lat", "point_lng", "px", "py", "pz",
        *[(_cube(f"p{a}", edge) + F.col(f"d{a}")).alias(f"c{a}") for a in _AXES],
    )
    pairs = probes.join(cubes, [f"c{a}" for a in _AXES], "inner").select(
        "point_lat", "point_lng", "station_id", "station_name",
        haversine_m("point_lat", "point_lng", "latitude", "longitude").alias("distance_m"),
        _chord("p", "s").alias("chord"),
    )
    best = pairs.groupBy("point_lat", "point_lng").agg(
        F.min_by(F.struct("station_id", "station_name", "distance_m", "chord"),
                 F.struct("distance_m", "station_id")).alias("b")
    )
    return best.select("point_lat", "point_lng", "b.*")


def nearest_stations(points: DataFrame, directory: DataFrame, first_cube_m: float = FIRST_CUBE_M,
                     max_broadcast_stations: int = MAX_BROADCAST_STATIONS) -> DataFrame:
    """For each distinct (point_lat, point_lng), the nearest station; ties to the lowest id."""
    spark = points.sparkSession
    stations = directory.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "station_id", "station_name", "latitude", "longitude",
        *_unit_vector(F.col("latitude"), F.col("longitude"), "s"),
    )
    broadcast = stations.count() <= max_broadcast_stations
    pending = write_table(
        points.select("point_lat", "point_lng", *_unit_vector(F.col("point_lat"), F.col("point_lng"), "p")),
        spark, "nearest_points",
    )
    edge = first_cube_m / EARTH_RADIUS_M
    answers = []
    while True:
        best = _round(pending, stations, edge, broadcast)
        # Cubes of edge 2 or more hold the whole sphere in 27 cubes: all is proven.
        final = edge >= 2.0
        # A hair under one edge, so rounding in the chord cannot pass a tie.
        proven = best if final else best.where(F.col("chord") < F.lit(edge * (1.0 - 1e-9)))
        answers.append(proven.drop("chord"))
        if final:
            break
        still_open = pending.join(proven.select("point_lat", "point_lng"), ["point_lat", "point_lng"], "left_anti")
        if still_open.isEmpty():
            break
        # The points still open are written, so each round's plan starts from
        # stored points instead of repeating every earlier round.
        pending = write_table(still_open, spark, "nearest_points")
        edge *= CUBE_GROWTH
    result = answers[0]
    for more in answers[1:]:
        result = result.unionByName(more)
    return result


def nearest_station_lookup(trips: DataFrame, directory: DataFrame) -> DataFrame:
    """Trips without a start name but with a start point, with the nearest station and its distance."""
    wanted = trips.where(
        F.col("start_station_name").isNull() & F.col("start_lat").isNotNull() & F.col("start_lng").isNotNull()
    )
    points = wanted.select(F.col("start_lat").alias("point_lat"), F.col("start_lng").alias("point_lng")).distinct()
    # Adaptive execution broadcasts the answers once their size is measured,
    # and splits a hot start point if it has to fall back to a shuffle join.
    nearest = nearest_stations(points, directory)
    cond = (F.col("start_lat") == F.col("point_lat")) & (F.col("start_lng") == F.col("point_lng"))
    return wanted.join(nearest, cond, "inner").select(
        "ride_id", "src_file", "rideable_type", "start_lat", "start_lng", "station_id", "station_name", "distance_m"
    )
