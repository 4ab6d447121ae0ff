"""Exact nearest-station search on made-up points, against brute force over every station."""

import math

import pytest

from ridelens.operators.nearest import nearest_stations

RADIUS = 6378137.0

# Made-up stations: a dense cluster, two stations sharing a point, one far away
# and two on either side of the antimeridian.
STATIONS = [
    (7, "North Gate", 41.90, -87.63),
    (3, "River Walk", 41.88, -87.62),
    (9, "Twin A", 41.85, -87.60),
    (4, "Twin B", 41.85, -87.60),
    (12, "Lake Shore", 41.95, -87.55),
    (20, "Far Outpost", 10.0, 20.0),
    (30, "Date Line East", 0.0, 179.999),
    (31, "Date Line West", 0.0, -179.999),
    (40, "No Point", None, None),
]

POINTS = [
    (41.851, -87.601),   # next to the twins: lowest id wins the tie
    (41.85, -87.60),     # exactly on the twins
    (41.89, -87.625),    # between two stations
    (42.5, -88.0),       # tens of kilometres out: several rounds
    (-33.9, 151.2),      # another continent: found only by the widest round
    (0.0, -179.9995),    # across the antimeridian from Date Line East
    (89.9, 0.0),         # near the pole
]


def _haversine(lat1, lng1, lat2, lng2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians(lng2 - lng1) / 2) ** 2
    a = min(a, 1.0)
    return 2 * RADIUS * math.atan2(math.sqrt(a), math.sqrt(1 - a))


def _brute(lat, lng):
    known = [s for s in STATIONS if s[2] is not None]
    return min(((_haversine(lat, lng, s[2], s[3]), s[0], s[1]) for s in known))


@pytest.fixture(scope="module")
def found(spark):
    directory = spark.createDataFrame(STATIONS, "station_id bigint, station_name string, latitude double, longitude double")
    points = spark.createDataFrame(POINTS, "point_lat double, point_lng double")
    return {(r.point_lat, r.point_lng): r for r in nearest_stations(points, directory).collect()}


def test_every_point_gets_the_brute_force_station(found):
    assert len(found) == len(POINTS)
    for lat, lng in POINTS:
        distance, station_id, name = _brute(lat, lng)
        got = found[(lat, lng)]
        assert (got.station_id, got.station_name) == (station_id, name)
        assert got.distance_m == pytest.approx(distance, rel=1e-9, abs=1e-6)


def test_ties_go_to_the_lowest_id(found):
    assert found[(41.85, -87.60)].station_id == 4
    assert found[(41.85, -87.60)].distance_m == 0.0


def test_search_crosses_the_antimeridian(found):
    assert found[(0.0, -179.9995)].station_name == "Date Line West"


def test_small_first_cube_still_exact(spark):
    directory = spark.createDataFrame(STATIONS, "station_id bigint, station_name string, latitude double, longitude double")
    points = spark.createDataFrame(POINTS, "point_lat double, point_lng double")
    got = {(r.point_lat, r.point_lng): r.station_id for r in nearest_stations(points, directory, first_cube_m=50.0).collect()}
    assert got == {(lat, lng): _brute(lat, lng)[1] for lat, lng in POINTS}
