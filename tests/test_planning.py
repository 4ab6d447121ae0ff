"""Rebalancing, pricing and campaign reports on hand-built trips, against brute force in Python.

All station names, points and trips are made up for the tests.
"""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from ridelens.plans import planning

STATIONS = {"Alder": (1, 41.875, -87.625), "Birch": (2, 41.9375, -87.65625), "Cedar": (3, 41.75, -87.5)}

# June 7, 2021 is a Monday.
MON, TUE, WED, THU, SAT = (dt.datetime(2021, 6, d) for d in (7, 8, 9, 10, 12))


def _trip(n, start, end, at, minutes, rider="casual", bike="classic_bike"):
    s_id, s_lat, s_lng = STATIONS[start]
    if end is None:
        # Left outside any station: a point but no station name or id.
        e_name, e_id, e_lat, e_lng = None, None, 41.9, -87.6
    else:
        e_id, e_lat, e_lng = STATIONS[end]
        e_name = end
    return (f"r{n:02d}", bike, at, at + dt.timedelta(minutes=minutes), start, str(s_id), e_name,
            None if e_id is None else str(e_id), s_lat, s_lng, e_lat, e_lng, rider, "202106-tripdata.csv")


def _rows():
    def h(day, hour, minute=0):
        return day.replace(hour=hour, minute=minute)

    rows = [
        # a casual commute on three dates, twice on Wednesday
        _trip(1, "Alder", "Birch", h(MON, 8), 12),
        _trip(2, "Alder", "Birch", h(TUE, 8), 10),
        _trip(3, "Alder", "Birch", h(WED, 17, 30), 9.98),
        _trip(4, "Alder", "Birch", h(WED, 18), 60),
        # a casual commute on only two dates
        _trip(5, "Alder", "Cedar", h(MON, 7), 15),
        _trip(6, "Alder", "Cedar", h(THU, 7), 15),
        # weekend, off-peak, round trip and dockless casual trips
        _trip(7, "Alder", "Birch", h(SAT, 8), 25),
        _trip(8, "Alder", "Birch", h(MON, 12), 25),
        _trip(9, "Alder", "Alder", h(TUE, 8), 30),
        _trip(10, "Alder", None, h(MON, 8), 5, bike="electric_bike"),
        _trip(11, "Alder", None, h(TUE, 8), 5, bike="electric_bike"),
        _trip(12, "Alder", None, h(WED, 8), 5, bike="electric_bike"),
        # members on the reverse route
        _trip(13, "Birch", "Alder", h(MON, 8), 11, rider="member"),
        _trip(14, "Birch", "Alder", h(TUE, 8), 11, rider="member"),
        _trip(15, "Birch", "Alder", h(WED, 8), 11, rider="member"),
        # across midnight from Saturday into Sunday
        _trip(16, "Birch", "Cedar", h(SAT, 23, 50), 30),
        _trip(17, "Birch", "Cedar", h(SAT, 10), 70, rider="member"),
        # more bikes than Birch has docks, where these are few
        _trip(18, "Cedar", "Birch", h(MON, 9), 20, rider="member"),
        _trip(19, "Cedar", "Birch", h(MON, 9), 20, rider="member"),
    ]
    # a delivered row repeated as it is
    return rows + [rows[0]]


TRIP_DDL = (
    "ride_id string, rideable_type string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "start_station_name string, start_station_id string, end_station_name string, end_station_id string, "
    "start_lat double, start_lng double, end_lat double, end_lng double, member_casual string, src_file string"
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("planning"))
    spark.createDataFrame(_rows(), TRIP_DDL).coalesce(1).write.parquet(os.path.join(path, "trip_records.parquet"))
    stations = [(i, name, 15, 15, "In Service", lat, lng, None) for name, (i, lat, lng) in STATIONS.items()]
    spark.createDataFrame(
        stations, "station_id bigint, station_name string, total_docks int, docks_in_service int, status string, "
        "latitude double, longitude double, location string",
    ).coalesce(1).write.parquet(os.path.join(path, "station_directory.parquet"))
    return path


def _clean():
    """The made-up rows as the cleaned trips hold them: every row keeps, dockless ends get the placeholder."""
    out = []
    for r in _rows():
        start, end, rider = r[4], r[6] or "E_station", r[12]
        out.append((start, end, r[2], r[3], rider, round((r[3] - r[2]).total_seconds() / 60, 2)))
    return out


def _stops():
    """Departures and arrivals of every ride: each ride once, and only at known stations."""
    for r in {r[0]: r for r in _rows()}.values():
        yield r[4], r[2], r[12], 0
        if r[6]:
            yield r[6], r[3], r[12], 1


def test_net_flow_adds_departures_and_arrivals(spark, folder):
    expected = defaultdict(lambda: [0, 0])
    for station, at, rider, arrives in _stops():
        expected[(station, at.date(), f"{at.hour:02d}", rider)][arrives] += 1
    got = {(r.station_name, r.date, r.hour, r.member_casual): (r.departures, r.arrivals, r.net_flow)
           for r in planning.station_net_flow(spark, folder).collect()}
    assert got == {k: (d, a, a - d) for k, (d, a) in expected.items()}
    # the midnight trip arrives on Sunday in hour 00
    assert got[("Cedar", dt.date(2021, 6, 13), "00", "casual")] == (0, 1, 1)


def test_length_bands_use_inclusive_lower_bounds(spark, folder):
    def band(m):
        return "under 10" if m < 10 else "10-30" if m < 30 else "30-60" if m < 60 else "over 60"

    expected = Counter((rider, band(m)) for *_, rider, m in _clean())
    rows = planning.ride_length_bands(spark, folder).collect()
    assert {(r.member_casual, r.band): r["count"] for r in rows} == dict(expected)
    totals = Counter(rider for *_, rider, _m in _clean())
    for r in rows:
        assert r.share == round(expected[(r.member_casual, r.band)] / totals[r.member_casual], 2)
        assert r.year == "2021" and r.month == "Jun"
    assert {r.band: r.band_order for r in rows} == {"under 10": 1, "10-30": 2, "30-60": 3, "over 60": 4}


def test_weekend_routes_rank_by_weekend_trips(spark, folder):
    trips = _clean()

    def weekend(t):
        return t.weekday() >= 5

    days = {t0.date(): weekend(t0) for _, _, t0, *_ in trips}
    n_weekend = sum(days.values())
    n_weekday = len(days) - n_weekend
    counts = defaultdict(lambda: [0, 0])
    for start, end, t0, _, rider, _ in trips:
        if rider == "casual" and end != "E_station":
            counts[(start, end)][0 if weekend(t0) else 1] += 1
    ranked = sorted(((-w, s, e, w, d) for (s, e), (w, d) in counts.items() if w > 0))
    got = planning.casual_weekend_routes(spark, folder).collect()
    assert [(r.position, r.start_station_name, r.end_station_name, r.weekend_rides, r.weekday_rides) for r in got] == [
        (i, s, e, w, d) for i, (_, s, e, w, d) in enumerate(ranked, start=1)]
    for r in got:
        assert r.weekend_per_day == pytest.approx(r.weekend_rides / n_weekend)
        assert r.weekday_per_day == pytest.approx(r.weekday_rides / n_weekday)
        if r.weekday_rides:
            assert r.weekend_lift == pytest.approx(r.weekend_per_day / r.weekday_per_day)
        else:
            assert r.weekend_lift is None


def test_weekend_routes_keep_only_the_top(spark, folder):
    got = planning.casual_weekend_routes(spark, folder, top=1).collect()
    assert [(r.position, r.start_station_name, r.end_station_name) for r in got] == [(1, "Alder", "Birch")]


def test_conversion_candidates_need_repeated_commutes(spark, folder):
    got = planning.member_conversion_candidates(spark, folder).collect()
    # Alder to Birch: Monday (and its repeated row), Tuesday and Wednesday twice in peak hours.
    assert [tuple(r) for r in got] == [("Alder", 1, 5, "Birch", 5, 3)]
    assert planning.member_conversion_candidates(spark, folder, min_days=4).count() == 0
    both = planning.member_conversion_candidates(spark, folder, min_days=2).collect()
    assert [tuple(r) for r in both] == [("Alder", 2, 7, "Birch", 5, 3)]


@pytest.fixture(scope="module")
def tight_folder(spark, tmp_path_factory):
    """The same trips with few docks: Alder has 1, Birch is listed twice (1 + 1), Cedar has none in service."""
    path = str(tmp_path_factory.mktemp("docks"))
    spark.createDataFrame(_rows(), TRIP_DDL).coalesce(1).write.parquet(os.path.join(path, "trip_records.parquet"))
    docks = {1: 1, 2: 1, 3: 0}
    stations = [(i, name, 15, docks[i], "In Service" if docks[i] else "Not In Service", lat, lng, None)
                for name, (i, lat, lng) in STATIONS.items()]
    stations.append((5, "birch ", 15, 1, "In Service", 41.94, -87.66, None))
    spark.createDataFrame(
        stations, "station_id bigint, station_name string, total_docks int, docks_in_service int, status string, "
        "latitude double, longitude double, location string",
    ).coalesce(1).write.parquet(os.path.join(path, "station_directory.parquet"))
    return path


def test_dock_pressure_runs_the_day_and_flags_against_docks(spark, tight_folder):
    hourly = defaultdict(lambda: [0, 0])
    for station, at, _, arrives in _stops():
        hourly[(station, at.date(), f"{at.hour:02d}")][arrives] += 1
    docks = {"Alder": 1, "Birch": 2, "Cedar": 0}
    expected = {}
    for (station, date, hour), (dep, arr) in hourly.items():
        running = sum(a - d for (s, dt_, h), (d, a) in hourly.items() if s == station and dt_ == date and h <= hour)
        n = docks.get(station)
        flag = None
        if n:
            flag = "overflow" if running >= n else "empty" if -running >= n else None
        expected[(station, date, hour)] = (dep, arr, arr - dep, running, n, running / n if n else None, flag)
    got = {(r.station_name, r.date, r.hour): (r.departures, r.arrivals, r.net_flow, r.running_net,
                                              r.docks_in_service, r.pressure, r.flag)
           for r in planning.station_dock_pressure(spark, tight_folder).collect()}
    assert got == expected
    flags = {v[-1] for v in got.values()}
    assert {"overflow", "empty"} <= flags


def test_every_ride_counts_once_and_wherever_its_station_is_known(spark, tmp_path):
    """A dockless start that ends at a station arrives there; a corrected delivery replaces the first."""
    dockless = list(_trip(1, "Alder", "Birch", MON.replace(hour=8), 10, bike="electric_bike"))
    dockless[4] = dockless[5] = None
    first = _trip(2, "Alder", "Cedar", MON.replace(hour=9), 10)
    later = (*_trip(2, "Alder", "Cedar", MON.replace(hour=9), 90)[:13], "202107-tripdata.csv")
    spark.createDataFrame([tuple(dockless), first, later], TRIP_DDL).write.parquet(str(tmp_path / "trip_records.parquet"))
    got = {(r.station_name, r.hour, r.departures, r.arrivals) for r in planning.station_net_flow(spark, str(tmp_path)).collect()}
    assert got == {("Birch", "08", 0, 1), ("Alder", "09", 1, 0), ("Cedar", "10", 0, 1)}
