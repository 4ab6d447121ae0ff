"""Overnight moves and silent stations, on made-up rides and against exhaustive search."""

import datetime
import itertools
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelens.columns import TRIP_SCHEMA
from ridelens.operators.breaks import level_periods
from ridelens.operators.silences import next_starts
from ridelens.operators.transport import cheapest_transport
from ridelens.plans import stations
from ridelens.streaming.streams import latest_snapshot, quiet_station_alerts, trip_stream


def test_transport_equals_the_best_of_all_assignments():
    pick = np.random.default_rng(3)
    for _ in range(60):
        givers, takers = pick.integers(1, 5, 2)
        units = max(givers, takers) + int(pick.integers(0, 3))
        supply = np.bincount(np.r_[np.arange(givers), pick.integers(0, givers, units - givers)], minlength=givers)
        demand = np.bincount(np.r_[np.arange(takers), pick.integers(0, takers, units - takers)], minlength=takers)
        cost = pick.integers(0, 9, (givers, takers)).astype(float)
        sent = cheapest_transport(supply, demand, cost)
        assert (sent >= 0).all() and (sent.sum(axis=1) == supply).all() and (sent.sum(axis=0) == demand).all()
        rows, columns = np.repeat(np.arange(givers), supply), np.repeat(np.arange(takers), demand)
        assert (sent * cost).sum() == min(cost[rows, list(order)].sum() for order in itertools.permutations(columns))


def test_transport_moves_many_bikes_at_once():
    """With millions of bikes per station, no cheaper way round any cycle of moves is left."""
    pick = np.random.default_rng(5)
    points = pick.random((120, 2))
    supply = pick.integers(1, 5_000_000, 60)
    demand = pick.multinomial(supply.sum(), np.full(60, 1 / 60))
    cost = np.linalg.norm(points[:60, None] - points[None, 60:], axis=2)
    sent = cheapest_transport(supply, demand, cost)
    assert (sent.sum(axis=1) == supply).all() and (sent.sum(axis=0) == demand).all()
    # Going on from taker to taker by one more and one fewer bike never gains: no negative cycle.
    step = np.full((60, 60), np.inf)
    for giver in range(60):
        for taker in np.flatnonzero(sent[giver]):
            step[taker] = np.minimum(step[taker], cost[giver] - cost[giver, taker])
    for k in range(60):
        step = np.minimum(step, step[:, k:k + 1] + step[k:k + 1])
    assert np.diag(step).min() > -1e-9


def test_transport_serves_hundreds_of_places_in_seconds():
    """Made-up places at whole coordinates, so many ways cost the same; prices prove that no plan is cheaper."""
    pick = np.random.default_rng(11)
    points = pick.integers(0, 60, (1000, 2))
    supply = pick.integers(0, 200, 500)
    demand = pick.multinomial(supply.sum(), np.full(500, 1 / 500))
    demand[0], demand[1] = 0, demand[0] + demand[1]
    cost = np.abs(points[:500, None] - points[None, 500:]).sum(axis=2).astype(float)
    begun = time.process_time()
    sent = cheapest_transport(supply, demand, cost)
    assert time.process_time() - begun < 2
    assert (sent >= 0).all() and (sent.sum(axis=1) == supply).all() and (sent.sum(axis=0) == demand).all()
    # Prices of takers by shortest ways through the moves in use; they settle only if no way round saves anything.
    price = np.zeros(500)
    for _ in range(500):
        giver_price = np.where(sent > 0, cost - price, -np.inf).max(axis=1)
        lower = np.minimum(price, (cost - giver_price[:, None]).min(axis=0))
        if (lower == price).all():
            break
        price = lower
    assert (lower == price).all()


def test_nights_are_spread_over_tasks(spark, folder):
    """Thirty nights with one ride each are not solved in one task."""
    trips = [_trip(f"r{d}", f"2021-05-{d:02} 08:00:00", f"2021-05-{d:02} 08:20:00", "A", "B") for d in range(1, 31)]
    plan = stations.overnight_rebalancing_plan(spark, folder(trips))
    parts = [r.part for r in plan.select(F.spark_partition_id().alias("part")).collect()]
    assert len(parts) == 30 and len(set(parts)) > 5


def _trip(ride, start, end, a, b, file="202105-tripdata.csv"):
    at = datetime.datetime.fromisoformat
    where = {"A": 0.0, "B": 0.01, "C": 0.02, "D": None}
    return (ride, "classic_bike", at(start), at(end), a, a, b, b, where.get(a), 0.0, where.get(b), 0.0, "member", file)


@pytest.fixture
def folder(spark, tmp_path):
    def write(trips):
        spark.createDataFrame(trips, TRIP_SCHEMA).write.parquet(str(tmp_path / "trip_records.parquet"))
        return str(tmp_path)

    return write


def test_overnight_plan(spark, folder):
    day = "2021-05-03 "
    trips = [_trip(f"r{i}", day + "08:00:00", day + "08:20:00", *route) for i, route in enumerate(["AB", "AC", "AC", "BC", "CB"])]
    trips += [
        _trip("r0", day + "08:00:00", day + "08:20:00", "A", "B"),  # delivered twice
        _trip("r9", day + "08:00:00", day + "08:20:00", "A", "D"),  # no point at D
        _trip("late", day + "23:50:00", "2021-05-04 00:10:00", "C", "A"),
        _trip("back", day + "09:00:00", day + "08:00:00", "C", "A"),
    ]
    moves = {(str(r.night)[-2:], r.from_station_code, r.to_station_code): (r.bikes, round(r.distance_m))
             for r in stations.overnight_rebalancing_plan(spark, folder(trips)).collect()}
    assert moves == {("03", "B", "A"): (1, 1113), ("03", "C", "A"): (2, 2226), ("04", "A", "C"): (1, 2226)}


def test_next_starts_cross_days(spark):
    at = [datetime.datetime(2021, 5, d, h) for d, h in ((1, 8), (1, 9), (4, 7), (4, 23), (5, 0))]
    starts = spark.createDataFrame([("A", t) for t in at] + [("B", at[1])], "station_code string, started_at timestamp_ntz")
    found = {(r.station_code, r.started_at): r.next_at for r in next_starts(starts).collect()}
    assert found == {**{("A", a): b for a, b in zip(at, [*at[1:], None])}, ("B", at[1]): None}


def test_planted_outage_is_found(spark, folder):
    """Two stations with a start every half hour; one is silent for three days."""
    trips = []
    for station, minute in (("A", 0), ("B", 10)):
        for step in range(48 * 28):
            start = datetime.datetime(2021, 5, 3, 0, minute) + datetime.timedelta(minutes=30 * step)
            if station == "B" or not 10 <= start.day < 13:
                trips.append(_trip(f"{station}{step}", str(start), str(start + datetime.timedelta(minutes=5)), station, "C"))
    found = stations.station_outages(spark, folder(trips)).collect()
    assert [(r.station_code, r.silent_from, r.silent_until, r.beyond_chance) for r in found] == [
        ("A", datetime.datetime(2021, 5, 9, 23, 30), datetime.datetime(2021, 5, 13), True)]
    # It would have had about half of all starts, had it not missed some: 144 of the others' starts in that time.
    assert 55 < found[0].missed_starts < 72


def test_alerts_rise_close_and_are_corrected(spark, tmp_path):
    """Made-up starts arrive in four runs of one stream; each restart goes on from the saved state."""
    def run(*trips):
        spark.createDataFrame(trips, TRIP_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        quiet_station_alerts(trip_stream(spark, f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/state").awaitTermination()
        alerts = latest_snapshot(spark, f"{tmp_path}/out",
                                 "station_code string, quiet_since timestamp_ntz, resumed_at timestamp_ntz").collect()
        return sorted((r.station_code, r.quiet_since.day, r.resumed_at and r.resumed_at.day) for r in alerts)

    def start(station, day):
        return _trip("r", f"2021-05-{day} 10:00:00", f"2021-05-{day} 10:10:00", station, "C")

    assert run(start("A", "01"), start("B", "01"), start("B", "02")) == []
    assert run(start("B", "03")) == [("A", 1, None)]
    assert run(start("A", "06"), start("B", "04")) == [("A", 1, 6), ("B", 4, None)]
    # A late start splits the silence of A, and another ends that of B.
    assert run(start("A", "03"), start("B", "05")) == [("A", 1, 3), ("A", 3, 6)]


def _cheapest_division(series, shortest):
    """All divisions in order of cost, periods and breaks; the first is right."""
    n = len(series)
    penalty = 4 * np.log(n) * np.mean(np.diff(series) ** 2) / 2
    found = []
    for count in range(n // shortest):
        for breaks in itertools.combinations(range(shortest, n), count):
            edges = [0, *breaks, n]
            if min(np.diff(edges)) >= shortest:
                parts = [series[a:b] for a, b in zip(edges, edges[1:])]
                found.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + penalty * count, 9), count, edges))
    return min(found)[2]


def test_level_periods_equal_exhaustive_search():
    pick = np.random.default_rng(7)
    series = [pick.normal(np.repeat(pick.normal(0, 3, 3), [5, 6, pick.integers(4, 7)]), 0.5) for _ in range(20)]
    for values in [*series, np.ones(12), np.repeat([1.0, 2.0], 6), np.full(9, 0.1)]:
        edges = _cheapest_division(values, 4)
        assert level_periods(values) == list(zip(edges, edges[1:]))
    assert level_periods(np.arange(7.0)) == [(0, 7)] and level_periods(np.arange(1.0)) == [(0, 1)]


def test_similar_names(spark, folder):
    """Made-up stations: a typing error, a neighbour, another case, and a name that only the list has."""
    day = ("2021-05-03 08:00:00", "2021-05-03 08:20:00")
    names = [("27th St", "a"), ("28th St", "b"), ("Café Rd", "c"), ("Cafe Road", "c"), ("café rd ", "c"), ("Cafe Rd", "d")]
    trips = []
    for name, code in names:
        trip = list(_trip(code, *day, "A", "B"))
        trip[4:8] = [name, code, None, "x"]
        trips.append(tuple(trip))
    path = folder([*trips, trips[0]])
    columns = ("station_id bigint, station_name string, total_docks int, docks_in_service int, status string, "
               "latitude double, longitude double, location string")
    spark.createDataFrame([(1, "Lake", 1, 1, "In Service", 1.0, 1.0, ""), (2, "Cake", 1, 1, "In Service", 1.0, 1.0, "")],
                          columns).write.parquet(f"{path}/station_directory.parquet")
    found = {tuple(r) for r in stations.similar_station_names(spark, path).collect()}
    assert found == {
        ("27th St", "28th St", 1, 2, 1, False), ("Cake", "Lake", 1, 0, 0, False), ("Café Rd", "café rd ", 0, 1, 1, True),
        ("Cafe Rd", "Café Rd", 1, 1, 1, False), ("Cafe Rd", "café rd ", 1, 1, 1, False),
        ("Cafe Rd", "Cafe Road", 2, 1, 1, False)}
