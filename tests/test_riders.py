"""Uncertainty of the rider difference and rides taken together, on simulated rides."""

import datetime
import itertools
import random

import numpy as np

from ridelens.operators.communities import find_areas, modularity
from ridelens.operators.companions import rides_with_companions
from ridelens.operators.hubs import walk_shares
from ridelens.operators.median_intervals import median_difference_intervals, redrawn_medians
from ridelens.plans import pipeline, riders


def _intervals(spark, rows):
    table = spark.createDataFrame(rows, "bike string, rider string, minutes double")
    return {r.bike: r for r in median_difference_intervals(table, "bike", "rider", "casual", "member", "minutes").collect()}


def test_intervals_match_plain_resampling(spark):
    """The share of plainly resampled differences beyond each end is the stated one."""
    pick = np.random.default_rng(4)
    rows, groups = [], {}
    for bike, sizes in {"small": (7, 12), "even": (40, 30), "large": (3001, 2500)}.items():
        groups[bike] = [np.round(pick.lognormal(mean, 0.8, n), 1) for mean, n in zip((3.0, 2.4), sizes)]
        rows += [(bike, rider, float(x)) for rider, xs in zip(("casual", "member"), groups[bike]) for x in xs]
    rows += [("alone", "casual", 4.0), (None, "casual", 1.0), (None, "member", 1.0), ("small", "other", 9.0)]
    found = _intervals(spark, rows)
    assert set(found) == {"small", "even", "large"}
    for bike, (casual, member) in groups.items():
        row = found[bike]
        assert np.isclose(row.casual_median, np.median(casual)) and np.isclose(row.member_median, np.median(member))
        assert np.isclose(row.difference, np.median(casual) - np.median(member))
        redrawn = np.array([np.median(pick.choice(casual, len(casual))) - np.median(pick.choice(member, len(member)))
                            for _ in range(4000)])
        assert (redrawn <= row.low + 1e-6).mean() >= 0.01 and (redrawn < row.low - 1e-6).mean() <= 0.04
        assert (redrawn >= row.high - 1e-6).mean() >= 0.01 and (redrawn > row.high + 1e-6).mean() <= 0.04


def test_intervals_cover_the_true_difference(spark):
    """Groups drawn again and again from known distributions: about 95 of 100 intervals hold the true difference."""
    pick = np.random.default_rng(8)
    rows = []
    for trial in range(300):
        rows += [(str(trial), "casual", float(x)) for x in pick.exponential(20, 80)]
        rows += [(str(trial), "member", float(x)) for x in pick.exponential(10, 80)]
    found = _intervals(spark, rows).values()
    covered = sum(r.low <= 10 * np.log(2) <= r.high for r in found) / len(found)
    assert 0.91 <= covered <= 0.99


def test_single_value():
    assert set(redrawn_medians(np.array([3.0]), np.array([4]), 4, np.random.default_rng(0))) == {3.0}


def test_companions_equal_all_pairs(spark):
    """Sparse and dense routes, rides around midnight, and distances of exactly two minutes."""
    pick = random.Random(6)
    base = datetime.datetime(2021, 5, 1, 23, 50)
    rides = []
    for route, span, n in (("dense", 400, 150), ("sparse", 9_000, 150), ("edge", 1, 0)):
        for _ in range(n):
            start = base + datetime.timedelta(seconds=pick.randrange(span))
            rides.append((route, pick.choice(["member", "member", "casual"]), start,
                          start + datetime.timedelta(seconds=600 + pick.randrange(300))))
    later = datetime.timedelta(seconds=120)
    rides += [("edge", "casual", base, base + 5 * later), ("edge", "member", base + later, base + 6 * later),
              ("edge", "member", base + 3 * later, base + 9 * later)]
    table = spark.createDataFrame(rides, "route string, rider string, started_at timestamp_ntz, ended_at timestamp_ntz")
    table = table.selectExpr("*", "day(started_at) AS day")
    expected = {}
    for i, (route, rider, start, end) in enumerate(rides):
        near = {None} | {b[1] for j, b in enumerate(rides)
                         if i != j and b[0] == route and abs(b[2] - start) <= later and abs(b[3] - end) <= later}
        for companion in near:
            key = (rider, start.day, companion)
            expected[key] = expected.get(key, 0) + 1
    found = rides_with_companions(table, ["route"], "rider", 120, ["day"]).collect()
    assert {(r.kind, r.day, r.companion): r.rides for r in found} == expected


def test_areas_recover_planted_ones_and_cannot_be_improved():
    pick = np.random.default_rng(2)
    planted = np.arange(60) % 4
    traffic = pick.poisson(np.where(np.equal.outer(planted, planted), 6.0, 0.5)).astype(float)
    traffic = (traffic + traffic.T) / (2 * traffic.sum())
    areas = find_areas(traffic)
    assert len(set(zip(planted, areas))) == 4 == len(set(areas))
    noise = pick.exponential(1, (25, 25)) ** 3
    noise = (noise + noise.T) / (2 * noise.sum())
    areas = find_areas(noise)
    reached = modularity(noise, areas)
    for node in range(25):
        for target in range(areas.max() + 2):
            moved = np.where(np.arange(25) == node, target, areas)
            assert modularity(noise, moved) <= reached + 1e-6
    for a in range(areas.max() + 1):
        for b in range(a):
            assert modularity(noise, np.where(areas == a, b, areas)) <= reached + 1e-6


def test_service_areas_name_their_first_station(spark, sf001):
    rows = riders.service_areas(spark, sf001).collect()
    trips = pipeline.cleaned(spark, sf001).where("end_station_name != 'E_station'").select(
        "member_casual", "start_station_name", "end_station_name").collect()
    for rider in ("member", "casual"):
        area = {r.station_name: r.area for r in rows if r.member_casual == rider}
        routes = [(t[1], t[2]) for t in trips if t[0] == rider]
        assert set(area) == {name for route in routes for name in route}
        assert all(first == min(n for n in area if area[n] == first) for first in set(area.values()))
        ends = {}
        for name in itertools.chain(*routes):
            ends[area[name]] = ends.get(area[name], 0) + 1 / (2 * len(routes))
        inside = sum(area[a] == area[b] for a, b in routes) / len(routes)
        reached = {r.modularity for r in rows if r.member_casual == rider}
        assert len(reached) == 1 and np.isclose(reached.pop(), inside - sum(x * x for x in ends.values()))


def _dense_shares(rides: np.ndarray) -> np.ndarray:
    """Where a random walk over a matrix of rides stops, as the solution of linear equations."""
    n = len(rides)
    leaving = rides.sum(axis=1, keepdims=True)
    step = np.where(leaving > 0, 0.85 * rides / np.maximum(leaving, 1) + 0.15 / n, 1 / n)
    return np.linalg.solve(np.vstack([(step.T - np.eye(n))[:-1], np.ones(n)]), np.eye(n)[-1])


def test_walk_shares_equal_the_dense_solution():
    """Also with a station that no ride leaves, one that none reaches, and rides back to their start."""
    pick = np.random.default_rng(5)
    rides = pick.poisson(0.7, (30, 30)).astype(float)
    rides[4], rides[:, 9], rides[2, 2] = 0, 0, 50
    start, end = np.nonzero(rides)
    found = walk_shares(start, end, rides[start, end], 30)
    assert np.allclose(found, _dense_shares(rides), atol=1e-10) and np.isclose(found.sum(), 1)
    assert np.allclose(walk_shares(np.array([0]), np.array([0]), np.array([3]), 1), 1)


def test_hub_stations_rank_every_station_of_a_rider_type(spark, sf001):
    rows = riders.hub_stations(spark, sf001).collect()
    trips = pipeline.cleaned(spark, sf001).where("end_station_name != 'E_station'").select(
        "member_casual", "start_station_name", "end_station_name").collect()
    for rider in ("member", "casual"):
        hubs = sorted((r for r in rows if r.member_casual == rider), key=lambda r: r.place)
        number = {r.station_name: i for i, r in enumerate(hubs)}
        rides = np.zeros((len(hubs), len(hubs)))
        for _, start, end in (t for t in trips if t[0] == rider):
            rides[number[start], number[end]] += 1
        assert [r.place for r in hubs] == list(range(1, len(hubs) + 1))
        assert np.array_equal(rides.sum(axis=1), [r.departures for r in hubs])
        assert np.array_equal(rides.sum(axis=0), [r.arrivals for r in hubs])
        shares = np.array([r.stop_share for r in hubs])
        assert np.allclose(shares, _dense_shares(rides), atol=1e-10) and (np.diff(shares) < 1e-9).all()
