"""Weekly patterns on planted mixtures, running sums against plain ones, and drift on made-up deliveries."""

import datetime
import itertools

import numpy as np
import pytest

from ridelens.columns import TRIP_SCHEMA
from ridelens.operators.drift import column_drift
from ridelens.operators.running import running_sums
from ridelens.operators.weekly_patterns import HOURS, first_shares, fit_profiles
from ridelens.plans import stations

HOUR = np.arange(HOURS)
WORKING_DAY = HOUR < 5 * 24
RUSH = np.where(WORKING_DAY & np.isin(HOUR % 24, [7, 8, 16, 17]), 30.0, 0.2)
LEISURE = np.where((HOUR % 24 > 10) & (HOUR % 24 < 20), np.where(WORKING_DAY, 2.0, 9.0), 0.2)
PLANTED = np.stack([RUSH / RUSH.sum(), LEISURE / LEISURE.sum()])
START = np.stack([np.where(WORKING_DAY, 4.0, 1.0), np.where(WORKING_DAY, 1.0, 4.0)])


def test_planted_weekly_patterns_are_recovered(spark):
    pick = np.random.default_rng(2)
    planted = np.r_[np.zeros(8), np.ones(8), pick.random(40)]
    counts = [pick.multinomial(4000, share * PLANTED[0] + (1 - share) * PLANTED[1]) for share in planted]
    places = spark.createDataFrame(
        [(np.flatnonzero(c).tolist(), c[c > 0].tolist()) for c in counts], "hours array<int>, counts array<bigint>").repartition(3)
    profiles, fits = fit_profiles(places, START)
    assert len(fits) > 2 and (np.diff(fits) > -1e-6 * abs(fits[0])).all()
    assert np.abs(profiles - PLANTED).sum(axis=1).max() < 0.1
    assert np.abs(first_shares(np.array(counts), profiles) - planted).max() < 0.06


def test_shares_are_the_most_likely_ones():
    pick = np.random.default_rng(4)
    counts = pick.poisson(0.3, (20, HOURS))
    counts[0] = 0
    grid = np.linspace(0.001, 0.999, 999)
    mixed = np.log(np.outer(grid, PLANTED[0]) + np.outer(1 - grid, PLANTED[1]))
    best = grid[np.argmax(counts @ mixed.T + np.log(grid * (1 - grid)), axis=1)]
    found = first_shares(counts, PLANTED)
    assert found == pytest.approx(best, abs=0.0011) and found[0] == pytest.approx(0.5)


def test_commuter_stations_stand_apart(spark, tmp_path):
    def trip(number, station, day, hour, rider):
        at = datetime.datetime(2021, 5, 3 + day, hour)  # 3 May 2021 was a Monday
        return (str(number), "classic_bike", at, at + datetime.timedelta(minutes=9), station, station, "Z", "Z",
                0.0, 0.0, 0.0, 0.0, rider, "202105-tripdata.csv")

    def write(name, trips):
        folder = str(tmp_path / name)
        spark.createDataFrame(trips, TRIP_SCHEMA).write.parquet(f"{folder}/trip_records.parquet")
        spark.createDataFrame([], "station_id bigint, station_name string, total_docks int, docks_in_service int, status string, "
                              "latitude double, longitude double, location string").write.parquet(f"{folder}/station_directory.parquet")
        return {r.start_station_name: r for r in stations.station_usage_patterns(spark, folder).collect()}

    office = itertools.product(["Office"], range(5), [8, 17], ["member"] * 5 + ["casual"])
    lake = itertools.product(["Lake"], [5, 6], [12, 14, 15], ["casual"] * 6)
    rows = write("week", [trip(i, *t) for i, t in enumerate([*office, *lake])])
    assert rows["Office"].commuting_share > 0.9 and rows["Lake"].leisure_share > 0.9
    assert (rows["Office"].rides, rows["Office"].casual_rides, rows["Lake"].rides) == (60, 10, 36)
    assert rows["Office"].casual_commuting_rides > 9 and rows["Lake"].casual_commuting_rides < 1
    assert write("none", []) == {}


def test_running_sums_equal_plain_ones(spark):
    pick = np.random.default_rng(6)
    rows = [("hot" if i % 3 else "cold", int(x), i % 5) for i, x in enumerate(pick.permutation(600))]
    found = running_sums(spark.createDataFrame(rows, "k string, x int, n int"), ["k"], "x", {"through": "n"}).collect()
    assert sorted(found) == sorted((k, x, n, sum(m for j, y, m in rows if j == k and y <= x)) for k, x, n in rows)


def test_drift_of_made_up_deliveries(spark):
    """Codes change in the second delivery; in the third, numbers have another unit and the codes are missing."""
    rows = [("1", "a", 1.0), ("1", "a", 2.0), ("1", "b", None), ("2", "a", 1.0), ("2", "c", 2.0), ("3", None, 100.0)]
    found = column_drift(spark.createDataFrame(rows, "d string, code string, size double"), "d", ["code"], ["size"])
    assert {(r.delivery, r.column_name): tuple(r)[2:] for r in found.collect()} == {
        ("1", "code"): (3, 0.0, None, None, None), ("1", "size"): (3, pytest.approx(1 / 3), None, None, None),
        ("2", "code"): (2, 0.0, 0.0, 0.5, pytest.approx(0.5)), ("2", "size"): (2, 0.0, pytest.approx(1 / 3), None, 0.0),
        ("3", "code"): (1, 1.0, 0.0, None, None), ("3", "size"): (1, 0.0, 0.2, None, 1.0)}
    assert column_drift(spark.createDataFrame([], "d string, code string, size double"), "d", ["code"], ["size"]).count() == 0
