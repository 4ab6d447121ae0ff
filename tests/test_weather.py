"""Rides against the weather, compared with a plain Python version over the same cleaned trips."""

import datetime
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from ridelens.plans import pipeline, weather
from ridelens.sources.tables import read_daily_weather


def test_routes_by_weather_match_plain_python(spark, sf001):
    days = {r.weather_date: r for r in read_daily_weather(spark, sf001).collect()}
    rides = defaultdict(list)
    for r in pipeline.cleaned(spark, sf001).select(*weather.ROUTE_AND_RIDER, "started_at", "used_time").collect():
        day = days.get(r.started_at.date())
        rides[tuple(r)[:3]].append((r.used_time, day and day.rain_mm, day and day.mean_temp_c))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in weather.route_duration_by_weather(spark, sf001).collect()}
    assert got.keys() == rides.keys()
    for route, rows in rides.items():
        dry = [m for m, rain, _ in rows if rain == 0]
        wet = [m for m, rain, _ in rows if rain is not None and rain > 0]
        known = [(m, t) for m, _, t in rows if t is not None]
        varied = all(len(set(values)) > 1 for values in zip(*known)) if known else False
        expected = (
            len(rows), len(dry), len(wet), statistics.median(dry) if dry else None,
            statistics.median(wet) if wet else None, statistics.fmean(t for _, t in known) if known else None,
            statistics.correlation(*zip(*known)) if varied else None,
        )
        for actual, wanted in zip(got[route], expected):
            assert actual == (wanted if wanted is None else pytest.approx(wanted, abs=1e-6))


def test_effects_match_normal_equations(spark, sf001):
    days = {r.weather_date: r for r in read_daily_weather(spark, sf001).collect()
            if r.mean_temp_c is not None and r.rain_mm is not None}
    rides = Counter((r.started_at.date(), r.member_casual) for r in pipeline.cleaned(spark, sf001).collect())
    used = sorted({day for day, _ in rides if day in days})
    causes = np.array([[1, days[d].mean_temp_c, days[d].rain_mm, d.weekday() >= 5] for d in used], float)
    got = {r.member_casual: r for r in weather.ridership_weather_effect(spark, sf001).collect()}
    assert got.keys() == {rider for _, rider in rides}
    for rider, row in got.items():
        daily = np.array([rides[day, rider] for day in used], float)
        effects = np.linalg.solve(causes.T @ causes, causes.T @ daily)
        explained = 1 - np.sum((daily - causes @ effects) ** 2) / np.sum((daily - daily.mean()) ** 2)
        assert row.days == len(used)
        assert tuple(row)[2:] == pytest.approx([*effects, explained], abs=1e-8)


def test_effects_are_null_without_a_unique_fit(tmp_path, spark):
    """Made-up days: it never rains, so the effect of rain is unknown."""
    start = datetime.datetime(2021, 3, 1, 9)
    trips = [(start + datetime.timedelta(days=i), "member") for i in range(10)]
    spark.createDataFrame(trips, "started_at timestamp_ntz, member_casual string").write.parquet(
        str(tmp_path / "clean_trips.parquet"))
    spark.createDataFrame([(t.date(), float(i), 0.0) for i, (t, _) in enumerate(trips)],
                          "weather_date date, mean_temp_c double, rain_mm double").write.parquet(
        str(tmp_path / "daily_weather.parquet"))
    assert [tuple(r) for r in weather.ridership_weather_effect(spark, str(tmp_path)).collect()] == [
        ("member", 10, None, None, None, None, None)]
