"""Bikes in use and the demand forecast, on made-up rides and on held-out weeks."""

import datetime

from pyspark.sql import functions as F

from ridelens.columns import TRIP_SCHEMA
from ridelens.operators.dedupe import latest_per_ride
from ridelens.plans import fleet, pipeline


def _ride(ride_id, bike, start, end, file="202103-tripdata.csv"):
    at = datetime.datetime.fromisoformat
    return (ride_id, bike, at(start), at(end), "A", "1", "B", "2", 41.9, -87.6, 41.9, -87.6, "member", file)


def test_bikes_in_use_by_hour_on_known_rides(tmp_path, spark):
    rides = [
        _ride("long", "docked_bike", "2021-03-14 01:30:00", "2021-03-14 04:15:00"),
        _ride("next", "docked_bike", "2021-03-14 04:15:00", "2021-03-14 05:00:00"),  # starts as the other ends
        _ride("moved", "classic_bike", "2021-03-14 08:00:00", "2021-03-14 08:10:00"),
        _ride("moved", "classic_bike", "2021-03-14 08:00:00", "2021-03-14 07:50:00", "202104-tripdata.csv"),
        _ride(None, "classic_bike", "2021-03-14 08:00:00", "2021-03-14 08:10:00"),
    ]
    spark.createDataFrame(rides + rides[:1], TRIP_SCHEMA).write.parquet(str(tmp_path / "trip_records.parquet"))
    got = sorted((r.hour_start.hour, r.rideable_type, r.peak_in_use, r.bike_minutes)
                 for r in fleet.bikes_in_use_by_hour(spark, str(tmp_path)).collect())
    assert got == [(1, "docked_bike", 1, 30.0), (2, "docked_bike", 1, 60.0), (3, "docked_bike", 1, 60.0),
                   (4, "docked_bike", 1, 60.0)]


def test_forecast_beats_repeating_the_last_week(spark, sf001):
    rides = latest_per_ride(pipeline.trips(spark, sf001)).where("ended_at > started_at").select(
        "start_station_name", "started_at", "ended_at").cache()
    split = datetime.date(2021, 9, 5)
    day = F.to_date("started_at")
    expected = {(r.station_name, r.date): r.expected_starts
                for r in fleet.forecast_starts(rides.where(day <= F.lit(split))).collect()}
    assert {date for _, date in expected} == {split + datetime.timedelta(days=i) for i in range(1, 29)}
    actual = {tuple(r)[:2]: r["count"] for r in rides.groupBy("start_station_name", day).count().collect()}

    def squared_error(guess):
        return sum((guess(station, date) - actual.get((station, date), 0)) ** 2 for station, date in expected)

    def last_week(station, date):
        back = (date - split).days
        return actual.get((station, date - datetime.timedelta(days=7 * ((back + 6) // 7))), 0)

    assert squared_error(lambda *key: expected[key]) < 0.8 * squared_error(last_week)
