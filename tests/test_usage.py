"""Usage reports on 101 made-up trips, against rows worked out by hand."""

import pytest

from ridelens.columns import MONTHS
from ridelens.plans import usage

COLUMNS = ("member_casual string, rideable_type string, month string, weekday string, hour string, used_time double, "
           "start_station_name string, end_station_name string")


@pytest.fixture(scope="module")
def folder(tmp_path_factory, spark):
    casual = ("casual", "docked_bike")
    trips = [(*casual, "Mar", "Monday", "08", float(minutes), "Pier", "Museum") for minutes in range(1, 11)]
    trips += [(*casual, "Mar", "Saturday", "09", float(minutes), "Pier", "Pier") for minutes in range(20, 29)]
    trips += [(*casual, "Jul", "Sunday", "10", 30.0, "Museum", "Pier")] * 81
    trips += [("member", "classic_bike", "Dec", "Sunday", "23", 7.0, "Pier", "Museum")]
    path = tmp_path_factory.mktemp("usage")
    spark.createDataFrame(trips, COLUMNS).write.parquet(str(path / "clean_trips.parquet"))
    return str(path)


EXPECTED = {
    usage.rider_share: {("casual", 100, 0.99, "99%", 0.495), ("member", 1, 0.01, "1%", 0.005)},
    usage.monthly_share: {("casual", "Jul", 81, "81%", 1), ("casual", "Mar", 19, "19%", 2),
                          ("member", "Dec", 1, "100%", 1)},
    # As text, 9% comes first.
    usage.hourly_share: {("09", "casual", 9, "9%", 1), ("10", "casual", 81, "81%", 2), ("08", "casual", 10, "10%", 3),
                         ("23", "member", 1, "100%", 1)},
    usage.hourly_share_by_count: {("10", "casual", 81, "81%", 1), ("08", "casual", 10, "10%", 2),
                                  ("09", "casual", 9, "9%", 3), ("23", "member", 1, "100%", 1)},
    usage.weekday_share: {("Saturday", "casual", 9, "9%", 1), ("Sunday", "casual", 81, "81%", 2),
                          ("Monday", "casual", 10, "10%", 3), ("Sunday", "member", 1, "100%", 1)},
    usage.weekday_rides: {("Monday", "casual", 10, "10%"), ("Saturday", "casual", 9, "9%"),
                          ("Sunday", "casual", 81, "80%"), ("Sunday", "member", 1, "1%")},
    usage.monthly_rides_by_bike: {("Mar", "casual", "docked_bike", 19, None), ("Jul", "casual", "docked_bike", 81, None),
                                  ("Dec", "member", "classic_bike", 1, "member")},
    usage.monthly_median_by_bike: {("casual", "Mar", "docked_bike", 10.0, None),
                                   ("casual", "Jul", "docked_bike", 30.0, None),
                                   ("member", "Dec", "classic_bike", 7.0, "member")},
    usage.hourly_median_by_bike: {("casual", "08", "docked_bike", 5.5, None), ("casual", "09", "docked_bike", 24.0, None),
                                  ("casual", "10", "docked_bike", 30.0, None),
                                  ("member", "23", "classic_bike", 7.0, "member")},
    usage.top_start_stations_by_rider: {("casual", 1, "Museum", 81), ("casual", 2, "Pier", 19), ("member", 1, "Pier", 1)},
    usage.station_usage_by_rider: {("Pier", "casual", 19, 90), ("Museum", "casual", 81, 10), ("Pier", "member", 1, 0),
                                   ("Museum", "member", 0, 1)},
}


@pytest.mark.parametrize("report", EXPECTED, ids=lambda report: report.__name__)
def test_report_has_the_rows_worked_out_by_hand(spark, folder, report):
    rows = [tuple(r) for r in report(spark, folder).collect()]
    assert len(rows) == len(EXPECTED[report])
    assert set(rows) == EXPECTED[report]


@pytest.mark.parametrize("report, march", [(usage.monthly_count_pivot, 19), (usage.monthly_median_pivot, 10.0)])
def test_pivot_has_a_column_per_month(spark, folder, report, march):
    rows = {r.member_casual: r for r in report(spark, folder).collect()}
    assert rows["casual"].rideable_type == "docked_bike" and rows["casual"].Mar == march
    assert [month for month in MONTHS if rows["casual"][month] is not None] == ["Mar", "Jul"]
    assert [month for month in MONTHS if rows["member"][month] is not None] == ["Dec"]
