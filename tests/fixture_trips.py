"""Hand-built trip files and stations covering every cleaning branch.

All names, ids and points are made up for the tests.
"""

import csv
import io

STATIONS = [
    ("1", "Alder", 41.875, -87.625),
    ("2", "Birch", 41.9375, -87.65625),
    ("3", "Cedar North", 41.75, -87.5),
    ("4", "Cedar South", 41.75, -87.5),
    ("5", "Unused", 42.0, -87.75),
]

STATIONS_CSV = """ID,Station Name,Latitude,Longitude
1,Alder,41.875,-87.625
2,Birch,41.9375,-87.65625
3,Cedar North,41.75,-87.5
4,Cedar South,41.75,-87.5
5,Unused,42.0,-87.75
"""

TRIPS_CSV = """ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,end_station_name,end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual
t01,classic_bike,2021-01-02 08:00:00,2021-01-02 08:10:20,Alder,1,Birch,2,41.875,-87.625,41.9375,-87.65625,member
t02,classic_bike,2021-01-03 09:00:00,2021-01-03 09:00:00,Alder,1,Birch,2,41.875,-87.625,41.9375,-87.65625,member
t03,classic_bike,2021-11-07 01:55:00,2021-11-07 01:05:00,Alder,1,Birch,2,41.875,-87.625,41.9375,-87.65625,casual
t04,electric_bike,2021-06-01 17:00:00,2021-06-01 17:12:00,,,Birch,2,41.9,-87.6,41.9375,-87.65625,casual
t05,electric_bike,2021-06-02 17:00:00,2021-06-02 17:09:00,Alder,1,NA,NA,41.875,-87.625,41.9,-87.6,member
t06,electric_bike,2021-06-03 17:00:00,2021-06-03 17:20:00,,,,,41.9,-87.6,41.8,-87.7,casual
t07,electric_bike,2021-01-03 07:00:00,2021-01-03 07:05:00,,1,Birch,2,41.875,-87.625,41.9375,-87.65625,member
t08,electric_bike,2021-07-05 07:00:00,2021-07-05 07:06:00,,9,Birch,2,41.9,-87.6,41.9375,-87.65625,member
t09,classic_bike,2021-08-07 12:00:00,2021-08-07 12:30:00,Alder,1,,,41.875,-87.625,41.9,-87.6,casual
t10,classic_bike,2021-08-08 12:00:00,2021-08-09 13:00:00,Alder,1,,,41.875,-87.625,,,casual
t11,docked_bike,2021-08-09 12:00:00,2021-08-10 13:00:00,Alder,1,,,41.875,-87.625,NA,NA,casual
t12,docked_bike,2021-12-31 23:30:00,2022-01-03 00:30:00,Birch,2,Birch,2,41.9375,-87.65625,41.9375,-87.65625,casual
t13,classic_bike,2021-09-01 10:00:00,2021-09-01 10:00:01,Cedar North,3,Alder,1,41.75,-87.5,41.875,-87.625,member
t14,classic_bike,2021-03-14 02:30:00,2021-03-14 03:10:00,Alder,1,Birch,2,41.875,-87.625,41.9375,-87.65625,member
t15,classic_bike,2021-10-04 06:00:00,2021-10-04 06:15:00,Alder,1,Birch,2,,,41.9375,-87.65625,member
,classic_bike,2021-10-05 06:00:00,2021-10-05 06:15:00,Alder,1,Birch,2,41.875,-87.625,41.9375,-87.65625,member
"""

# The second file lists the columns in another order, as some delivered files do.
SECOND_ORDER = [
    "ride_id", "started_at", "ended_at", "rideable_type", "member_casual", "start_station_id",
    "start_station_name", "end_station_id", "end_station_name", "start_lat", "start_lng", "end_lat", "end_lng",
]


def trip_file_lines():
    """(file_name, line_no, line) rows: two trip files with different column orders and a station file."""
    rows = list(csv.DictReader(io.StringIO(TRIPS_CSV)))
    header = list(rows[0].keys())
    out = []

    def emit(name, cols, part):
        buf = io.StringIO()
        w = csv.writer(buf, lineterminator="\n")
        w.writerow(cols)
        for r in part:
            w.writerow([r[c] for c in cols])
        for i, line in enumerate(buf.getvalue().splitlines(), start=1):
            out.append((name, i, line))

    emit("202101-tripdata.csv", header, rows[:8])
    emit("202102-tripdata.csv", SECOND_ORDER, rows[8:])
    for i, line in enumerate(STATIONS_CSV.splitlines(), start=1):
        out.append(("Stations.csv", i, line))
    return out


# Expected cleaned rows: ride_id, start name, end name, end id, week, weekday, hour, used_time.
EXPECTED_CLEAN = [
    ("t01", "Alder", "Birch", "2", "00", "Saturday", "08", 10.33),
    ("t05", "Alder", "E_station", "E01", "22", "Wednesday", "17", 9.0),
    ("t07", "Alder", "Birch", "2", "01", "Sunday", "07", 5.0),
    ("t09", "Alder", "E_station", "E01", "31", "Saturday", "12", 30.0),
    ("t12", "Birch", "Birch", "2", "52", "Friday", "23", 2940.0),
    ("t13", "Cedar North", "Alder", "1", "35", "Wednesday", "10", 0.02),
    ("t13", "Cedar North", "Alder", "1", "35", "Wednesday", "10", 0.02),
    ("t14", "Alder", "Birch", "2", "11", "Sunday", "02", 40.0),
    ("t15", "Alder", "Birch", "2", "40", "Monday", "06", 15.0),
]
