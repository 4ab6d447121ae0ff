"""Column names, schemas and fixed values shared by the trip operators."""

from pyspark.sql import types as T

# The 13 trip columns of a monthly trip file, plus the file each row came from.
TRIP_FILE_COLUMNS = [
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
]
TRIP_COLUMNS = TRIP_FILE_COLUMNS + ["src_file"]

# Columns that enrich_trips appends, in order.
DERIVED_COLUMNS = ["year", "month", "week", "weekday", "hour", "hour_end", "used_time", "distance"]
ENRICHED_COLUMNS = TRIP_COLUMNS + DERIVED_COLUMNS

TIMESTAMP_COLUMNS = ["started_at", "ended_at"]
COORDINATE_COLUMNS = ["start_lat", "start_lng", "end_lat", "end_lng"]

TRIP_SCHEMA = T.StructType(
    [
        T.StructField(c, T.TimestampNTZType() if c in TIMESTAMP_COLUMNS
                      else T.DoubleType() if c in COORDINATE_COLUMNS
                      else T.StringType(), True)
        for c in TRIP_COLUMNS
    ]
)

# Month abbreviations and weekday names in calendar order (English).
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# Spark's dayofweek numbers days 1 = Sunday .. 7 = Saturday.
WEEKDAYS_FROM_SUNDAY = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Bike and rider values used by the segment reports.
ELECTRIC = "electric_bike"
CLASSIC = "classic_bike"
DOCKED = "docked_bike"
MEMBER = "member"
CASUAL = "casual"

# Placeholder station name and code given to trips without a station.
UNKNOWN_STATION_NAME = "E_station"
UNKNOWN_STATION_ID = "E01"

# Mean earth radius used for great-circle distances, in metres.
EARTH_RADIUS_M = 6378137.0

# Raw trip files are selected when their name contains a match of this pattern.
TRIP_FILE_PATTERN = "data.*csv"
