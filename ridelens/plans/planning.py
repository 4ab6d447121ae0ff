"""Reports for fleet rebalancing, pricing and the membership campaign.

All of them read the cleaned trips and reduce them with grouped aggregations
whose keys are bounded by the station list and the calendar, so each task
combines its rows before the shuffle and a station holding a large part of
the trips still sends at most one row per key and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.columns import CASUAL, UNKNOWN_STATION_NAME
from ridelens.operators.dedupe import latest_per_ride
from ridelens.operators.enrich import enrich_trips, positive_duration
from ridelens.operators.shares import share_table
from ridelens.plans import pipeline
from ridelens.plans.pipeline import cleaned
from ridelens.sources.tables import read_station_directory

RIDER = "member_casual"
START = "start_station_name"
END = "end_station_name"

# Weekend day names as the enriched trips write them.
WEEKEND_DAYS = ["Saturday", "Sunday"]

# Ride-length bands in minutes: upper bound (exclusive) and label, in order;
# the last band is open-ended.
LENGTH_BANDS = [(10.0, "under 10"), (30.0, "10-30"), (60.0, "30-60"), (None, "over 60")]

# Station lists up to this many names are broadcast to the dock-pressure join.
MAX_BROADCAST_STATION_NAMES = 1_000_000

# Start hours counted as commute hours: the morning and evening peaks.
COMMUTE_HOURS = ["06", "07", "08", "09", "16", "17", "18", "19"]


def _rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ride, its latest delivery, if its duration is positive.

    Bikes are counted from these, not from the cleaned trips: cleaning drops
    rides that lack a start station even when they end at one, and repeats
    trips that were delivered twice.
    """
    return positive_duration(enrich_trips(latest_per_ride(pipeline.trips(spark, data_dir))))


def _stops(trips: DataFrame, keep: list[str]) -> DataFrame:
    """Each trip leaves its start station in its start hour and arrives at its end station in its end hour.

    Either stop counts if its own station is known.
    """
    stops = F.array(
        F.struct(F.col(START).alias("station_name"), F.to_date("started_at").alias("date"),
                 F.col("hour").alias("hour"), F.lit(1).alias("leaving"), F.lit(0).alias("arriving")),
        F.struct(F.col(END).alias("station_name"), F.to_date("ended_at").alias("date"),
                 F.col("hour_end").alias("hour"), F.lit(0).alias("leaving"), F.lit(1).alias("arriving")),
    )
    return trips.select(*keep, F.inline(stops)).where(F.col("station_name").isNotNull())


def station_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes arriving minus bikes leaving per station, day, hour and rider type.

    Every ride counts once. It leaves its start station in its start hour and
    arrives at its end station in its end hour, as far as they are known. A positive ``net_flow`` is a
    station-hour that fills up, a negative one a station-hour that empties.
    Each trip becomes two stops, added up by one aggregation.
    """
    flows = _stops(_rides(spark, data_dir), [RIDER]).groupBy("station_name", "date", "hour", RIDER).agg(
        F.sum("leaving").cast("bigint").alias("departures"),
        F.sum("arriving").cast("bigint").alias("arrivals"),
    )
    return flows.select(
        "station_name", "date", "hour", RIDER, "departures", "arrivals",
        (F.col("arrivals") - F.col("departures")).alias("net_flow"),
    )


def _length_band(minutes: F.Column) -> tuple[F.Column, F.Column]:
    order, label = None, None
    for i, (upper, name) in reversed(list(enumerate(LENGTH_BANDS, start=1))):
        if upper is None:
            order, label = F.lit(i), F.lit(name)
        else:
            order = F.when(minutes < F.lit(upper), F.lit(i)).otherwise(order)
            label = F.when(minutes < F.lit(upper), F.lit(name)).otherwise(label)
    return order, label


def ride_length_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per year, month and rider type in ride-length bands, with each band's share.

    Bands are under 10, 10-30, 30-60 and over 60 minutes (lower bound
    inclusive). The share is of the rider type's trips in that month.
    """
    order, label = _length_band(F.col("used_time"))
    df = cleaned(spark, data_dir).select("year", "month", RIDER, order.alias("band_order"), label.alias("band"))
    t = share_table(df, ["year", "month", RIDER, "band_order", "band"], scope=["year", "month", RIDER])
    return t.select("year", "month", RIDER, F.col("band_order").cast("int"), "band", "count", "share", "percent")


def casual_weekend_routes(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` routes casual riders take most on weekends, against their weekday use.

    Per route: casual trips on weekends and on weekdays, each divided by the
    number of weekend or weekday dates on which any cleaned trip started, and
    ``weekend_lift``, the weekend rate over the weekday rate (null when the
    route has no weekday trips). Routes rank by weekend trips, then by
    names. The ranking keeps only the top rows of each task before merging
    them, so no task sees all routes.
    """
    trips = cleaned(spark, data_dir)
    weekend = F.col("weekday").isin(*WEEKEND_DAYS)
    routes = (
        trips.where((F.col(RIDER) == CASUAL) & (F.col(END) != UNKNOWN_STATION_NAME))
        .groupBy(START, END)
        .agg(F.count(F.when(weekend, F.lit(1))).alias("weekend_rides"),
             F.count(F.when(~weekend, F.lit(1))).alias("weekday_rides"))
        .where(F.col("weekend_rides") > 0)
    )
    days = (
        trips.select(F.to_date("started_at").alias("date"), weekend.alias("is_weekend")).distinct()
        .groupBy()
        .agg(F.count(F.when(F.col("is_weekend"), F.lit(1))).alias("weekend_days"),
             F.count(F.when(~F.col("is_weekend"), F.lit(1))).alias("weekday_days"))
    )
    best = routes.orderBy(F.desc("weekend_rides"), F.asc(START), F.asc(END)).limit(top)
    rated = best.crossJoin(F.broadcast(days)).select(
        START, END, "weekend_rides", "weekday_rides",
        (F.col("weekend_rides") / F.col("weekend_days")).alias("weekend_per_day"),
        (F.col("weekday_rides") / F.col("weekday_days")).alias("weekday_per_day"),
    )
    rated = rated.withColumn(
        "weekend_lift",
        F.when(F.col("weekday_rides") > 0, F.col("weekend_per_day") / F.col("weekday_per_day")),
    )
    w = Window.orderBy(F.desc("weekend_rides"), F.asc(START), F.asc(END))
    return rated.select(F.row_number().over(w).cast("int").alias("position"), *[c for c in rated.columns])


def member_conversion_candidates(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Start stations where casual riders repeat commute-like routes, the campaign's targets.

    A commute-like trip is a casual trip on Monday to Friday that starts in
    a peak hour (6-9 or 16-19) and ends at another station (not outside any
    station, where the cleaned trips write a placeholder). A route repeats
    when such trips run on it on at least ``min_days`` distinct dates. Per
    start station: the repeating routes, their commute trips, and the route
    with the most trips (ties to the more days, then the first end station
    name) with its trips and dates.
    """
    commutes = cleaned(spark, data_dir).where(
        (F.col(RIDER) == CASUAL)
        & ~F.col("weekday").isin(*WEEKEND_DAYS)
        & F.col("hour").isin(*COMMUTE_HOURS)
        & (F.col(START) != F.col(END))
        & (F.col(END) != UNKNOWN_STATION_NAME)
    )
    # One aggregation with a distinct count: each task first reduces its rows
    # to distinct (route, date) pairs with their trips; those pairs shuffle by
    # route and date, then by route, so a hot route never sends raw trips.
    routes = (
        commutes.groupBy(START, END)
        .agg(F.count_distinct(F.to_date("started_at")).alias("days"), F.count(F.lit(1)).alias("trips"))
        .where(F.col("days") >= min_days)
    )
    # The route that orders first: most trips, then most days, then end name.
    first = F.struct((-F.col("trips")).alias("t"), (-F.col("days")).alias("d"), F.col(END).alias("e"))
    top = F.min_by(F.struct(F.col(END), F.col("trips"), F.col("days")), first)
    per_station = routes.groupBy(START).agg(
        F.count(F.lit(1)).alias("repeated_routes"),
        F.sum("trips").cast("bigint").alias("commute_trips"),
        top.alias("top"),
    )
    return per_station.select(
        START, "repeated_routes", "commute_trips",
        F.col("top")[END].alias("top_end_station_name"),
        F.col("top.trips").cast("bigint").alias("top_route_trips"),
        F.col("top.days").cast("bigint").alias("top_route_days"),
    )


def _same_name(column: str) -> F.Column:
    """A station name as both the trips and the station list spell it."""
    return F.lower(F.trim(F.col(column)))


def station_dock_pressure(spark: SparkSession, data_dir: str,
                          max_broadcast_names: int = MAX_BROADCAST_STATION_NAMES) -> DataFrame:
    """Per station, day and hour: the bikes gained since midnight against the docks in service.

    ``running_net`` adds up arrivals minus departures (all riders) over the
    day's hours so far, taking the station as balanced at midnight, when
    rebalancing crews reset it. Docks come from the station list by name
    (case and outer spaces aside);
    where several listed stations share a name their docks in service are
    added, since trips under that name cannot be told apart. ``pressure``
    is ``running_net`` over those docks, and ``flag`` is ``overflow`` when
    the gain reaches the docks, ``empty`` when the loss does. Stations
    missing from the list, or with no docks in service, keep null docks,
    pressure and flag.

    The running sum is a window over one station's day (at most 24 rows);
    the docks per name are a small table joined by broadcast after a
    row-count check, so the hourly flows never shuffle for the join.
    """
    hourly = _stops(_rides(spark, data_dir), []).groupBy("station_name", "date", "hour").agg(
        F.sum("leaving").cast("bigint").alias("departures"),
        F.sum("arriving").cast("bigint").alias("arrivals"),
    )
    day = Window.partitionBy("station_name", "date").orderBy("hour").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = hourly.select(
        "*", (F.col("arrivals") - F.col("departures")).alias("net_flow"),
        F.sum(F.col("arrivals") - F.col("departures")).over(day).cast("bigint").alias("running_net"),
    )
    docks = read_station_directory(spark, data_dir).groupBy(_same_name("station_name").alias("_dock_name")).agg(
        F.sum("docks_in_service").cast("bigint").alias("docks_in_service"))
    if docks.count() <= max_broadcast_names:
        docks = F.broadcast(docks)
    joined = running.join(docks, _same_name("station_name") == F.col("_dock_name"), "left")
    has_docks = F.col("docks_in_service") > 0
    pressure = F.when(has_docks, F.col("running_net") / F.col("docks_in_service"))
    flag = (F.when(has_docks & (F.col("running_net") >= F.col("docks_in_service")), F.lit("overflow"))
            .when(has_docks & (-F.col("running_net") >= F.col("docks_in_service")), F.lit("empty")))
    return joined.select(
        "station_name", "date", "hour", "departures", "arrivals", "net_flow", "running_net",
        "docks_in_service", pressure.alias("pressure"), flag.alias("flag"),
    )
