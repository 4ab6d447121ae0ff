"""Reports on single stations: bikes to carry overnight, silences, changes and patterns of demand, and doubtful names."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.columns import CASUAL, EARTH_RADIUS_M
from ridelens.operators.breaks import level_periods
from ridelens.operators.dedupe import current_rides
from ridelens.operators.misspellings import close_spellings
from ridelens.operators.silences import unlikely_silences
from ridelens.operators.transport import cheapest_transport
from ridelens.operators.weekly_patterns import HOURS, first_shares, fit_profiles, hourly_grid, of_first
from ridelens.plans import pipeline
from ridelens.plans.station_codes import located_codes, plain_name
from ridelens.session import write_table
from ridelens.sources.tables import read_station_directory

# The chance by which a silence is called unlikely.
CHANCE = 0.01


def _metres(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Great-circle distances between all points of ``a`` and of ``b``, given as latitudes and longitudes."""
    (lat_a, lng_a), (lat_b, lng_b) = (np.radians(a)[:, :, None], np.radians(b)[:, None, :])
    h = np.sin((lat_b - lat_a) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin((lng_b - lng_a) / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(h, 1)))


def _moves(table: pa.Table) -> pa.Table:
    """The cheapest moves of one night, between stations with too many and too few bikes."""
    table = table.sort_by("station_code")
    surplus, codes = table["surplus"].to_numpy(), table["station_code"].to_numpy()
    points = np.stack([table["latitude"].to_numpy(), table["longitude"].to_numpy()])
    full, short = np.flatnonzero(surplus > 0), np.flatnonzero(surplus < 0)
    metres = _metres(points[:, full], points[:, short])
    bikes = cheapest_transport(surplus[full], -surplus[short], metres)
    giver, taker = np.nonzero(bikes)
    return pa.table({
        "night": pa.repeat(table["night"][0], len(giver)), "from_station_code": pa.array(codes[full][giver], pa.string()),
        "to_station_code": pa.array(codes[short][taker], pa.string()), "bikes": bikes[giver, taker],
        "distance_m": metres[giver, taker]})


def overnight_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes to carry between stations each night, so that the day's drift is undone over the least distance.

    A night is solved in one task; it holds one row per station, however many rides there are.
    """
    trips = pipeline.trips(spark, data_dir)
    codes = located_codes(spark, trips).where("latitude IS NOT NULL AND longitude IS NOT NULL").select(
        "station_code", "latitude", "longitude")
    rides = current_rides(trips, ["started_at", "start_station_id", "end_station_id"]).where("ended_at > started_at")
    # Only rides between stations with a point count, so every night's surpluses and shortages match.
    routes = rides.groupBy(F.to_date("ended_at").alias("night"), "start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("rides"))
    for end in ("start_station_id", "end_station_id"):
        routes = routes.join(codes.select(F.col("station_code").alias(end)), end, "left_semi")
    ends = F.array(F.struct(F.col("end_station_id").alias("station_code"), F.col("rides").alias("change")),
                   F.struct(F.col("start_station_id").alias("station_code"), (-F.col("rides")).alias("change")))
    drift = routes.select("night", F.inline(ends)).groupBy("night", "station_code").agg(F.sum("change").alias("surplus"))
    # Nights are few bytes and much work. A stated number of parts keeps Spark from putting them all into one task.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    nights = drift.where("surplus != 0").join(codes, "station_code").repartition(parts, "night")
    return nights.groupBy("night").applyInArrow(
        _moves, "night date, from_station_code string, to_station_code string, bikes bigint, distance_m double")


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences of a station that are too long to be chance at those hours, as signs of outages."""
    starts = pipeline.trips(spark, data_dir).where(F.col("start_station_id").isNotNull() & F.col("started_at").isNotNull())
    starts = write_table(starts.select(F.col("start_station_id").alias("station_code"), "started_at").distinct(),
                         spark, "station_starts")
    beyond = math.log(max(starts.count(), 1) / CHANCE)
    return unlikely_silences(starts, math.log(1 / CHANCE)).withColumn("beyond_chance", F.col("missed_starts") > beyond)


def station_demand_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of at least four weeks in which a station's share of all rides kept one level."""
    sunday = F.date_sub(F.to_date("started_at"), F.dayofweek("started_at") - 1)
    counts = write_table(pipeline.cleaned(spark, data_dir).groupBy("start_station_name", sunday.alias("week")).agg(
        F.count(F.lit(1)).alias("trips")), spark, "station_weeks")
    # One row per week of the calendar.
    totals = counts.groupBy("week").agg(F.sum("trips").alias("all")).orderBy("week").collect()
    weeks, rides = np.array([r.week for r in totals], "datetime64[D]"), np.array([r["all"] for r in totals])

    def periods(table: pa.Table) -> pa.Table:
        trips = np.zeros(len(weeks), np.int64)
        trips[np.searchsorted(weeks, table["week"].to_numpy().astype("datetime64[D]"))] = table["trips"].to_numpy()
        shares = trips / rides
        found = level_periods(shares)
        return pa.table({
            "start_station_name": pa.repeat(table["start_station_name"][0], len(found)),
            "first_week": weeks[[a for a, _ in found]], "last_week": weeks[[b - 1 for _, b in found]],
            "trips": [int(trips[a:b].sum()) for a, b in found], "mean_share": [float(shares[a:b].mean()) for a, b in found]})

    return counts.groupBy("start_station_name").applyInArrow(
        periods, "start_station_name string, first_week date, last_week date, trips bigint, mean_share double")


def station_usage_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start station, the share of its rides that follow the commuting pattern of the week, and whose rides these are.

    The two patterns are learnt from all stations; the one that starts from working days is
    called commuting, the one that starts from weekends leisure. ``casual_commuting_rides`` is the expected number of
    casual riders' rides in the commuting pattern, the ones a membership would suit.
    """
    hour = (F.weekday("started_at") * 24 + F.hour("started_at")).alias("hour")
    hourly = pipeline.cleaned(spark, data_dir).groupBy("start_station_name", hour).agg(
        F.count(F.lit(1)).alias("rides"), F.count_if(F.col("member_casual") == CASUAL).alias("casual"))
    # At most 168 hours per station.
    listed = F.collect_list(F.struct("hour", "rides", "casual"))
    places = write_table(hourly.groupBy("start_station_name").agg(listed.alias("week")).select(
        "start_station_name", F.col("week.hour").alias("hours"), F.col("week.rides").alias("counts"),
        F.col("week.casual").alias("casual")), spark, "station_hours")
    weekend = np.arange(HOURS) >= 5 * 24
    profiles, _ = fit_profiles(places, np.stack([np.where(weekend, 1.0, 4.0), np.where(weekend, 4.0, 1.0)]))

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rides, casual = (hourly_grid(batch["hours"], batch[c]) for c in ("counts", "casual"))
            commuting = first_shares(rides, profiles)
            yield pa.RecordBatch.from_pydict({
                "start_station_name": batch["start_station_name"], "rides": rides.sum(axis=1).astype(np.int64),
                "commuting_share": commuting, "leisure_share": 1 - commuting,
                "casual_rides": casual.sum(axis=1).astype(np.int64),
                "casual_commuting_rides": (casual * of_first(commuting, profiles)).sum(axis=1)})

    return places.mapInArrow(shares, "start_station_name string, rides bigint, commuting_share double, leisure_share double, "
                                     "casual_rides bigint, casual_commuting_rides double")


def similar_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of station names at most two edits apart, which may be one station spelt in two ways."""
    ends = F.array(*[F.struct(F.col(f"{end}_station_name").alias("name"), F.col(f"{end}_station_id").alias("code"))
                     for end in ("start", "end")])
    uses = pipeline.trips(spark, data_dir).select(F.inline(ends)).where("name IS NOT NULL")
    uses = write_table(uses.groupBy("name", "code").agg(F.count(F.lit(1)).alias("uses")), spark, "station_name_uses")
    listed = read_station_directory(spark, data_dir).select(F.col("station_name").alias("name"), F.lit(0).alias("uses"))
    names = uses.select("name", "uses").unionByName(listed).where("name IS NOT NULL").groupBy("name").agg(
        F.sum("uses").alias("uses")).withColumn("spelling", plain_name("name"))
    names = write_table(names, spark, "station_names")

    close = close_spellings(names, "spelling", 2)
    same = names.select(F.col("spelling").alias("a"), F.col("spelling").alias("b"), F.lit(0).alias("edits")).distinct()
    both = close.unionByName(close.select(F.col("b").alias("a"), F.col("a").alias("b"), "edits")).unionByName(same)
    one, other = [names.select(F.col("name").alias(f"name_{x}"), F.col("uses").alias(f"uses_{x}"),
                               F.col("spelling").alias(f"spelling_{x}")) for x in "ab"]
    pairs = both.join(one, F.col("a") == F.col("spelling_a")).join(other, F.col("b") == F.col("spelling_b")).where(
        "name_a < name_b")
    codes = uses.where("code IS NOT NULL").select("name", "code")
    common = pairs.select(F.col("name_a").alias("first"), F.col("name_b").alias("second")).join(
        codes.select(F.col("name").alias("first"), "code"), "first").join(
        codes.select(F.col("name").alias("second"), "code"), ["second", "code"], "left_semi").select("first", "second").distinct()
    return pairs.join(common, (F.col("name_a") == F.col("first")) & (F.col("name_b") == F.col("second")), "left").select(
        "name_a", "name_b", "edits", "uses_a", "uses_b", F.col("first").isNotNull().alias("shared_code"))
