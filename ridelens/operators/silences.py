"""Silences between the starts of a station, and how long they are for their hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Clock hours on working days, then on weekends.
KINDS = 48


def next_starts(starts: DataFrame) -> DataFrame:
    """Every start (``station_code``, ``started_at``) with the station's ``next_at``, null for its last.

    Starts are ordered day by day and the days by their first start, so a busy station is spread over many tasks.
    """
    day = F.to_date("started_at")
    days = starts.groupBy("station_code", day.alias("day")).agg(F.min("started_at").alias("first_at"))
    following = days.select(F.col("station_code").alias("_code"), F.col("day").alias("_day"), F.lead("first_at").over(
        Window.partitionBy("station_code").orderBy("day")).alias("_next_day"))
    within = F.lead("started_at").over(Window.partitionBy("station_code", "day").orderBy("started_at"))
    ordered = starts.withColumn("day", day).withColumn("_within", within)
    return ordered.join(following, (F.col("station_code") == F.col("_code")) & (F.col("day") == F.col("_day"))).select(
        *starts.columns, F.coalesce("_within", "_next_day").alias("next_at"))


def unlikely_silences(starts: DataFrame, least_missed: float) -> DataFrame:
    """Silences in which a station would usually have had more than ``least_missed`` starts.

    ``starts`` holds distinct pairs of ``station_code`` and ``started_at``. A
    start of any station counts as the station's share of all starts of its
    kind: the same clock hour, on working days or on weekends. Running totals
    per hour of the calendar give the starts of each kind between two moments.
    """
    weekend = F.dayofweek("started_at").isin(1, 7).cast("int")
    in_hour = Window.partitionBy("hour").orderBy("started_at")
    # An hour's starts, of which there are few distinct moments, give the places within it.
    moments = starts.groupBy("started_at").agg(F.count(F.lit(1)).alias("n")).select(
        "*", F.date_trunc("hour", "started_at").alias("hour"), (weekend * 24 + F.hour("started_at")).alias("kind"))
    moments = moments.withColumn("through", F.sum("n").over(in_hour)).withColumn("before", F.col("through") - F.col("n"))
    hours = moments.groupBy("hour", "kind").agg(F.sum("n").alias("total"))
    # One row per hour of the calendar.
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    by_kind = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("total")).otherwise(0)).over(earlier), F.lit(0))
               for k in range(KINDS)]
    clock = hours.select("hour", F.array(*by_kind).alias("earlier"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("all"))
    totals = [F.sum(F.when(F.col("kind") == k, F.col("total")).otherwise(0)) for k in range(KINDS)]
    end = hours.agg(F.array(*totals).alias("end_earlier"), F.sum("total").alias("end_all"))
    placed = moments.join(clock, "hour").select("started_at", "kind", "before", "through", "earlier", "all")

    kinds = starts.groupBy("station_code", (weekend * 24 + F.hour("started_at")).alias("kind")).agg(F.count(F.lit(1)).alias("own"))
    of_kind = kinds.withColumn("share", F.col("own") / F.sum("own").over(Window.partitionBy("kind")))
    shares = of_kind.groupBy(F.col("station_code").alias("_code")).agg(F.max("share").alias("most"), F.array(*[
        F.coalesce(F.max(F.when(F.col("kind") == k, F.col("share"))), F.lit(0.0)) for k in range(KINDS)]).alias("shares"))

    def at(moment: str) -> DataFrame:
        return placed.select(F.col("started_at").alias(f"{moment}_at"), F.struct(
            "kind", "before", "through", "earlier", "all").alias(moment))

    gaps = next_starts(starts).withColumnRenamed("started_at", "from_at").withColumnRenamed("next_at", "until_at")
    # Silences of minutes go before anything is looked up: a station has at most all starts of a silence.
    rank = placed.select(F.col("started_at"), (F.col("all") + F.col("before")).alias("before"))
    gaps = gaps.join(rank.select(F.col("started_at").alias("from_at"), F.col("before").alias("_from")), "from_at").join(
        rank.select(F.col("started_at").alias("until_at"), F.col("before").alias("_until")), "until_at", "left")
    gaps = gaps.join(shares, F.col("station_code") == F.col("_code")).crossJoin(F.broadcast(end))
    gaps = gaps.where((F.coalesce("_until", "end_all") - F.col("_from")) * F.col("most") > least_missed)
    known = gaps.join(at("from"), "from_at").join(at("until"), "until_at", "left")
    until = F.coalesce("until.earlier", "end_earlier")
    whole = F.aggregate(F.zip_with("shares", F.zip_with(until, "from.earlier", lambda a, b: a - b), lambda s, n: s * n),
                        F.lit(0.0), lambda total, x: total + x)

    def part(moment: str, count: str):
        return F.coalesce(F.get("shares", F.col(f"{moment}.kind")) * F.col(f"{moment}.{count}"), F.lit(0.0))

    missed = whole + part("until", "before") - part("from", "through")
    return known.select("station_code", F.col("from_at").alias("silent_from"), F.col("until_at").alias("silent_until"),
                        missed.alias("missed_starts")).where(F.col("missed_starts") > least_missed)


def quiet_periods(days: DataFrame, hours: int = 24) -> DataFrame:
    """Periods of more than ``hours`` (at least a day) without a start of a station.

    ``days`` holds the first and last start (``first_at``, ``last_at``) per
    ``station_code`` and ``day``. A longer silence than a day always runs from a day's
    last start to another day's first, so these tell all. ``resumed_at`` is
    null while a station is still quiet at the latest start of all.
    """
    limit = F.expr(f"INTERVAL {hours} HOURS")
    order = Window.partitionBy("station_code").orderBy("day")
    latest = days.agg(F.max("last_at").alias("latest"))
    ends = days.withColumn("resumed_at", F.lead("first_at").over(order)).crossJoin(F.broadcast(latest))
    return ends.where(F.coalesce("resumed_at", "latest") > F.col("last_at") + limit).select(
        "station_code", F.col("last_at").alias("quiet_since"), "resumed_at")
