"""Rides that leave and arrive together, found without forming pairs.

Rides of one route are laid out on a grid of start and end times. Two rides in
one cell are close enough in both, so counts per cell settle most rides, and all
of them where rides are dense. Only a ride whose cell holds no companion looks
at the cells around it, and stops at the first one found there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions import wall_clock_micros


def rides_with_companions(rides: DataFrame, routes: list[str], kind: str, seconds: int, keep: list[str]) -> DataFrame:
    """Counts of rides that have a companion of each ``kind``.

    Companions are two different rides with equal, non-null ``routes`` columns whose
    ``started_at`` and ``ended_at`` both lie at most ``seconds`` apart. Returns
    rows of ``kind``, the columns ``keep`` (which must follow from
    ``started_at``), ``companion`` and ``rides``: the rides that have a
    companion of that kind, or all rides where ``companion`` is null.
    """
    width = F.lit(seconds * 1_000_000)
    moments = rides.groupBy(*routes, F.col(kind).alias("kind"), "started_at", "ended_at", *keep).agg(
        F.count(F.lit(1)).alias("rides")).withColumns(
        {"start": wall_clock_micros("started_at"), "end": wall_clock_micros("ended_at")}).withColumns(
        {"start_cell": F.floor(F.col("start") / width), "end_cell": F.floor(F.col("end") / width)})
    cell = Window.partitionBy(*routes, "start_cell", "end_cell")
    kinds = [r.kind for r in rides.select(F.col(kind).alias("kind")).distinct().collect()]

    def others(name: str) -> Column:
        in_cell = F.sum(F.when(F.col("kind") == name, F.col("rides")).otherwise(0)).over(cell)
        return in_cell - F.when(F.col("kind") == name, 1).otherwise(0)

    counted = moments.select("*", F.array(*[F.struct(F.lit(k).alias("companion"), (others(k) > 0).alias("found"))
                                            for k in kinds]).alias("near"))
    every = counted.select("*", F.inline("near")).drop("near")
    here = every.where("found").select("kind", *keep, "companion", "rides")

    # Starts of a companion lie in this ride's column of cells or in the one beside it.
    seekers = every.where("NOT found").select(
        *[F.col(r).alias(f"_{r}") for r in routes], "kind", *keep, "companion", "rides",
        F.col("start").alias("_start"), F.col("end").alias("_end"), F.col("start_cell").alias("_start_cell"),
        F.col("end_cell").alias("_end_cell"),
        F.explode(F.array(*[F.col("start_cell") + d for d in (-1, 0, 1)])).alias("_column"))
    points = moments.select(*routes, F.col("kind").alias("_kind"), "start", "end", "start_cell", "end_cell")
    beside = (F.col("_column") == F.col("start_cell")) & (F.col("companion") == F.col("_kind"))
    for route in routes:
        beside = beside & (F.col(f"_{route}") == F.col(route))
    # Its own cell is settled and holds only the ride itself.
    elsewhere = (F.col("_start_cell") != F.col("start_cell")) | (F.col("_end_cell") != F.col("end_cell"))
    close = (F.abs(F.col("_start") - F.col("start")) <= width) & (F.abs(F.col("_end") - F.col("end")) <= width)
    found = seekers.join(points, beside & elsewhere & close, "left_semi")
    around = found.groupBy(*[f"_{r}" for r in routes], "kind", *keep, "companion", "_start", "_end").agg(
        F.first("rides").alias("rides")).select("kind", *keep, "companion", "rides")
    total = moments.select("kind", *keep, F.lit(None).cast("string").alias("companion"), "rides")
    return total.unionByName(here).unionByName(around).groupBy("kind", *keep, "companion").agg(F.sum("rides").alias("rides"))
