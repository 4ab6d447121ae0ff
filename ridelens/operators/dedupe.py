"""Exact de-duplication and latest-delivery merges of trip records."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelens.columns import TRIP_COLUMNS, TRIP_SCHEMA
from ridelens.session import list_names, path_exists


def drop_exact_repeats(trips: DataFrame) -> DataFrame:
    """One row per distinct row; null compares equal to null, text compares exactly."""
    return trips.dropDuplicates()


def file_month() -> Column:
    """The YYYYMM prefix of a trip file's name, which orders the deliveries."""
    return F.substring("src_file", 1, 6)


def delivery_rank() -> Column:
    """The order in which deliveries of one ride supersede each other.

    A later file (by its YYYYMM name prefix) wins; within a file the later
    ``ended_at`` wins; remaining columns break ties so the choice never
    depends on input order.
    """
    rest = [c for c in TRIP_COLUMNS if c not in ("ride_id", "ended_at")]
    return F.struct(file_month().alias("_file_month"), F.col("ended_at"), *[F.col(c) for c in rest])


def latest_per_ride(trips: DataFrame) -> DataFrame:
    """One row per non-null ride id: its latest delivery.

    ``max_by`` keeps one running winner per ride in each task before the
    shuffle, so repeated deliveries are reduced map-side. The rule is
    associative and idempotent: merging all at once, file by file in any
    order, or twice gives the same rows.
    """
    rows = trips.where(F.col("ride_id").isNotNull())
    best = rows.groupBy("ride_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in TRIP_COLUMNS]), delivery_rank()).alias("_row")
    )
    return best.select("_row.*")


def current_rides(trips: DataFrame, ties: list[str]) -> DataFrame:
    """One row per non-null ride id: the latest delivery, as in ``latest_per_ride``, with a stated choice among ties.

    Rows that tie in file month and ``ended_at`` are ordered by ``ties``, nulls last, and the first is kept.
    """
    latest = Window.partitionBy("ride_id").orderBy(
        file_month().desc(), F.col("ended_at").desc(), *[F.col(c).asc_nulls_last() for c in ties])
    rows = trips.where(F.col("ride_id").isNotNull()).withColumn("_rank", F.row_number().over(latest))
    return rows.where("_rank = 1").drop("_rank")


# Kinds of parts of a merged table: the rows of one merge, or all rides so far.
CHANGES, ALL_RIDES = "changes", "all"


def _current_parts(spark: SparkSession, target: str) -> list[str]:
    """The finished parts that make up a merged table, from the last one with all rides."""
    parts = [name for name in list_names(spark, target)
             if name.startswith("part-") and path_exists(spark, posixpath.join(target, name, "_SUCCESS"))]
    whole = [i for i, name in enumerate(parts) if name.endswith(ALL_RIDES)]
    return parts[whole[-1]:] if whole else parts


def merged_rides(spark: SparkSession, target: str) -> DataFrame:
    """The one-row-per-ride table that merges into ``target`` have made; empty before the first."""
    parts = _current_parts(spark, target)
    if not parts:
        return spark.createDataFrame([], TRIP_SCHEMA)
    rows = spark.read.schema(TRIP_SCHEMA).parquet(*[posixpath.join(target, name) for name in parts])
    return rows if len(parts) == 1 else latest_per_ride(rows)


def merge_latest_into(spark: SparkSession, updates: DataFrame, target: str, max_parts: int = 20) -> DataFrame:
    """Merge ``updates`` into the one-row-per-ride table at ``target`` and return the table.

    A merge writes only its own rows, reduced to one per ride, as a new part;
    readers pick each ride's latest row over all parts. Once ``max_parts`` have
    gathered, the merge writes all rides as one part, from which later reads start.
    A part counts only when Spark has finished it (its ``_SUCCESS`` marker), so a
    merge stopped half-way changes nothing and can be run again, and the same
    updates merged twice leave the same table. Parts are added, never overwritten.
    """
    rows = latest_per_ride(updates.select(*TRIP_COLUMNS))
    kind = CHANGES
    if len(_current_parts(spark, target)) >= max_parts:
        rows, kind = latest_per_ride(merged_rides(spark, target).unionByName(rows)), ALL_RIDES
    taken = [int(name.split("-")[1]) for name in list_names(spark, target) if name.startswith("part-")]
    rows.write.parquet(posixpath.join(target, f"part-{max(taken, default=0) + 1:09d}-{kind}"))
    return merged_rides(spark, target)
