"""Streaming jobs over the trip records of a data folder.

Each job reads ``trip_records`` as a file stream, runs until every
available file is processed, and returns the table it maintains. State
and output live under the session's checkpoint folder, keyed by the input
folder, so running a job again resumes from its saved progress.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators.cleaning import clean_trips as clean
from ridelens.operators.dedupe import merged_rides
from ridelens.operators.enrich import enrich_trips
from ridelens.plans import pipeline
from ridelens.session import is_folder, table_location
from ridelens.streaming import streams

TRIP_FILE = "trip_records.parquet"


def _locations(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    base = table_location(spark, name, data_dir)
    return posixpath.join(base, "data"), posixpath.join(base, "_checkpoint")


def _source(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The trip records as a stream, whether they are one file or a folder of part files.

    A file stream watches a folder: the table's own, or the one around its only file.
    """
    table = posixpath.join(data_dir, TRIP_FILE)
    folder, names = (table, "*.parquet") if is_folder(spark, table) else (data_dir, TRIP_FILE)
    return streams.trip_stream(spark, folder, names, max_files_per_trigger)


def stream_clean_trips_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the trip stream into the appended cleaned-trips table and return the table."""
    target, checkpoint = _locations(spark, "stream_clean_trips", data_dir)
    streams.clean_trips_append(_source(spark, data_dir), pipeline.stations(spark, data_dir), target,
                               checkpoint).awaitTermination()
    return spark.read.parquet(target)


def stream_hourly_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of cleaned trips per start hour and rider type."""
    target, checkpoint = _locations(spark, "stream_hourly_rides", data_dir)
    cleaned = clean(enrich_trips(_source(spark, data_dir)), pipeline.stations(spark, data_dir))
    rows = cleaned.select(streams.hour_start("started_at").alias("window_start"), "member_casual")
    streams.running_counts(rows, ["window_start", "member_casual"], "rides", target, checkpoint).awaitTermination()
    return streams.latest_snapshot(spark, target, "window_start timestamp_ntz, member_casual string, rides bigint")


def stream_station_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of trip starts per station name and rider type from the raw stream."""
    target, checkpoint = _locations(spark, "stream_station_starts", data_dir)
    rows = _source(spark, data_dir).where(F.col("start_station_name").isNotNull()).select(
        "start_station_name", "member_casual"
    )
    streams.running_counts(rows, ["start_station_name", "member_casual"], "starts", target,
                           checkpoint).awaitTermination()
    return streams.latest_snapshot(spark, target, "start_station_name string, member_casual string, starts bigint")


def stream_dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip stream without exact repeats, however far apart they arrive."""
    target, checkpoint = _locations(spark, "stream_dedupe_trips", data_dir)
    streams.dedupe_stream(_source(spark, data_dir), target, checkpoint).awaitTermination()
    return spark.read.parquet(target)


def stream_upsert_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip stream merged batch by batch into one current row per ride."""
    target, checkpoint = _locations(spark, "stream_upsert_trips", data_dir)
    streams.upsert_stream(_source(spark, data_dir), target, checkpoint).awaitTermination()
    return merged_rides(spark, target)


def stream_quiet_station_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for stations without a start for a day, closed when riders return."""
    target, checkpoint = _locations(spark, "stream_quiet_station_alerts", data_dir)
    streams.quiet_station_alerts(_source(spark, data_dir), target, checkpoint).awaitTermination()
    return streams.latest_snapshot(
        spark, target, "station_code string, quiet_since timestamp_ntz, resumed_at timestamp_ntz")
