"""The shared steps every report starts from: read, enrich, clean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators.cleaning import clean_trips
from ridelens.operators.enrich import enrich_trips, positive_duration
from ridelens.session import path_exists
from ridelens.sources.stations import load_stations
from ridelens.sources.tables import read_station_directory, read_trip_records, table_path

# Name of the table of cleaned trips in a folder that holds them.
CLEANED = "clean_trips"


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trip_records(spark, data_dir)


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_stations(read_station_directory(spark, data_dir))


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_trips(trips(spark, data_dir))


def positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips with a positive duration, before any repair."""
    return positive_duration(enriched(spark, data_dir))


def cleaned(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """The cleaned trips every report reads.

    A folder that already holds them as a table has it read; otherwise they are a lazy plan over its trips.
    """
    saved = table_path(data_dir, CLEANED)
    if not options and path_exists(spark, saved):
        return spark.read.parquet(saved)
    return clean_trips(enriched(spark, data_dir), stations(spark, data_dir), **options)
