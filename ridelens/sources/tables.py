"""Typed readers for the Parquet tables in a data folder.

Each reader selects the declared columns with their declared types, so a
query only reads the columns it uses and later filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.columns import TRIP_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip records: one row per delivered trip, the 14 trip columns."""
    df = spark.read.parquet(table_path(data_dir, "trip_records"))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TRIP_SCHEMA.fields])


def read_station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station directory as delivered, one row per station."""
    return spark.read.parquet(table_path(data_dir, "station_directory")).select(
        F.col("station_id").cast("bigint"),
        F.col("station_name").cast("string"),
        F.col("total_docks").cast("int"),
        F.col("docks_in_service").cast("int"),
        F.col("status").cast("string"),
        F.col("latitude").cast("double"),
        F.col("longitude").cast("double"),
        F.col("location").cast("string"),
    )


def read_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip files as text lines: file_name, line_no, line."""
    return spark.read.parquet(table_path(data_dir, "trip_lines")).select(
        F.col("file_name").cast("string"),
        F.col("line_no").cast("bigint"),
        F.col("line").cast("string"),
    )


def read_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day with a weather report: mean temperature and rain, either of which can be null."""
    return spark.read.parquet(table_path(data_dir, "daily_weather")).select(
        F.col("weather_date").cast("date"),
        F.col("mean_temp_c").cast("double"),
        F.col("rain_mm").cast("double"),
    )
