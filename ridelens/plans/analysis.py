"""The whole rider-usage analysis as one job.

The trips are cleaned once and saved; every report comparing members and
casual riders reads the saved table and is written next to it.
``rider_usage_analysis`` starts from the tables of a data folder,
``import_trip_download`` from a downloaded folder of CSV files.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators.cleaning import clean_trips
from ridelens.operators.enrich import enrich_trips
from ridelens.plans import durations, pipeline, trip_tables, usage
from ridelens.session import fresh_location
from ridelens.sources.download import read_station_file, read_trip_files, station_file
from ridelens.sources.tables import read_trip_lines, table_path
from ridelens.sources.trip_files import load_trip_files

# The reports of the analysis, in the order it presents them.
REPORTS = {
    "missing_patterns": trip_tables.missing_patterns,
    "missing_by_column": trip_tables.missing_by_column,
    "table_profile": trip_tables.table_profile,
    "preview": trip_tables.preview,
    "duration_summary": durations.duration_summary,
    "median_by_rider": durations.median_by_rider,
    "histogram_by_rider": durations.histogram_by_rider,
    "median_by_bike_rider": durations.median_by_bike_rider,
    "histogram_by_bike_rider": durations.histogram_by_bike_rider,
    "duration_quartile_fences": durations.duration_quartile_fences,
    "duration_outliers": durations.duration_outliers,
    "duration_box": durations.duration_box,
    "duration_points": durations.duration_points,
    "segment_hinge_fences": durations.segment_hinge_fences,
    "segment_outlier_count": durations.segment_outlier_count,
    "segment_outlier_routes": durations.segment_outlier_routes,
    "segment_outlier_end_stations": durations.segment_outlier_end_stations,
    "rider_share": usage.rider_share,
    "monthly_share": usage.monthly_share,
    "monthly_rides": usage.monthly_rides,
    "monthly_count_pivot": usage.monthly_count_pivot,
    "monthly_median_pivot": usage.monthly_median_pivot,
    "monthly_rides_by_bike": usage.monthly_rides_by_bike,
    "monthly_median_by_bike": usage.monthly_median_by_bike,
    "hourly_share": usage.hourly_share,
    "weekday_share": usage.weekday_share,
    "weekday_rides": usage.weekday_rides,
    "weekday_rides_by_bike": usage.weekday_rides_by_bike,
    "weekday_median_by_bike": usage.weekday_median_by_bike,
    "hourly_rides_by_bike": usage.hourly_rides_by_bike,
    "hourly_median_by_bike": usage.hourly_median_by_bike,
}


def save_trips(spark: SparkSession, records: DataFrame, stations: DataFrame) -> str:
    """Write the trips and, made from them, the cleaned trips to a fresh folder that reports can read."""
    folder = fresh_location(spark, "rider_usage_analysis")
    records.write.parquet(table_path(folder, "trip_records"))
    enriched = enrich_trips(pipeline.trips(spark, folder))
    clean_trips(enriched, stations).write.parquet(table_path(folder, pipeline.CLEANED))
    return folder


def write_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write every report on the saved trips of ``folder``; list them with row counts and locations."""
    listing = []
    for name, report in REPORTS.items():
        path = posixpath.join(folder, "reports", name)
        report(spark, folder).write.parquet(path)
        listing.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(listing, "report string, rows bigint, location string")


def rider_usage_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every report over the delivered records and the raw trip files; list where each was written."""
    records = pipeline.trips(spark, data_dir).unionByName(load_trip_files(read_trip_lines(spark, data_dir)))
    return write_reports(spark, save_trips(spark, records, pipeline.stations(spark, data_dir)))


def import_trip_download(spark: SparkSession, download: str) -> DataFrame:
    """Clean the trip files of a downloaded folder into one saved table, write its reports, return the table.

    Every run saves a table of its own, so running it again doubles nothing.
    """
    stations = read_station_file(spark, station_file(spark, download))
    folder = save_trips(spark, read_trip_files(spark, download), stations)
    write_reports(spark, folder)
    return pipeline.cleaned(spark, folder)
