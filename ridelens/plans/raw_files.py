"""Raw trip files: load, audit, quarantine and incremental ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.plans import pipeline
from ridelens.session import table_location, write_table
from ridelens.sources import trip_files
from ridelens.sources.tables import read_trip_lines
from ridelens.streaming.file_ingest import ingest_new_trip_files


def load_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trip rows from the selected raw files, bound by header name."""
    return trip_files.load_trip_files(read_trip_lines(spark, data_dir))


def trip_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw file: selected, header, data lines, loaded, rejected and bad-time rows."""
    return trip_files.trip_file_audit(read_trip_lines(spark, data_dir))


def malformed_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine of lines that do not load cleanly, with reasons."""
    return write_table(trip_files.malformed_trip_lines(read_trip_lines(spark, data_dir)), spark,
                       "malformed_trip_lines")


def ingest_trip_files_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every raw trip file not yet loaded into the cleaned trips table and return it.

    Progress is kept under the session's checkpoint folder, keyed by the
    input folder: a second run finds every file already loaded and adds
    nothing.
    """
    target = table_location(spark, "ingested_trips", data_dir)
    return ingest_new_trip_files(
        spark, read_trip_lines(spark, data_dir), pipeline.stations(spark, data_dir), target
    )
