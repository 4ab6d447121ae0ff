"""Incremental ingest of raw trip files into the cleaned trips table.

Raw files arrive whole over time. Each run loads only files it has not
loaded before, cleans them and appends them. Exactly-once rests on two
rules:

* a run's rows go to a new batch folder (``batch=000001`` ...), written
  by one Spark job, and
* the batch counts only after its entry in the file log (the names of the
  files it loaded) has been written.

A run stopped before the log entry leaves an orphan batch folder that no
reader sees; the next run takes a new batch number and loads the same
files again. A file name in the log is never loaded again. Lines that
cannot be loaded go to the quarantine folder of the same batch.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import types as T

from ridelens.columns import ENRICHED_COLUMNS, TRIP_SCHEMA
from ridelens.operators.cleaning import clean_trips
from ridelens.operators.enrich import enrich_trips
from ridelens.session import list_names
from ridelens.sources.trip_files import is_trip_file, load_trip_files, malformed_trip_lines

LOG = "_file_log"
DATA = "trips"
QUARANTINE = "quarantine"


# Files per ingest batch; their names are broadcast to the line scan.
MAX_FILES_PER_BATCH = 100_000


def _batch_names(spark: SparkSession, folder: str) -> list[str]:
    return [n for n in list_names(spark, folder) if n.startswith("batch=")]


def _clean_schema(spark: SparkSession) -> T.StructType:
    return enrich_trips(spark.createDataFrame([], TRIP_SCHEMA)).schema


def loaded_files(spark: SparkSession, target: str) -> DataFrame:
    """The file log: one row per loaded file with the batch that loaded it."""
    log = posixpath.join(target, LOG)
    schema = "file_name string, batch string"
    if not _batch_names(spark, log):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(log)


def _committed(spark: SparkSession, target: str, folder: str, schema: T.StructType) -> DataFrame | None:
    path = posixpath.join(target, folder)
    if not _batch_names(spark, path):
        return None
    committed = loaded_files(spark, target).select("batch").distinct()
    rows = spark.read.schema(schema.add("batch", T.StringType())).parquet(path)
    # One row per committed batch. Spark broadcasts them while they are small enough.
    return rows.join(committed, "batch", "left_semi").drop("batch")


def ingested_table(spark: SparkSession, target: str) -> DataFrame:
    """The cleaned trips of all committed batches."""
    rows = _committed(spark, target, DATA, _clean_schema(spark))
    if rows is None:
        return spark.createDataFrame([], _clean_schema(spark))
    return rows.select(*ENRICHED_COLUMNS)


def quarantined_lines(spark: SparkSession, target: str) -> DataFrame:
    """Quarantined lines of all committed batches."""
    schema = T.StructType([
        T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
    ])
    rows = _committed(spark, target, QUARANTINE, schema)
    return rows if rows is not None else spark.createDataFrame([], schema)


def _next_batch(spark: SparkSession, target: str) -> str:
    used = set(_batch_names(spark, posixpath.join(target, DATA))) | set(
        _batch_names(spark, posixpath.join(target, LOG))) | set(
        _batch_names(spark, posixpath.join(target, QUARANTINE)))
    number = len(used) + 1
    while f"batch={number:06d}" in used:
        number += 1
    return f"{number:06d}"


def ingest_new_trip_files(
    spark: SparkSession,
    lines: DataFrame,
    stations: DataFrame,
    target: str,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
    fail_before_commit: bool = False,
) -> DataFrame:
    """Load, clean and append the trip files of ``lines`` not yet in the file log.

    New files are taken in name order, up to ``max_files_per_batch`` per
    batch, until none of those pending at the start of a batch is left.
    Returns the whole ingested table.
    ``fail_before_commit`` stops after the first batch's data is written
    and before its log entry, as a crash would.
    """
    while True:
        done = loaded_files(spark, target).select("file_name")
        names = lines.where(is_trip_file("file_name")).select("file_name").distinct()
        pending = names.join(done, "file_name", "left_anti").orderBy("file_name").limit(max_files_per_batch)
        # The batch is fixed by name before anything is written, so every later
        # step sees the same files even if lines or the log change meanwhile.
        chosen = [r.file_name for r in pending.collect()]
        if not chosen:
            return ingested_table(spark, target)
        batch_files = spark.createDataFrame([(n,) for n in chosen], "file_name string")
        batch = _next_batch(spark, target)
        fresh = lines.join(F.broadcast(batch_files), "file_name", "left_semi")
        cleaned = clean_trips(enrich_trips(load_trip_files(fresh)), stations)
        cleaned.write.parquet(posixpath.join(target, DATA, f"batch={batch}"))
        malformed_trip_lines(fresh).write.parquet(posixpath.join(target, QUARANTINE, f"batch={batch}"))
        if fail_before_commit:
            raise RuntimeError("ingest stopped before its file log entry")
        batch_files.coalesce(1).write.parquet(posixpath.join(target, LOG, f"batch={batch}"))
        if len(chosen) < max_files_per_batch:
            # Every pending file was in this batch; files arriving since are
            # left to the next run rather than scanned for again now.
            return ingested_table(spark, target)
