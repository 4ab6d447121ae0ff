"""Structured Streaming jobs over trip records.

Every job keeps its progress (source offsets, and state for stateful
operators) in a checkpoint folder, so a stopped job restarts where it
left off without losing or repeating rows.

* ``clean_trips_append``: stateless cleaning of each micro-batch (the
  station list is a static, broadcast side) into an append-only Parquet
  sink, whose commit log makes the output exactly-once.
* ``running_counts``: a grouped count without a watermark, so no row is
  ever dropped as late. The state holds one row per group (hours x rider
  types, or stations x rider types), which does not grow with the trips.
  Each micro-batch writes the complete current result as a new snapshot.
* ``dedupe_stream``: ``dropDuplicates`` over all columns without a
  watermark, because repeats may arrive arbitrarily far apart. Its state
  holds every distinct row seen; the RocksDB state store keeps it on disk.
* ``upsert_stream``: every micro-batch is merged into the one-row-per-ride
  table; the merge is idempotent, so a batch replayed after a restart
  changes nothing.
* ``quiet_station_alerts``: the state holds each station's first and last
  start per calendar day. That is enough to correct every alert, however late
  a start arrives, and does not grow with the trips.
"""

from __future__ import annotations

import posixpath
import uuid
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelens.columns import TRIP_SCHEMA
from ridelens.operators.cleaning import clean_trips
from ridelens.operators.dedupe import merge_latest_into
from ridelens.operators.enrich import enrich_trips
from ridelens.operators.silences import quiet_periods
from ridelens.session import list_names, path_exists

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def trip_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip records arriving as Parquet files in ``folder`` (matching ``file_glob``)."""
    reader = spark.readStream.schema(TRIP_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def clean_trips_append(records: DataFrame, stations: DataFrame, target: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Clean the trip stream and append it to the Parquet table at ``target``."""
    cleaned = clean_trips(enrich_trips(records), stations)
    writer = cleaned.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", target)
    return _run(writer.outputMode("append"), available_now)


def hour_start(ts: str) -> Column:
    """The timestamp truncated to its whole hour, as wall clock."""
    t = F.col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def _snapshot_writer(target: str):
    def write(batch: DataFrame, epoch: int) -> None:
        # Each attempt writes its own folder; every complete attempt of an
        # epoch holds the same rows, so a replayed epoch never overwrites.
        batch.write.parquet(posixpath.join(target, f"epoch={epoch:012d}", f"attempt-{uuid.uuid4().hex}"))
    return write


def latest_snapshot(spark: SparkSession, target: str, schema) -> DataFrame:
    """The complete result written by the newest finished epoch of a running count."""
    for epoch in reversed([n for n in list_names(spark, target) if n.startswith("epoch=")]):
        folder = posixpath.join(target, epoch)
        for attempt in list_names(spark, folder):
            path = posixpath.join(folder, attempt)
            if path_exists(spark, posixpath.join(path, "_SUCCESS")):
                return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def running_counts(grouped_rows: DataFrame, keys: Sequence[str], name: str, target: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Keep a count per ``keys`` over the stream; each micro-batch snapshots the whole result."""
    counts = grouped_rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(_snapshot_writer(target)))
    return _run(writer, available_now)


def quiet_station_alerts(records: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the table of stations that had no start for a day; each micro-batch snapshots all alerts as they stand."""
    starts = records.where(F.col("start_station_id").isNotNull() & F.col("started_at").isNotNull())
    days = starts.groupBy(F.col("start_station_id").alias("station_code"), F.to_date("started_at").alias("day")).agg(
        F.min("started_at").alias("first_at"), F.max("started_at").alias("last_at"))
    snapshot = _snapshot_writer(target)
    writer = days.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, epoch: snapshot(quiet_periods(batch), epoch))
    return _run(writer, available_now)


def use_disk_state_store(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless a store is configured."""
    current = spark.conf.get(_PROVIDER_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_KEY, ROCKSDB_PROVIDER)


def dedupe_stream(records: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Pass each distinct trip row once, however far apart its repeats arrive."""
    use_disk_state_store(records.sparkSession)
    unique = records.dropDuplicates()
    writer = unique.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", target)
    return _run(writer.outputMode("append"), available_now)


def upsert_stream(records: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch into the one-row-per-ride table at ``target``."""
    def merge(batch: DataFrame, epoch: int) -> None:
        merge_latest_into(batch.sparkSession, batch, target)

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _run(writer, available_now)
