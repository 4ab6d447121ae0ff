"""Streams, merges and the incremental ingest: restarts, replays and arrival order change nothing."""

import os
import posixpath
import tempfile

import pytest
from pyspark.sql import functions as F

from ridelens.columns import TRIP_COLUMNS
from ridelens.operators.cleaning import clean_trips
from ridelens.operators.dedupe import latest_per_ride, merge_latest_into, merged_rides
from ridelens.operators.enrich import enrich_trips
from ridelens.plans import pipeline
from ridelens.streaming import streams
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def records(spark, sf0001):
    return pipeline.trips(spark, sf0001).cache()


@pytest.fixture(scope="module")
def stations(spark, sf0001):
    return pipeline.stations(spark, sf0001).cache()


def landing(spark, records, order):
    """Write the records as one Parquet file per delivered file name, returning (folder, names in order)."""
    folder = tempfile.mkdtemp(prefix="landing-")
    names = sorted(r.src_file for r in records.select("src_file").distinct().collect())
    if order == "reversed":
        names = names[::-1]
    staged = tempfile.mkdtemp(prefix="staged-")
    for i, name in enumerate(names):
        part = posixpath.join(staged, f"part-{i:03d}")
        records.where(F.col("src_file") == name).coalesce(1).write.parquet(part)
    files = []
    for i in range(len(names)):
        part = posixpath.join(staged, f"part-{i:03d}")
        [data] = [f for f in os.listdir(part) if f.endswith(".parquet")]
        files.append((os.path.join(part, data), f"{i:03d}.parquet"))
    return folder, files


def arrive(folder, files):
    for src, name in files:
        os.link(src, os.path.join(folder, name))


def test_stream_clean_append_survives_restart(spark, records, stations):
    folder, files = landing(spark, records, "reversed")
    out = tempfile.mkdtemp(prefix="stream-clean-")
    target, checkpoint = posixpath.join(out, "data"), posixpath.join(out, "cp")
    arrive(folder, files[:5])
    src = streams.trip_stream(spark, folder, max_files_per_trigger=2)
    streams.clean_trips_append(src, stations, target, checkpoint).awaitTermination()
    arrive(folder, files[5:])
    src = streams.trip_stream(spark, folder, max_files_per_trigger=3)
    streams.clean_trips_append(src, stations, target, checkpoint).awaitTermination()
    streams.clean_trips_append(streams.trip_stream(spark, folder), stations, target, checkpoint).awaitTermination()
    expected = clean_trips(enrich_trips(records), stations)
    assert_same_rows(spark.read.parquet(target).collect(), expected.collect(), "stream clean")


def test_stream_dedupe_matches_batch(spark, records):
    folder, files = landing(spark, records, "reversed")
    out = tempfile.mkdtemp(prefix="stream-dedupe-")
    target, checkpoint = posixpath.join(out, "data"), posixpath.join(out, "cp")
    arrive(folder, files[:4])
    streams.dedupe_stream(streams.trip_stream(spark, folder, max_files_per_trigger=1), target, checkpoint).awaitTermination()
    arrive(folder, files[4:])
    streams.dedupe_stream(streams.trip_stream(spark, folder, max_files_per_trigger=2), target, checkpoint).awaitTermination()
    assert_same_rows(spark.read.parquet(target).collect(), records.dropDuplicates().collect(), "stream dedupe")


def test_stream_upsert_matches_batch_in_any_order(spark, records):
    folder, files = landing(spark, records, "reversed")
    out = tempfile.mkdtemp(prefix="stream-upsert-")
    target, checkpoint = posixpath.join(out, "data"), posixpath.join(out, "cp")
    arrive(folder, files)
    streams.upsert_stream(streams.trip_stream(spark, folder, max_files_per_trigger=2), target, checkpoint).awaitTermination()
    got = merged_rides(spark, target).select(*TRIP_COLUMNS)
    assert_same_rows(got.collect(), latest_per_ride(records).collect(), "stream upsert")


def test_merge_twice_and_file_by_file(spark, records):
    target = tempfile.mkdtemp(prefix="merge-")
    once = merge_latest_into(spark, records, posixpath.join(target, "a"))
    again = merge_latest_into(spark, records, posixpath.join(target, "a"))
    assert_same_rows(again.collect(), once.collect(), "merge twice")
    names = sorted(r.src_file for r in records.select("src_file").distinct().collect())
    for name in reversed(names):
        by_file = merge_latest_into(spark, records.where(F.col("src_file") == name), posixpath.join(target, "b"),
                                    max_parts=5)
    assert_same_rows(by_file.collect(), once.collect(), "merge file by file")
    assert once.count() == records.where(F.col("ride_id").isNotNull()).select("ride_id").distinct().count()


def test_small_merge_writes_only_its_own_rows(spark, records):
    target = tempfile.mkdtemp(prefix="merge-small-")
    merge_latest_into(spark, records, target)
    before = set(os.listdir(target))
    merge_latest_into(spark, records.where(F.col("ride_id").isNotNull()).limit(1), target)
    [added] = set(os.listdir(target)) - before
    assert spark.read.parquet(posixpath.join(target, added)).count() == 1


def test_running_counts_match_batch(spark, records, stations):
    folder, files = landing(spark, records, "reversed")
    out = tempfile.mkdtemp(prefix="stream-hourly-")
    target, checkpoint = posixpath.join(out, "data"), posixpath.join(out, "cp")
    arrive(folder, files[:6])
    schema = "window_start timestamp_ntz, member_casual string, rides bigint"

    def run():
        cleaned = clean_trips(enrich_trips(streams.trip_stream(spark, folder, max_files_per_trigger=2)), stations)
        rows = cleaned.select(streams.hour_start("started_at").alias("window_start"), "member_casual")
        streams.running_counts(rows, ["window_start", "member_casual"], "rides", target, checkpoint).awaitTermination()

    run()
    arrive(folder, files[6:])
    run()
    batch = clean_trips(enrich_trips(records), stations).groupBy(
        streams.hour_start("started_at").alias("window_start"), "member_casual").agg(F.count(F.lit(1)).alias("rides"))
    assert_same_rows(streams.latest_snapshot(spark, target, schema).collect(), batch.collect(), "hourly")
