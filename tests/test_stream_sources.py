"""Streams read the whole trip table, whether it is one file or a folder of part files."""

import os
import shutil

import pytest

from ridelens.plans import streams
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", [
    "stream_clean_trips_append", "stream_hourly_rides", "stream_station_starts", "stream_dedupe_trips",
    "stream_upsert_trips",
])
def test_part_files_give_the_rows_of_one_file(spark, sf0001, tmp_path, name):
    for table in ("trip_records", "station_directory"):
        shutil.copy(os.path.join(sf0001, f"{table}.parquet"), tmp_path / f"{table}.parquet")
    parts = tmp_path / "parts"
    parts.mkdir()
    shutil.copy(tmp_path / "station_directory.parquet", parts)
    spark.read.parquet(str(tmp_path / "trip_records.parquet")).repartition(3).write.parquet(
        str(parts / "trip_records.parquet"))
    one, many = (getattr(streams, name)(spark, str(folder)).collect() for folder in (tmp_path, parts))
    assert one
    assert_same_rows(many, one, name)
