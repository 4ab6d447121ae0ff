"""Tables and progress outlive the session: a second process resumes and adds nothing."""

import os
import subprocess
import sys

JOB = """
import sys
from pyspark.sql import SparkSession
from ridelens.plans import raw_files, records, streams
from ridelens.session import list_names, table_location

shared, data_dir = sys.argv[1:]
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", shared).getOrCreate())
ingested = raw_files.ingest_trip_files_incremental(spark, data_dir).count()
merged = records.upsert_trips_by_ride_id(spark, data_dir).count()
cleaned = streams.stream_clean_trips_append(spark, data_dir).count()
batches = list_names(spark, table_location(spark, "ingested_trips", data_dir) + "/trips")
print("RESULT", ingested, merged, cleaned, len([b for b in batches if b.startswith("batch=")]))
"""


def test_second_process_resumes(sf0001, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    results = []
    for _ in range(2):
        done = subprocess.run([sys.executable, "-c", JOB, str(tmp_path), sf0001], env=env, capture_output=True,
                              text=True, check=True)
        results += [line for line in done.stdout.splitlines() if line.startswith("RESULT")]
    first, second = results
    assert first == second
    assert all(int(n) > 0 for n in first.split()[1:])
