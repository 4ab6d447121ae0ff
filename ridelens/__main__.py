"""Run one query over a data folder and write its result as Parquet.

    python -m ridelens QUERY DATA_DIR OUTPUT_DIR
    python -m ridelens --list

Use ``spark-submit -m``-style launching or plain ``python`` with PySpark
installed; cluster settings come from the usual Spark configuration.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ridelens.plans.catalog import QUERIES


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="ridelens", description="Bike-share trip analytics on Spark.")
    parser.add_argument("query", nargs="?", help="query name")
    parser.add_argument("data_dir", nargs="?", help="folder with trip_records, trip_lines, station_directory")
    parser.add_argument("output", nargs="?", help="folder to write the result to (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        for name, fn in QUERIES.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.query not in QUERIES or not args.data_dir or not args.output:
        parser.error("give a known query, a data folder and an output folder")
    spark = SparkSession.builder.appName(f"ridelens-{args.query}").getOrCreate()
    QUERIES[args.query](spark, args.data_dir).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
