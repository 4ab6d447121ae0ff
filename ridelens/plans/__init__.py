"""Queries over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the Parquet tables ``trip_records``, ``trip_lines`` and
``station_directory``. Queries are lazy; nothing runs until the caller
acts on the result.
"""
