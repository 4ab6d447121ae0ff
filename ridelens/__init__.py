"""ridelens: bike-share trip analytics on Spark DataFrames.

The library loads trip records and raw trip files, derives calendar,
duration and distance columns, repairs missing station data, finds
duration outliers and compares members with casual riders through
summary tables. Every operator is a lazy ``DataFrame -> DataFrame``
function built from Spark's own functions, so Catalyst plans, prunes
and distributes the work.
"""

__version__ = "0.1.0"
