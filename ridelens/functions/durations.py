"""Ride durations."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start, end) -> Column:
    """Signed seconds from ``start`` to ``end`` as a decimal, wall clock.

    Subtracting two ``timestamp_ntz`` values gives a day-time interval that
    ignores time zones and daylight saving.
    """
    return (_col(end) - _col(start)).cast("interval second").cast("decimal(24,6)")


def minutes_between(start, end) -> Column:
    """Signed minutes from ``start`` to ``end``, rounded to 2 decimals, ties to even."""
    minutes = seconds_between(start, end).cast("double") / F.lit(60.0)
    return F.bround(minutes, 2)


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock_micros(moment) -> Column:
    """Microseconds from 1970 to a wall-clock time, without time zones or daylight saving."""
    return (seconds_between(_epoch(), moment) * 1_000_000).cast("bigint")


def from_wall_clock_micros(micros) -> Column:
    """The wall-clock time that ``wall_clock_micros`` gives as ``micros``."""
    seconds = (_col(micros) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return _epoch() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
