"""Calendar fields of a wall-clock timestamp.

Each field is computed from Spark's date-part functions, which read a
``timestamp_ntz`` as it is written, independent of the session time zone.
Names come from fixed English lists rather than locale-dependent
formatting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelens.columns import MONTHS, WEEKDAYS, WEEKDAYS_FROM_SUNDAY


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def year_text(ts) -> Column:
    """Four-digit year as text, such as ``2021``."""
    return F.lpad(F.year(_col(ts)).cast("string"), 4, "0")


def month_abbr(ts) -> Column:
    """English month abbreviation ``Jan`` .. ``Dec``."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.month(_col(ts)))


def weekday_name(ts) -> Column:
    """English weekday name ``Monday`` .. ``Sunday``."""
    return F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS_FROM_SUNDAY]), F.dayofweek(_col(ts)))


def sunday_week(ts) -> Column:
    """Week of the year ``00`` .. ``53``; week ``01`` starts on the first Sunday.

    Days before the first Sunday fall in week ``00``.
    """
    t = _col(ts)
    week = F.floor((F.dayofyear(t) + F.lit(7) - F.dayofweek(t)) / F.lit(7)).cast("int")
    return F.lpad(week.cast("string"), 2, "0")


def hour_text(ts) -> Column:
    """Hour of the day as two-digit text ``00`` .. ``23``."""
    return F.lpad(F.hour(_col(ts)).cast("string"), 2, "0")


def month_position(month) -> Column:
    """1-based calendar position of a month abbreviation, for sorting."""
    return F.array_position(F.array(*[F.lit(m) for m in MONTHS]), _col(month)).cast("int")


def weekday_position(weekday) -> Column:
    """1-based position of a weekday name with Monday first, for sorting."""
    return F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), _col(weekday)).cast("int")
