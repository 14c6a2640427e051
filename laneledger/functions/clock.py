"""Wall-clock timestamp arithmetic that is independent of the session time zone.

``timestampdiff``, ``date_trunc`` and ``date_format`` are avoided because they convert
``timestamp_ntz`` values through the session time zone and are incorrect around DST transitions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from laneledger.functions.columns import ColumnOrName, as_column

# Units of time, in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
YEAR = 365 * DAY + DAY // 4


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact signed seconds from ``start`` to ``end`` as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return exact signed microseconds from ``start`` to ``end``; divide by a unit to convert."""
    return (elapsed_seconds(start, end) * SECOND).cast("bigint")


def add_days(timestamp: ColumnOrName, days: ColumnOrName) -> Column:
    """Add a whole number of 24-hour days to a timestamp."""
    return as_column(timestamp) + F.make_dt_interval(days)


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return date_of(timestamp).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the week containing a timestamp."""
    return F.trunc(date_of(timestamp), "week")


def year_month(timestamp: ColumnOrName) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return F.substring(date_of(timestamp).cast("string"), 1, 7)
