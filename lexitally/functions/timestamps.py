"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the index, counted from the epoch, of the period containing the timestamp."""
    epoch_micros = unix_micros(timestamp)
    period_micros = lit(to_micros(period))
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, period_micros), period_micros
    )


def period_start(period_index: Column, period: timedelta) -> Column:
    """Return the start timestamp of a period indexed by :func:`period_number`."""
    return timestamp_micros(period_index * to_micros(period))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, timedelta(days=1)).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def is_late_arrival() -> Column:
    """Check whether a line arrived over an hour after it was written; null if a time is missing."""
    return micros_between("written_at", "arrived_at") > to_micros(
        LATE_ARRIVAL_THRESHOLD
    )
