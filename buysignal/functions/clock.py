"""Time expressions based on epoch seconds, so results are independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    try_subtract,
    unix_micros,
    unix_seconds,
    when,
)

WINDOW_SECONDS = 300
HOUR_SECONDS = 3600
DAY_SECONDS = 86400
MICROS_PER_SECOND = 1_000_000

# The first second of year 1 and the last of year 9999.
_MIN_EPOCH_SECOND = -62_135_596_800
_MAX_EPOCH_SECOND = 253_402_300_799


def event_second(events: DataFrame) -> Column:
    """Return the event time in whole epoch seconds.

    Decoded messages keep the client-supplied value in ``event_seconds``, even if it is not a valid date.
    Archived events only have ``event_time``, which is rounded down.
    """
    if "event_seconds" in events.columns:
        return col("event_seconds")
    return unix_seconds("event_time")


def period_start(seconds: Column, length: int) -> Column:
    """Return the start of the epoch-aligned period containing ``seconds``. Also handles times before 1970."""
    return try_subtract(seconds, pmod(seconds, lit(length)))


def window_start(seconds: Column, length: int = WINDOW_SECONDS) -> Column:
    """Return the start of the tumbling window, aliased as ``window_start``. The window end is exclusive."""
    return period_start(seconds, length).alias("window_start")


def hour_start(seconds: Column) -> Column:
    """Return the start of the UTC hour, aliased as ``hour_start``."""
    return period_start(seconds, HOUR_SECONDS).alias("hour_start")


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside the years 1 to 9999."""
    return when(
        seconds.between(_MIN_EPOCH_SECOND, _MAX_EPOCH_SECOND),
        timestamp_seconds(seconds),
    )


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(seconds / DAY_SECONDS).cast("int"))


def utc_hour(seconds: Column) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return floor(pmod(seconds, lit(DAY_SECONDS)) / HOUR_SECONDS).cast("int")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)
