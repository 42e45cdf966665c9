"""Column expressions for events. Actions and URLs are always compared by exact match."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    substring_index,
    when,
)

from buysignal.functions.clock import MICROS_PER_SECOND, micros_between
from buysignal.functions.numbers import finite_or_null

# Maximum difference between event time and arrival time before an event counts as late or early.
LATENESS_SECONDS = 600


def has(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this filter is pushed down to the Parquet scan."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def is_action(name: str) -> Column:
    """Check whether the event's action is ``name``. Null-safe: a missing action returns false."""
    return col("action").eqNullSafe(name)


def event_label() -> Column:
    """Return 1 for a purchase, 0 for any other action, and null if the action is missing."""
    return (col("action") == "purchase").cast("int")


def revenue() -> Column:
    """Return the purchase amount if it is finite; null for all other events."""
    return when(is_action("purchase"), finite_or_null(col("amount")))


def is_late(lateness: int = LATENESS_SECONDS) -> Column:
    """Check whether the event arrived more than ``lateness`` seconds after its event time."""
    return micros_between("event_time", "arrived_at") > lateness * MICROS_PER_SECOND


def is_timely(lateness: int = LATENESS_SECONDS) -> Column:
    """Check whether the event time is non-null and within ``lateness`` seconds before or after the arrival time."""
    offset = F.abs(micros_between("event_time", "arrived_at"))
    return coalesce(offset <= lateness * MICROS_PER_SECOND, lit(False))


def page(url: Column) -> Column:
    """Strip the query string and fragment from the URL."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def section(url: Column) -> Column:
    """Extract the first URL path segment, which may be empty; null unless the URL starts with a slash."""
    return when(url.startswith("/"), regexp_extract(url, r"^/([^/?#]*)", 1))
