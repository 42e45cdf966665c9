"""Numeric parsing, and arithmetic that stays exact or returns null instead of failing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    regexp_extract,
    when,
)

# Spark's casts also accept strings such as "7.9", "1d" and "NaN", so the allowed formats are matched explicitly.
_INTEGER = r"^ *([+-]?[0-9]+)(?:\.0+)? *\z"
_DECIMAL = r"^ *([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?) *\z"


def is_finite(value: Column) -> Column:
    """Return true for a finite number; false for null, NaN and infinities."""
    return coalesce(F.abs(value) < float("inf"), lit(False))


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, else null."""
    return when(is_finite(value), value)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer from a string such as ``7``, ``+7`` or `` 7.0 ``; null if invalid."""
    return regexp_extract(text, _INTEGER, 1).try_cast("bigint")


def parse_decimal(text: Column) -> Column:
    """Parse a finite double from a string such as ``-0.5`` or ``1e3``; null if invalid."""
    return finite_or_null(regexp_extract(text, _DECIMAL, 1).try_cast("double"))


def floor_divide(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide an integer by a positive divisor without casting to double."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def exact(value: Column | str) -> Column:
    """Cast an integer to a 38-digit decimal, wide enough for sums of squares over a trillion rows."""
    return (col(value) if isinstance(value, str) else value).cast("decimal(38,0)")


def band_floor(value: Column, lower_bounds: Sequence[int]) -> Column:
    """Return the largest of ``lower_bounds`` that is at most the value, or null if there is none."""
    return coalesce(
        *(
            when(value >= bound, lit(bound))
            for bound in sorted(lower_bounds, reverse=True)
        )
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
