"""Optimizer barriers against inlining and constant folding. Each is a one-element generator, for use in ``withColumn``."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, lit


def pushdown_barrier(value: Column) -> Column:
    """Wrap the value in a generator to block predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the projected expression wherever the filter
    references it, which would parse a JSON string once per validated field. Generators are never inlined.
    """
    return explode(array(value))


def constant_join_key(value: int | str) -> Column:
    """Return a constant join key. A plain literal would be constant-folded, turning the hash join into a nested loop join."""
    return pushdown_barrier(lit(value))
