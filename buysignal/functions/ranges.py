"""Range predicates for Parquet pushdown that stay bounded in size for any number of ranges."""

from collections.abc import Iterable
from functools import reduce
from heapq import nlargest

from pyspark.sql import Column
from pyspark.sql.functions import lit

_MAX_RANGES = 32


def covering_ranges(
    ranges: Iterable[tuple[int, int]], max_ranges: int = _MAX_RANGES
) -> list[tuple[int, int]]:
    """Merge disjoint ranges into at most ``max_ranges`` inclusive ranges, preserving the widest gaps."""
    sorted_ranges = sorted(ranges)
    gaps = [
        (prev[1], curr[0])
        for prev, curr in zip(sorted_ranges, sorted_ranges[1:])
        if curr[0] > prev[1] + 1
    ]
    widest_gaps = sorted(
        nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = (
        [
            sorted_ranges[0][0],
            *(bound for gap in widest_gaps for bound in gap),
            sorted_ranges[-1][1],
        ]
        if sorted_ranges
        else []
    )
    return list(zip(bounds[::2], bounds[1::2]))


def in_ranges(
    value: Column, ranges: Iterable[tuple[int | Column, int | Column]]
) -> Column:
    """Check whether the value falls in any of a small number of inclusive ranges."""
    return reduce(
        Column.__or__, (value.between(low, high) for low, high in ranges), lit(False)
    )
