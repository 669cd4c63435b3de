"""Helpers for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def chunk_array(items: Column, size: int) -> Column:
    """Split an array into consecutive, non-empty chunks of ``size`` items. The last chunk may be shorter."""

    def split_into_chunks(array: Column) -> Column:
        starts = F.when(
            F.size(array) > 0, F.sequence(F.lit(1), F.size(array), F.lit(size))
        )
        return F.transform(starts, lambda start: F.slice(array, start, size))

    return let(items, split_into_chunks)


def running_totals(numbers: Column) -> Column:
    """Compute inclusive prefix sums with an O(n log n) stride-doubling scan (Hillis and Steele, 1986)."""

    def add_shifted(totals: Column, stride: Column) -> Column:
        shifted = F.concat(
            F.array_repeat(F.lit(0), stride),
            F.slice(totals, 1, F.size(totals) - stride),
        )
        sums = F.zip_with(totals, shifted, lambda x, y: x + y)
        return F.when(stride < F.size(totals), sums).otherwise(totals)

    return F.aggregate(
        F.lit([1 << bit for bit in range(31)]), numbers.cast("array<int>"), add_shifted
    )
