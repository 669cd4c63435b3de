"""Skew-resistant lag, lead and running aggregates that spread hot keys across tasks.

Non-skewed keys use a regular window. Hot keys are range-partitioned into blocks. Each block is windowed
independently, then combined with the carry-over from other blocks, computed from one summary row per block.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerloom.operators.skew import hot_key_condition
from tickerloom.session import cached, checkpoint, get_shuffle_partitions


@dataclass(frozen=True)
class WindowFunction:
    """A window function over preceding or following rows that can be evaluated block by block."""

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    block_summary: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def _offset_function(
    value: Column, offset_fn: Callable, boundary_fn: Callable
) -> WindowFunction:
    # The struct distinguishes a null value in the adjacent row from having no adjacent row in this block.
    return WindowFunction(
        F.struct(value.alias("value")),
        lambda column, window: offset_fn(column).over(window),
        boundary_fn,
        lambda local, carry: F.coalesce(local, carry)["value"],
    )


def _aggregate_preceding(
    value: Column, aggregate: Callable, combine: Callable
) -> WindowFunction:
    return WindowFunction(
        value,
        lambda column, window: aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        lambda column, _: aggregate(column),
        combine,
    )


def lag(value: Column) -> WindowFunction:
    """Return the value from the previous row, or null for a key's first row."""
    return _offset_function(value, F.lag, F.max_by)


def lead(value: Column) -> WindowFunction:
    """Return the value from the next row, or null for a key's last row."""
    return _offset_function(value, F.lead, F.min_by)


def max_before(value: Column) -> WindowFunction:
    """Return the maximum over all preceding rows, or null if there are none."""
    return _aggregate_preceding(value, F.max, F.greatest)


def min_before(value: Column) -> WindowFunction:
    """Return the minimum over all preceding rows, or null if there are none."""
    return _aggregate_preceding(value, F.min, F.least)


def sum_before(value: Column) -> WindowFunction:
    """Return the sum over all preceding rows, or 0 if there are none."""
    return _aggregate_preceding(
        value, F.sum, lambda local, carry: F.zeroifnull(local) + F.zeroifnull(carry)
    )


def count_before(condition: Column | None = None) -> WindowFunction:
    """Count the preceding rows, or only those matching ``condition`` if given."""
    return sum_before(F.lit(1) if condition is None else condition.cast("int"))


def count_after() -> WindowFunction:
    """Count the following rows."""
    preceding_count = sum_before(F.lit(1))

    def sum_following(value: Column, window: WindowSpec) -> Column:
        # Use total minus running sum: Spark would recompute a current-row-to-end frame for every row.
        frames = (
            window.rowsBetween(Window.unboundedPreceding, end)
            for end in (Window.unboundedFollowing, 0)
        )
        return operator.sub(*(F.sum(value).over(frame) for frame in frames))

    return replace(preceding_count, over=sum_following)


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sample_source: DataFrame | None = None,
    /,
    **columns: WindowFunction,
) -> DataFrame:
    """Add the given window columns, partitioned by ``keys`` and sorted ascending by ``order``.

    If ``rows`` is expensive to compute, pass its upstream DataFrame as ``sample_source`` for hot key sampling.
    """
    is_hot = hot_key_condition(sample_source or rows, keys)
    if is_hot is None:
        return _window_by_key(rows, keys, order, columns)
    # Directly negating a lookup in a table of hot keys would produce a null-aware anti join.
    non_skewed = _window_by_key(
        rows.filter(is_hot.cast("int") + 1 == 1), keys, order, columns
    )
    return non_skewed.unionByName(
        _window_by_block(rows.filter(is_hot), keys, order, columns)
    )


def _window_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: dict[str, WindowFunction],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {
            name: fn.combine(fn.over(fn.value, window), F.lit(None))
            for name, fn in columns.items()
        }
    )


def _window_by_block(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: dict[str, WindowFunction],
) -> DataFrame:
    # Spark samples the rows for range boundaries. Checkpoint so that both reads below see the same blocks.
    with cached(rows):
        partitioned = rows.repartitionByRange(
            get_shuffle_partitions(rows.sparkSession), *keys, *order
        )
        blocks = checkpoint(
            partitioned.withColumns(
                {"_key": F.struct(*keys), "_block": F.spark_partition_id()}
            )
        )

    carry_names = {name: f"_carried_{name}" for name in columns}
    summaries = blocks.groupBy("_key", "_block").agg(
        *[
            fn.block_summary(fn.value, F.struct(*order)).alias(carry_names[name])
            for name, fn in columns.items()
        ]
    )
    cross_block_window = Window.partitionBy("_key").orderBy("_block")
    carry_values = summaries.withColumns(
        {
            carry_names[name]: fn.over(F.col(carry_names[name]), cross_block_window)
            for name, fn in columns.items()
        }
    )

    block_window = Window.partitionBy("_key", "_block").orderBy(*order)
    results = {
        name: fn.combine(fn.over(fn.value, block_window), F.col(carry_names[name]))
        for name, fn in columns.items()
    }
    return (
        blocks.join(carry_values, ["_key", "_block"])
        .withColumns(results)
        .select(*rows.columns, *columns)
    )
