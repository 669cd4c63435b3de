"""Per-key deduplication and top-k selection. Rows are reduced before the shuffle, so hot keys cause no skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def compute_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters re-evaluate it.

    Predicate pushdown inlines a regular column's expression into every pushed filter. Spark does not
    inline the output of a generator such as ``explode``.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    select_fn: Callable,
    totals: dict[str, Column],
) -> DataFrame:
    value_columns = [
        name for name in rows.columns if name not in keys and name not in totals
    ]
    aggregates = [aggregate.alias(name) for name, aggregate in totals.items()]
    deduplicated = rows.groupBy(*keys).agg(
        select_fn(F.struct(*value_columns), F.struct(*order)).alias("_row"), *aggregates
    )
    return deduplicated.select(*keys, "_row.*", *totals)


def latest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the full last row per key by ``order``, with any ``totals`` aggregated over all of the key's rows."""
    return _deduplicate_by_key(rows, keys, order, F.max_by, totals)


def earliest(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the full first row per key by ``order``, with any ``totals`` aggregated over all of the key's rows."""
    return _deduplicate_by_key(rows, keys, order, F.min_by, totals)


def top(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows per key by ``order``, numbered from 1 in ``rank_column``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)


def get_time_bounds(
    rows: DataFrame, time_column: str, margin_micros: int = 0
) -> list[Column]:
    """Return the min and max timestamps, widened by a margin, as literals that allow Parquet data skipping."""
    bounds = rows.select(
        F.unix_micros(F.min(time_column)) - margin_micros,
        F.unix_micros(F.max(time_column)) + margin_micros,
    )
    return [F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in bounds.first()]
