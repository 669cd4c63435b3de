"""Joins for skewed data, where one key, such as a live blog or a large filer, accounts for much of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.session import estimate_input_bytes, materialize, get_shuffle_partitions

# A key with more rows than this session setting is split across multiple tasks.
HOT_KEY_ROWS_CONF = "spark.tickerloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

_SAMPLES_PER_HOT_KEY = 50
# Inputs smaller than this many bytes times the hot key threshold fit in one task and are not sampled.
_BYTES_PER_HOT_ROW = 100
# Above this count, hot keys are materialized as a table instead of being inlined in the query plan.
_MOST_LISTED_KEYS = 2_000
_MOST_BROADCAST_ROWS = 1_000_000
_MOST_BROADCAST_BYTES = 32_000_000


def _get_hot_key_threshold(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def is_small_input(rows: DataFrame) -> bool:
    """Return whether the input is too small to justify running an extra job to choose a plan."""
    return estimate_input_bytes(rows) < _BYTES_PER_HOT_ROW * _get_hot_key_threshold(
        rows
    )


def _detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> tuple[Column | None, int]:
    """Sample the keys and return a hot key predicate and the number of tasks needed for the hottest key.

    This only affects partitioning. Results are the same whichever keys are detected.
    """
    if is_small_input(rows):
        return None, 1
    threshold = _get_hot_key_threshold(rows)
    key_hash = F.xxhash64(*keys)
    sample_threshold = min(_SAMPLES_PER_HOT_KEY, threshold)
    sample = rows.select(key_hash.alias("key")).sample(
        sample_threshold / threshold, seed=1
    )
    hot_key_counts = (
        sample.groupBy("key").count().filter(F.col("count") > sample_threshold)
    )
    top_counts = dict(
        hot_key_counts.orderBy(F.desc("count")).take(_MOST_LISTED_KEYS + 1)
    )
    if not top_counts:
        return None, 1
    hot_keys = (
        list(top_counts)
        if len(top_counts) <= _MOST_LISTED_KEYS
        else materialize(hot_key_counts.select("key"))
    )
    return key_hash.isin(hot_keys), -(-max(top_counts.values()) // sample_threshold)


def hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if no key is hot."""
    return _detect_hot_keys(rows, keys)[0]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample_source: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join to a lookup with few rows per key, salting hot keys to spread them across tasks.

    Only lookup rows with hot keys are replicated. The join keys must have the same types on both sides.
    If ``rows`` is expensive to compute, pass its upstream DataFrame as ``sample_source`` to sample keys there instead.
    """
    is_hot, n_tasks = _detect_hot_keys(sample_source or rows, keys)
    if is_hot is None:
        return rows.join(lookup, list(keys), how)
    n_salts = F.when(
        is_hot, min(n_tasks, 4 * get_shuffle_partitions(rows.sparkSession))
    ).otherwise(1)
    # Every salt matches the same lookup rows, but the salt must be deterministic across task retries.
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salted = rows.withColumn("_salt", F.pmod(F.hash(*hashable_cols), n_salts))
    replicated = lookup.withColumn(
        "_salt", F.sequence(F.lit(0), n_salts - 1)
    ).withColumn("_salt", F.explode("_salt"))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join to a lookup, such as a directory or watchlist, broadcasting it if its measured size is small."""
    if not is_small_input(rows):
        n_bytes = (
            lookup.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
            or 0
        )
        if n_bytes <= _MOST_BROADCAST_BYTES:
            return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, how)


def join_numeric_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join to a materialized lookup of a few numeric columns, broadcasting it if its row count is small."""
    if lookup.count() > _MOST_BROADCAST_ROWS:
        return salted_join(rows, lookup, keys)
    return rows.join(F.broadcast(lookup), list(keys))


def prefilter_by_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter rows before an exact join, using a broadcast semi join on key hashes to avoid a shuffle.

    Returns ``rows`` unchanged if the input is small or ``lookup`` has too many rows to broadcast as hashes.
    """
    if is_small_input(rows) or lookup.count() > _MOST_BROADCAST_ROWS:
        return rows
    key_hashes = lookup.select(F.xxhash64(*keys).alias("_wanted"))
    return rows.join(
        F.broadcast(key_hashes), F.xxhash64(*keys) == F.col("_wanted"), "left_semi"
    )
