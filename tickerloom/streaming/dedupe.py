"""Stream deduplication, either unbounded or within a time-to-live (TTL)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.times import seconds_between
from tickerloom.operators.ordered import with_window_columns, lag
from tickerloom.operators.rows import latest
from tickerloom.streaming.state import StatefulStep, Transition, with_state


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add the batch timestamp used by ``is_new_key``. It stays the same when a batch is replayed."""
    return stream.withColumn("_batch_at", F.current_timestamp())


def is_new_key() -> Column:
    """Return a streaming aggregate that is true for keys first seen in this batch. Requires ``with_batch_time``."""
    return F.min("_batch_at") == F.max("_batch_at")


def _emit_if_new(seen: dict | None, row: dict) -> Transition:
    return {"is_seen": True}, [] if seen else [row]


def first_seen(
    stream: DataFrame, key: str, order_by: Sequence[str], shards: int = 0
) -> DataFrame:
    """Keep the first row seen for each key, and all rows with a null key. Run the stream in append mode.

    ``dropDuplicates`` would keep an arbitrary row of a batch and send all duplicates of a key to one task. This
    respects ``order_by`` within a batch and drops duplicates before the shuffle. The state stores only the keys; see
    ``StatefulStep`` for ``shards``.
    """
    step = StatefulStep(
        _emit_if_new, "is_seen boolean", stream.schema, keep="first", shards=shards
    )
    return with_state(stream, key, order_by, step)


def deduplicate_within_ttl(
    records: DataFrame, previous_records: DataFrame, ttl_seconds: int
) -> DataFrame:
    """Keep records that are the first for their id or were written more than ``ttl_seconds`` after its previous one.

    Both inputs have ``id``, ``line_id`` and ``written_at``; ``previous_records`` comes from ``get_unexpired_records``.
    """
    history = records.withColumn("_is_new", F.lit(True)).unionByName(
        previous_records, allowMissingColumns=True
    )
    history = with_window_columns(
        history, ["id"], ["line_id"], _previous_at=lag(F.col("written_at"))
    )
    gap_seconds = seconds_between(F.col("_previous_at"), F.col("written_at"))
    return history.filter(
        F.col("_is_new") & (gap_seconds.isNull() | (gap_seconds > ttl_seconds))
    ).select(*records.columns)


def get_unexpired_records(
    records: DataFrame, previous_records: DataFrame, ttl_seconds: int
) -> DataFrame:
    """Return the latest record per id, unless it is more than ``ttl_seconds`` older than the stream's last line."""
    history = records.select(*previous_records.columns).unionByName(previous_records)
    last_written_at = history.select(F.max_by("written_at", "line_id")).scalar()
    return latest(history, ["id"], ["line_id"]).filter(
        seconds_between(F.col("written_at"), last_written_at) <= ttl_seconds
    )
