"""Per-article event-time clocks, kept in Spark's state store.

Spark's watermark is global to the stream and advances between batches, so the rows it drops depend on other
articles and on batch sizes. Here a version is late only relative to earlier versions of the same article.

Each task sends only its latest timestamp per article to the state store, which returns the clock as of the start of
the batch. The versions bypass the store and are checked in blocks, so a hot key such as a live blog spans several tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.times import seconds_between
from tickerloom.operators.ordered import with_window_columns, max_before
from tickerloom.streaming.state import StatefulStep, Transition, with_state

ALLOWED_LATENESS_SECONDS = 1

_CLOCK_COLUMN = "_clock"


def _advance_clock(clock: dict | None, newest: dict) -> Transition:
    """Advance the clock and emit its value from before this batch, if any."""
    if clock is None:
        return newest, []
    return {"updated_at": max(clock["updated_at"], newest["updated_at"])}, [
        newest | clock
    ]


def with_clocks(stream: DataFrame, versions: DataFrame, shards: int = 0) -> DataFrame:
    """Union a stream with the stored clocks of the articles in ``versions``. Split each batch with ``split_clocks``."""
    event_times = versions.select("id", "updated_at")
    step = StatefulStep(
        _advance_clock,
        "updated_at timestamp",
        event_times.schema,
        keep="last",
        shards=shards,
    )
    clocks = with_state(event_times, "id", ["updated_at"], step).select(
        F.struct("*").alias(_CLOCK_COLUMN)
    )
    return stream.unionByName(clocks, allowMissingColumns=True)


def split_clocks(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch into data rows and clocks (each known article's maximum ``updated_at`` in earlier batches)."""
    is_clock = F.col(_CLOCK_COLUMN).isNotNull()
    return batch.filter(~is_clock).drop(_CLOCK_COLUMN), batch.filter(is_clock).select(
        f"{_CLOCK_COLUMN}.*"
    )


def flag_late_versions(
    versions: DataFrame,
    clocks: DataFrame,
    arrival_column: str,
    allowed_lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """Add ``clock_at`` (the article's clock on arrival) and an ``is_late`` flag to each version in a batch."""
    # Stored clocks have a null arrival number, so they sort before their article's versions.
    history = versions.unionByName(clocks, allowMissingColumns=True)
    history_with_clocks = with_window_columns(
        history, ["id"], [arrival_column], clock_at=max_before(F.col("updated_at"))
    )
    is_late = (
        seconds_between(F.col("updated_at"), F.col("clock_at"))
        > allowed_lateness_seconds
    )
    return history_with_clocks.filter(F.col(arrival_column).isNotNull()).withColumn(
        "is_late", is_late.eqNullSafe(True)
    )
