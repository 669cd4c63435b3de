"""Streaming query monitoring: per-step row counts and samples, rows dropped by the watermark, and state size.

Metrics are collected with ``observe``, so they need no extra pass and do not affect the output. A step is a point in
a stream marked by ``observe_step``, or any table that a job writes, named after its directory.
"""

import json
import logging
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from tickerloom.sources.folders import Folder

log = logging.getLogger(__name__)

ALL_STEPS = "*"
PROGRESS_SCHEMA = (
    "batch_id bigint, started_at timestamp, duration_ms bigint, watermark timestamp, n_dropped_late bigint,"
    " n_state_rows bigint, n_state_bytes bigint, steps map<string, struct<n_rows: bigint, example: string>>"
)

_MAX_EXAMPLE_CHARS = 500
_FLUSH_TIMEOUT_SECONDS = 60

_inspection_context: ContextVar[tuple["ProgressLog", dict] | None] = ContextVar(
    "watching", default=None
)


def _build_step_metrics(rows: DataFrame) -> list[Column]:
    example = F.left(F.to_json(F.struct(rows["*"])), F.lit(_MAX_EXAMPLE_CHARS))
    return [F.count("*").alias("n_rows"), F.first(example).alias("example")]


def observe_step(stream: DataFrame, name: str) -> DataFrame:
    """Attach named step metrics to a stream. A handler that evaluates its batch twice should cache it."""
    return stream.observe(name, *_build_step_metrics(stream))


@contextmanager
def inspected_write(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """Yield ``rows`` for writing, recording their metrics in the current batch if this step is being monitored."""
    listener, steps = _inspection_context.get() or (None, {})
    if listener is None or not listener.shows(name):
        yield rows
        return
    observation = Observation()
    yield rows.observe(observation, *_build_step_metrics(rows))
    steps[name] = observation.get


def log_progress(report: dict) -> None:
    """Log the row count and an example row for each monitored step of a batch."""
    for name, metrics in report["steps"].items():
        log.info(
            "Batch %d, %s: %d rows, such as %s",
            report["batch_id"],
            name,
            metrics["n_rows"],
            metrics["example"],
        )


class ProgressLog(StreamingQueryListener):
    """Reports a ``PROGRESS_SCHEMA`` record per batch of the named query to ``<output>/progress`` and a callback."""

    def __init__(
        self,
        spark: SparkSession,
        query_name: str,
        output: str,
        steps: Sequence[str],
        on_progress: Callable[[dict], None],
    ):
        self._folder = Folder(spark, f"{output}/progress")
        self._query_name = query_name
        self._steps, self._show = steps, on_progress
        self._run_id = None
        self._written = {}
        self._ended = threading.Event()

    def shows(self, step_name: str) -> bool:
        """Return whether the step is selected for monitoring."""
        return step_name in self._steps or ALL_STEPS in self._steps

    @contextmanager
    def batch(self, batch_id: int) -> Iterator[None]:
        """Record table writes within this context as steps of the given batch."""
        token = _inspection_context.set((self, self._written.setdefault(batch_id, {})))
        try:
            yield
        finally:
            _inspection_context.reset(token)

    def flush(self) -> None:
        """Wait for pending listener events to be delivered. Call this after the query has stopped."""
        self._ended.wait(_FLUSH_TIMEOUT_SECONDS)

    def onQueryStarted(self, event) -> None:
        if event.name == self._query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event) -> None:
        if event.progress.runId != self._run_id:
            return
        progress = json.loads(event.progress.json)
        state_operators = progress["stateOperators"]
        batch_id = progress["batchId"]
        steps = progress.get("observedMetrics", {}) | self._written.pop(batch_id, {})
        report = {
            "batch_id": batch_id,
            "started_at": progress["timestamp"],
            "duration_ms": progress["batchDuration"],
            "watermark": progress.get("eventTime", {}).get("watermark"),
            "n_dropped_late": sum(
                operator["numRowsDroppedByWatermark"] for operator in state_operators
            ),
            "n_state_rows": sum(
                operator["numRowsTotal"] for operator in state_operators
            ),
            "n_state_bytes": sum(
                operator["memoryUsedBytes"] for operator in state_operators
            ),
            "steps": {
                name: metrics for name, metrics in steps.items() if self.shows(name)
            },
        }
        self._folder.write_json(f"{batch_id}-{self._run_id}.json", report)
        self._show(report)

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run_id:
            self._ended.set()


def read_progress(spark: SparkSession, output: str) -> DataFrame:
    """Read the progress records for completed batches of a stateful or monitored job, even while it is running."""
    return spark.read.schema(PROGRESS_SCHEMA).json(f"{output}/progress")
