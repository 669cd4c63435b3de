"""Read directories as file streams and run a handler on each micro-batch."""

import uuid
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tickerloom import schemas
from tickerloom.functions.json import allow_duplicate_keys
from tickerloom.session import (
    limit_arrow_batch_size,
    estimate_input_bytes,
    materialize,
    scratch,
    repartition_small_scan,
)
from tickerloom.sources.files import numbered, with_line_metadata
from tickerloom.sources.folders import Folder
from tickerloom.sources.store import BatchTable
from tickerloom.streaming.inspection import ProgressLog, observe_step, log_progress
from tickerloom.streaming.state import StatefulStep, with_state

BatchHandler = Callable[[DataFrame, int], None]

# Generated arrival numbers store the row position in this many low bits and the batch ID in the high bits.
POSITION_BITS = 40

# Overrides ``StatefulStep.shards`` for a new stream. Set it if the stream starts small but expects large batches later.
STATE_SHARDS_CONF = "spark.tickerloom.stateShards"

_POLL_SECONDS = 0.2
_LAYOUT_FILE = "_layout.json"
_BACKLOG_BYTES = 256 << 10
_BYTES_PER_SHARD = 64 << 10
_FEWEST_SHARDS = 1024


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, input and monitoring options for a streaming job.

    interval: run indefinitely with this trigger interval, such as ``"10 seconds"``. By default the job processes the
        available input and stops, and the next run resumes from the checkpoint.
    max_files: maximum number of files per batch, oldest first. Jobs that depend on arrival order need the files to
        appear in that order, though rows within a batch may be unordered.
    line_format: whether line feeds are ``"parquet"`` tables with a ``line_id`` or ``"text"`` files.
    max_bytes: maximum input bytes per batch, overriding ``max_files``. A larger file gets its own batch.
    inspect: steps and tables whose rows are counted and sampled in ``<output>/progress``, or ``"*"`` for all.
    on_progress: callback that receives each batch's progress record while the stream runs.
    """

    interval: str | None = None
    max_files: int | None = None
    line_format: str = "parquet"
    max_bytes: int | None = None
    inspect: Sequence[str] = ()
    on_progress: Callable[[dict], None] = log_progress

    def __post_init__(self):
        if self.line_format not in ("parquet", "text"):
            raise ValueError(
                f"Unknown line format {self.line_format!r}; use 'parquet' or 'text'."
            )


DRAIN = StreamOptions()
BOUNDED = StreamOptions(max_files=1000)


def _create_stream_reader(
    spark: SparkSession, options: StreamOptions
) -> DataStreamReader:
    # With the default maxFileAge, Spark silently ignores files moved in with a modification time over a week old.
    reader = spark.readStream.options(recursiveFileLookup="true", maxFileAge="36500d")
    if options.max_bytes:
        return reader.option("maxBytesPerTrigger", options.max_bytes)
    return (
        reader.option("maxFilesPerTrigger", options.max_files)
        if options.max_files
        else reader
    )


def _as_glob(spark: SparkSession, input_path: str) -> str:
    """Convert a path to an equivalent glob, since file streams require non-glob paths to be directories."""
    if not Folder(spark, input_path).exists():
        raise FileNotFoundError(f"There is no input at {input_path}.")
    parent, slash, name = input_path.rstrip("/").rpartition("/")
    return f"{parent}{slash}{{{name}}}"


def stream_table(
    spark: SparkSession, input_path: str, schema: str, options: StreamOptions = DRAIN
) -> DataFrame:
    """Read a Parquet file, or a growing directory of Parquet files, as a stream."""
    return (
        _create_stream_reader(spark, options)
        .schema(schema)
        .parquet(_as_glob(spark, input_path))
    )


def stream_lines(
    spark: SparkSession, input_path: str, options: StreamOptions = DRAIN
) -> DataFrame:
    """Read line-based input as a stream. Pass each of its batches through ``with_line_ids``."""
    if options.line_format == "parquet":
        return stream_table(spark, input_path, schemas.LINES_SCHEMA, options)
    return with_line_metadata(
        _create_stream_reader(spark, options).text(
            _as_glob(spark, input_path), lineSep="\n"
        )
    )


def with_line_ids(lines: DataFrame, batch_id: int) -> DataFrame:
    """Ensure a ``stream_lines`` batch has a ``line_id`` that increases in arrival order, within and across batches."""
    if "line_id" in lines.columns:
        return lines
    line_id = F.col("position") + (batch_id << POSITION_BITS)
    return numbered(lines).withColumn("line_id", line_id).drop("position")


def resolve_state_shards(spark: SparkSession, input_path: str, output: str) -> int:
    """Return a stream's ``StatefulStep.shards``, chosen on its first run and stored with its checkpoint.

    A stream that starts with a backlog gets a shard count proportional to its size. One that starts with little input
    keeps one state entry per key, which is cheaper for small batches. So does a checkpoint with no saved shard count.
    """
    checkpoint = Folder(spark, f"{output}/checkpoint")
    if checkpoint.has(_LAYOUT_FILE):
        return checkpoint.read_json(_LAYOUT_FILE)["shards"]
    if checkpoint.has("offsets"):
        return 0
    n_bytes = estimate_input_bytes(
        spark.read.text(input_path, recursiveFileLookup=True)
    )
    default_shards = (
        max(n_bytes // _BYTES_PER_SHARD, _FEWEST_SHARDS)
        if n_bytes >= _BACKLOG_BYTES
        else 0
    )
    shards = int(spark.conf.get(STATE_SHARDS_CONF, str(default_shards)))
    checkpoint.write_json(_LAYOUT_FILE, {"shards": shards})
    return shards


def _wrap_stateful_handler(handler: BatchHandler) -> BatchHandler:
    """Wrap a handler to materialize each batch first, since state only advances if the whole batch is computed."""

    def materialize_and_handle(batch: DataFrame, batch_id: int) -> None:
        # A materialized batch is computed exactly once, survives executor loss and gives the planner size statistics.
        materialized_df = materialize(batch)
        conf = batch.sparkSession.conf
        previous_aqe = conf.get("spark.sql.adaptive.enabled")
        # Spark disables AQE for the stateful operator, but the handler runs ordinary batch queries.
        conf.set("spark.sql.adaptive.enabled", "true")
        try:
            handler(materialized_df, batch_id)
        finally:
            conf.set("spark.sql.adaptive.enabled", previous_aqe)

    return materialize_and_handle


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and its optional progress listener."""

    spark: SparkSession
    query: StreamingQuery
    progress: ProgressLog | None

    def stop(self) -> None:
        """Stop the query if it is still active, then flush and remove its listener."""
        self.query.stop()
        if self.progress:
            self.progress.flush()
            self.spark.streams.removeListener(self.progress)


def start_stream(
    stream: DataFrame,
    handler: BatchHandler,
    output: str,
    options: StreamOptions,
    output_mode: str | None = None,
) -> RunningStream:
    """Start a query that calls ``handler`` on each batch, saving offsets and any state in ``<output>/checkpoint``.

    For a stateful stream, set ``output_mode`` to the stateful operator's output mode; such streams always report
    progress. A batch's intermediate tables are released when its handler returns.
    """
    spark = stream.sparkSession
    query_name = f"tickerloom-{uuid.uuid4().hex}"
    # Batches run in a cloned session that does not see later config changes, so apply these before starting.
    allow_duplicate_keys(spark)
    limit_arrow_batch_size(spark)
    writer, listener = (
        stream.writeStream.queryName(query_name).option(
            "checkpointLocation", f"{output}/checkpoint"
        ),
        None,
    )
    if output_mode:
        writer, handler = writer.outputMode(output_mode), _wrap_stateful_handler(
            handler
        )
    if output_mode or options.inspect:
        spark.streams.addListener(
            listener := ProgressLog(
                spark, query_name, output, options.inspect, options.on_progress
            )
        )

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch(spark), listener.batch(batch_id) if listener else nullcontext():
            handler(batch, batch_id)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    return RunningStream(
        spark, writer.foreachBatch(handle_batch).trigger(**trigger).start(), listener
    )


def await_streams(
    *streams: RunningStream, until: Callable[[], bool] = lambda: False
) -> None:
    """Block until all streams terminate or ``until`` returns true. If one fails, stop the others and raise."""
    try:
        while not (
            all([stream.query.awaitTermination(_POLL_SECONDS) for stream in streams])
            or until()
        ):
            continue
    finally:
        for stream in streams:
            stream.stop()


def run_source(
    stream: DataFrame, handler: BatchHandler, output: str, options: StreamOptions
) -> None:
    """Like ``run_stream``, but for Python data sources, where ``availableNow`` would process only one batch."""
    running_stream = start_stream(
        stream,
        handler,
        output,
        replace(options, interval=options.interval or "0 seconds"),
    )
    try:
        if options.interval:
            running_stream.query.awaitTermination()
        else:
            running_stream.query.processAllAvailable()
    finally:
        running_stream.stop()


def read_checkpoint_offset(spark: SparkSession, output: str) -> str:
    """Return the latest checkpointed JSON offset of a single-source stream, or ``"{}"`` if there is none."""
    offsets = Folder(spark, f"{output}/checkpoint/offsets")
    batch_ids = [
        int(name)
        for path in offsets.matching("*")
        if (name := path.rpartition("/")[2]).isdigit()
    ]
    return (
        offsets.read_bytes(str(max(batch_ids))).decode().rpartition("\n")[2]
        if batch_ids
        else "{}"
    )


def run_stream(
    stream: DataFrame,
    handler: BatchHandler,
    output: str,
    options: StreamOptions,
    output_mode: str | None = None,
) -> None:
    """Start a query with ``start_stream`` and wait for it to terminate."""
    await_streams(start_stream(stream, handler, output, options, output_mode))


def run_step(
    stream: DataFrame,
    key: str,
    order_by: Sequence[str],
    step: StatefulStep,
    output: str,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Run a step per key, appending to ``<output>/rows``. Its input is observed as "keyed", its output as "stepped"."""
    table = BatchTable(stream.sparkSession, f"{output}/rows", step.output)
    output_stream = observe_step(
        with_state(observe_step(stream, "keyed"), key, order_by, step), "stepped"
    )
    run_stream(output_stream, table.write, output, options, "append")
    return table.read()


def run_lines(
    spark: SparkSession,
    input_path: str,
    handler: BatchHandler,
    output: str,
    options: StreamOptions,
) -> None:
    """Stream lines from ``input_path`` and call ``handler`` on each batch, with ``line_id`` assigned."""

    def handle_lines(batch: DataFrame, batch_id: int) -> None:
        lines = (
            repartition_small_scan(batch)
            if "line_id" in batch.columns
            else with_line_ids(batch, batch_id)
        )
        handler(lines, batch_id)

    run_stream(stream_lines(spark, input_path, options), handle_lines, output, options)
