"""Streaming job that emits each article window once, even when the feed is idle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.jobs.news import stream_news
from tickerloom.operators.rejects import select_rejects
from tickerloom.operators.revisions import validate_versions
from tickerloom.operators.windows import REVISION_WINDOWS, TimeWindowSpec
from tickerloom.schemas import NEWS_VERSIONS_SCHEMA
from tickerloom.sources.folders import Folder
from tickerloom.sources.quarantine import write_rejects
from tickerloom.sources.store import BatchTable
from tickerloom.sources.tables import read_table
from tickerloom.streaming.clocks import ALLOWED_LATENESS_SECONDS
from tickerloom.streaming.quiet_windows import (
    CLOSED,
    LATE,
    OPENED,
    compute_window_events,
)
from tickerloom.streaming.runner import (
    DRAIN,
    StreamOptions,
    start_stream,
    resolve_state_shards,
    stream_table,
    await_streams,
)
from tickerloom.streaming.state import block_width

CLOSED_WINDOWS_SCHEMA = (
    "id bigint, window_start timestamp, n_versions bigint, seqs array<bigint>, last_headline string,"
    " closed_at timestamp"
)
LATE_ROWS_SCHEMA = "seq bigint, id bigint, updated_at timestamp, clock_at timestamp"
BATCH_REPORTS_SCHEMA = "batch_id bigint, n_read bigint, n_late bigint, n_open bigint, last_arrival timestamp"

_TICKS_SCHEMA = "seq bigint, arrived_at timestamp"


def _build_event_stream(
    news: DataFrame,
    ticks: DataFrame | None,
    windows: TimeWindowSpec,
    wait_seconds: int,
    **state_options: int,
) -> DataFrame:
    """Union ``compute_window_events`` with one null-``event`` row per input row. Pass ``ticks`` only for a replay."""
    validated = validate_versions(
        news.withColumn("written", F.struct("id", "created_at", "updated_at"))
    )
    is_valid = F.col("reject_reason").isNull()
    versions = validated.select(
        F.when(is_valid, F.col("id")).alias("id"),
        "seq",
        "updated_at",
        "headline",
        "arrived_at",
    )
    if ticks is not None:
        versions = versions.unionByName(ticks, allowMissingColumns=True)
    events = compute_window_events(
        versions, windows, wait_seconds, is_replay=ticks is not None, **state_options
    )
    payload = F.when(~is_valid, F.to_json("written")).alias("payload")
    return events.unionByName(
        validated.select("seq", "arrived_at", "reject_reason", payload),
        allowMissingColumns=True,
    )


def close_quiet_windows(
    spark: SparkSession,
    news: str,
    output: str,
    *,
    windows: TimeWindowSpec = REVISION_WINDOWS,
    wait_seconds: int = ALLOWED_LATENESS_SECONDS,
    arrival_time: str | None = None,
    input_ends: bool = False,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Append each window to ``<output>/windows`` once the per-article watermark reaches the window end.

    The watermark also advances with processing time. Versions behind it go to ``<output>/late``, and
    ``<output>/reports`` holds per-batch counts of input rows, late rows and open windows. Without a trigger
    interval, the job stops once the last window has closed.

    To replay an archive, set ``arrival_time`` to the column to use as processing time. That time stops at the end of
    the input, so a later run can resume. If ``input_ends`` is true, it advances until all windows close.
    """
    windows_table = BatchTable(spark, f"{output}/windows", CLOSED_WINDOWS_SCHEMA)
    late_table = BatchTable(spark, f"{output}/late", LATE_ROWS_SCHEMA)
    reports_table = BatchTable(
        spark,
        f"{output}/reports",
        BATCH_REPORTS_SCHEMA,
        metrics={"n_open": F.max("n_open")},
    )
    ticks_table = BatchTable(spark, f"{output}/ticks", _TICKS_SCHEMA)
    event_type = F.col("event")
    Folder(spark, ticks_table.path).create()

    arrived_at = F.col(arrival_time) if arrival_time else F.current_timestamp()
    news_stream = stream_news(spark, news, options, "*").withColumn(
        "arrived_at", arrived_at
    )
    static_news = read_table(spark, news, NEWS_VERSIONS_SCHEMA)
    tick_stream = (
        stream_table(spark, ticks_table.path, _TICKS_SCHEMA) if arrival_time else None
    )
    state_options = {
        "block": block_width(static_news, "seq"),
        "shards": resolve_state_shards(spark, news, output),
    }
    events = _build_event_stream(
        news_stream, tick_stream, windows, wait_seconds, **state_options
    )

    def get_open_window_count(batch_id: int) -> int:
        return reports_table.metrics(batch_id)["n_open"] if batch_id >= 0 else 0

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        windows_table.write(
            batch.filter(event_type == CLOSED).withColumn("n_versions", F.size("seqs")),
            batch_id,
        )
        late_table.write(batch.filter(event_type == LATE), batch_id)
        write_rejects(output, batch_id, select_rejects(batch, "news", "payload", "seq"))
        open_count = (
            get_open_window_count(batch_id - 1)
            + F.count_if(event_type == OPENED)
            - F.count_if(event_type == CLOSED)
        )
        metrics = [
            F.count_if(event_type.isNull()),
            F.count_if(event_type == LATE),
            open_count,
            F.max("arrived_at"),
        ]
        reports_table.write(
            batch.agg(F.lit(batch_id), *metrics).toDF(*reports_table.schema.names),
            batch_id,
        )

    def run_query() -> None:
        stream = start_stream(events, write_batch, output, options, "append")

        def is_idle() -> bool:
            progress = stream.query.lastProgress
            return (
                progress is not None
                and progress.numInputRows == 0
                and get_open_window_count(progress.batchId) == 0
            )

        # Spark never terminates a query on its own when it uses processing-time timers.
        await_streams(
            stream, until=lambda: not (arrival_time or options.interval) and is_idle()
        )

    if arrival_time and input_ends:
        # The final tick must not be processed before any input, so drain the input first if it may span several batches.
        if options.max_files or options.max_bytes:
            run_query()
        final_tick_at = F.max(arrival_time) + F.make_dt_interval(
            secs=F.lit(windows.seconds + wait_seconds + 1)
        )
        ticks_table.write(
            static_news.agg(F.lit(0).alias("seq"), final_tick_at.alias("arrived_at"))
        )
    run_query()
    return windows_table.read()
