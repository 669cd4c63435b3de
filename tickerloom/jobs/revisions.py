"""Streaming jobs that track article revisions in event time."""

import logging
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import schemas
from tickerloom.functions.times import seconds_between
from tickerloom.jobs.news import stream_news
from tickerloom.operators.rejects import (
    filter_accepted,
    select_rejects,
    select_rejected_lines,
)
from tickerloom.operators.revisions import (
    VERSION_REJECT_REASONS,
    VERSION_FIELDS,
    validate_version_lines,
    filter_valid_versions,
    build_revision_history,
)
from tickerloom.operators.rows import get_time_bounds
from tickerloom.operators.windows import (
    BURST_WINDOWS,
    REVISION_WINDOWS,
    SESSION_GAP_SECONDS,
    TimeWindowSpec,
    merge_sessions,
    with_version_numbers,
    aggregate_partial_sessions,
    summarize_windows,
)
from tickerloom.session import cached
from tickerloom.sources.folders import Folder
from tickerloom.sources.quarantine import get_rejects_table
from tickerloom.sources.store import BatchTable, KeyedTable, publish_snapshot
from tickerloom.sources.tables import read_table
from tickerloom.streaming.clocks import (
    ALLOWED_LATENESS_SECONDS,
    flag_late_versions,
    split_clocks,
    with_clocks,
)
from tickerloom.streaming.inspection import observe_step
from tickerloom.streaming.runner import (
    DRAIN,
    BatchHandler,
    StreamOptions,
    run_stream,
    resolve_state_shards,
    stream_lines,
    with_line_ids,
)

log = logging.getLogger(__name__)

STAGES = ("read", "decoded", "timed", "on_time", "revised")

REVISIONS_SCHEMA = (
    "line_id bigint, id string, window_start timestamp, version_no int, n_versions bigint,"
    " created_at timestamp, updated_at timestamp, headline string, content string"
)
LATE_VERSIONS_SCHEMA = "seq bigint, id bigint, updated_at timestamp, clock_at timestamp, late_seconds bigint"
WINDOW_SUMMARIES_SCHEMA = "id bigint, window_start timestamp, n_versions bigint, first_seq bigint, last_seq bigint, last_headline string"
SESSIONS_SCHEMA = "id bigint, first_at timestamp, last_at timestamp, n_versions bigint, last_seq bigint, last_headline string"


def log_counts(batch_id: int, counts: dict[str, int]) -> None:
    """Log a batch's stage counts. Intended as an ``observer`` for ``find_revisions``."""
    log.info("Batch %d: %s", batch_id, counts)


def _get_rejected_versions(validated: DataFrame, flagged: DataFrame) -> DataFrame:
    """Return invalid lines and late versions, each with the ``stage`` that rejected it."""
    with_reason = flagged.withColumn("reject_reason", F.when(F.col("is_late"), "late"))
    payload = F.to_json(F.struct(*flagged.drop("line_id", "is_late").columns))
    rejects = select_rejected_lines(validated, "news").union(
        select_rejects(with_reason, "news", payload, "line_id")
    )
    reason = F.col("reject_reason")
    stage = (
        F.when(reason == "late", "on_time")
        .when(reason.isin(*VERSION_REJECT_REASONS), "timed")
        .otherwise("decoded")
    )
    return rejects.withColumn("stage", stage)


def run_on_time_versions(
    spark: SparkSession,
    lines: str,
    handler: BatchHandler,
    output: str,
    wait_seconds: int,
    options: StreamOptions,
) -> None:
    """Call ``handler`` with each batch's versions that are not behind the per-article watermark, and quarantine the rest."""
    rejects_table = get_rejects_table(
        spark,
        output,
        **{stage: F.count_if(F.col("stage") == stage) for stage in STAGES[1:4]},
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        decoded, clocks = split_clocks(batch)
        validated = with_line_ids(decoded, batch_id)
        versions = filter_accepted(validated).select("line_id", *VERSION_FIELDS)
        with cached(
            flag_late_versions(versions, clocks, "line_id", wait_seconds)
        ) as flagged:
            rejects_table.write(_get_rejected_versions(validated, flagged), batch_id)
            handler(
                flagged.filter(~F.col("is_late")).select(versions.columns), batch_id
            )

    stream = validate_version_lines(stream_lines(spark, lines, options))
    stream_with_clocks = with_clocks(
        observe_step(stream, "read"),
        filter_accepted(stream),
        resolve_state_shards(spark, lines, output),
    )
    run_stream(stream_with_clocks, process_batch, output, options, "append")


def find_revisions(
    spark: SparkSession,
    lines: str,
    output: str,
    *,
    windows: TimeWindowSpec = REVISION_WINDOWS,
    wait_seconds: int = ALLOWED_LATENESS_SECONDS,
    observer: Callable[[int, dict[str, int]], None] | None = None,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Upsert all versions of articles received more than once within a window into ``<output>/revisions``.

    A window is emitted as soon as it has two versions and again whenever it grows, so none is left pending when
    the input ends. ``observer`` receives the number of records in each batch that passed each of ``STAGES``. These
    counts are collected during the table writes and saved to ``<output>/stage_counts``.
    """
    # Count each version once: exactly one of its windows starts less than one slide before it.
    is_latest_window = (
        seconds_between(F.col("window_start"), F.col("updated_at"))
        < windows.slide_seconds
    )
    metrics = {
        "on_time": F.count_if(F.col("n_earlier").isNull() & is_latest_window),
        "revised": F.count_if(
            (F.col("n_versions") > 1) & (F.zeroifnull("n_earlier") <= 1)
        ),
    }
    # While a window has only one version, it is stored with a null version_no, which hides it from readers.
    key_columns = ["id", "window_start"]
    revisions_table = KeyedTable(
        spark,
        f"{output}/revisions",
        REVISIONS_SCHEMA,
        key_columns,
        live_column="version_no",
        metrics=metrics,
    )
    counts_folder = Folder(spark, f"{output}/stage_counts")
    counts_folder.create()

    def upsert_batch(versions: DataFrame, batch_id: int) -> None:
        incoming = windows.assign(versions)
        existing = (
            revisions_table.lookup(incoming, batch_id)
            .drop("version_no")
            .withColumnRenamed("n_versions", "n_earlier")
        )
        numbered = with_version_numbers(
            incoming.unionByName(existing, allowMissingColumns=True), "line_id"
        )
        visible_version_no = F.when(F.col("n_versions") > 1, F.col("version_no"))
        revisions_table.write(
            numbered.withColumn("version_no", visible_version_no), batch_id
        )
        counts = _count_passed_by_stage(
            get_rejects_table(spark, output).metrics(batch_id),
            revisions_table.metrics(batch_id),
        )
        if not counts_folder.has(f"{batch_id}.json"):
            counts_folder.write_json(f"{batch_id}.json", counts)
        if observer:
            observer(batch_id, counts)

    run_on_time_versions(spark, lines, upsert_batch, output, wait_seconds, options)
    return revisions_table.read()


def _count_passed_by_stage(
    dropped_counts: dict[str, int], written_counts: dict[str, int]
) -> dict[str, int]:
    """Compute how many records passed each stage from the write metrics of the rejects and revisions tables."""
    passed_counts = dict(written_counts)
    for current_stage, next_stage in reversed(list(pairwise(STAGES[:4]))):
        passed_counts[current_stage] = (
            passed_counts[next_stage] + dropped_counts[next_stage]
        )
    return {stage: passed_counts[stage] for stage in STAGES}


def get_stage_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return cumulative passed and dropped record counts per stage of ``find_revisions``. Safe to call while it runs."""
    totals = [F.zeroifnull(F.sum(stage)) for stage in STAGES]
    stage_structs = [
        F.struct(
            F.lit(index + 1),
            F.lit(stage),
            totals[index],
            totals[max(index - 1, 0)] - totals[index],
        ).cast("struct<stage_no:int,stage:string,n_out:bigint,n_dropped:bigint>")
        for index, stage in enumerate(STAGES)
    ]
    batch_counts = spark.read.schema(
        ", ".join(f"{stage} bigint" for stage in STAGES)
    ).json(f"{output}/stage_counts")
    return batch_counts.agg(F.array(*stage_structs).alias("stages")).select(
        F.inline("stages")
    )


def _stream_versions(
    spark: SparkSession, news: str, options: StreamOptions, *columns: str
) -> DataFrame:
    versions = filter_valid_versions(
        stream_news(
            spark, news, options, "seq", "id", "created_at", "updated_at", *columns
        )
    )
    return versions.drop("created_at")


def set_aside_late_versions(
    spark: SparkSession,
    news: str,
    output: str,
    *,
    wait_seconds: int = ALLOWED_LATENESS_SECONDS,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Write versions that arrive behind the per-article watermark to ``<output>/late``, so they can be replayed."""
    late_table = BatchTable(spark, f"{output}/late", LATE_VERSIONS_SCHEMA)
    late_seconds = seconds_between(F.col("updated_at"), F.col("clock_at")).cast(
        "bigint"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        flagged = flag_late_versions(*split_clocks(batch), "seq", wait_seconds)
        late_table.write(
            flagged.filter("is_late").withColumn("late_seconds", late_seconds), batch_id
        )

    versions = _stream_versions(spark, news, options)
    run_stream(
        with_clocks(versions, versions, resolve_state_shards(spark, news, output)),
        process_batch,
        output,
        options,
        "append",
    )
    return late_table.read()


def track_windows(
    spark: SparkSession,
    news: str,
    output: str,
    *,
    windows: TimeWindowSpec = BURST_WINDOWS,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Upsert each article's window summaries into ``<output>/windows``, regardless of how late versions arrive."""
    summaries_table = KeyedTable(
        spark, f"{output}/windows", WINDOW_SUMMARIES_SCHEMA, ["id", "window_start"]
    )
    versions = _stream_versions(spark, news, options, "headline")
    run_stream(
        summarize_windows(versions, windows),
        summaries_table.write,
        output,
        options,
        "update",
    )
    return summaries_table.read()


def close_windows(
    spark: SparkSession,
    news: str,
    output: str,
    *,
    windows: TimeWindowSpec = REVISION_WINDOWS,
    wait_seconds: int = ALLOWED_LATENESS_SECONDS,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Append each window to ``<output>/windows`` once the global watermark has passed the window end.

    Unlike ``track_windows``, this evicts closed windows to keep state bounded, and drops their late versions.
    """
    summaries_table = BatchTable(spark, f"{output}/windows", WINDOW_SUMMARIES_SCHEMA)
    versions = _stream_versions(spark, news, options, "headline").withWatermark(
        "updated_at", f"{wait_seconds} seconds"
    )
    run_stream(
        summarize_windows(versions, windows),
        summaries_table.write,
        output,
        options,
        "append",
    )
    return summaries_table.read()


def track_sessions(
    spark: SparkSession,
    news: str,
    output: str,
    *,
    gap_seconds: int = SESSION_GAP_SECONDS,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Upsert each article's editing sessions into ``<output>/sessions``. A late version can merge two sessions."""
    table_options = {"live_column": "n_versions", "bucket_by": ["id"]}
    sessions_table = KeyedTable(
        spark,
        f"{output}/sessions",
        SESSIONS_SCHEMA,
        ["id", "first_at"],
        **table_options,
    )

    def upsert_batch(versions: DataFrame, batch_id: int) -> None:
        with cached(versions):
            start, end = get_time_bounds(
                versions, "updated_at", gap_seconds * 1_000_000
            )
            overlaps_range = (F.col("last_at") >= start) & (F.col("first_at") <= end)
            with cached(
                sessions_table.lookup(versions, batch_id, within=overlaps_range).dropna(
                    subset="n_versions"
                )
            ) as existing:
                merged = merge_sessions(
                    aggregate_partial_sessions(versions, gap_seconds).unionByName(
                        existing
                    ),
                    gap_seconds,
                )
                # A tombstone keeps the superseded session's time bounds, so a range lookup that matches one matches both.
                tombstones = existing.join(
                    merged, sessions_table.key, "left_anti"
                ).select(*sessions_table.key, "last_at")
                changed = merged.join(
                    existing, [*sessions_table.key, "n_versions"], "left_anti"
                )
                sessions_table.write(
                    changed.unionByName(tombstones, allowMissingColumns=True), batch_id
                )

    run_stream(
        _stream_versions(spark, news, options, "headline"),
        upsert_batch,
        output,
        options,
    )
    return sessions_table.read()


def write_revision_history(spark: SparkSession, news: str, output: str) -> DataFrame:
    """Write the versions that actually changed each article, with their validity intervals, to ``<output>/history``."""
    versions = filter_valid_versions(
        read_table(spark, news, schemas.NEWS_VERSIONS_SCHEMA)
    )
    return publish_snapshot(build_revision_history(versions), f"{output}/history")
