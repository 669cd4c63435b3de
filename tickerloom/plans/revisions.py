"""Queries for event-time parsing, windowing and article revision history."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import attention, news, quiet_windows
from tickerloom.jobs import revisions as jobs
from tickerloom.operators import monitoring, revisions, windows
from tickerloom.session import repartition_small_scan, work_folder
from tickerloom.sources.tables import load, get_table_locations


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return revisions.filter_valid_versions(load(spark, data_dir, "news_versions"))


def _input_output_paths(
    spark: SparkSession, data_dir: str, output_name: str
) -> list[str]:
    return [
        *get_table_locations(data_dir, "news_versions"),
        work_folder(spark, output_name),
    ]


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each version's ``created_at`` and ``updated_at``, with a reject reason if either is invalid."""
    return revisions.parse_timestamps(
        load(spark, data_dir, "news_versions").select(
            "seq", "id", "created_at", "updated_at"
        )
    )


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily arrival lag quantiles for article versions."""
    return monitoring.summarize_arrival_lag(_versions(spark, data_dir))


def dedupe_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate articles, keeping the first version to arrive."""
    return news.announce_stories(
        spark, *_input_output_paths(spark, data_dir, "stories")
    )


def upsert_latest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert articles and return the latest version of each."""
    return news.keep_latest_articles(
        spark, *_input_output_paths(spark, data_dir, "latest")
    )


def late_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions that arrived behind their article's watermark."""
    return jobs.set_aside_late_versions(
        spark, *_input_output_paths(spark, data_dir, "late")
    )


def collect_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each article's versions into 19-second tumbling windows."""
    return windows.collect_versions(_versions(spark, data_dir))


def detect_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived versions that share a 19-second window with another of the same article, including late ones."""
    versions = _versions(spark, data_dir).select("seq", "id", "updated_at", "headline")
    revised = windows.filter_revised_versions(
        windows.REVISION_WINDOWS.assign(versions), "seq"
    )
    return revised.select(
        "seq", "id", "window_start", "version_no", "n_versions", "headline"
    )


def first_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first archived version per article and sliding window."""
    versions = _versions(spark, data_dir).select("id", "seq", "updated_at", "headline")
    return windows.deduplicate_per_window(versions, windows.BURST_WINDOWS, "seq")


def collect_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article's sliding windows with their last version."""
    return jobs.track_windows(spark, *_input_output_paths(spark, data_dir, "sliding"))


def closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 19-second windows closed by the stream's watermark."""
    return jobs.close_windows(spark, *_input_output_paths(spark, data_dir, "closed"))


def windows_closed_by_the_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's 19-second windows and when they timed out, using arrival time as processing time."""
    replay_options = {"arrival_time": "received_at", "input_ends": True}
    return quiet_windows.close_quiet_windows(
        spark, *_input_output_paths(spark, data_dir, "quiet"), **replay_options
    )


def ticker_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running count and attention score (one-hour half-life) of each version's primary ticker."""
    return attention.track_attention(
        spark, *_input_output_paths(spark, data_dir, "attention")
    )


def collect_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each article's versions into session windows."""
    return jobs.track_sessions(spark, *_input_output_paths(spark, data_dir, "sessions"))


def revision_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the revisions detected and missed by 19-, 20- and 60-second windows."""
    return windows.sweep_window_lengths(_versions(spark, data_dir))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each article's revision history (SCD Type 2), skipping unchanged versions."""
    return jobs.write_revision_history(
        spark, *_input_output_paths(spark, data_dir, "history")
    )


def changed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunks that each version adds, changes or removes."""
    return revisions.diff_chunks(
        revisions.filter_valid_versions(
            repartition_small_scan(load(spark, data_dir, "news_versions"))
        )
    )


def news_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time versions of articles that appear more than once per window in the news line stream."""
    return jobs.find_revisions(
        spark,
        *get_table_locations(data_dir, "news_lines"),
        work_folder(spark, "revisions")
    )


def revision_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the news lines that pass each stage of revision detection."""
    output_dir = work_folder(spark, "revisions")
    jobs.find_revisions(
        spark,
        *get_table_locations(data_dir, "news_lines"),
        output_dir,
        observer=jobs.log_counts
    )
    return jobs.get_stage_counts(spark, output_dir)
