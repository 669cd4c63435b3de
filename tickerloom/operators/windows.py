"""Event-time windows over the versions of each article."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.times import period_start
from tickerloom.operators.ordered import with_window_columns, count_after, count_before
from tickerloom.operators.rows import earliest, latest


@dataclass(frozen=True)
class TimeWindowSpec:
    """Half-open windows of length ``seconds`` that start every ``slide_seconds``, aligned to ``align_to``."""

    seconds: int
    slide_seconds: int
    align_to: datetime

    def of(self, time_col: str = "updated_at") -> Column:
        """Return the ``window`` struct for each window containing the timestamp."""
        offset = int(self.align_to.timestamp()) % self.slide_seconds
        return F.window(
            time_col,
            *[
                f"{length} seconds"
                for length in (self.seconds, self.slide_seconds, offset)
            ],
        )

    def assign(self, versions: DataFrame) -> DataFrame:
        """Return one row per version and containing window, adding ``window_start``."""
        assigned = versions.select("*", self.of())
        return assigned.select(
            *versions.columns, F.col("window.start").alias("window_start")
        )


# Default windows for revision detection and burst suppression, and the inactivity gap that ends a session.
REVISION_WINDOWS = TimeWindowSpec(19, 19, datetime(2024, 5, 29, 1, tzinfo=timezone.utc))
BURST_WINDOWS = TimeWindowSpec(10, 5, datetime(2024, 5, 29, tzinfo=timezone.utc))
SESSION_GAP_SECONDS = 60


def _version_order() -> Column:
    return F.struct("updated_at", "seq")


def collect_versions(
    versions: DataFrame, window_spec: TimeWindowSpec = REVISION_WINDOWS
) -> DataFrame:
    """Collect the ordered version ``seqs`` and the first and last headline per article and window.

    Only sequence numbers are collected. Use ``filter_revised_versions`` to keep full rows.
    """
    grouped = versions.groupBy("id", window_spec.of()).agg(
        F.sort_array(F.collect_list(_version_order()))["seq"].alias("seqs"),
        F.min_by("headline", _version_order()).alias("first_headline"),
        F.max_by("headline", _version_order()).alias("last_headline"),
    )
    return grouped.select(
        "id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        F.size("seqs").cast("bigint").alias("n_versions"),
        "seqs",
        "first_headline",
        "last_headline",
    )


def summarize_windows(versions: DataFrame, window_spec: TimeWindowSpec) -> DataFrame:
    """Return the version count and the first and last version per article and window, using fixed-size state."""
    grouped = versions.groupBy("id", window_spec.of()).agg(
        F.count("*").alias("n_versions"),
        F.min(_version_order())["seq"].alias("first_seq"),
        F.max(F.struct("updated_at", "seq", "headline")).alias("last"),
    )
    return grouped.select(
        "id",
        F.col("window.start").alias("window_start"),
        "n_versions",
        "first_seq",
        F.col("last.seq").alias("last_seq"),
        F.col("last.headline").alias("last_headline"),
    )


def deduplicate_per_window(
    versions: DataFrame,
    window_spec: TimeWindowSpec,
    arrival_col: str,
    keep: str = "first",
) -> DataFrame:
    """Keep the ``"first"`` or ``"last"`` version of each article in each window."""
    deduplicate = {"first": earliest, "last": latest}[keep]
    return deduplicate(
        window_spec.assign(versions),
        ["id", "window_start"],
        ["updated_at", arrival_col],
    )


def filter_revised_versions(windowed: DataFrame, arrival_col: str) -> DataFrame:
    """Keep rows whose article has multiple versions in the same window, adding ``version_no`` and ``n_versions``."""
    return with_version_numbers(windowed, arrival_col).filter(F.col("n_versions") > 1)


def with_version_numbers(windowed: DataFrame, arrival_col: str) -> DataFrame:
    """Add ``version_no`` and ``n_versions``, computed per article and ``window_start``."""
    counts = {"version_no": count_before(), "n_versions": count_after()}
    version_no = F.col("version_no") + 1
    counted = with_window_columns(
        windowed, ["id", "window_start"], ["updated_at", arrival_col], **counts
    )
    return counted.withColumns(
        {
            "version_no": version_no.cast("int"),
            "n_versions": version_no + F.col("n_versions"),
        }
    )


def aggregate_partial_sessions(
    versions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate versions per article into time buckets of ``gap_seconds``, which cannot span two sessions.

    However often an article is sent, it produces at most one row per bucket for ``merge_sessions``.
    """
    period = period_start(F.col("updated_at"), gap_seconds).alias("period")
    partial_sessions = versions.groupBy("id", period).agg(
        F.min("updated_at").alias("first_at"),
        F.count("*").alias("n_versions"),
        F.max(F.struct("updated_at", "seq", "headline")).alias("last"),
    )
    return partial_sessions.select(
        "id", "first_at", "n_versions", "last.*"
    ).withColumnsRenamed(
        {"updated_at": "last_at", "seq": "last_seq", "headline": "last_headline"}
    )


def merge_sessions(
    partial_sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge an article's partial sessions that overlap or are at most ``gap_seconds`` apart."""
    timeout_seconds = (
        F.unix_seconds("last_at") - F.unix_seconds("first_at") + gap_seconds
    )
    sessions = partial_sessions.groupBy(
        "id", F.session_window("first_at", F.make_interval(secs=timeout_seconds))
    ).agg(
        F.min("first_at").alias("first_at"),
        F.sum("n_versions").alias("n_versions"),
        F.max(F.struct("last_at", "last_seq", "last_headline")).alias("last"),
    )
    return sessions.select(
        "id",
        "first_at",
        "last.last_at",
        "n_versions",
        "last.last_seq",
        "last.last_headline",
    )


def sweep_window_lengths(
    versions: DataFrame,
    lengths: Sequence[int] = (19, 20, 60),
    align_to: datetime = REVISION_WINDOWS.align_to,
) -> DataFrame:
    """For each window length, count the revisions detected and the nearby version pairs split by a window boundary."""
    length = F.col("window_seconds")
    offset_seconds = F.col("second")
    size = F.col("size")
    exploded_lengths = F.explode(F.lit(list(lengths))).alias("window_seconds")
    offsets = versions.select(
        "id", (F.unix_seconds("updated_at") - int(align_to.timestamp())).alias("second")
    )
    groups = (
        offsets.select("*", exploded_lengths)
        .groupBy(
            "window_seconds", "id", F.floor(offset_seconds / length).alias("window_no")
        )
        .agg(
            F.count("*").alias("size"),
            F.min(offset_seconds).alias("first"),
            F.max(offset_seconds).alias("last"),
        )
    )
    # Only the last version of one window and the first of the next can be a split pair. Emitting a row for
    # both boundaries of each group avoids sorting an article's versions.
    start_boundary = F.struct(F.col("window_no"), size, F.col("first"), F.lit(None))
    end_boundary = F.struct(
        F.col("window_no") + 1, F.lit(0), F.lit(None), F.col("last")
    )
    boundary_schema = "struct<boundary:bigint,size:bigint,first:bigint,last:bigint>"
    boundary_structs = F.array(
        start_boundary.cast(boundary_schema), end_boundary.cast(boundary_schema)
    )
    boundaries = (
        groups.select("window_seconds", "id", F.inline(boundary_structs))
        .groupBy("window_seconds", "id", "boundary")
        .agg(
            F.max(size).alias("size"),
            (F.max("first") - F.max("last") < length).alias("is_split"),
        )
    )
    counts = {
        "n_groups": F.count_if(size > 0),
        "n_revised_groups": F.count_if(size > 1),
        "n_revised_articles": F.count_distinct(F.when(size > 1, F.col("id"))),
        "n_pairs_caught": F.sum(F.greatest(size - 1, F.lit(0))),
        "n_pairs_split": F.count_if("is_split"),
    }
    # A placeholder row per length keeps that length in the result when there are no versions.
    placeholders = versions.sparkSession.range(1, numPartitions=1).select(
        exploded_lengths
    )
    return (
        boundaries.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("window_seconds")
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
