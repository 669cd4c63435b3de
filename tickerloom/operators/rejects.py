"""Tag invalid rows with a ``reject_reason`` instead of dropping them, so that they can be repaired."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECTS_SCHEMA = "source string, position bigint, item_index int, reject_reason string, payload string"


def mark_rejected(rows: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``reject_reason`` on rows matching ``condition``, preserving any existing reason."""
    return rows.withColumn(
        "reject_reason", F.coalesce("reject_reason", F.when(condition, reason))
    )


def filter_accepted(rows: DataFrame) -> DataFrame:
    """Keep the rows with a null ``reject_reason`` and drop that column."""
    return rows.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def select_rejects(
    rows: DataFrame,
    source: str | Column,
    payload: str | Column,
    position: str | None = None,
    item_index: str | None = None,
) -> DataFrame:
    """Project rejected rows to ``REJECTS_SCHEMA``. The last three arguments refer to columns."""
    return rows.filter(F.col("reject_reason").isNotNull()).select(
        F.lit(source).alias("source"),
        (F.col(position) if position else F.lit(None)).cast("bigint").alias("position"),
        (F.col(item_index) if item_index else F.lit(None))
        .cast("int")
        .alias("item_index"),
        "reject_reason",
        (F.col(payload) if isinstance(payload, str) else payload).alias("payload"),
    )


def select_rejected_lines(lines: DataFrame, feed: str | Column) -> DataFrame:
    """Project a feed's rejected lines to ``REJECTS_SCHEMA``."""
    return select_rejects(lines, feed, "raw_line", "line_id")


def select_failed_fetches(outcomes: DataFrame) -> DataFrame:
    """Project failed fetches to ``REJECTS_SCHEMA``, with the URL as the payload."""
    flagged = outcomes.withColumn(
        "reject_reason", F.when(~F.col("fetched"), "fetch_failed")
    )
    return select_rejects(flagged, "web", "url")
