"""Validate article versions and track the changes between them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.times import event_time
from tickerloom.operators.documents import chunk_article
from tickerloom.operators.events import decode_lines, field
from tickerloom.operators.ordered import with_window_columns, count_before, lead, lag
from tickerloom.operators.rejects import filter_accepted, mark_rejected
from tickerloom.operators.rows import compute_once, latest
from tickerloom.session import checkpoint

VERSION_ORDER = ["updated_at", "seq"]
VERSION_FIELDS = ("id", "headline", "content", "created_at", "updated_at")
VERSION_REJECT_REASONS = ("bad_created_at", "bad_updated_at", "no_id")

_TIMESTAMP_COLUMNS = ("created_at", "updated_at")


def parse_timestamps(rows: DataFrame) -> DataFrame:
    """Parse ``created_at`` and ``updated_at`` as timestamps, setting ``reject_reason`` if either is invalid."""
    if "reject_reason" not in rows.columns:
        rows = rows.withColumn("reject_reason", F.lit(None).cast("string"))
    rows = compute_once(
        rows,
        "_times",
        F.struct(*[event_time(F.col(name)).alias(name) for name in _TIMESTAMP_COLUMNS]),
    )
    rows = rows.withColumns(
        {name: F.col("_times")[name] for name in _TIMESTAMP_COLUMNS}
    ).drop("_times")
    for name in _TIMESTAMP_COLUMNS:
        rows = mark_rejected(rows, F.col(name).isNull(), f"bad_{name}")
    return rows


def validate_versions(rows: DataFrame) -> DataFrame:
    """Apply ``parse_timestamps`` and mark rows without an ``id`` as rejected."""
    return mark_rejected(parse_timestamps(rows), F.col("id").isNull(), "no_id")


def filter_valid_versions(news: DataFrame) -> DataFrame:
    """Return the news rows that have an id and two valid timestamps."""
    return filter_accepted(validate_versions(news))


def validate_version_lines(lines: DataFrame) -> DataFrame:
    """Decode lines as bare JSON objects and apply ``validate_versions``. Only rejected rows keep ``raw_line``."""
    decoded = decode_lines(lines, "object").select(
        *lines.columns, "reject_reason", *map(field, VERSION_FIELDS)
    )
    validated = validate_versions(decoded)
    return validated.withColumn(
        "raw_line", F.when(F.col("reject_reason").isNotNull(), F.col("raw_line"))
    )


def get_latest_articles(versions: DataFrame) -> DataFrame:
    """Return each article's latest version with ``n_versions``, summing the counts of pre-aggregated rows."""
    n_versions = (
        F.sum(F.coalesce("n_versions", F.lit(1)))
        if "n_versions" in versions.columns
        else F.count("*")
    )
    return latest(versions, ["id"], VERSION_ORDER, n_versions=n_versions)


def _digest(text: Column) -> Column:
    """Hash text with SHA-256, so that it can be compared without shuffling the full text."""
    return F.unhex(F.sha2(text, 256))


def build_revision_history(versions: DataFrame) -> DataFrame:
    """Return the versions that differ from the previous one, with validity periods and change flags."""
    tracked_columns = ("headline", "content", "symbols")
    projected = versions.select(
        "id",
        *VERSION_ORDER,
        "headline",
        _digest(F.col("content")).alias("content"),
        "symbols",
    )
    with_previous = with_window_columns(
        projected, ["id"], VERSION_ORDER, before=lag(F.struct(*tracked_columns))
    )
    is_first = F.col("before").isNull()
    change_flags = {
        f"{name}_changed": ~is_first & ~F.col(name).eqNullSafe(F.col("before")[name])
        for name in tracked_columns
    }
    changes = with_previous.withColumns(change_flags).filter(
        is_first | F.greatest(*change_flags)
    )
    changes = checkpoint(
        changes.select("id", *VERSION_ORDER, "headline", *change_flags)
    )
    periods = with_window_columns(
        changes,
        ["id"],
        VERSION_ORDER,
        earlier=count_before(),
        valid_to=lead(F.col("updated_at")),
    )
    return periods.select(
        "id",
        (F.col("earlier") + 1).cast("int").alias("revision_no"),
        "seq",
        F.col("updated_at").alias("valid_from"),
        "valid_to",
        "headline",
        *change_flags,
    )


def diff_chunks(versions: DataFrame) -> DataFrame:
    """Return the chunks that each version adds, changes or removes relative to the previous version."""
    chunks = F.coalesce(chunk_article(F.col("content")), F.array()).alias("chunks")
    chunked = versions.select("id", *VERSION_ORDER, chunks)
    with_previous = with_window_columns(
        chunked, ["id"], VERSION_ORDER, old=lag(F.transform("chunks", _digest))
    )
    pairs = F.arrays_zip("chunks", F.coalesce("old", F.array()).alias("old"))
    new_chunk = F.col("pair.chunks")
    old_digest = F.col("pair.old")
    change_type = (
        F.when(old_digest.isNull(), "added")
        .when(new_chunk.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        with_previous.select(
            "seq", "id", F.posexplode(pairs).alias("chunk_index", "pair")
        )
        .filter(old_digest.isNull() | ~old_digest.eqNullSafe(_digest(new_chunk)))
        .select(
            "seq",
            "chunk_index",
            "id",
            change_type.alias("change_type"),
            new_chunk.alias("content"),
        )
    )
