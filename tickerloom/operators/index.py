"""Search index table operations: upload validation, current state, retention and backfill."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.json import as_integer, get_json_field, parse_json
from tickerloom.functions.times import event_time, seconds_between
from tickerloom.functions.vectors import is_nonzero_vector, get_vector_error
from tickerloom.operators.revisions import VERSION_ORDER
from tickerloom.operators.rows import compute_once, latest, top
from tickerloom.operators.skew import salted_join
from tickerloom.schemas import DIMENSIONS

RETENTION_HOURS = 48


def upload_reject_reason(dimensions: int = DIMENSIONS) -> Column:
    """Return the reason the index would reject an upload, or null if it is valid."""
    has_id = F.zeroifnull(F.octet_length("id")) > 0
    return F.when(~has_id, "no_id").otherwise(
        get_vector_error(F.col("vector"), dimensions)
    )


def checked_uploads(uploads: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Add a ``reject_reason`` column, which is null for valid uploads."""
    return uploads.withColumn("reject_reason", upload_reject_reason(dimensions))


def filter_valid_uploads(uploads: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Return the uploads that pass validation."""
    return uploads.filter(upload_reject_reason(dimensions).isNull())


def get_current_records(valid_uploads: DataFrame) -> DataFrame:
    """Return the latest valid upload per id. Select the needed columns first, as all of them are shuffled."""
    return latest(valid_uploads, ["id"], ["seq"])


def filter_searchable(records: DataFrame) -> DataFrame:
    """Return the records with a nonzero vector, as required for vector search."""
    return records.filter(is_nonzero_vector(F.col("vector")))


def meta_field(name: str, as_type: str = "string") -> Column:
    """Extract a field from a record's ``meta`` JSON, or null if the JSON is malformed."""
    return get_json_field(parse_json(F.col("meta")), name, as_type)


def find_duplicate_ids(documents: DataFrame) -> DataFrame:
    """Return duplicate ids with their first two ``seq`` values and their upload and distinct content counts."""
    content_hash = F.coalesce(F.sha2("content", 256), F.lit(""))
    counts = documents.groupBy("id").agg(
        F.count("*").alias("n_uploads"),
        F.min("seq").alias("first_seq"),
        F.count_distinct(content_hash).alias("n_contents"),
    )
    second_uploads = top(
        documents.select("id", "seq"), ["id"], ["seq"], 2, "place"
    ).filter(F.col("place") == 2)
    conflicts = counts.join(second_uploads, "id")
    return conflicts.select(
        "id", "n_uploads", "first_seq", F.col("seq").alias("conflict_seq"), "n_contents"
    )


def mark_outdated(records: DataFrame) -> DataFrame:
    """Add ``url``, ``version_at`` and an ``outdated`` flag, set if a later version of the same url is indexed."""
    meta = F.col("parsed")
    version_columns = {
        "url": get_json_field(meta, "url"),
        "version_at": event_time(get_json_field(meta, "updated_at")),
    }
    versioned = (
        compute_once(records, "parsed", parse_json(F.col("meta")))
        .withColumns(version_columns)
        .drop("parsed")
    )
    latest_by_url = versioned.groupBy("url").agg(F.max("version_at").alias("newest_at"))
    is_outdated = (F.col("version_at") < F.col("newest_at")).eqNullSafe(True)
    return (
        salted_join(versioned, latest_by_url, ["url"], "left")
        .withColumn("outdated", is_outdated)
        .drop("newest_at")
    )


def mark_expired(records: DataFrame, hours: int = RETENTION_HOURS) -> DataFrame:
    """Add ``dated_at`` and an ``expired`` flag, set if that time is more than ``hours`` before the last upload."""
    timestamped = records.withColumn(
        "dated_at", F.coalesce(event_time(meta_field("updated_at")), "uploaded_at")
    )
    last_uploaded_at = records.select(F.max("uploaded_at")).scalar()
    return timestamped.withColumn(
        "expired", seconds_between(F.col("dated_at"), last_uploaded_at) > hours * 3600
    )


def find_backfill_tasks(versions: DataFrame, records: DataFrame) -> DataFrame:
    """Return the add, refresh and delete tasks needed to sync the index with the latest article versions."""
    has_content = (F.zeroifnull(F.octet_length("content")) > 0).alias("is_wanted")
    articles = latest(
        versions.select("id", *VERSION_ORDER, has_content), ["id"], VERSION_ORDER
    )
    meta = F.col("parsed")
    indexed = (
        compute_once(records, "parsed", parse_json(F.col("meta")))
        .groupBy(as_integer(get_json_field(meta, "id", "variant")).alias("id"))
        .agg(
            F.max(event_time(get_json_field(meta, "updated_at"))).alias("indexed_at"),
            F.count("*").alias("n_records"),
        )
        .dropna(subset="id")
    )
    should_index = F.col("is_wanted").eqNullSafe(True)
    is_indexed = F.col("n_records").isNotNull()
    is_stale = F.col("indexed_at").isNull() | (
        F.col("indexed_at") < F.col("updated_at")
    )
    task = (
        F.when(should_index & ~is_indexed, "add")
        .when(should_index & is_stale, "refresh")
        .when(~should_index & is_indexed, "delete")
    )
    tasks = articles.join(indexed, "id", "full").select(
        "id",
        task.alias("task"),
        F.col("updated_at").alias("latest_at"),
        "indexed_at",
        F.zeroifnull("n_records").alias("n_records"),
    )
    return tasks.dropna(subset="task")
