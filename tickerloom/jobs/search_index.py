"""Jobs that load, validate and maintain the search index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import schemas
from tickerloom.models.embedding import OFFLINE_EMBEDDER, Embedder, embedding
from tickerloom.operators.index import (
    RETENTION_HOURS,
    checked_uploads,
    get_current_records,
    find_duplicate_ids,
    mark_expired,
    mark_outdated,
    filter_valid_uploads,
)
from tickerloom.operators.rejects import filter_accepted, select_rejects
from tickerloom.operators.rows import earliest
from tickerloom.operators.skew import is_small_input, prefilter_by_keys, salted_join
from tickerloom.schemas import DIMENSIONS
from tickerloom.session import cached, materialize
from tickerloom.sources.model_tags import ModelTag, read_model_tag, write_model_tag
from tickerloom.sources.quarantine import write_rejects
from tickerloom.sources.search_service import (
    RECORDS_PER_REQUEST,
    SYNC_STATUS_SCHEMA,
    Transport,
    dry_run,
    sync_records,
    upload_records,
)
from tickerloom.sources.store import BatchTable, KeyedTable, publish_snapshot
from tickerloom.sources.tables import read_table
from tickerloom.streaming.runner import DRAIN, StreamOptions, run_stream, stream_table

RECORD_FIELDS = ("seq", "uploaded_at", "content", "meta", "vector")


def _open_index_table(spark: SparkSession, output: str, dimensions: int) -> KeyedTable:
    write_model_tag(spark, f"{output}/index", ModelTag(None, dimensions))
    return KeyedTable(spark, f"{output}/index", schemas.UPLOADS_SCHEMA, ["id"])


def read_index(
    spark: SparkSession, path: str, fields: Sequence[str] = RECORD_FIELDS
) -> DataFrame:
    """Read the ``id`` and the given fields of each index record.

    ``path`` points to an upload log or to any job's keyed chunk table. Fields missing from the table are null.
    """
    df = read_table(spark, path, schemas.UPLOADS_SCHEMA)
    if not KeyedTable.exists(spark, path):
        valid_df = filter_valid_uploads(
            df, (read_model_tag(spark, path) or ModelTag()).dimensions
        )
        df = get_current_records(
            valid_df.select(*dict.fromkeys(["id", "seq", *fields]))
        )
    return df.select("id", *fields)


def with_texts(hits_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Join ``content`` and ``meta`` from the stored index rows onto search hits by ``id`` and ``seq``.

    Fetching text only for the final hits keeps it out of the search's shuffles and Python workers.
    """
    seq_fill = {"seq": F.zeroifnull("seq")}
    top_df = (
        hits_df
        if is_small_input(hits_df) and is_small_input(index_df)
        else materialize(hits_df)
    ).withColumns(seq_fill)
    texts_df = index_df.withColumns(seq_fill).select("id", "seq", "content", "meta")
    return salted_join(
        top_df,
        prefilter_by_keys(texts_df, top_df, ["id", "seq"]).hint("merge"),
        ["id", "seq"],
    ).drop("seq")


def load_index(
    spark: SparkSession,
    uploads: str,
    output: str,
    *,
    on_duplicate: str = "overwrite",
    dimensions: int = DIMENSIONS,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Upsert a stream of uploads into ``<output>/index``, creating the index if it does not exist.

    When an id has several valid uploads, ``"overwrite"`` keeps the latest and ``"skip"`` keeps the earliest.
    """
    if on_duplicate not in ("overwrite", "skip"):
        raise ValueError(f"Unknown policy {on_duplicate!r}; use 'overwrite' or 'skip'.")
    index_table = _open_index_table(spark, output, dimensions)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(checked_uploads(batch_df, dimensions)) as checked_df:
            write_rejects(
                output, batch_id, select_rejects(checked_df, "uploads", "id", "seq")
            )
            valid_df = filter_accepted(checked_df)
            if on_duplicate == "overwrite":
                records_df = index_table.improvements(
                    get_current_records(valid_df), ["seq"], before=batch_id
                )
            else:
                records_df = earliest(valid_df, ["id"], ["seq"]).join(
                    index_table.lookup(valid_df, batch_id), "id", "left_anti"
                )
            index_table.write(records_df, batch_id)

    run_stream(
        stream_table(spark, uploads, schemas.UPLOADS_SCHEMA, options),
        process_batch,
        output,
        options,
    )
    return index_table.read()


def load_index_strictly(
    spark: SparkSession, uploads: str, output: str, *, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Insert all valid uploads into ``<output>/index``, or none if any id would be duplicated. Return the conflicts."""
    index_table = _open_index_table(spark, output, dimensions)
    valid_df = filter_valid_uploads(
        read_table(spark, uploads, schemas.UPLOADS_SCHEMA), dimensions
    )
    with cached(
        valid_df.unionByName(index_table.read()).select("id", "seq", "content")
    ) as combined_df:
        conflicts_df = publish_snapshot(
            find_duplicate_ids(combined_df), f"{output}/conflicts"
        )
    if conflicts_df.isEmpty():
        index_table.write(valid_df)
    return conflicts_df


def validate_uploads(
    spark: SparkSession, uploads: str, output: str, *, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Split uploads into ``<output>/valid`` and ``<output>/refused``, and return each upload's validation result."""
    n_dims = F.array_size("vector")
    checked_df = checked_uploads(
        read_table(spark, uploads, schemas.UPLOADS_SCHEMA), dimensions
    ).withColumn("n_dims", n_dims)
    valid_df = publish_snapshot(filter_accepted(checked_df), f"{output}/valid")
    rejected_df = publish_snapshot(
        checked_df.dropna(subset="reject_reason"), f"{output}/refused"
    )
    return valid_df.unionByName(rejected_df, allowMissingColumns=True).select(
        "seq", "id", "n_dims", "reject_reason"
    )


def upload_index(
    spark: SparkSession,
    index: str,
    output: str,
    *,
    transport: Transport = dry_run,
    records_per_request: int = RECORDS_PER_REQUEST,
) -> DataFrame:
    """Upload every index record to a search service and write the responses to ``<output>/statuses``."""
    records_df = read_index(spark, index, ["content", "meta", "vector"])
    return publish_snapshot(
        upload_records(records_df, transport, records_per_request), f"{output}/statuses"
    )


def sync_search_service(
    spark: SparkSession,
    uploads: str,
    output: str,
    *,
    transport: Transport = dry_run,
    records_per_request: int = RECORDS_PER_REQUEST,
    dimensions: int = DIMENSIONS,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Incrementally sync a stream of uploads to a search service, sending only new or changed records.

    ``<output>/statuses`` stores the status of each upload, and ``<output>/held`` a digest of each accepted record.
    """
    status_table = BatchTable(spark, f"{output}/statuses", SYNC_STATUS_SCHEMA)
    digest_table = KeyedTable(
        spark,
        f"{output}/held",
        "id string, held_seq bigint, held_digest binary",
        ["id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = salted_join(
            checked_uploads(batch_df, dimensions),
            digest_table.lookup(batch_df, batch_id),
            ["id"],
            "left",
        )
        statuses_df = status_table.write(
            sync_records(candidates_df, transport, records_per_request), batch_id
        )
        accepted_df = statuses_df.filter(F.col("status") == "success").select(
            "id", "seq", "digest"
        )
        digest_table.write(
            get_current_records(accepted_df).toDF(*digest_table.schema.names), batch_id
        )

    run_stream(
        stream_table(spark, uploads, schemas.UPLOADS_SCHEMA, options),
        process_batch,
        output,
        options,
    )
    return status_table.read().drop("digest")


def _rewrite_without_flagged(
    df: DataFrame, flag_col: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Publish the ids of the flagged records, then the remaining records. The source index is not modified."""
    removed_df = publish_snapshot(
        df.filter(flag_col).drop("content", "meta", "vector"), f"{output}/removed"
    )
    return publish_snapshot(df.filter(~F.col(flag_col)), f"{output}/index"), removed_df


def compact_index(spark: SparkSession, index: str, output: str) -> DataFrame:
    """Rewrite an index to ``<output>/index``, dropping superseded uploads and chunks of older article versions."""
    write_model_tag(spark, f"{output}/index", read_model_tag(spark, index))
    with cached(read_index(spark, index)) as records_df:
        retained_df, _ = _rewrite_without_flagged(
            mark_outdated(records_df), "outdated", output
        )
    return retained_df


def expire_index(
    spark: SparkSession, index: str, output: str, *, hours: int = RETENTION_HOURS
) -> DataFrame:
    """Rewrite an index to ``<output>/index`` without expired records, and return each record's expiry status."""
    write_model_tag(spark, f"{output}/index", read_model_tag(spark, index))
    with cached(read_index(spark, index)) as records_df:
        retained_df, removed_df = _rewrite_without_flagged(
            mark_expired(records_df, hours), "expired", output
        )
    return (
        retained_df.select(removed_df.columns)
        .union(removed_df)
        .select("id", "dated_at", "expired")
    )


def embed_anew(
    spark: SparkSession,
    uploads: str,
    output: str,
    *,
    embedder: Embedder = OFFLINE_EMBEDDER,
) -> DataFrame:
    """Re-embed the latest upload of each id into ``<output>/index``, replacing any existing vector."""
    write_model_tag(spark, f"{output}/index", embedder)
    uploads_df = (
        read_table(spark, uploads, schemas.UPLOADS_SCHEMA)
        .drop("vector")
        .filter(F.col("id") != "")
    )
    embedded_df = get_current_records(uploads_df).withColumn(
        "vector", embedding("content", embedder)
    )
    model_cols = {"model": F.lit(embedder.name), "n_dims": F.lit(embedder.dimensions)}
    return publish_snapshot(embedded_df.withColumns(model_cols), f"{output}/index")
