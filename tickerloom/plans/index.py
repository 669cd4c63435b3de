"""Query plans for loading, validating and maintaining the search index."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import search_index
from tickerloom.operators.index import find_backfill_tasks
from tickerloom.operators.revisions import filter_valid_versions
from tickerloom.session import work_folder
from tickerloom.sources.tables import load, get_table_locations


def _input_output_paths(spark: SparkSession, data_dir: str) -> list[str]:
    return [
        *get_table_locations(data_dir, "index_records"),
        work_folder(spark, "index"),
    ]


def loaded_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the index, keeping the latest valid upload for each id."""
    index = search_index.load_index(spark, *_input_output_paths(spark, data_dir))
    return index.select("id", *search_index.RECORD_FIELDS)


def write_documents_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the document store, keeping the first valid upload for each id and skipping duplicates."""
    store = search_index.load_index(
        spark, *_input_output_paths(spark, data_dir), on_duplicate="skip"
    )
    return store.select("id", "seq", "content", "meta")


def write_documents_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conflicting ids that cause a write to fail when duplicates are not allowed."""
    return search_index.load_index_strictly(
        spark, *_input_output_paths(spark, data_dir)
    )


def index_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload and report its reject reason, if any."""
    return search_index.validate_uploads(spark, *_input_output_paths(spark, data_dir))


def index_upload_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the index upload and return the status of each record."""
    return search_index.upload_index(spark, *_input_output_paths(spark, data_dir))


def index_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the index by removing stale chunks from older versions."""
    compacted = search_index.compact_index(spark, *_input_output_paths(spark, data_dir))
    return compacted.select("id", "seq", "url", "version_at", "content")


def index_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's timestamp and whether it is past the retention period."""
    return search_index.expire_index(spark, *_input_output_paths(spark, data_dir))


def index_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the articles to add to, refresh in or delete from the index."""
    records = search_index.read_index(
        spark, *get_table_locations(data_dir, "index_records"), ["meta"]
    )
    return find_backfill_tasks(
        filter_valid_versions(load(spark, data_dir, "news_versions")), records
    )


def embed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the embedding of each stored chunk."""
    embedded = search_index.embed_anew(spark, *_input_output_paths(spark, data_dir))
    return embedded.select("id", "seq", "content", "n_dims", "vector")


def synced_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the search service sync and return the outcome of each upload."""
    return search_index.sync_search_service(
        spark, *_input_output_paths(spark, data_dir)
    )
