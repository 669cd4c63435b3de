"""Query plans that convert articles, web pages and notes into documents, chunks and document stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.jobs import feed_index, news_index, page_index
from tickerloom.operators import documents
from tickerloom.plans.feeds import recorded_web
from tickerloom.session import repartition_small_scan, work_folder
from tickerloom.sources.files import filter_by_file_name
from tickerloom.sources.tables import load, get_table_locations
from tickerloom.sources.web import WITH_RETRIES


def _load_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_file_name(load(spark, data_dir, "corpus_files"), "*.md")


def corpus_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the Markdown notes in the corpus, with their size and SHA-256 hash for change detection."""
    fingerprint_cols = [
        F.octet_length("body").cast("bigint").alias("n_bytes"),
        F.sha2("body", 256).alias("sha256"),
    ]
    return _load_notes(spark, data_dir).select(
        "file_path", "modified_at", *fingerprint_cols
    )


def news_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert article versions that have content to plain-text documents."""
    columns = ["seq", "id", "content", "headline", "summary", "url", "symbols"]
    return documents.build_news_documents(
        repartition_small_scan(load(spark, data_dir, "news_versions").select(columns))
    )


def html_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and text of each fetched web page."""
    return documents.build_page_documents(
        recorded_web(spark, data_dir).outcomes(WITH_RETRIES)
    )


def partition_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each Markdown note into sections."""
    return documents.note_sections(_load_notes(spark, data_dir))


def split_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each article version into chunks of five passages."""
    chunks = documents.split_passages(
        repartition_small_scan(
            load(spark, data_dir, "news_versions").select("seq", "id", "content")
        )
    )
    return chunks.select("seq", "chunk_index", "id", "n_passages", "content")


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into chunks of five words."""
    return documents.split_words(
        repartition_small_scan(load(spark, data_dir, "documents"))
    )


def indexed_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store of article chunks that the stream of news lines leads to."""
    return news_index.index_news(
        spark,
        *get_table_locations(data_dir, "news_lines"),
        work_folder(spark, "articles"),
    ).drop("meta")


def indexed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunks of each article's first version in every sliding window."""
    chunks = news_index.index_windowed(
        spark,
        *get_table_locations(data_dir, "news_lines"),
        work_folder(spark, "bursts"),
    )
    return chunks.drop("updated_at")


def indexed_page_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the page linked from each streamed news event and return its chunks."""
    input_paths = get_table_locations(data_dir, "news_lines")
    fetcher = recorded_web(spark, data_dir)
    return page_index.index_pages_stream(
        spark, *input_paths, work_folder(spark, "pages"), web=fetcher
    ).drop("meta")


def indexed_page_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-index all pages linked from the news archive and return the stored chunks."""
    input_paths = get_table_locations(data_dir, "news_lines")
    fetcher = recorded_web(spark, data_dir)
    return page_index.index_pages_batch(
        spark, *input_paths, work_folder(spark, "pages"), web=fetcher
    )


def indexed_local_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the notes and return the stored five-word chunks."""
    return page_index.index_files(
        load(spark, data_dir, "corpus_files"), work_folder(spark, "notes")
    )


def indexed_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a single index from the news and filing streams."""
    input_paths = get_table_locations(data_dir, "news_lines", "filing_lines")
    fetcher = recorded_web(spark, data_dir)
    return feed_index.index_all_feeds(
        spark, *input_paths, work_folder(spark, "feeds"), web=fetcher
    )


def embed_versions_with_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the chunks of every article version, flagging those that reused a cached vector."""
    output_dir = work_folder(spark, "embedded")
    return news_index.embed_versions(
        spark,
        *get_table_locations(data_dir, "news_lines"),
        f"{output_dir}/vectors",
        output_dir,
    )
