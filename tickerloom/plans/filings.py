"""Query plans that derive tickers, pages, metadata and index records from filing feed entries."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.text import (
    CLEANING_PRESETS,
    apply_preset,
    clean,
    collapse_whitespace,
)
from tickerloom.jobs import filing_index, filings
from tickerloom.models.embedding import OFFLINE_EMBEDDER, embedding
from tickerloom.models.parsing import with_layout
from tickerloom.operators import components, elements, feeds
from tickerloom.operators.events import decode_valid_events
from tickerloom.operators.rejects import filter_accepted
from tickerloom.plans.feeds import ARCHIVE_URL, recorded_web
from tickerloom.session import repartition_small_scan, work_folder
from tickerloom.sources.tables import load, get_table_locations
from tickerloom.sources.web import SINGLE_ATTEMPT, RecordedWeb
from tickerloom.streaming.runner import BOUNDED


def explode_atom_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each feed snapshot into one filing row per complete entry."""
    return filings.parse_snapshots(
        spark,
        *get_table_locations(data_dir, "filing_polls"),
        work_folder(spark, "entries"),
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in each feed from the overlap between consecutive snapshots."""
    return feeds.detect_feed_gaps(
        repartition_small_scan(load(spark, data_dir, "filing_polls"))
    )


def filer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of filers linked by shared filings."""
    return components.group_connected_filers(
        filter_accepted(
            feeds.parse_feed_entries(
                repartition_small_scan(load(spark, data_dir, "filing_polls"))
            )
        )
    )


def enrich_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deduplicated filing's ticker, or the reason none was found."""
    input_paths = get_table_locations(data_dir, "filing_polls", "company_tickers")
    fetcher = recorded_web(spark, data_dir)
    outcomes = filings.find_tickers(
        spark,
        *input_paths,
        work_folder(spark, "tickers"),
        web=fetcher,
        archive_url=ARCHIVE_URL,
    )
    return outcomes.select("id", "cik", "form_type", "outcome", "ticker")


def _ingest(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    input_paths = get_table_locations(data_dir, "filing_polls", "company_tickers")
    return filings.ingest_filings(
        spark,
        *input_paths,
        output,
        web=recorded_web(spark, data_dir),
        archive_url=ARCHIVE_URL,
    )


def ingested_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of polls and return the archive of deduplicated filings."""
    return _ingest(spark, data_dir, work_folder(spark, "filings"))


def dedupe_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate filing lines, keeping those whose id was not seen in the preceding hour."""
    return filings.drop_recent_repeats(
        spark,
        *get_table_locations(data_dir, "filing_lines"),
        work_folder(spark, "passed"),
    )


def ticker_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows of the ticker listing files in the corpus."""
    return filings.load_ticker_listings(
        load(spark, data_dir, "corpus_files"), work_folder(spark, "listings")
    )


def _load_filing_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        recorded_web(spark, data_dir)
        .outcomes(SINGLE_ATTEMPT)
        .filter(F.col("url").endswith(".txt"))
    )


def partition_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each filing text into pages."""
    return filing_index.split_pages(
        _load_filing_texts(spark, data_dir), work_folder(spark, "pages")
    )


def partition_binary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each fetched PDF, image and plain-text file into paragraphs with their page layout positions."""
    file_responses = load(spark, data_dir, "file_responses")
    web_responses = load(spark, data_dir, "web_responses")
    web_only_outcomes = (
        RecordedWeb(web_responses)
        .outcomes(SINGLE_ATTEMPT)
        .join(file_responses, "url", "left_anti")
    )
    outcomes = (
        RecordedWeb(file_responses)
        .outcomes(SINGLE_ATTEMPT)
        .unionByName(web_only_outcomes)
    )
    return with_layout(filing_index.parse_files(outcomes, work_folder(spark, "parsed")))


def fund_ticker_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the share classes reported by filers missing from the ticker directory."""
    pages = elements.split_page_elements(_load_filing_texts(spark, data_dir))
    all_elements = pages.unionByName(
        load(spark, data_dir, "filing_elements").drop("meta")
    )
    return filings.derive_fund_tickers(
        load(spark, data_dir, "filing_lines"), all_elements, work_folder(spark, "funds")
    )


def collect_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the share-class tickers of each scanned filing, omitting filings with none."""
    return elements.extract_source_symbols(load(spark, data_dir, "filing_elements"))


def propagate_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty elements, each enriched with its filing's share-class tickers."""
    return elements.propagate_symbols(
        load(spark, data_dir, "filing_elements").drop("meta")
    )


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every cleaning preset to the text of each deduplicated element."""
    deduplicated = elements.deduplicate_elements(
        load(spark, data_dir, "filing_elements").drop("meta")
    )
    cleaned_cols = [
        apply_preset(F.col("squeezed"), name).alias(name) for name in CLEANING_PRESETS
    ]
    return deduplicated.withColumn(
        "squeezed", collapse_whitespace(F.col("text"))
    ).select(*elements.ELEMENT_KEY, *cleaned_cols)


def flatten_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each element's nested metadata into key-value rows."""
    return elements.explode_flattened_meta(load(spark, data_dir, "filing_elements"))


def merge_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each element's metadata with the metadata of its filing event and the embedder."""
    events = decode_valid_events(load(spark, data_dir, "filing_lines"))
    return elements.explode_merged_meta(
        load(spark, data_dir, "filing_elements"), events, OFFLINE_EMBEDDER.name
    )


def first_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lightweight index by embedding only the first element of each scanned filing."""
    first_elements = elements.get_first_elements(
        load(spark, data_dir, "filing_elements").drop("meta")
    )
    chunks = first_elements.select(
        *elements.ELEMENT_KEY, clean(F.col("text"), "alnum").alias("content"), "symbol"
    )
    return chunks.withColumn("vector", embedding("content"))


def indexed_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the stream of filing lines and return the index records."""
    input_paths = get_table_locations(data_dir, "filing_lines")
    fetcher = recorded_web(spark, data_dir)
    return filing_index.index_filings(
        spark, *input_paths, work_folder(spark, "index"), web=fetcher
    ).drop("seq", "uploaded_at")


def indexed_parsed_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the elements of scanned filings into cleaned, embedded documents."""
    input_paths = get_table_locations(data_dir, "filing_elements")
    return filing_index.index_parsed_filings(
        spark, *input_paths, work_folder(spark, "documents")
    )


def feed_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and indexing as separate jobs linked by JSON Lines, then reconcile their outputs per filing."""
    output_dir = work_folder(spark, "feed-to-index")
    archive = _ingest(spark, data_dir, f"{output_dir}/ingestion")
    index = filing_index.index_filings(
        spark,
        f"{output_dir}/ingestion/archive",
        f"{output_dir}/indexing",
        web=recorded_web(spark, data_dir),
        options=replace(BOUNDED, line_format="text"),
    )
    return filing_index.reconcile(archive, index)
