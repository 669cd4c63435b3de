"""Jobs that fetch, chunk and embed filings for the search index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import schemas
from tickerloom.functions.filings import text_address
from tickerloom.functions.json import as_integer
from tickerloom.functions.meta import flatten_meta, merge_meta, build_meta
from tickerloom.functions.text import clean, stable_id
from tickerloom.models.embedding import OFFLINE_EMBEDDER, Embedder, embedding
from tickerloom.models.parsing import Parser, embedded_text, parse_elements
from tickerloom.operators.elements import (
    ELEMENT_KEY,
    EVENT_META_FIELDS,
    element_meta,
    event_meta,
    has_body,
    split_page_elements,
    propagate_symbols,
    extract_pages_with_symbols,
)
from tickerloom.operators.events import decode_lines, field
from tickerloom.operators.index import upload_reject_reason
from tickerloom.operators.rejects import (
    filter_accepted,
    mark_rejected,
    select_failed_fetches,
    select_rejects,
    select_rejected_lines,
)
from tickerloom.operators.rows import latest
from tickerloom.operators.skew import salted_join
from tickerloom.session import cached, checkpoint
from tickerloom.sources.model_tags import write_model_tag
from tickerloom.sources.quarantine import write_rejects
from tickerloom.sources.store import KeyedTable, publish_snapshot
from tickerloom.sources.tables import read_table
from tickerloom.sources.web import SINGLE_ATTEMPT, Fetcher, fetch_and_store
from tickerloom.streaming.runner import BOUNDED, StreamOptions, run_lines

FILING_RECORDS_SCHEMA = (
    "url string, element_index int, content string, title string, form_type string, ticker string,"
    " symbol string, id string, meta string, vector array<float>, seq bigint, uploaded_at timestamp"
)
PARSED_DOCUMENTS_SCHEMA = (
    "source_url string, element_index int, content string, symbol string, page_number int, id string,"
    " meta string, vector array<float>"
)


def extract_filing_metadata(
    filings: DataFrame, embedder: Embedder, meta_fields: Sequence[str]
) -> DataFrame:
    """Replace ``event`` with the columns shared by all of a filing's records, including the flattened metadata."""
    extra_meta = {
        "model": F.lit(embedder.name),
        "ticker": F.col("ticker"),
        "source_url": text_address(F.col("url")),
    }
    shared_columns = {
        "source_url": extra_meta["source_url"],
        "title": field("title"),
        "form_type": field("form_type"),
        "event_symbol": field("symbol"),
        "meta": F.to_json(merge_meta(event_meta(meta_fields), build_meta(extra_meta))),
    }
    return (
        filings.withColumns(shared_columns)
        .withColumn("meta", flatten_meta(F.col("meta")))
        .drop("event")
    )


def fetch_texts(
    filings: DataFrame, web: Fetcher, output: str, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Fetch each ``source_url``. Return the successfully fetched filings with their ``body``, and all fetch results."""
    urls = filings.select(F.col("source_url").alias("url"))
    fetch_results = fetch_and_store(
        urls, web, SINGLE_ATTEMPT, f"{output}/fetched", batch_id
    )
    bodies = fetch_results.filter("fetched").select(
        F.col("url").alias("source_url"), "body"
    )
    # Force a sort-merge join: bodies compress so well that their size on disk could trigger a broadcast join.
    return bodies.hint("merge").join(filings, "source_url"), fetch_results


def split_and_clean_pages(
    texts: DataFrame, chunk_size: int, cleaning: str
) -> DataFrame:
    """Split texts into chunks of ``chunk_size`` pages, with cleaned ``content``, ``symbol`` and flattened ``meta``.

    A filing without text yields one placeholder row with no content.
    """
    page_meta = build_meta(
        {
            "symbol": F.col("symbol"),
            "page_number": F.col("element_index") * chunk_size + 1,
        }
    )
    return extract_pages_with_symbols(texts, chunk_size).withColumns(
        {
            "content": clean(F.col("text"), cleaning),
            "symbol": F.coalesce("symbol", "event_symbol"),
            "meta": F.to_json(merge_meta(F.col("meta"), page_meta)),
        }
    )


def _build_page_records(pages: DataFrame, embedder: Embedder) -> DataFrame:
    """Embed and validate cleaned pages. Invalid pages and placeholder rows for filings without text get a null id."""
    has_page = F.col("element_index").isNotNull()
    vector = F.when(has_page, embedding("content", embedder))
    records = pages.withColumns(
        {"id": stable_id("url", "element_index"), "vector": vector}
    )
    reject_reason = F.when(
        has_page, upload_reject_reason(embedder.dimensions)
    ).otherwise("no_text")
    validated = records.withColumn("reject_reason", reject_reason)
    return validated.withColumn(
        "id", F.when(F.col("reject_reason").isNull(), F.col("id"))
    )


def index_filings(
    spark: SparkSession,
    lines: str,
    output: str,
    *,
    web: Fetcher,
    chunk_size: int = 1,
    cleaning: str = "alnum",
    meta_fields: Sequence[str] = EVENT_META_FIELDS,
    embedder: Embedder = OFFLINE_EMBEDDER,
    options: StreamOptions = BOUNDED,
) -> DataFrame:
    """Upsert one record per ``chunk_size`` pages of each incoming filing into ``<output>/index``.

    The default ``cleaning`` keeps only letters and digits; ``"markup"`` keeps amounts such as $1.25.
    """
    write_model_tag(spark, f"{output}/index", embedder)
    index = KeyedTable(
        spark,
        f"{output}/index",
        f"{FILING_RECORDS_SCHEMA}, reject_reason string",
        ["url"],
        live_column="id",
    )
    column_renames = {
        "line_id": "seq",
        "written_at": "uploaded_at",
        "envelope_key": "ticker",
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            mark_rejected(decode_lines(batch), F.col("url").isNull(), "no_url")
        ) as validated:
            events = (
                filter_accepted(validated)
                .select("url", "event", *column_renames)
                .withColumnsRenamed(column_renames)
            )
            updates = index.improvements(
                latest(events, ["url"], ["seq"]), ["seq"], before=batch_id
            )
            with cached(
                extract_filing_metadata(updates, embedder, meta_fields)
            ) as filings:
                texts, fetch_results = fetch_texts(filings, web, output, batch_id)
                pages = index.by_bucket(
                    split_and_clean_pages(texts, chunk_size, cleaning)
                )
                written = index.write(_build_page_records(pages, embedder), batch_id)
            rejected_records = select_rejects(
                written, "index", "url", "seq", "element_index"
            )
            write_rejects(
                output,
                batch_id,
                select_rejected_lines(validated, "filings"),
                select_failed_fetches(fetch_results),
                rejected_records,
            )

    run_lines(spark, lines, process_batch, output, options)
    return index.read().drop("reject_reason")


def reconcile(archive: DataFrame, index: DataFrame) -> DataFrame:
    """Count the indexed records and characters for each archived filing."""
    index_stats = index.groupBy(F.col("url").alias("link")).agg(
        F.count("*").alias("n_records"),
        F.sum(F.length("content")).alias("n_chars"),
        F.max("symbol").alias("symbol"),
    )
    joined = salted_join(archive, index_stats, ["link"], "left").fillna(
        {"n_records": 0, "n_chars": 0}
    )
    return joined.select("id", "ticker", "form_type", "n_records", "n_chars", "symbol")


def index_parsed_filings(
    spark: SparkSession,
    elements: str,
    output: str,
    *,
    cleaning: str = "markup",
    embedder: Embedder = OFFLINE_EMBEDDER,
) -> DataFrame:
    """Clean and embed the elements returned by a parsing service, and upsert them into ``<output>/documents``."""
    write_model_tag(spark, f"{output}/documents", embedder)
    documents_table = KeyedTable(
        spark, f"{output}/documents", PARSED_DOCUMENTS_SCHEMA, ["id"]
    )
    with_symbols = propagate_symbols(
        read_table(spark, elements, schemas.ELEMENTS_SCHEMA)
    )
    meta = merge_meta(element_meta(), build_meta({"symbol": F.col("symbol")}))
    cleaned = with_symbols.withColumns(
        {"content": clean(F.col("text"), cleaning), "members": meta}
    )
    columns = {
        "page_number": as_integer(F.col("members")["page_number"]).try_cast("int"),
        "id": stable_id(*ELEMENT_KEY),
        "meta": F.to_json("members"),
    }
    bucketed = documents_table.by_bucket(cleaned.withColumns(columns))
    documents_table.write(bucketed.withColumn("vector", embedding("content", embedder)))
    return documents_table.read()


def split_pages(fetch_results: DataFrame, output: str) -> DataFrame:
    """Split fetched texts into pages in ``<output>/elements``. Files without a body go to ``<output>/skipped``."""
    with cached(fetch_results):
        publish_snapshot(
            fetch_results.filter(~has_body()).select(
                "url", "last_status", "error_text"
            ),
            f"{output}/skipped",
        )
        return publish_snapshot(
            split_page_elements(fetch_results), f"{output}/elements"
        )


def parse_files(
    fetch_results: DataFrame, output: str, *, parser: Parser = embedded_text
) -> DataFrame:
    """Parse fetched files into ``<output>/elements``, the input of ``index_parsed_filings``, quarantining failures."""
    # The results are read twice and the parser may be a paid service, so checkpoint to avoid recomputing them.
    parsed = checkpoint(parse_elements(fetch_results, parser))
    write_rejects(output, None, select_rejects(parsed, "files", "source_url"))
    return publish_snapshot(filter_accepted(parsed), f"{output}/elements")
