"""Jobs that build chunk stores from linked web pages and local files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.filings import text_address
from tickerloom.functions.meta import merge_meta, build_meta, select_meta
from tickerloom.functions.text import stable_id
from tickerloom.jobs.lines import read_lines
from tickerloom.models.embedding import OFFLINE_EMBEDDER, Embedder, embedding
from tickerloom.operators.documents import (
    PASSAGES_PER_PAGE_CHUNK,
    WORDS_PER_CHUNK,
    chunk_note,
    page_chunks,
)
from tickerloom.operators.elements import event_meta
from tickerloom.operators.events import decode_lines, field
from tickerloom.operators.rejects import (
    filter_accepted,
    mark_rejected,
    select_failed_fetches,
    select_rejected_lines,
)
from tickerloom.operators.rows import latest
from tickerloom.operators.skew import salted_join
from tickerloom.session import cached, repartition_small_scan
from tickerloom.sources.files import filter_by_file_name, scan_folder
from tickerloom.sources.model_tags import write_model_tag
from tickerloom.sources.quarantine import write_rejects
from tickerloom.sources.store import KEY_HASH, BatchTable, KeyedTable
from tickerloom.sources.web import WITH_RETRIES, Fetcher, fetch_and_store
from tickerloom.streaming.runner import BOUNDED, StreamOptions, run_lines

# Record fields copied into chunk metadata by default.
PAGE_META_FIELDS = ("cik", "form_type", "link", "url", "headline", "symbols")

EVENT_CHUNKS_SCHEMA = (
    "line_id bigint, chunk_index int, url string, headline string, symbols array<string>, content string,"
    " id string, vector array<float>, meta string"
)
PAGE_CHUNKS_SCHEMA = (
    "url string, chunk_index int, line_id bigint, content string, meta_keys string, meta string,"
    " id string, vector array<float>"
)
FILE_CHUNKS_SCHEMA = (
    "file_path string, chunk_index int, content string, id string, vector array<float>"
)


def _fetch_linked_page_chunks(
    validated: DataFrame,
    events: DataFrame,
    web: Fetcher,
    chunks_expr: Column,
    output: str,
    batch_id: int | None,
) -> DataFrame:
    """Fetch the page at each event's ``address`` and return its chunks, or one null chunk if it has no text.

    A page is fetched and cleaned once, however many events link to it. Invalid lines and failed fetches are quarantined.
    """
    urls = events.select(F.col("address").alias("url"))
    fetch_results = fetch_and_store(
        urls, web, WITH_RETRIES, f"{output}/fetched", batch_id
    )
    write_rejects(
        output,
        batch_id,
        select_rejected_lines(validated, "news"),
        select_failed_fetches(fetch_results),
    )
    exploded_chunks = F.posexplode_outer(chunks_expr).alias("chunk_index", "content")
    return repartition_small_scan(fetch_results.filter("fetched")).select(
        F.col("url").alias("address"), exploded_chunks
    )


def _add_embeddings(chunks: DataFrame, embedder: Embedder) -> DataFrame:
    return chunks.withColumn(
        "vector", F.when(F.col("content").isNotNull(), embedding("content", embedder))
    )


def index_pages_stream(
    spark: SparkSession,
    lines: str,
    output: str,
    *,
    web: Fetcher,
    chunk_size: int = PASSAGES_PER_PAGE_CHUNK,
    cleaning: str = "loading",
    meta_fields: Sequence[str] = PAGE_META_FIELDS,
    embedder: Embedder = OFFLINE_EMBEDDER,
    options: StreamOptions = BOUNDED,
) -> DataFrame:
    """Append the embedded chunks of each incoming event's linked page to ``<output>/documents``.

    A chunk has ``chunk_size`` passages. Its ``meta`` holds the event's ``meta_fields`` and the model name.
    """
    write_model_tag(spark, f"{output}/documents", embedder)
    documents_table = BatchTable(spark, f"{output}/documents", EVENT_CHUNKS_SCHEMA)
    # For text input, line_id depends on how files are batched, whereas the file name and line number are stable.
    id_columns = (
        ["file_name", "line_no"] if options.line_format == "text" else ["line_id"]
    )
    event_columns = {
        "url": F.col("url"),
        "address": text_address(F.col("url")),
        "headline": field("headline"),
        "symbols": field("symbols", "array<string>"),
        "meta": F.to_json(
            merge_meta(
                event_meta(meta_fields), build_meta({"model": F.lit(embedder.name)})
            )
        ),
    }
    chunks_expr = page_chunks(F.col("body"), chunk_size, cleaning)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            mark_rejected(decode_lines(batch), F.col("url").isNull(), "no_url")
        ) as validated:
            events = (
                filter_accepted(validated)
                .withColumns(event_columns)
                .select(*dict.fromkeys(["line_id", *id_columns]), *event_columns)
            )
            # Embed before joining, since events share pages. With vectors, the chunks are far too large to broadcast.
            chunks = _add_embeddings(
                _fetch_linked_page_chunks(
                    validated, events, web, chunks_expr, output, batch_id
                ),
                embedder,
            )
            chunks = salted_join(events, chunks.hint("merge"), ["address"]).dropna(
                subset="chunk_index"
            )
            documents_table.write(
                chunks.withColumn("id", stable_id(*id_columns, "chunk_index")), batch_id
            )

    run_lines(spark, lines, process_batch, output, options)
    return documents_table.read()


def index_pages_batch(
    spark: SparkSession,
    archive: str,
    output: str,
    *,
    web: Fetcher,
    url_member: str = "url",
    chunk_size: int = PASSAGES_PER_PAGE_CHUNK,
    cleaning: str = "loading",
    meta_fields: Sequence[str] = PAGE_META_FIELDS,
    embedder: Embedder = OFFLINE_EMBEDDER,
    line_format: str = "parquet",
) -> DataFrame:
    """Upsert the embedded chunks of every page linked from an archive into ``<output>/store``, replacing older chunks."""
    write_model_tag(spark, f"{output}/store", embedder)
    store = KeyedTable(
        spark, f"{output}/store", PAGE_CHUNKS_SCHEMA, ["url"], live_column="chunk_index"
    )
    decoded = decode_lines(read_lines(spark, archive, line_format), "pair").withColumn(
        "url", field(url_member)
    )
    meta = select_meta(F.col("event"), meta_fields)
    meta_columns = [
        F.array_join(F.map_keys(meta), ",").alias("meta_keys"),
        F.to_json(meta).alias("meta"),
    ]
    with cached(mark_rejected(decoded, F.col("url").isNull(), "no_url")) as validated:
        records = latest(
            filter_accepted(validated).select("url", "line_id", *meta_columns),
            ["url"],
            ["line_id"],
        )
        records = records.withColumn("address", text_address(F.col("url")))
        chunks = _fetch_linked_page_chunks(
            validated,
            records,
            web,
            page_chunks(F.col("body"), chunk_size, cleaning),
            output,
            None,
        )
        # No skew: at most three records per address. Pages compress so well that Spark would broadcast without the hint.
        chunks = records.join(chunks.hint("merge"), "address")
        store.write(
            _add_embeddings(
                store.by_bucket(chunks).withColumn(
                    "id", stable_id("url", "chunk_index")
                ),
                embedder,
            )
        )
    return store.read()


def _open_file_store(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{output}/store",
        FILE_CHUNKS_SCHEMA,
        ["file_path"],
        live_column="chunk_index",
    )


def index_files(
    files: DataFrame,
    output: str,
    *,
    pattern: str = "*.md",
    chunk_size: int = WORDS_PER_CHUNK,
    cleaning: str = "plain",
    embedder: Embedder = OFFLINE_EMBEDDER,
) -> DataFrame:
    """Split matching ``files`` into chunks of ``chunk_size`` words, then embed and upsert them into ``<output>/store``.

    Reindexing a file replaces all chunks previously stored for its path.
    """
    write_model_tag(files.sparkSession, f"{output}/store", embedder)
    store = _open_file_store(files.sparkSession, output)
    exploded_chunks = F.posexplode_outer(
        chunk_note(F.col("body"), chunk_size, cleaning)
    ).alias("chunk_index", "content")
    chunks = store.by_bucket(filter_by_file_name(files, pattern)).select(
        KEY_HASH, "file_path", exploded_chunks
    )
    store.write(
        _add_embeddings(
            chunks.withColumn("id", stable_id("file_path", "chunk_index")), embedder
        )
    )
    return store.read()


def index_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    *,
    pattern: str = "*.md",
    chunk_size: int = WORDS_PER_CHUNK,
    cleaning: str = "plain",
    embedder: Embedder = OFFLINE_EMBEDDER,
) -> DataFrame:
    """Scan a folder recursively and upsert the embedded word chunks of matching files into ``<output>/store``.

    Chunks are deleted for matching files that were emptied or removed since an earlier run.
    """
    files = scan_folder(spark, folder, pattern)
    indexed_paths = (
        filter_by_file_name(_open_file_store(spark, output).read(), pattern)
        .select("file_path")
        .distinct()
    )
    files = files.unionByName(
        indexed_paths.join(files, "file_path", "left_anti"), allowMissingColumns=True
    )
    return index_files(
        files,
        output,
        pattern="*",
        chunk_size=chunk_size,
        cleaning=cleaning,
        embedder=embedder,
    )
