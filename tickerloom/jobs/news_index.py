"""Jobs that build chunk stores from the article bodies in news events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.html import plain_text
from tickerloom.functions.meta import drop_meta_keys
from tickerloom.functions.text import stable_id
from tickerloom.jobs.revisions import run_on_time_versions
from tickerloom.models.embedding import OFFLINE_EMBEDDER, Embedder, embedding
from tickerloom.operators.documents import (
    PASSAGES_PER_ARTICLE_CHUNK,
    chunk_article,
    meta_to_plain_text,
)
from tickerloom.operators.events import decode_lines, field, normalized_event
from tickerloom.operators.rejects import (
    filter_accepted,
    mark_rejected,
    select_rejected_lines,
)
from tickerloom.operators.rows import latest
from tickerloom.operators.windows import (
    BURST_WINDOWS,
    TimeWindowSpec,
    deduplicate_per_window,
)
from tickerloom.session import cached
from tickerloom.sources.model_tags import write_model_tag
from tickerloom.sources.quarantine import write_rejects
from tickerloom.sources.store import KEY_HASH, BatchTable, KeyedTable
from tickerloom.sources.vector_store import VectorStore
from tickerloom.streaming.clocks import ALLOWED_LATENESS_SECONDS
from tickerloom.streaming.runner import (
    BOUNDED,
    DRAIN,
    BatchHandler,
    StreamOptions,
    run_lines,
)

ARTICLE_CHUNKS_SCHEMA = (
    "article_id string, chunk_index int, line_id bigint, content string, headline string, summary string,"
    " url string, symbols array<string>, id string, vector array<float>, meta string"
)
WINDOW_CHUNKS_SCHEMA = (
    "id string, window_start timestamp, chunk_index int, line_id bigint, headline string, content string,"
    " updated_at timestamp"
)
VERSION_CHUNKS_SCHEMA = (
    "line_id bigint, chunk_index int, article_id string, content string, digest string, first_line_id bigint,"
    " reused boolean, vector array<float>"
)

_CHUNK_ORDER_COLUMNS = ["line_id", "chunk_index"]


def _run_article_stream(
    spark: SparkSession,
    lines: str,
    handler: BatchHandler,
    output: str,
    options: StreamOptions,
) -> None:
    """Call ``handler`` with each batch's events that have an ``article_id``, and quarantine the other lines."""

    def decode_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_lines(batch).withColumn("article_id", field("id"))
        with cached(
            mark_rejected(decoded, F.col("article_id").isNull(), "no_id")
        ) as validated:
            write_rejects(output, batch_id, select_rejected_lines(validated, "news"))
            handler(
                filter_accepted(validated).select(
                    "article_id", "line_id", "url", "event"
                ),
                batch_id,
            )

    run_lines(spark, lines, decode_batch, output, options)


def _build_article_chunks(
    articles: DataFrame, chunk_size: int, cleaning: str
) -> DataFrame:
    cleaned_meta = F.col("cleaned")
    with_metadata = articles.withColumn(
        "cleaned", meta_to_plain_text(drop_meta_keys(normalized_event(), "content"))
    ).select(
        KEY_HASH,
        "article_id",
        "line_id",
        "url",
        *[
            cleaned_meta[name].try_cast("string").alias(name)
            for name in ("headline", "summary")
        ],
        field("symbols", "array<string>"),
        F.to_json(cleaned_meta).alias("meta"),
        field("content").alias("body"),
    )
    exploded_chunks = F.posexplode_outer(
        chunk_article(F.col("body"), chunk_size, cleaning)
    )
    chunks = with_metadata.select("*", exploded_chunks.alias("chunk_index", "content"))
    return chunks.drop("body").withColumn("id", stable_id("article_id", "chunk_index"))


def index_news(
    spark: SparkSession,
    lines: str,
    output: str,
    *,
    chunk_size: int = PASSAGES_PER_ARTICLE_CHUNK,
    cleaning: str = "plain",
    embedder: Embedder = OFFLINE_EMBEDDER,
    vectors: str | None = None,
    options: StreamOptions = BOUNDED,
) -> DataFrame:
    """Upsert the embedded chunks of each article's latest event into ``<output>/store``, replacing all older chunks.

    A chunk has ``chunk_size`` passages, each cleaned with the ``cleaning`` preset. If ``vectors`` points to a
    vector store, only the chunks whose text changed in a revision are sent to the model.
    """
    write_model_tag(spark, f"{output}/store", embedder)
    store = KeyedTable(
        spark,
        f"{output}/store",
        ARTICLE_CHUNKS_SCHEMA,
        ["article_id"],
        live_column="chunk_index",
    )

    def upsert_batch(events: DataFrame, batch_id: int) -> None:
        changed = store.improvements(
            latest(events, store.key, ["line_id"]), ["line_id"], before=batch_id
        )
        chunks = _build_article_chunks(store.by_bucket(changed), chunk_size, cleaning)
        if vectors:
            chunks = VectorStore(spark, vectors, embedder).embedded(
                chunks.drop(KEY_HASH), _CHUNK_ORDER_COLUMNS
            )
        else:
            chunks = chunks.withColumn(
                "vector",
                F.when(F.col("content").isNotNull(), embedding("content", embedder)),
            )
        store.write(chunks, batch_id)

    _run_article_stream(spark, lines, upsert_batch, output, options)
    return store.read()


def embed_versions(
    spark: SparkSession,
    lines: str,
    vectors: str,
    output: str,
    *,
    chunk_size: int = PASSAGES_PER_ARTICLE_CHUNK,
    cleaning: str = "plain",
    embedder: Embedder = OFFLINE_EMBEDDER,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Append the embedded chunks of every version to ``<output>/chunks``, embedding each distinct text only once.

    ``reused`` is false only for the chunk that first added its text to the ``vectors`` store.
    ``first_line_id`` identifies the line that chunk came from.
    """
    vector_store = VectorStore(spark, vectors, embedder)
    chunks_table = BatchTable(spark, f"{output}/chunks", VERSION_CHUNKS_SCHEMA)
    exploded_chunks = F.posexplode(
        chunk_article(F.col("body"), chunk_size, cleaning)
    ).alias("chunk_index", "content")
    is_reused = (F.col("origin_id") != F.col("line_id")) | (
        F.col("origin_index") != F.col("chunk_index")
    )

    def embed_batch(events: DataFrame, batch_id: int) -> None:
        chunks = events.withColumn("body", field("content")).select(
            "line_id", "article_id", exploded_chunks
        )
        embedded = vector_store.embedded(chunks, _CHUNK_ORDER_COLUMNS)
        chunks_table.write(
            embedded.withColumns(
                {"first_line_id": F.col("origin_id"), "reused": is_reused}
            ),
            batch_id,
        )

    _run_article_stream(spark, lines, embed_batch, output, options)
    return chunks_table.read()


def index_windowed(
    spark: SparkSession,
    lines: str,
    output: str,
    *,
    windows: TimeWindowSpec = BURST_WINDOWS,
    keep: str = "first",
    chunk_size: int = PASSAGES_PER_ARTICLE_CHUNK,
    cleaning: str = "plain",
    wait_seconds: int = ALLOWED_LATENESS_SECONDS,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Chunk only the ``"first"`` or ``"last"`` on-time version of each article per window, into ``<output>/chunks``.

    A window's chunks are written immediately, and replaced if a superseding version arrives on time.
    """
    chunks_table = KeyedTable(
        spark,
        f"{output}/chunks",
        WINDOW_CHUNKS_SCHEMA,
        ["id", "window_start"],
        live_column="chunk_index",
    )
    exploded_chunks = F.posexplode_outer(
        chunk_article(F.col("body"), chunk_size, cleaning)
    ).alias("chunk_index", "content")

    def upsert_batch(versions: DataFrame, batch_id: int) -> None:
        deduplicated = deduplicate_per_window(versions, windows, "line_id", keep)
        changed = chunks_table.improvements(
            deduplicated,
            ["updated_at", "line_id"],
            batch_id,
            lowest_wins=keep == "first",
        )
        articles = chunks_table.by_bucket(changed).withColumnRenamed("content", "body")
        chunks_table.write(
            articles.withColumn("headline", plain_text(F.col("headline"))).select(
                "*", exploded_chunks
            ),
            batch_id,
        )

    run_on_time_versions(spark, lines, upsert_batch, output, wait_seconds, options)
    return chunks_table.read()
