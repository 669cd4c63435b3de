"""A unified search index over news and filings, so that a single query covers both."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.meta import merge_meta, build_meta
from tickerloom.functions.text import stable_id
from tickerloom.jobs.filing_index import (
    split_and_clean_pages,
    extract_filing_metadata,
    fetch_texts,
)
from tickerloom.models.embedding import OFFLINE_EMBEDDER, Embedder, embedding
from tickerloom.operators.documents import (
    PASSAGES_PER_ARTICLE_CHUNK,
    chunk_article,
    meta_to_plain_text,
)
from tickerloom.operators.elements import EVENT_META_FIELDS, event_meta
from tickerloom.operators.events import (
    decode_lines,
    field,
    merge_feeds,
    normalized_event,
)
from tickerloom.operators.index import upload_reject_reason
from tickerloom.operators.rejects import (
    filter_accepted,
    mark_rejected,
    select_failed_fetches,
    select_rejects,
    select_rejected_lines,
)
from tickerloom.operators.rows import latest
from tickerloom.session import cached
from tickerloom.sources.model_tags import write_model_tag
from tickerloom.sources.quarantine import write_rejects
from tickerloom.sources.store import KeyedTable
from tickerloom.sources.web import Fetcher
from tickerloom.streaming.runner import (
    BOUNDED,
    StreamOptions,
    run_stream,
    stream_lines,
    with_line_ids,
)

FEED_RECORDS_SCHEMA = (
    "feed string, source string, chunk_index int, line_id bigint, content string, meta_keys string, meta string,"
    " id string, vector array<float>, reject_reason string"
)
_CHUNK_COLUMNS = [
    "feed",
    "source",
    "chunk_index",
    "line_id",
    "content",
    "meta_keys",
    "meta",
]


@dataclass(frozen=True)
class FeedSettings:
    """Per-feed settings: passages or pages per chunk, the cleaning preset, and the event fields kept as metadata."""

    chunk_size: int
    cleaning: str
    meta_fields: Sequence[str]

    def meta_keys(self) -> Column:
        """Return the metadata field names present in ``event``, even if null, comma-separated in configured order."""
        fields = F.lit(list(self.meta_fields)).cast("array<string>")
        return F.array_join(
            F.array_intersect(fields, F.map_keys(normalized_event())), ","
        )


NEWS_SETTINGS = FeedSettings(
    PASSAGES_PER_ARTICLE_CHUNK, "plain", ("headline", "summary", "symbols", "url")
)
FILINGS_SETTINGS = FeedSettings(1, "markup", EVENT_META_FIELDS)


def _build_news_chunks(
    articles: DataFrame, settings: FeedSettings, embedder: Embedder
) -> DataFrame:
    # The URL is not HTML, so it bypasses the plain-text conversion.
    url_meta = event_meta([name for name in settings.meta_fields if name == "url"])
    meta = merge_meta(
        meta_to_plain_text(event_meta(settings.meta_fields)),
        url_meta,
        build_meta({"model": F.lit(embedder.name)}),
    )
    chunks = F.posexplode_outer(
        chunk_article(field("content"), settings.chunk_size, settings.cleaning)
    )
    return articles.withColumn("meta", F.to_json(meta)).select(
        "*", chunks.alias("chunk_index", "content")
    )


def _build_index_records(chunks: DataFrame, embedder: Embedder) -> DataFrame:
    """Embed and validate chunks. Invalid chunks and placeholder rows for sources without text get a null id."""
    is_chunk = F.col("chunk_index").isNotNull()
    vector = F.when(is_chunk, embedding("content", embedder))
    records = chunks.withColumns(
        {"id": stable_id("feed", "source", "chunk_index"), "vector": vector}
    )
    validated = records.withColumn(
        "reject_reason", F.when(is_chunk, upload_reject_reason(embedder.dimensions))
    )
    return validated.withColumn(
        "id", F.when(is_chunk & F.col("reject_reason").isNull(), F.col("id"))
    )


def index_all_feeds(
    spark: SparkSession,
    news: str,
    filings: str,
    output: str,
    *,
    web: Fetcher,
    news_settings: FeedSettings = NEWS_SETTINGS,
    filing_settings: FeedSettings = FILINGS_SETTINGS,
    embedder: Embedder = OFFLINE_EMBEDDER,
    options: StreamOptions = BOUNDED,
) -> DataFrame:
    """Upsert the chunks of the latest event for each article and filing into ``<output>/index``.

    ``source`` is an article's id or a filing's URL. The checkpoint tracks a separate offset for each feed.
    """
    write_model_tag(spark, f"{output}/index", embedder)
    index = KeyedTable(
        spark,
        f"{output}/index",
        FEED_RECORDS_SCHEMA,
        ["source", "feed"],
        live_column="id",
    )
    is_news = F.col("feed") == "news"
    has_no_source = F.col("source").isNull()
    meta_keys = F.when(is_news, news_settings.meta_keys()).otherwise(
        filing_settings.meta_keys()
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_lines(with_line_ids(batch, batch_id))
        with_source = decoded.withColumn(
            "source", F.when(is_news, field("id")).otherwise(F.col("url"))
        )
        validated = mark_rejected(
            mark_rejected(with_source, has_no_source & is_news, "no_id"),
            has_no_source,
            "no_url",
        )
        with cached(validated):
            events = filter_accepted(validated).select(
                *index.key, "line_id", "url", "event", F.expr("envelope_key AS ticker")
            )
            updates = index.improvements(
                latest(events, index.key, ["line_id"]), ["line_id"], before=batch_id
            )
            with cached(updates.withColumn("meta_keys", meta_keys)) as updates:
                filings_with_meta = extract_filing_metadata(
                    updates.filter(~is_news), embedder, filing_settings.meta_fields
                )
                texts, fetch_results = fetch_texts(
                    filings_with_meta, web, output, batch_id
                )
                pages = split_and_clean_pages(
                    texts, filing_settings.chunk_size, filing_settings.cleaning
                )
                chunks = _build_news_chunks(
                    updates.filter(is_news), news_settings, embedder
                ).select(_CHUNK_COLUMNS)
                chunks = chunks.union(
                    pages.withColumnRenamed("element_index", "chunk_index").select(
                        _CHUNK_COLUMNS
                    )
                )
                written = index.write(_build_index_records(chunks, embedder), batch_id)
            failed_fetches = select_failed_fetches(fetch_results).withColumn(
                "source", F.lit("filings")
            )
            rejected_records = select_rejects(
                written, F.col("feed"), "source", "line_id", "chunk_index"
            )
            write_rejects(
                output,
                batch_id,
                select_rejected_lines(validated, F.col("feed")),
                failed_fetches,
                rejected_records,
            )

    lines = merge_feeds(
        news=stream_lines(spark, news, options),
        filings=stream_lines(spark, filings, options),
    )
    run_stream(lines, process_batch, output, options)
    return index.read().drop("reject_reason")
