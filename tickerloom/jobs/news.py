"""News ingestion jobs: archive, route and deduplicate articles, and upsert their latest versions."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import schemas
from tickerloom.operators.news import (
    ALL_SYMBOLS,
    match_watchlists,
    parse_frame_articles,
    mentions_any,
)
from tickerloom.operators.rejects import filter_accepted, select_rejects
from tickerloom.operators.revisions import validate_versions, get_latest_articles
from tickerloom.session import cached, repartition_small_scan
from tickerloom.sources.quarantine import write_rejects
from tickerloom.sources.store import BatchTable, KeyedTable
from tickerloom.sources.tables import read_table
from tickerloom.streaming.dedupe import first_seen
from tickerloom.streaming.runner import (
    DRAIN,
    RunningStream,
    StreamOptions,
    run_stream,
    start_stream,
    resolve_state_shards,
    stream_table,
    await_streams,
)

ROUTED_ARTICLES_SCHEMA = (
    "frame_id bigint, item_index int, route_key string, id bigint, headline string, url string,"
    " updated_at string, line string"
)
DELIVERIES_SCHEMA = (
    "list_id bigint, seq bigint, id bigint, headline string, n_matched int"
)
STORIES_SCHEMA = (
    "id bigint, seq bigint, received_at timestamp, headline string, url string"
)
LATEST_ARTICLES_SCHEMA = (
    "id bigint, seq bigint, updated_at timestamp, headline string, content string, url string,"
    " symbols array<string>, n_versions bigint"
)


def stream_news(
    spark: SparkSession, location: str, options: StreamOptions, *columns: str
) -> DataFrame:
    """Stream the given columns of an article versions table. A batch handler cannot prune columns later."""
    return stream_table(spark, location, schemas.NEWS_VERSIONS_SCHEMA, options).select(
        *columns
    )


def start_article_stream(
    spark: SparkSession,
    frames: str,
    output: str,
    handler: Callable[[DataFrame, int], object],
    *,
    tickers: Sequence[str],
    options: StreamOptions,
) -> RunningStream:
    """Start a stream that parses socket frames and calls ``handler`` with the articles mentioning any of ``tickers``."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(parse_frame_articles(repartition_small_scan(batch))) as parsed:
            handler(filter_accepted(parsed).filter(mentions_any(tickers)), batch_id)
            write_rejects(
                output,
                batch_id,
                select_rejects(parsed, "news_frames", "line", "frame_id", "item_index"),
            )

    return start_stream(
        stream_table(spark, frames, schemas.NEWS_FRAMES_SCHEMA, options),
        process_batch,
        output,
        options,
    )


def ingest_news(
    spark: SparkSession,
    frames: str,
    output: str,
    *,
    tickers: Sequence[str] = (ALL_SYMBOLS,),
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Write each article from a stream of socket frames as one JSON line to ``<output>/archive``.

    Returns the ``<output>/articles`` table, which holds each line with its source frame and routing key.
    """
    articles_table = BatchTable(spark, f"{output}/articles", ROUTED_ARTICLES_SCHEMA)
    archive_table = BatchTable(
        spark, f"{output}/archive", "value string", file_format="text"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        archive_table.write(batch.select(F.col("line").alias("value")), batch_id)
        articles_table.write(batch, batch_id)

    await_streams(
        start_article_stream(
            spark, frames, output, write_batch, tickers=tickers, options=options
        )
    )
    return articles_table.read()


def deliver_subscriptions(
    spark: SparkSession,
    news: str,
    watchlists: str,
    output: str,
    *,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Write each version's watchlist matches to ``<output>/deliveries``. Watchlists are reloaded for every batch."""
    deliveries_table = BatchTable(spark, f"{output}/deliveries", DELIVERIES_SCHEMA)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        deliveries_table.write(
            match_watchlists(
                batch, read_table(spark, watchlists, schemas.WATCHLISTS_SCHEMA)
            ),
            batch_id,
        )

    run_stream(
        stream_news(spark, news, options, "seq", "id", "headline", "symbols"),
        write_batch,
        output,
        options,
    )
    return deliveries_table.read()


def announce_stories(
    spark: SparkSession, news: str, output: str, *, options: StreamOptions = DRAIN
) -> DataFrame:
    """Deduplicate by article ID and append the first version seen of each article to ``<output>/stories``."""
    stories_table = BatchTable(spark, f"{output}/stories", STORIES_SCHEMA)
    versions = stream_news(spark, news, options, *stories_table.schema.names).dropna(
        subset="id"
    )
    first_versions = first_seen(
        versions, "id", ["seq"], resolve_state_shards(spark, news, output)
    )
    run_stream(first_versions, stories_table.write, output, options, "append")
    return stories_table.read()


def keep_latest_articles(
    spark: SparkSession, news: str, output: str, *, options: StreamOptions = DRAIN
) -> DataFrame:
    """Upsert the latest version of each article into ``<output>/articles``, regardless of arrival order."""
    articles_table = KeyedTable(
        spark, f"{output}/articles", LATEST_ARTICLES_SCHEMA, ["id"]
    )
    columns = [name for name in articles_table.schema.names if name != "n_versions"]

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        validated = validate_versions(
            batch.withColumn("written", F.struct("id", "created_at", "updated_at"))
        )
        with cached(validated):
            versions = filter_accepted(validated).select(columns)
            combined = versions.unionByName(
                articles_table.lookup(versions, before=batch_id),
                allowMissingColumns=True,
            )
            articles_table.write(get_latest_articles(combined), batch_id)
            write_rejects(
                output,
                batch_id,
                select_rejects(validated, "news", F.to_json("written"), "seq"),
            )

    run_stream(
        stream_news(spark, news, options, "created_at", *columns),
        upsert_batch,
        output,
        options,
    )
    return articles_table.read()
