"""Jobs that publish news and filings to message queue topics and consume those topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.jobs.filings import ENTRY_ORDER_COLUMNS, start_filing_stream
from tickerloom.jobs.news import start_article_stream
from tickerloom.operators.events import field
from tickerloom.operators.news import ALL_SYMBOLS
from tickerloom.operators.rejects import filter_accepted
from tickerloom.operators.tickers import filing_json
from tickerloom.session import cached
from tickerloom.sources.store import BatchTable
from tickerloom.sources.topics import (
    PARTITIONS,
    Broker,
    decode_messages,
    encode_messages,
)
from tickerloom.sources.web import Fetcher
from tickerloom.streaming.runner import DRAIN, StreamOptions, run_stream, await_streams

_POSITION_SCHEMA = (
    "topic string, topic_offset bigint, topic_partition int, message_key string"
)


def publish_topics(
    spark: SparkSession,
    frames: str,
    polls: str,
    directory: str,
    output: str,
    *,
    broker: Broker,
    web: Fetcher,
    archive_url: str,
    news_topic: str = "news",
    filings_topic: str = "filings",
    partitions: int = PARTITIONS,
    tickers: Sequence[str] = (ALL_SYMBOLS,),
    options: StreamOptions = DRAIN,
) -> None:
    """Publish articles keyed by their first symbol and deduplicated filings keyed by their ticker.

    The two streams run concurrently, each with its own checkpoint and rejects in a subdirectory of ``output``.
    ``partitions`` is the partition count of each topic, which limits how many tasks can write to Kafka at once.
    """

    def send_news(articles_df: DataFrame, batch_id: int) -> None:
        order_cols = ["frame_id", "item_index"]
        messages_df = encode_messages(
            articles_df,
            news_topic,
            order_cols,
            F.col("route_key"),
            F.col("line"),
            partitions,
        )
        broker.send(news_topic, messages_df, batch_id)

    def send_filings(filings_df: DataFrame, batch_id: int) -> None:
        messages_df = encode_messages(
            filings_df,
            filings_topic,
            ENTRY_ORDER_COLUMNS,
            F.col("ticker"),
            filing_json(),
            partitions,
        )
        broker.send(filings_topic, messages_df, batch_id)

    filing_kwargs = {"web": web, "archive_url": archive_url, "options": options}
    filing_query = start_filing_stream(
        spark, polls, directory, f"{output}/filings", send_filings, **filing_kwargs
    )
    try:
        news_query = start_article_stream(
            spark, frames, f"{output}/news", send_news, tickers=tickers, options=options
        )
        await_streams(filing_query, news_query)
    finally:
        filing_query.stop()


def consume_topics(
    spark: SparkSession,
    output: str,
    *,
    broker: Broker,
    topics: Sequence[str] = ("news", "filings"),
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Consume the topics and write the decoded messages to ``<output>/events``."""
    events_table = BatchTable(
        spark,
        f"{output}/events",
        f"{_POSITION_SCHEMA}, envelope_key string, id string, url string",
    )
    rejects_table = BatchTable(
        spark,
        f"{output}/rejects",
        f"{_POSITION_SCHEMA}, reject_reason string, raw_line string",
    )

    def process_batch(messages_df: DataFrame, batch_id: int) -> None:
        with cached(decode_messages(messages_df)) as decoded_df:
            events_table.write(
                filter_accepted(decoded_df).select("*", field("id")), batch_id
            )
            rejects_table.write(decoded_df.dropna(subset="reject_reason"), batch_id)

    run_stream(broker.subscribe(spark, topics, options), process_batch, output, options)
    return events_table.read()
