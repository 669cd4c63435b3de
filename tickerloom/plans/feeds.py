"""Query plans for reading, decoding and routing the raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.filings import text_address
from tickerloom.functions.json import get_json_field, parse_json
from tickerloom.functions.meta import select_meta
from tickerloom.jobs import lines, news, polling, topics
from tickerloom.jobs.page_index import PAGE_META_FIELDS
from tickerloom.operators import monitoring
from tickerloom.operators.events import decode_valid_events, decode_lines, event_json
from tickerloom.operators.news import parse_frame_articles
from tickerloom.operators.rejects import filter_accepted
from tickerloom.session import work_folder
from tickerloom.sources.budget import Budget, BudgetedWeb, StandInClock
from tickerloom.sources.files import jsonl_from_blobs, filter_by_file_name
from tickerloom.sources.tables import load, get_table_locations
from tickerloom.sources.topics import FolderBroker
from tickerloom.sources.web import RecordedWeb

# Base URL of the filing texts in the recorded HTTP responses.
ARCHIVE_URL = "https://filings.example/Archives/registry/data/"


def recorded_web(spark: SparkSession, data_dir: str) -> RecordedWeb:
    """Create a fetcher that replays recorded responses instead of making HTTP requests."""
    return RecordedWeb(load(spark, data_dir, "web_responses"))


def _read_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.read_feeds(
        spark, *get_table_locations(data_dir, "news_lines", "filing_lines")
    )


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each line of both feeds into an event with a single URL field, or report its reject reason."""
    decoded = decode_lines(_read_feeds(spark, data_dir)).withColumn(
        "event", event_json()
    )
    return decoded.select(
        "feed", "line_id", "envelope_key", "url", "reject_reason", "event"
    )


def event_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's fetch URL and the metadata its chunks would inherit."""
    meta = F.to_json(select_meta(F.col("event"), PAGE_META_FIELDS))
    events = decode_valid_events(_read_feeds(spark, data_dir))
    return events.select(
        "feed",
        "line_id",
        "url",
        text_address(F.col("url")).alias("address"),
        meta.alias("meta"),
    )


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines rejected by each decoding mode."""
    return lines.split_rejects(
        spark,
        *get_table_locations(data_dir, "news_lines", "filing_lines"),
        work_folder(spark, "rejects"),
    )


def merged_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the events from the news and filing streams into one table."""
    return lines.merge_sources(
        spark,
        *get_table_locations(data_dir, "news_lines", "filing_lines"),
        work_folder(spark, "merged"),
    )


def jsonl_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the JSON Lines exports with line numbers."""
    return jsonl_from_blobs(
        filter_by_file_name(load(spark, data_dir, "corpus_files"), "*.jsonl")
    )


def landed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll the recorded feeds and return each snapshot with the number of failed polls since the previous one."""
    feeds = polling.RecordedFeeds(*get_table_locations(data_dir, "filing_polls"))
    snapshots = polling.poll_feeds(
        spark, feeds, work_folder(spark, "snapshots"), interval=None
    )
    n_bytes = F.octet_length("body").cast("bigint").alias("n_bytes")
    return snapshots.select("poll_id", "feed_url", "polled_at", n_bytes, "n_missed")


def fetch_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each linked URL and return the outcome."""
    input_paths = get_table_locations(data_dir, "news_lines", "filing_lines")
    fetcher = recorded_web(spark, data_dir)
    outcomes = lines.fetch_linked(
        spark, *input_paths, work_folder(spark, "fetched"), web=fetcher
    )
    n_bytes = F.octet_length("body").cast("bigint").alias("n_bytes")
    return outcomes.select(
        "url", "fetched", "n_attempts", "last_status", "response_id", n_bytes
    )


def rate_limited_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the start time of each fetch attempt under a rate limit of ten requests per second per host."""
    input_paths = get_table_locations(data_dir, "news_lines", "filing_lines")
    replay_fetcher = recorded_web(spark, data_dir)
    fetcher = BudgetedWeb(replay_fetcher, Budget(requests_per_second=10), StandInClock)
    attempts = lines.fetch_within_budget(
        spark, *input_paths, work_folder(spark, "paced"), web=fetcher
    )
    return attempts.select(
        "url",
        "attempt_no",
        "host",
        "response_id",
        "succeeded",
        "duration_ms",
        "start_ms",
    )


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fetch health metrics by host and day."""
    return monitoring.summarize_fetch_health(load(spark, data_dir, "web_responses"))


def flatten_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the news socket frames into one row per article."""
    articles = filter_accepted(
        parse_frame_articles(load(spark, data_dir, "news_frames"))
    )
    return articles.select("frame_id", "item_index", "id", "headline", "symbols")


def ingested_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the news socket frames and return the archived JSON lines."""
    return news.ingest_news(
        spark, *get_table_locations(data_dir, "news_frames"), work_folder(spark, "news")
    )


def subscribe_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article versions delivered to each watchlist."""
    input_paths = get_table_locations(data_dir, "news_versions", "watchlists")
    return news.deliver_subscriptions(
        spark, *input_paths, work_folder(spark, "deliveries")
    )


def published_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages that news and filing ingestion publish to their topics."""
    output_dir = work_folder(spark, "topics")
    broker = FolderBroker(f"{output_dir}/broker")
    input_paths = get_table_locations(
        data_dir, "news_frames", "filing_polls", "company_tickers"
    )
    fetcher = recorded_web(spark, data_dir)
    topics.publish_topics(
        spark,
        *input_paths,
        output_dir,
        broker=broker,
        web=fetcher,
        archive_url=ARCHIVE_URL,
    )
    messages = (
        broker.topic(spark, "news").read().union(broker.topic(spark, "filings").read())
    )
    value = F.col("value").cast("string")
    return messages.select(
        "topic",
        "origin_id",
        "origin_index",
        get_json_field(parse_json(value), "id").alias("record_id"),
        F.col("key").cast("string").alias("message_key"),
        value.alias("message_value"),
        F.col("partition").alias("topic_partition"),
    )
