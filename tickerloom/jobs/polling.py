"""Jobs that poll the latest-filings feeds and land their raw snapshots."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import schemas
from tickerloom.functions.text import decode_utf8
from tickerloom.operators.feeds import count_missed_polls, poll_succeeded
from tickerloom.operators.ordered import with_window_columns, count_before
from tickerloom.session import cached, materialize
from tickerloom.sources.feed_source import read_poll_stream
from tickerloom.sources.store import BatchTable
from tickerloom.sources.web import FetchPolicy, Fetcher, fetch_and_store
from tickerloom.streaming.runner import (
    POSITION_BITS,
    BatchHandler,
    StreamOptions,
    run_source,
    run_stream,
    read_checkpoint_offset,
)

POLL_INTERVAL = "10 seconds"
# No retries: a failed feed is requested again on the next poll.
POLL_POLICY = FetchPolicy(attempts=1, timeout_ms=10_000)


class FeedFetcher(Protocol):
    """Interface for running a stream of ticks and converting each batch into poll results."""

    def drive(
        self,
        spark: SparkSession,
        handler: BatchHandler,
        output: str,
        options: StreamOptions,
    ) -> None:
        """Call ``handler`` for each batch of ticks."""

    def polls(self, ticks: DataFrame, batch_id: int, output: str) -> DataFrame:
        """Return the feed responses as ``schemas.POLLS_SCHEMA``. A replayed batch must return the same responses."""


@dataclass(frozen=True)
class RecordedFeeds:
    """Replays a table of recorded responses for each feed and tick."""

    location: str
    max_files: int | None = None

    def drive(
        self,
        spark: SparkSession,
        handler: BatchHandler,
        output: str,
        options: StreamOptions,
    ) -> None:
        """Stream the recorded polls as ticks, resuming each feed from its own offset."""
        polls = read_poll_stream(
            spark, self.location, read_checkpoint_offset(spark, output), self.max_files
        )
        run_source(polls, handler, output, options)

    def polls(self, ticks: DataFrame, batch_id: int, output: str) -> DataFrame:
        """Materialize the ticks, which already contain the responses, so the source reads each body only once."""
        return materialize(ticks)


@dataclass(frozen=True)
class LiveFeeds:
    """Requests every ``feed_url`` of a table on each tick, from the executors."""

    feeds: DataFrame
    web: Fetcher

    def drive(
        self,
        spark: SparkSession,
        handler: BatchHandler,
        output: str,
        options: StreamOptions,
    ) -> None:
        """Emit one tick per micro-batch, with the batch timestamp."""
        rate_stream = spark.readStream.format("rate-micro-batch").load(
            rowsPerBatch=1, numPartitions=1
        )
        run_stream(
            rate_stream.select(F.current_timestamp().alias("polled_at")),
            handler,
            output,
            options,
        )

    def polls(self, ticks: DataFrame, batch_id: int, output: str) -> DataFrame:
        """Fetch the feeds and return one poll result for each."""
        urls = self.feeds.select(F.col("feed_url").alias("url"))
        fetch_results = fetch_and_store(
            urls, self.web, POLL_POLICY, f"{output}/fetched", batch_id
        )
        polled_at = F.timestamp_micros(
            F.lit(ticks.select(F.unix_micros("polled_at")).first()[0])
        )
        numbered = with_window_columns(
            fetch_results.withColumn("polled_at", polled_at),
            ["polled_at"],
            ["url"],
            place=count_before(),
        )
        return numbered.select(
            (F.col("place") + (batch_id << POSITION_BITS)).alias("poll_id"),
            F.col("url").alias("feed_url"),
            "polled_at",
            F.col("last_status").alias("status"),
            decode_utf8(F.col("body")).alias("body"),
        )


def poll_feeds(
    spark: SparkSession,
    fetcher: FeedFetcher,
    output: str,
    *,
    interval: str | None = POLL_INTERVAL,
) -> DataFrame:
    """Write the raw snapshot of each successful poll to ``<output>/snapshots`` for ``ingest_filings`` to read.

    ``n_missed`` counts the feed's failed polls since its previous snapshot. Without an interval, the job
    processes the available ticks and stops.
    """
    snapshots_table = BatchTable(
        spark, f"{output}/snapshots", f"{schemas.POLLS_SCHEMA}, n_missed bigint"
    )
    outages_table = BatchTable(
        spark, f"{output}/outages", "feed_url string, poll_id bigint, n_missed bigint"
    )

    def process_batch(ticks: DataFrame, batch_id: int) -> None:
        ongoing_outages = outages_table.read_last(before=batch_id).filter(
            F.col("poll_id").isNull()
        )
        polls = fetcher.polls(ticks, batch_id, output)
        with cached(
            polls.select("feed_url", "poll_id", poll_succeeded().alias("succeeded"))
        ) as results:
            missed_counts = outages_table.write(
                count_missed_polls(results, ongoing_outages).filter(
                    F.col("n_missed") > 0
                ),
                batch_id,
            )
        successful_polls = polls.filter(poll_succeeded()).join(
            missed_counts, ["poll_id", "feed_url"], "left"
        )
        snapshots_table.write(successful_polls.fillna({"n_missed": 0}), batch_id)

    fetcher.drive(spark, process_batch, output, StreamOptions(interval))
    return snapshots_table.read()


def poll_live_feeds(
    spark: SparkSession,
    feeds: str,
    output: str,
    *,
    web: Fetcher,
    interval: str = POLL_INTERVAL,
) -> None:
    """Poll the feeds listed in a text file, one URL per line, into ``<output>/snapshots`` until stopped."""
    feed_urls = (
        spark.read.text(feeds)
        .select(F.trim("value").alias("feed_url"))
        .filter(F.col("feed_url") != "")
    )
    poll_feeds(spark, LiveFeeds(feed_urls, web), output, interval=interval)
