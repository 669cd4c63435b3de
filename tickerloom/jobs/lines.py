"""Jobs that ingest, validate and merge raw feed lines, and fetch the URLs they link to."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import schemas
from tickerloom.functions.filings import text_address
from tickerloom.functions.json import allow_duplicate_keys
from tickerloom.operators.events import (
    decode_valid_events,
    decode_in_every_mode,
    decode_lines,
    field,
    merge_feeds,
)
from tickerloom.operators.rejects import filter_accepted, select_rejected_lines
from tickerloom.session import cached, materialize, scratch, repartition_small_scan
from tickerloom.sources.budget import BudgetedWeb
from tickerloom.sources.files import numbered, with_line_metadata
from tickerloom.sources.quarantine import write_rejects
from tickerloom.sources.store import BatchTable, KeyedTable, publish_snapshot
from tickerloom.sources.tables import read_table
from tickerloom.sources.tail import tail_lines
from tickerloom.sources.web import WITH_RETRIES, FetchPolicy, Fetcher, fetch_and_store
from tickerloom.streaming.runner import (
    BOUNDED,
    DRAIN,
    StreamOptions,
    run_lines,
    run_source,
    run_stream,
    read_checkpoint_offset,
    stream_lines,
    with_line_ids,
)

MERGED_EVENTS_SCHEMA = (
    "feed string, line_id bigint, written_at timestamp, envelope_key string, id string, url string,"
    " title string, form_type string, symbols array<string>"
)
ATTEMPT_LOG_SCHEMA = (
    "url string, attempt_no int, host string, start_ms bigint, succeeded boolean, duration_ms int, status int,"
    " response_id bigint, error_text string"
)
TAILED_LINES_SCHEMA = "feed string, file_name string, byte_offset bigint, line string, run_no int, batch_no bigint"


def read_lines(
    spark: SparkSession, path: str, line_format: str = "parquet"
) -> DataFrame:
    """Read an entire feed as ``schemas.LINES_SCHEMA`` from a Parquet table or ``"text"`` files."""
    if line_format == "parquet":
        return read_table(spark, path, schemas.LINES_SCHEMA)
    allow_duplicate_keys(spark)
    lines = with_line_metadata(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    )
    return numbered(lines).withColumnRenamed("position", "line_id")


def read_feeds(
    spark: SparkSession, news: str, filings: str, line_format: str = "parquet"
) -> DataFrame:
    """Read and union both feeds, with a ``feed`` column identifying the source of each line."""
    return merge_feeds(
        news=read_lines(spark, news, line_format),
        filings=read_lines(spark, filings, line_format),
    )


def land_lines(
    spark: SparkSession,
    folder: str,
    output: str,
    *,
    run_no: int = 1,
    options: StreamOptions = BOUNDED,
) -> DataFrame:
    """Incrementally ingest raw lines from a folder of text files into ``<output>/lines``, exactly once.

    Each line gets a sequence number in arrival order and the ``run_no`` of the run that ingested it.
    """
    landing_table = BatchTable(
        spark, f"{output}/lines", f"{schemas.LINES_SCHEMA}, run_no int"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        landing_table.write(batch.withColumn("run_no", F.lit(run_no)), batch_id)

    run_lines(spark, folder, write_batch, output, replace(options, line_format="text"))
    return landing_table.read()


def tail_archives(
    spark: SparkSession,
    news: str,
    filings: str,
    output: str,
    *,
    bytes_per_file: int = 1 << 30,
    lines_per_file: int | None = None,
    run_no: int = 1,
    interval: str | None = None,
) -> DataFrame:
    """Tail the files in both feed folders and ingest their complete lines into ``<output>/lines``, exactly once.

    Each file resumes from its own checkpointed offset. ``bytes_per_file`` and ``lines_per_file`` cap each batch,
    but a single line over the byte limit is still read. Without ``interval``, the job processes the available data
    and stops.
    """
    landing_table = BatchTable(spark, f"{output}/lines", TAILED_LINES_SCHEMA)
    folders = {"news": news, "filings": filings}

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        landing_table.write(
            batch.withColumns({"run_no": F.lit(run_no), "batch_no": F.lit(batch_id)}),
            batch_id,
        )

    stream = tail_lines(
        spark,
        folders,
        read_checkpoint_offset(spark, output),
        bytes_per_file,
        lines_per_file,
    )
    run_source(stream, write_batch, output, StreamOptions(interval))
    return landing_table.read()


def split_rejects(
    spark: SparkSession,
    news: str,
    filings: str,
    output: str,
    *,
    line_format: str = "parquet",
) -> DataFrame:
    """Validate every line in each decode mode and return the rejects.

    The results are written to ``<output>/accepted`` and ``<output>/rejected``.
    """
    decoded = decode_in_every_mode(
        repartition_small_scan(read_feeds(spark, news, filings, line_format))
    )
    with cached(
        decoded.select("decode_mode", "feed", "line_id", "reject_reason", "raw_line")
    ) as validated:
        publish_snapshot(filter_accepted(validated), f"{output}/accepted")
        return publish_snapshot(
            validated.dropna(subset="reject_reason"), f"{output}/rejected"
        )


def merge_sources(
    spark: SparkSession,
    news: str,
    filings: str,
    output: str,
    *,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Decode the news and filing streams into one table of events, ``<output>/events``."""
    events_table = BatchTable(spark, f"{output}/events", MERGED_EVENTS_SCHEMA)
    title = (
        F.when(F.col("feed") == "news", field("headline"))
        .otherwise(field("title"))
        .alias("title")
    )
    fields = [field("id"), title, field("form_type"), field("symbols", "array<string>")]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(decode_lines(with_line_ids(batch, batch_id))) as decoded:
            events_table.write(filter_accepted(decoded).select("*", *fields), batch_id)
            write_rejects(
                output, batch_id, select_rejected_lines(decoded, F.col("feed"))
            )

    lines = merge_feeds(
        news=stream_lines(spark, news, options),
        filings=stream_lines(spark, filings, options),
    )
    run_stream(lines, process_batch, output, options)
    return events_table.read()


def fetch_linked(
    spark: SparkSession,
    news: str,
    filings: str,
    output: str,
    *,
    web: Fetcher,
    policy: FetchPolicy = WITH_RETRIES,
    line_format: str = "parquet",
) -> DataFrame:
    """Fetch each distinct page or filing text that the events link to, and store the bodies in ``<output>/fetched``."""
    return fetch_and_store(
        _read_linked_urls(spark, news, filings, line_format),
        web,
        policy,
        f"{output}/fetched",
    )


def _read_linked_urls(
    spark: SparkSession, news: str, filings: str, line_format: str
) -> DataFrame:
    events = decode_valid_events(read_feeds(spark, news, filings, line_format))
    return events.select(text_address(F.col("url")).alias("url"))


def fetch_within_budget(
    spark: SparkSession,
    news: str,
    filings: str,
    output: str,
    *,
    web: BudgetedWeb,
    policy: FetchPolicy = WITH_RETRIES,
    line_format: str = "parquet",
) -> DataFrame:
    """Fetch the URLs from both feeds within per-host rate limits, and return the log in ``<output>/attempts``.

    Response bodies are stored in ``<output>/bodies``. Later runs skip URLs that are already stored.
    """
    attempts_table = BatchTable(spark, f"{output}/attempts", ATTEMPT_LOG_SCHEMA)
    bodies_table = KeyedTable(
        spark,
        f"{output}/bodies",
        "url string, content_type string, body binary",
        ["url"],
    )
    with scratch(spark):
        urls = materialize(
            _read_linked_urls(spark, news, filings, line_format).dropna().distinct()
        )
        attempts = materialize(
            web.attempts(
                materialize(urls.join(bodies_table.lookup(urls), "url", "left_anti")),
                policy,
            )
        )
        attempts_table.write(attempts)
        bodies_table.write(attempts.filter("succeeded"))
    return attempts_table.read()
