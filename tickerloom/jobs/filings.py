"""Jobs that ingest filing feed snapshots into a deduplicated archive of filings enriched with tickers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import schemas
from tickerloom.functions.json import allow_duplicate_keys
from tickerloom.operators.events import decode_valid_events, decode_lines, field
from tickerloom.operators.feeds import FILING_FIELDS, parse_feed_entries
from tickerloom.operators.rejects import (
    filter_accepted,
    mark_rejected,
    select_rejects,
    select_rejected_lines,
)
from tickerloom.operators.rows import earliest
from tickerloom.operators.tickers import (
    archive_line,
    extract_fund_tickers,
    look_up_tickers,
    resolve_issuer_tickers,
)
from tickerloom.session import cached, repartition_small_scan
from tickerloom.sources.files import (
    explode_listings,
    filter_by_file_name,
    parse_listings,
)
from tickerloom.sources.quarantine import write_rejects
from tickerloom.sources.store import BatchTable, publish_snapshot
from tickerloom.sources.tables import read_table
from tickerloom.sources.web import SINGLE_ATTEMPT, Fetcher, fetch_and_store
from tickerloom.streaming.dedupe import (
    deduplicate_within_ttl,
    first_seen,
    get_unexpired_records,
)
from tickerloom.streaming.inspection import observe_step
from tickerloom.streaming.runner import (
    DRAIN,
    RunningStream,
    StreamOptions,
    run_lines,
    start_stream,
    resolve_state_shards,
    stream_table,
    await_streams,
)

ENTRY_ORDER_COLUMNS = ["poll_id", "entry_index"]
DEDUP_WINDOW_SECONDS = 3600

TICKER_OUTCOMES_SCHEMA = (
    "poll_id bigint, entry_index int, id string, title string, link string, cik string, form_type string,"
    " outcome string, ticker string"
)


def _get_rejected_entries(entries: DataFrame) -> DataFrame:
    return select_rejects(entries, "filing_feeds", "payload", *ENTRY_ORDER_COLUMNS)


def _resolve_and_save_tickers(
    filings: DataFrame,
    directory: DataFrame,
    web: Fetcher,
    archive_url: str,
    output: str,
    batch_id: int | None,
) -> DataFrame:
    """Resolve the tickers of cached filings and save every outcome, including failed lookups."""
    outcomes_table = BatchTable(
        filings.sparkSession, f"{output}/outcomes", TICKER_OUTCOMES_SCHEMA
    )
    with cached(
        look_up_tickers(
            filings.select(*ENTRY_ORDER_COLUMNS, *FILING_FIELDS), directory, archive_url
        )
    ) as lookup_results:
        fetch_results = fetch_and_store(
            lookup_results, web, SINGLE_ATTEMPT, f"{output}/fetched", batch_id
        )
        return outcomes_table.write(
            resolve_issuer_tickers(lookup_results, fetch_results), batch_id
        )


def parse_snapshots(spark: SparkSession, polls: str, output: str) -> DataFrame:
    """Parse a table of polls into ``<output>/entries`` without deduplicating."""
    with cached(
        parse_feed_entries(
            repartition_small_scan(read_table(spark, polls, schemas.POLLS_SCHEMA))
        )
    ) as entries:
        write_rejects(output, None, _get_rejected_entries(entries))
        return publish_snapshot(
            filter_accepted(entries).drop("payload"), f"{output}/entries"
        )


def find_tickers(
    spark: SparkSession,
    polls: str,
    directory: str,
    output: str,
    *,
    web: Fetcher,
    archive_url: str,
) -> DataFrame:
    """In one batch, write each unique filing's ticker, or the reason it has none, to ``<output>/outcomes``."""
    entries = filter_accepted(
        parse_feed_entries(
            repartition_small_scan(read_table(spark, polls, schemas.POLLS_SCHEMA))
        )
    ).drop("payload")
    ticker_directory = read_table(spark, directory, schemas.DIRECTORY_SCHEMA)
    with cached(earliest(entries, ["id"], ENTRY_ORDER_COLUMNS)) as filings:
        return _resolve_and_save_tickers(
            filings, ticker_directory, web, archive_url, output, None
        )


def start_filing_stream(
    spark: SparkSession,
    polls: str,
    directory: str,
    output: str,
    sink: Callable[[DataFrame, int], object],
    *,
    web: Fetcher,
    archive_url: str,
    options: StreamOptions,
) -> RunningStream:
    """Start a stream that deduplicates filings across batches and passes those with a resolved ticker to ``sink``."""
    ticker_directory = read_table(spark, directory, schemas.DIRECTORY_SCHEMA)
    snapshots = stream_table(spark, polls, schemas.POLLS_SCHEMA, options).select(
        "poll_id", "status", "body"
    )
    entries = parse_feed_entries(
        snapshots.repartition(spark.sparkContext.defaultParallelism, "poll_id")
    )
    # Null the key of rejected entries, so they stay out of the deduplication state and cannot mask a later valid entry.
    keyed = observe_step(entries, "entries").withColumn(
        "id", F.when(F.col("reject_reason").isNull(), F.col("id"))
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        write_rejects(output, batch_id, _get_rejected_entries(batch))
        outcomes = _resolve_and_save_tickers(
            filter_accepted(batch), ticker_directory, web, archive_url, output, batch_id
        )
        sink(outcomes.dropna(subset="ticker"), batch_id)

    deduplicated = first_seen(
        keyed, "id", ENTRY_ORDER_COLUMNS, resolve_state_shards(spark, polls, output)
    )
    return start_stream(deduplicated, process_batch, output, options, "append")


def _open_archive_table(spark: SparkSession, output: str) -> BatchTable:
    return BatchTable(spark, f"{output}/archive", "value string", file_format="text")


def read_archive(spark: SparkSession, output: str) -> DataFrame:
    """Read the filings that ``ingest_filings`` wrote to ``<output>/archive``."""
    events = decode_lines(
        _open_archive_table(spark, output).read().withColumnRenamed("value", "raw_line")
    )
    return events.select(
        field("id"),
        F.col("envelope_key").alias("ticker"),
        *map(field, FILING_FIELDS[1:]),
    )


def ingest_filings(
    spark: SparkSession,
    polls: str,
    directory: str,
    output: str,
    *,
    web: Fetcher,
    archive_url: str,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Write each unique filing in a stream of polls to ``<output>/archive`` as a JSON line ``[ticker, filing]``.

    Ownership form texts are fetched from ``archive_url``. ``<output>/outcomes`` records the source of each
    filing's ticker, or why the filing was dropped.
    """
    archive_table = _open_archive_table(spark, output)

    def write_batch(filings: DataFrame, batch_id: int) -> None:
        archive_table.write(filings.select(archive_line().alias("value")), batch_id)

    stream_kwargs = {"web": web, "archive_url": archive_url, "options": options}
    await_streams(
        start_filing_stream(
            spark, polls, directory, output, write_batch, **stream_kwargs
        )
    )
    return read_archive(spark, output)


def drop_recent_repeats(
    spark: SparkSession,
    filings: str,
    output: str,
    *,
    seconds: int = DEDUP_WINDOW_SECONDS,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Deduplicate filing lines into ``<output>/passed``, dropping any whose id was seen in the last ``seconds``.

    Older ids expire, so the state stays small on an unbounded stream.
    """
    state_schema = "line_id bigint, written_at timestamp, id string"
    output_table = BatchTable(
        spark, f"{output}/passed", f"{state_schema}, ticker string"
    )
    state_table = BatchTable(spark, f"{output}/memory", state_schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_lines(batch).withColumn("id", field("id")).drop("event")
        previous_state = state_table.read_last(before=batch_id)
        with cached(mark_rejected(decoded, F.col("id").isNull(), "no_id")) as validated:
            events = filter_accepted(validated).select(
                "line_id", "written_at", "id", F.col("envelope_key").alias("ticker")
            )
            output_table.write(
                deduplicate_within_ttl(events, previous_state, seconds), batch_id
            )
            state_table.write(
                get_unexpired_records(events, previous_state, seconds), batch_id
            )
            write_rejects(output, batch_id, select_rejected_lines(validated, "filings"))

    run_lines(spark, filings, process_batch, output, options)
    return output_table.read()


def load_ticker_listings(
    files: DataFrame, output: str, *, pattern: str = "*tickers.json"
) -> DataFrame:
    """Parse the ticker listings in a DataFrame of files (e.g. from ``scan_folder``) into ``<output>/directory``."""
    allow_duplicate_keys(files.sparkSession)
    with cached(parse_listings(filter_by_file_name(files, pattern))) as listings:
        validated = listings.withColumn(
            "reject_reason", F.when(F.col("listing").isNull(), "bad_listing")
        )
        write_rejects(
            output, None, select_rejects(validated, "ticker_files", "file_path")
        )
        return publish_snapshot(explode_listings(listings), f"{output}/directory")


def derive_fund_tickers(
    filing_lines: DataFrame, texts: DataFrame, output: str
) -> DataFrame:
    """Write the share classes of filers without a ticker to the lookup table ``<output>/additions``."""
    allow_duplicate_keys(texts.sparkSession)
    return publish_snapshot(
        extract_fund_tickers(decode_valid_events(filing_lines), texts),
        f"{output}/additions",
    )
