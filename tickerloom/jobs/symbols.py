"""Jobs that combine news and filings by ticker."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import schemas
from tickerloom.functions.filings import NO_TICKER
from tickerloom.functions.times import period_start
from tickerloom.jobs.news import stream_news
from tickerloom.operators import tagging
from tickerloom.operators.events import decode_valid_events, field, merge_feeds
from tickerloom.operators.news import explode_symbols
from tickerloom.operators.revisions import get_latest_articles, filter_valid_versions
from tickerloom.operators.rows import earliest, get_time_bounds
from tickerloom.operators.symbols import (
    COVERAGE_WINDOW_MICROS,
    compute_filing_coverage,
    explode_ticker_mentions,
)
from tickerloom.session import cached
from tickerloom.sources.store import KeyedTable, publish_snapshot
from tickerloom.sources.tables import read_table
from tickerloom.streaming.dedupe import is_new_key, with_batch_time
from tickerloom.streaming.runner import (
    DRAIN,
    StreamOptions,
    run_stream,
    stream_lines,
    with_line_ids,
)

log = logging.getLogger(__name__)

ACTIVITY_SCHEMA = "symbol string, hour_start timestamp, n_versions bigint, n_articles bigint, n_filings bigint"
MENTIONS_SCHEMA = "ticker string, received_at timestamp, seq bigint, headline string"
COVERAGE_SCHEMA = (
    "id string, ticker string, filed_at timestamp, n_before bigint, n_after bigint, next_seq bigint,"
    " next_headline string, line_id bigint"
)


def _stream_activity_changes(news: DataFrame, filing_lines_df: DataFrame) -> DataFrame:
    """Stream the running version count and the newly seen articles and filings for each updated ticker and hour.

    The state has one key per article and per filing for deduplication, plus a key with a null id that
    counts all versions.
    """
    article_id = F.col("id").cast("string")
    measures = F.explode(
        F.create_map(F.lit("n_versions"), F.lit(None), F.lit("n_articles"), article_id)
    )
    news_events_df = explode_symbols(news.dropna(subset="id")).select(
        "symbol", "received_at", measures.alias("measure", "member")
    )
    filing_events_df = decode_valid_events(filing_lines_df).select(
        "envelope_key", "written_at", F.lit("n_filings"), field("id")
    )
    events_df = news_events_df.union(filing_events_df.dropna(subset="id")).filter(
        ~F.col("symbol").isin("", NO_TICKER)
    )
    hour = period_start(F.col("received_at"), 3600).alias("hour_start")
    amount = F.when(F.col("member").isNull(), F.count("*")).otherwise(
        is_new_key().cast("bigint")
    )
    return (
        with_batch_time(events_df)
        .groupBy("symbol", hour, "measure", "member")
        .agg(amount.alias("amount"))
    )


def track_symbol_activity(
    spark: SparkSession,
    news: str,
    filings: str,
    output: str,
    *,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Maintain hourly version, article and filing counts per ticker in ``<output>/activity``."""
    activity_table = KeyedTable(
        spark, f"{output}/activity", ACTIVITY_SCHEMA, ["symbol", "hour_start"]
    )
    agg_funcs = {"n_versions": F.max, "n_articles": F.sum, "n_filings": F.sum}

    def process_batch(changes_df: DataFrame, batch_id: int) -> None:
        measure_cols = [
            F.when(F.col("measure") == name, F.col("amount")).otherwise(0).alias(name)
            for name in agg_funcs
        ]
        combined_df = changes_df.select(*activity_table.key, *measure_cols).unionByName(
            activity_table.lookup(changes_df, before=batch_id)
        )
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        activity_table.write(
            combined_df.groupBy(activity_table.key).agg(*agg_exprs), batch_id
        )

    versions_df = stream_news(spark, news, options, "id", "received_at", "symbols")
    run_stream(
        _stream_activity_changes(versions_df, stream_lines(spark, filings, options)),
        process_batch,
        output,
        options,
        "update",
    )
    return activity_table.read()


def track_filing_coverage(
    spark: SparkSession,
    filings: str,
    news: str,
    output: str,
    *,
    options: StreamOptions = DRAIN,
) -> DataFrame:
    """Track news on each filing's ticker in the hour before and after the filing in ``<output>/coverage``.

    A filing is written immediately and upserted as news arrives within its window, so output does not wait for the
    window to close.
    """
    mentions_table = KeyedTable(
        spark, f"{output}/mentions", MENTIONS_SCHEMA, ["seq", "received_at"]
    )
    # Filings without a ticker are stored with null counts so that later duplicates are still detected.
    coverage_table = KeyedTable(
        spark, f"{output}/coverage", COVERAGE_SCHEMA, ["id"], live_column="n_before"
    )
    has_ticker = (F.col("ticker") != NO_TICKER).eqNullSafe(True)
    lines_df = stream_lines(spark, filings, options)

    def get_new_filings(batch_df: DataFrame, batch_id: int) -> DataFrame:
        events_df = decode_valid_events(
            with_line_ids(
                batch_df.filter(F.col("feed") == "filings").select(lines_df.columns),
                batch_id,
            )
        )
        filings_df = events_df.select(
            field("id"), "envelope_key", "written_at", "line_id"
        ).dropna(subset="id")
        deduped_df = earliest(
            filings_df.toDF("id", "ticker", "filed_at", "line_id"), ["id"], ["line_id"]
        )
        return coverage_table.improvements(
            deduped_df, ["line_id"], before=batch_id, lowest_wins=True
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_mentions_df = mentions_table.write(
            explode_ticker_mentions(batch_df), batch_id
        )
        with cached(get_new_filings(batch_df, batch_id)) as new_filings_df:
            pending_df, mentions_df = new_filings_df.filter(has_ticker), new_mentions_df
            if batch_id > 0:
                is_affected = F.col("filed_at").between(
                    *get_time_bounds(
                        new_mentions_df, "received_at", COVERAGE_WINDOW_MICROS
                    )
                )
                affected_df = coverage_table.read_where(
                    is_affected, before=batch_id
                ).join(new_filings_df, "id", "left_anti")
                pending_df = pending_df.union(affected_df.select(pending_df.columns))
                in_window = F.col("received_at").between(
                    *get_time_bounds(pending_df, "filed_at", COVERAGE_WINDOW_MICROS)
                )
                mentions_df = mentions_table.read_where(in_window, before=batch_id + 1)
            coverage_df = compute_filing_coverage(pending_df, mentions_df).unionByName(
                new_filings_df.filter(~has_ticker), allowMissingColumns=True
            )
            coverage_table.write(coverage_df, batch_id)

    versions_df = stream_news(
        spark, news, options, "seq", "received_at", "headline", "symbols"
    )
    run_stream(
        merge_feeds(filings=lines_df, news=versions_df), process_batch, output, options
    )
    return coverage_table.read().drop("line_id")


def suggest_symbols(spark: SparkSession, news: str, output: str) -> DataFrame:
    """Train ``<output>/model`` on tagged articles and write ``<output>/suggestions`` for the untagged ones.

    The last day's tagged articles form the holdout set. They also get suggestions, scored in ``<output>/accuracy``.
    """
    versions_df = filter_valid_versions(
        read_table(spark, news, schemas.NEWS_VERSIONS_SCHEMA)
    )
    articles_df = get_latest_articles(
        versions_df.select(
            "id", "seq", "updated_at", "headline", "content", tagging.label()
        )
    )
    with cached(tagging.with_word_features(articles_df)) as features_df:
        split_df = tagging.with_training_split(features_df)
        rules_df = publish_snapshot(
            tagging.train_rules(split_df.filter("is_training")), f"{output}/model"
        )
        suggestions_df = publish_snapshot(
            tagging.predict_tickers(split_df.filter(~F.col("is_training")), rules_df),
            f"{output}/suggestions",
        )
    accuracy_df = publish_snapshot(
        tagging.evaluate_holdout_accuracy(suggestions_df, rules_df),
        f"{output}/accuracy",
    )
    log.info("Held-out articles: %s", accuracy_df.first().asDict())
    return suggestions_df
