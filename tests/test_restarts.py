"""Streaming jobs produce the same result in a single batch as in multiple batches with a restart and a crash."""

import os
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tests.odd_tables import ARCHIVE_URL
from tests.support import (
    Tables,
    assert_same_rows,
    crash_after_first_commit,
    collect_rows,
    write_rows,
)
from tickerloom.jobs import (
    answers,
    attention,
    cell_index,
    feed_index,
    filing_index,
    filings,
    lines,
    news,
    news_index,
    page_index,
    polling,
    quiet_windows,
    revisions,
    search_index,
    symbols,
    topics,
)
from tickerloom.plans.feeds import recorded_web
from tickerloom.sources.topics import FolderBroker
from tickerloom.streaming.runner import StreamOptions

STREAMED_TABLES = (
    "news_versions",
    "news_frames",
    "news_lines",
    "filing_polls",
    "filing_lines",
    "index_records",
)
NUM_PARTS = 3


@dataclass
class JobWorkspace:
    """Working directory holding a job's incrementally delivered input tables and its output."""

    spark: SparkSession
    tables: Tables
    folder: Path
    max_files: int | None
    delivered: int = 0

    @property
    def output(self) -> str:
        return f"{self.folder}/output"

    @property
    def is_complete(self) -> bool:
        return self.delivered == NUM_PARTS

    @property
    def web(self):
        return recorded_web(self.spark, self.tables.folder)

    def location(self, table: str) -> str:
        return (
            f"{self.folder}/{table}"
            if table in STREAMED_TABLES
            else self.tables.path(table)
        )

    def deliver(self, *parts: int) -> None:
        for part in parts:
            self.delivered += 1
            for table in STREAMED_TABLES:
                rows = self.tables.rows(table)
                part_rows = rows[
                    part * len(rows) // NUM_PARTS : (part + 1) * len(rows) // NUM_PARTS
                ]
                path = write_rows(
                    self.folder / table / f"{part}.parquet", table, reversed(part_rows)
                )
                os.utime(path, (self.delivered, self.delivered))

    def run(self, job, *tables: str, **job_kwargs) -> DataFrame:
        options = StreamOptions(max_files=self.max_files)
        return job(
            self.spark,
            *map(self.location, tables),
            self.output,
            options=options,
            **job_kwargs,
        )


def _run_polling(site: JobWorkspace) -> DataFrame:
    feeds = polling.RecordedFeeds(site.location("filing_polls"), site.max_files)
    return polling.poll_feeds(site.spark, feeds, site.output, interval=None)


def _run_revisions_with_counts(site: JobWorkspace) -> DataFrame:
    revisions_df = site.run(
        revisions.find_revisions, "news_lines", observer=revisions.log_counts
    )
    return revisions_df.unionByName(
        revisions.get_stage_counts(site.spark, site.output), allowMissingColumns=True
    )


def _run_topic_round_trip(site: JobWorkspace) -> DataFrame:
    broker = FolderBroker(f"{site.folder}/broker")
    inputs = ("news_frames", "filing_polls", "company_tickers")
    site.run(
        topics.publish_topics,
        *inputs,
        broker=broker,
        web=site.web,
        archive_url=ARCHIVE_URL,
    )
    return topics.consume_topics(
        site.spark, f"{site.folder}/consumer", broker=broker
    ).drop("topic_offset")


def _run_incremental_cell_index(site: JobWorkspace) -> DataFrame:
    cutoff = "2024-05-30T00:00:00Z"
    options = StreamOptions(max_files=site.max_files)
    if not cell_index.open_cell_index(site.spark, site.output):
        cell_index.build_cell_index(
            site.spark, site.tables.path("index_records"), site.output, before=cutoff
        )
    uploads_path = site.location("index_records")
    return cell_index.grow_cell_index(
        site.spark, uploads_path, site.output, since=cutoff, options=options
    ).records


def _run_embed_versions(
    spark: SparkSession, source: str, output: str, options: StreamOptions
) -> DataFrame:
    return news_index.embed_versions(
        spark, source, f"{output}/vectors", output, options=options
    )


ORDER_DEPENDENT_JOBS = {
    "service": lambda site: site.run(
        search_index.sync_search_service, "index_records"
    ).drop("request_id"),
    "polls": _run_polling,
    "attention": lambda site: site.run(
        attention.track_attention, "news_versions"
    ).selectExpr("seq", "symbol", "n_seen", "round(score, 9)"),
    "quiet windows": lambda site: site.run(
        quiet_windows.close_quiet_windows,
        "news_versions",
        arrival_time="received_at",
        input_ends=site.is_complete,
    ),
    "embedded versions": lambda site: site.run(_run_embed_versions, "news_lines"),
    "revisions": _run_revisions_with_counts,
    "topics": _run_topic_round_trip,
    "filing archive": lambda site: site.run(
        filings.ingest_filings,
        "filing_polls",
        "company_tickers",
        web=site.web,
        archive_url=ARCHIVE_URL,
    ),
    "expiring ids": lambda site: site.run(filings.drop_recent_repeats, "filing_lines"),
    "first stories": lambda site: site.run(news.announce_stories, "news_versions"),
    "late versions": lambda site: site.run(
        revisions.set_aside_late_versions, "news_versions"
    ),
    "window chunks": lambda site: site.run(news_index.index_windowed, "news_lines"),
    "first uploads": lambda site: site.run(
        search_index.load_index, "index_records", on_duplicate="skip"
    ),
    "alerts": lambda site: site.run(
        answers.alert_standing_questions, "index_records", "questions"
    ),
}
ORDER_INDEPENDENT_JOBS = {
    "grown cells": _run_incremental_cell_index,
    "both feeds": lambda site: site.run(
        feed_index.index_all_feeds, "news_lines", "filing_lines", web=site.web
    ),
    "merged sources": lambda site: site.run(
        lines.merge_sources, "news_lines", "filing_lines"
    ),
    "news archive": lambda site: site.run(news.ingest_news, "news_frames"),
    "deliveries": lambda site: site.run(
        news.deliver_subscriptions, "news_versions", "watchlists"
    ),
    "latest articles": lambda site: site.run(
        news.keep_latest_articles, "news_versions"
    ),
    "sliding windows": lambda site: site.run(revisions.track_windows, "news_versions"),
    "sessions": lambda site: site.run(revisions.track_sessions, "news_versions"),
    "article chunks": lambda site: site.run(news_index.index_news, "news_lines"),
    "page chunks": lambda site: site.run(
        page_index.index_pages_stream, "news_lines", web=site.web
    ),
    "filing records": lambda site: site.run(
        filing_index.index_filings, "filing_lines", web=site.web
    ),
    "last uploads": lambda site: site.run(search_index.load_index, "index_records"),
    "activity": lambda site: site.run(
        symbols.track_symbol_activity, "news_versions", "filing_lines"
    ),
    "coverage": lambda site: site.run(
        symbols.track_filing_coverage, "filing_lines", "news_versions"
    ),
}


@pytest.mark.parametrize("name", ORDER_DEPENDENT_JOBS | ORDER_INDEPENDENT_JOBS)
def test_output_is_unaffected_by_batching_restarts_and_crashes(
    spark, handmade, tmp_path, monkeypatch, name
):
    job = (ORDER_DEPENDENT_JOBS | ORDER_INDEPENDENT_JOBS)[name]
    first_part, *remaining_parts = (
        (0, 1, 2) if name in ORDER_DEPENDENT_JOBS else (1, 2, 0)
    )

    single_batch = JobWorkspace(spark, handmade, tmp_path / "at-once", max_files=None)
    single_batch.deliver(first_part, *remaining_parts)

    incremental = JobWorkspace(spark, handmade, tmp_path / "in-parts", max_files=1)
    incremental.deliver(first_part)
    job(incremental)
    incremental.deliver(*remaining_parts)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        crash_after_first_commit(patch)
        job(incremental)

    assert_same_rows(collect_rows(job(incremental)), collect_rows(job(single_batch)))


def test_watermark_emits_each_window_once_and_drops_late_rows_across_crash(
    spark, tmp_path, monkeypatch
):
    def run_batch(*versions: tuple[int, str]) -> list[tuple]:
        timestamps = [(seq, f"2024-05-29T01:{time}Z") for seq, time in versions]
        rows = [
            {"seq": seq, "id": 1, "created_at": ts, "updated_at": ts}
            for seq, ts in timestamps
        ]
        write_rows(
            tmp_path / "news" / f"{versions[0][0]}.parquet", "news_versions", rows
        )
        closed = collect_rows(
            revisions.close_windows(spark, f"{tmp_path}/news", f"{tmp_path}/out")
        )
        return sorted(
            (f"{row['window_start']:%M:%S}", row["n_versions"], row["last_seq"])
            for row in closed
        )

    assert run_batch((1, "00:01"), (2, "00:05"), (3, "00:25")) == [("00:00", 2, 2)]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        crash_after_first_commit(patch)
        run_batch((4, "00:10"), (5, "00:30"))
    assert run_batch((6, "05:00")) == [("00:00", 2, 2), ("00:19", 2, 5)]


def test_batch_rewrites_only_changed_sessions(spark, tmp_path):
    for batch_id, minutes in enumerate([(0, 10, 12, 30, 40), (11, 50)]):
        timestamps = {minute: f"2024-05-29T01:{minute:02}:00Z" for minute in minutes}
        rows = [
            {"seq": seq, "id": 1, "created_at": ts, "updated_at": ts}
            for seq, ts in timestamps.items()
        ]
        write_rows(tmp_path / "news" / f"{batch_id}.parquet", "news_versions", rows)
        sessions = collect_rows(
            revisions.track_sessions(spark, f"{tmp_path}/news", f"{tmp_path}/out")
        )
    assert {row["first_at"].minute: row["n_versions"] for row in sessions} == {
        0: 1,
        10: 3,
        30: 1,
        40: 1,
        50: 1,
    }
    written_rows = collect_rows(spark.read.parquet(f"{tmp_path}/out/sessions/batch=1"))
    assert {row["first_at"].minute: row["n_versions"] for row in written_rows} == {
        10: 3,
        12: None,
        50: 1,
    }
