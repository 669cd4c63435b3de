"""Tests for job side outputs: rejects, skipped files, validated input and deduplication state."""

from collections import Counter

from tests import brute_force
from tests.support import assert_same_rows, pick_fields, collect_rows
from tickerloom.jobs import (
    filing_index,
    filings,
    lines,
    revisions,
    search_index,
    topics,
)
from tickerloom.plans import index_sql
from tickerloom.plans.feeds import recorded_web
from tickerloom.sources.store import read_output
from tickerloom.sources.tables import load
from tickerloom.sources.topics import MESSAGE_SCHEMA, FolderBroker
from tickerloom.sources.web import SINGLE_ATTEMPT

FEED_TABLES = {"news": "news_lines", "filings": "filing_lines"}


def _read_output_rows(spark, output_dir, name: str) -> list[dict]:
    return collect_rows(read_output(spark, f"{output_dir}/{name}"))


def test_uploads_are_routed_to_valid_refused_and_rejects_tables(
    spark, handmade, tmp_path
):
    search_index.validate_uploads(spark, handmade.path("index_records"), str(tmp_path))
    search_index.load_index(spark, handmade.path("index_records"), str(tmp_path))
    reasons = {
        row["seq"]: row["reject_reason"]
        for row in handmade.sql(index_sql.UPLOAD_VALIDATION)
    }
    rejected = {seq: reason for seq, reason in reasons.items() if reason}
    assert sorted(
        row["seq"] for row in _read_output_rows(spark, tmp_path, "valid")
    ) == sorted(reasons.keys() - rejected.keys())
    assert {
        row["seq"]: row["reject_reason"]
        for row in _read_output_rows(spark, tmp_path, "refused")
    } == rejected
    assert {
        row["position"]: row["reject_reason"]
        for row in _read_output_rows(spark, tmp_path, "rejects")
    } == rejected


def test_every_line_is_accepted_or_quarantined_verbatim(spark, handmade, tmp_path):
    for job in lines.split_rejects, lines.merge_sources:
        job(spark, *map(handmade.path, FEED_TABLES.values()), str(tmp_path))
    classified = [
        {"source": feed, "position": row["line_id"], "payload": row["raw_line"]}
        | pick_fields(brute_force.decode(row["raw_line"]), "reject_reason")
        for feed, table in FEED_TABLES.items()
        for row in handmade.rows(table)
    ]
    rejected = [row for row in classified if row["reject_reason"]]
    assert_same_rows(
        _read_output_rows(spark, tmp_path, "rejects"), rejected, ignore=["item_index"]
    )
    accepted = [
        row["raw_line"]
        for row in _read_output_rows(spark, tmp_path, "accepted")
        if row["decode_mode"] == "envelope"
    ]
    assert sorted(accepted) == sorted(
        row["payload"] for row in classified if not row["reject_reason"]
    )


def test_revision_job_quarantines_rows_dropped_by_each_stage(spark, handmade, tmp_path):
    revisions.find_revisions(
        spark, handmade.path("news_lines"), str(tmp_path), observer=revisions.log_counts
    )
    dropped_by_stage = {
        row.stage: row.n_dropped
        for row in revisions.get_stage_counts(spark, str(tmp_path)).collect()
    }
    reason_counts = Counter(
        row["reject_reason"] for row in _read_output_rows(spark, tmp_path, "rejects")
    )
    assert reason_counts.pop("late") == dropped_by_stage["on_time"]
    assert (
        sum(map(reason_counts.pop, ["no_id", "bad_created_at", "bad_updated_at"]))
        == dropped_by_stage["timed"]
    )
    assert reason_counts.total() == dropped_by_stage["decoded"] > 0


def test_undecodable_messages_retain_partition_and_offset(spark, tmp_path):
    # The malformed message is synthetic test data.
    messages = [("news", 2, 7, b"k", b"{cut"), ("news", 2, 8, None, b'{"url": "u"}')]
    spark.createDataFrame(messages, MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/news")
    topics.consume_topics(
        spark, f"{tmp_path}/out", broker=FolderBroker(str(tmp_path)), topics=["news"]
    )
    (reject,) = _read_output_rows(spark, tmp_path, "out/rejects")
    assert tuple(reject.values()) == ("news", 7, 2, "k", "bad_json", "{cut")


def test_unparseable_listings_and_files_without_body_are_reported(
    spark, handmade, tmp_path
):
    filings.load_ticker_listings(
        load(spark, handmade.folder, "corpus_files"), str(tmp_path)
    )
    rejects = {
        row["payload"]: row["reject_reason"]
        for row in _read_output_rows(spark, tmp_path, "rejects")
    }
    assert rejects == dict.fromkeys(
        ["c/cut_tickers.json", "c/list_tickers.json"], "bad_listing"
    )

    filing_index.split_pages(
        recorded_web(spark, handmade.folder).outcomes(SINGLE_ATTEMPT), str(tmp_path)
    )
    web = brute_force.ReferenceWebClient(handmade)
    skipped = {row["url"] for row in _read_output_rows(spark, tmp_path, "skipped")}
    assert skipped and skipped == {url for url in web.attempts if not web.text(url)}


def test_deduplication_state_retains_only_ids_from_last_hour(spark, handmade, tmp_path):
    filings.drop_recent_repeats(spark, handmade.path("filing_lines"), str(tmp_path))
    assert sorted(
        row["id"] for row in _read_output_rows(spark, tmp_path, "memory")
    ) == ["0020", "0021"]
