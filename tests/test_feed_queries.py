"""Tests for the raw feed queries against a pure-Python reference implementation."""

import json

from tests import brute_force
from tests.support import assert_same_rows, grouped, pick_fields, collect_rows
from tickerloom.plans import feeds

FEED_TABLES = {"news": "news_lines", "filings": "filing_lines"}


def test_decode_events_decodes_or_rejects_every_line(spark, tables):
    expected = [
        {"feed": feed, "line_id": line["line_id"]}
        | brute_force.decode(line["raw_line"])
        for feed, table in FEED_TABLES.items()
        for line in tables.rows(table)
    ]
    assert_same_rows(
        collect_rows(feeds.decode_events(spark, tables.folder), ["event"]), expected
    )


def test_event_metadata_omits_missing_fields(spark, tables):
    meta_fields = ("cik", "form_type", "link", "url", "headline", "symbols")
    expected = []
    for feed, table in FEED_TABLES.items():
        for row in brute_force.get_valid_events(tables, table):
            payload = json.loads(row["raw_line"])
            payload = payload[1] if isinstance(payload, list) else payload
            meta = {name: payload[name] for name in meta_fields if name in payload}
            text_url = row["url"] and brute_force.to_text_url(row["url"])
            expected.append(
                pick_fields(row, "line_id", "url")
                | {"feed": feed, "address": text_url, "meta": meta}
            )
    assert_same_rows(
        collect_rows(feeds.event_metadata(spark, tables.folder), ["meta"]), expected
    )


def test_jsonl_scan_splits_files_into_numbered_lines(spark, tables):
    expected = [
        {
            "file_path": file["file_path"],
            "line_no": line_no,
            "line": line.removesuffix("\r"),
        }
        | {"is_json": brute_force.loads(line) is not brute_force.INVALID}
        for file in tables.rows("corpus_files")
        if file["file_path"].endswith(".jsonl")
        for line_no, line in enumerate(
            file["body"].decode(errors="replace").split("\n"), 1
        )
        if line.strip()
    ]
    assert_same_rows(collect_rows(feeds.jsonl_scan(spark, tables.folder)), expected)


def test_ingested_news_archives_articles_with_all_fields(spark, tables):
    articles = brute_force.parse_frame_articles(tables)
    expected = [
        row | pick_fields(row["line"], "id", "headline", "url", "updated_at")
        for row in articles
    ]
    assert_same_rows(
        collect_rows(feeds.ingested_news(spark, tables.folder), ["line"]), expected
    )


def test_published_topics_contain_all_records_partitioned_by_key(spark, tables):
    def build_message(topic, origin, key, record):
        json_key = None if key is None else json.dumps(key, ensure_ascii=False)
        message = {
            "topic": topic,
            "record_id": str(record["id"]),
            "message_key": json_key,
            "message_value": record,
        }
        return message | dict(zip(("origin_id", "origin_index"), origin))

    expected = [
        build_message(
            "news", (row["frame_id"], row["item_index"]), row["route_key"], row["line"]
        )
        for row in brute_force.parse_frame_articles(tables)
    ] + [
        build_message(
            "filings",
            (row["poll_id"], row["entry_index"]),
            row["ticker"],
            pick_fields(row, *brute_force.FILING_FIELDS),
        )
        for row in brute_force.get_archived_filings(tables)
    ]
    messages = collect_rows(
        feeds.published_topics(spark, tables.folder), ["message_value"]
    )
    assert_same_rows(messages, expected, ignore=["topic_partition"])
    assert {row["topic_partition"] for row in messages} == {0, 1, 2}
    for (_, key), group in grouped(messages, "topic", "message_key").items():
        assert key is None or len({row["topic_partition"] for row in group}) == 1
