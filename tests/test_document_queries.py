"""Tests for the document, chunking and indexing queries against a pure-Python reference implementation."""

import re
from datetime import timedelta
from itertools import zip_longest

from tests import brute_force
from tests.brute_force import extract_article_passages, build_chunks, plain_text
from tests.support import (
    assert_same_rows,
    assert_store,
    grouped,
    pick_fields,
    collect_rows,
)
from tickerloom.plans import documents, revisions


def _get_plain_text_fields(record: dict, *fields: str) -> dict:
    return {name: plain_text(record.get(name)) for name in fields}


def _read_notes(tables) -> dict[str, str]:
    files = [
        file
        for file in tables.rows("corpus_files")
        if file["file_path"].endswith(".md")
    ]
    return {file["file_path"]: file["body"].decode(errors="replace") for file in files}


def test_news_to_documents_converts_articles_to_plain_text(spark, tables):
    fields = ("content", "headline", "summary", "url")
    expected = [
        pick_fields(row, "seq", "id", "symbols") | _get_plain_text_fields(row, *fields)
        for row in tables.rows("news_versions")
    ]
    actual = collect_rows(documents.news_to_documents(spark, tables.folder))
    assert_same_rows(actual, [row for row in expected if row["content"]])


def test_html_to_documents_strips_boilerplate(spark, tables):
    web = brute_force.ReferenceWebClient(tables)
    expected = []
    for page in filter(None, map(web.with_retries, web.attempts)):
        if (page["content_type"] or "").startswith("text/html"):
            html_without_comments = re.sub(
                r"(?s)<!--.*?-->", "", page["body"].decode(errors="replace")
            )
            title_match = re.search(
                r"(?is)<title\b[^>]*>(.*?)</title>", html_without_comments
            )
            passages = brute_force.extract_page_passages(page["body"])
            text_fields = {
                "title": title_match and plain_text(title_match[1]),
                "content": "\n\n".join(passages),
            }
            expected.append(
                {"url": page["url"], "n_passages": len(passages)} | text_fields
            )
    assert_same_rows(
        collect_rows(documents.html_to_documents(spark, tables.folder)), expected
    )


def test_partition_by_title_splits_notes_at_headings(spark, tables):
    expected = []
    for path, text in _read_notes(tables).items():
        sections = []
        for line in re.findall(r".*\n|.+", text):
            title = line.lstrip("#").strip() if re.match("#{1,6} ", line) else None
            if title is not None or not sections:
                sections.append(
                    {
                        "file_path": path,
                        "element_index": len(sections),
                        "title": title,
                        "text": "",
                    }
                )
            sections[-1]["text"] += line
        expected += sections
    assert_same_rows(
        collect_rows(documents.partition_by_title(spark, tables.folder)), expected
    )


def test_split_passages_builds_five_passage_chunks(spark, tables):
    expected = [
        pick_fields(row, "seq", "id")
        | chunk
        | {"n_passages": chunk["content"].count("\n\n") + 1}
        for row in tables.rows("news_versions")
        for chunk in build_chunks(extract_article_passages(row["content"]), 5)
    ]
    assert_same_rows(
        collect_rows(documents.split_passages(spark, tables.folder)), expected
    )


def test_changed_chunks_diffs_consecutive_versions(spark, tables):
    expected = []
    for history in brute_force.get_version_histories(tables).values():
        previous_chunks = []
        for version in history:
            current_chunks = build_chunks(
                extract_article_passages(version["content"]), 5
            )
            for index, (old, new) in enumerate(
                zip_longest(previous_chunks, current_chunks)
            ):
                if old != new:
                    change = {
                        "change_type": (
                            "changed" if old and new else "added" if new else "removed"
                        )
                    }
                    chunk = new or {"chunk_index": index, "content": None}
                    expected.append(pick_fields(version, "seq", "id") | change | chunk)
            previous_chunks = current_chunks
    assert_same_rows(
        collect_rows(revisions.changed_chunks(spark, tables.folder)), expected
    )


def test_indexed_news_keeps_only_latest_event_per_article(spark, tables):
    events = [
        row
        for row in brute_force.get_valid_events(tables, "news_lines")
        if row["event"].get("id") is not None
    ]
    expected = [
        {"article_id": article_id, "line_id": row["line_id"]}
        | chunk
        | pick_fields(row["event"], "url", "symbols")
        | _get_plain_text_fields(row["event"], "headline", "summary")
        for article_id, row in {str(row["event"]["id"]): row for row in events}.items()
        for chunk in build_chunks(
            extract_article_passages(row["event"].get("content")), 5
        )
    ]
    assert_store(collect_rows(documents.indexed_news(spark, tables.folder)), expected)


def test_indexed_windows_chunks_only_first_on_time_version_per_window(spark, tables):
    unkeyed_events = [
        row
        for row in brute_force.get_valid_events(tables, "news_lines")
        if row["raw_line"].lstrip().startswith("{")
    ]
    max_event_times, windowed = {}, []
    for version in brute_force.get_valid_versions(
        [row["event"] | pick_fields(row, "line_id") for row in unkeyed_events]
    ):
        key, event_time = str(version["id"]), version["updated_at"]
        max_event_times[key] = max(max_event_times.get(key, event_time), event_time)
        if max_event_times[key] - event_time <= timedelta(seconds=1):
            window_starts = [
                event_time - timedelta(seconds=event_time.second % 5 + offset)
                for offset in (0, 5)
            ]
            windowed += [
                version | {"id": key, "window_start": start} for start in window_starts
            ]
    windows = grouped(
        sorted(windowed, key=lambda version: version["updated_at"]),
        "id",
        "window_start",
    )
    expected = [
        pick_fields(first, "id", "window_start", "line_id")
        | _get_plain_text_fields(first, "headline")
        | chunk
        for first, *_ in windows.values()
        for chunk in build_chunks(extract_article_passages(first.get("content")), 5)
    ]
    assert_same_rows(
        collect_rows(documents.indexed_windows(spark, tables.folder)), expected
    )


def test_indexed_page_stream_stores_page_chunks_per_event(spark, tables):
    web = brute_force.ReferenceWebClient(tables)
    expected = [
        pick_fields(row, "line_id", "url")
        | pick_fields(row["event"], "headline", "symbols")
        | chunk
        for row in brute_force.get_valid_events(tables, "news_lines")
        if row["url"] is not None
        for chunk in web.page_chunks(row["url"])
    ]
    assert_store(
        collect_rows(documents.indexed_page_stream(spark, tables.folder)), expected
    )


def test_indexed_page_batch_deduplicates_by_url(spark, tables):
    web = brute_force.ReferenceWebClient(tables)
    latest_by_url = {}
    expected = []
    for line in tables.rows("news_lines"):
        value = brute_force.loads(line["raw_line"])
        value = value[1] if isinstance(value, list) and len(value) == 2 else value
        if isinstance(value, dict) and value.get("url") is not None:
            latest_by_url[value["url"]] = line["line_id"], value
    for url, (line_id, record) in latest_by_url.items():
        fields = [
            name
            for name in ("cik", "form_type", "link", "url", "headline", "symbols")
            if name in record
        ]
        base_row = {
            "url": url,
            "line_id": line_id,
            "meta_keys": ",".join(fields),
            "meta": pick_fields(record, *fields),
        }
        expected += [base_row | chunk for chunk in web.page_chunks(url)]
    assert_store(
        collect_rows(documents.indexed_page_batch(spark, tables.folder), ["meta"]),
        expected,
    )


def test_indexed_local_files_stores_five_word_chunks(spark, tables):
    expected = [
        {"file_path": path} | chunk
        for path, text in _read_notes(tables).items()
        for chunk in build_chunks(re.findall("[^ ]+ ?", plain_text(text)), 5, "")
    ]
    assert_store(
        collect_rows(documents.indexed_local_files(spark, tables.folder)), expected
    )
