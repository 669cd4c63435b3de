"""Tests for the filing queries against a pure-Python reference implementation."""

import json
import re

from tests import brute_force
from tests.support import (
    assert_embedded,
    assert_same_rows,
    assert_store,
    grouped,
    pick_fields,
    collect_rows,
)
from tickerloom.plans import filings

ELEMENT_KEY = ("source_url", "element_index")


def test_explode_atom_feed_returns_complete_entries(spark, tables):
    assert_same_rows(
        collect_rows(filings.explode_atom_feed(spark, tables.folder)),
        brute_force.parse_feed_entries(tables),
    )


def test_feed_gaps_flags_consecutive_snapshots_without_overlap(spark, tables):
    entries_by_poll = grouped(brute_force.parse_feed_entries(tables), "poll_id")
    last_poll_by_feed = {}
    expected = []
    for poll in tables.rows("filing_polls"):
        if ids := {entry["id"] for entry in entries_by_poll.get(poll["poll_id"], [])}:
            prev_poll_id, prev_ids = last_poll_by_feed.get(
                poll["feed_url"], (None, set())
            )
            last_poll_by_feed[poll["feed_url"]] = poll["poll_id"], ids
            counts = {
                "n_filings": len(ids),
                "n_new": len(ids - prev_ids),
                "possible_gap": bool(prev_ids and not ids & prev_ids),
            }
            expected.append(
                pick_fields(poll, "poll_id", "feed_url")
                | {"previous_poll_id": prev_poll_id}
                | counts
            )
    assert_same_rows(collect_rows(filings.feed_gaps(spark, tables.folder)), expected)


def test_filer_groups_are_connected_components_over_shared_filings(spark, tables):
    entries = [
        row
        for row in brute_force.parse_feed_entries(tables)
        if row["cik"].isdigit() and int(row["cik"]) < 10**18
    ]
    entries = [row | {"cik": int(row["cik"])} for row in entries]
    groups = {row["cik"]: {row["cik"]} for row in entries}
    for filing_entries in grouped(entries, "id").values():
        merged = set().union(*[groups[row["cik"]] for row in filing_entries])
        groups |= dict.fromkeys(merged, merged)
    expected = [
        {
            "cik": cik,
            "group_id": min(groups[cik]),
            "group_size": len(groups[cik]),
            "n_filings": len(grouped(rows, "id")),
        }
        for cik, rows in grouped(entries, "cik").items()
    ]
    assert_same_rows(collect_rows(filings.filer_groups(spark, tables.folder)), expected)


def test_enrich_ticker_returns_ticker_or_failure_reason(spark, tables):
    expected = [
        pick_fields(row, "id", "cik", "form_type", "outcome", "ticker")
        for row in brute_force.get_filing_outcomes(tables)
    ]
    assert_same_rows(
        collect_rows(filings.enrich_ticker(spark, tables.folder)), expected
    )


def test_archive_contains_deduplicated_filings_with_tickers(spark, tables):
    expected = [
        pick_fields(row, "ticker", *brute_force.FILING_FIELDS)
        for row in brute_force.get_archived_filings(tables)
    ]
    assert_same_rows(
        collect_rows(filings.ingested_filings(spark, tables.folder)), expected
    )


def test_ticker_file_scan_flags_first_ticker_per_filer(spark, tables):
    expected = []
    for file in tables.rows("corpus_files"):
        listing = (
            brute_force.parse_json_object(file["body"])
            if file["file_path"].endswith("tickers.json")
            else {}
        )
        companies = {
            int(key): value
            for key, value in listing.items()
            if key.isdigit() and isinstance(value, dict)
        }
        seen_ciks = {None}
        for row_no, company in sorted(companies.items()):
            row = pick_fields(company, "cik_str", "ticker", "title")
            is_first = row["ticker"] is not None and row["cik_str"] not in seen_ciks
            seen_ciks |= {row["cik_str"]} if is_first else set()
            expected.append(
                row
                | {
                    "file_path": file["file_path"],
                    "row_no": row_no,
                    "is_first": is_first,
                }
            )
    assert_same_rows(
        collect_rows(filings.ticker_file_scan(spark, tables.folder)), expected
    )


def _get_expected_pages(tables) -> list[dict]:
    web = brute_force.ReferenceWebClient(tables)
    return [
        {"source_url": url, "element_index": index, "text": text}
        for url in web.attempts
        if url.endswith(".txt")
        for index, text in enumerate(web.pages(url))
    ]


def test_partition_by_page_splits_text_at_page_markers(spark, tables):
    assert_same_rows(
        collect_rows(filings.partition_by_page(spark, tables.folder)),
        _get_expected_pages(tables),
    )


def test_partition_binary_files_splits_pages_into_paragraphs(spark, tables):
    layout_fields = ["filetype", "page_number", "width", "height", "x", "y"]
    rows = collect_rows(filings.partition_binary_files(spark, tables.folder), ["meta"])
    assert all(row["meta"] == pick_fields(row, *layout_fields) for row in rows)
    expected = []
    for url, pages in grouped(_get_expected_pages(tables), "source_url").items():
        paragraphs = [
            (page["element_index"] + 1, text)
            for page in pages
            for text in page["text"].split("\n\n")
        ]
        for index, (page_number, text) in enumerate(
            paragraph for paragraph in paragraphs if paragraph[1].strip()
        ):
            layout = dict.fromkeys(layout_fields) | {
                "filetype": "text/plain",
                "page_number": page_number,
            }
            expected.append(
                {"source_url": url, "element_index": index, "text": text} | layout
            )
    by_type = grouped(
        [row for row in rows if row["source_url"] != "f/cut.txt"], "filetype"
    )
    assert_same_rows(by_type["text/plain"], expected, ignore=["meta"])
    first_bodies = {
        url: responses[0]["body"]
        for url, responses in grouped(tables.rows("file_responses"), "url").items()
    }
    for row in by_type["application/pdf"]:
        escaped = re.sub(r"[()\\]", r"\\\g<0>", row["text"])
        assert (
            f"BT {row['x']} {row['y']} Td ({escaped}) Tj ET".encode("latin-1")
            in first_bodies[row["source_url"]]
        )
    assert all(
        row["text"].encode("latin-1") in first_bodies[row["source_url"]]
        for row in by_type["image/png"]
    )


def test_file_types_are_detected_by_magic_bytes_and_failures_are_quarantined(
    spark, handmade, tmp_path, monkeypatch
):
    monkeypatch.setattr(filings, "work_folder", lambda *_: str(tmp_path))
    elements_df = (
        filings.partition_binary_files(spark, handmade.folder)
        .filter("source_url LIKE 'f/%'")
        .drop("meta")
    )
    assert sorted(map(tuple, elements_df.collect())) == [
        ("f/cut.txt", 0, "%PDF-1.4", "text/plain", 1, None, None, None, None),
        ("f/report.txt", 0, "Café (A\\B)", "application/pdf", 1, 612, 792, 72, 700),
        ("f/report.txt", 1, "Third", "application/pdf", 3, 595, 842, 1, 2),
        ("f/sheet.pdf", 0, "Signed", "image/png", 1, 264, 96, None, None),
    ]
    rejects_df = spark.read.parquet(f"{tmp_path}/rejects").filter("payload LIKE 'f/%'")
    assert {row.payload: row.reject_reason for row in rejects_df.collect()} == {
        "f/cut.pdf": "parse_failed: the file is cut off",
        "f/photo.JPG": "parse_failed: image/jpeg needs a parser that recognises characters",
        "f/blank.pdf": "no_text",
        "f/login.pdf": "unknown_type",
        "f/gone.png": "no_body",
        "f/busy": "no_body",
    }


def test_fund_ticker_backfill_extracts_share_class_symbols_from_filings(spark, tables):
    elements_by_url = grouped(
        _get_expected_pages(tables) + tables.rows("filing_elements"), "source_url"
    )
    symbols_by_url = {
        url: brute_force.extract_share_class_symbols([row["text"] for row in rows])
        for url, rows in elements_by_url.items()
    }
    mentions = [
        pick_fields(row["event"], "id", "cik")
        | {"symbol": symbol, "at": row["written_at"]}
        for row in brute_force.get_valid_events(tables, "filing_lines")
        if row["envelope_key"] == "no_ticker"
        and None not in pick_fields(row["event"], "id", "cik", "url").values()
        for symbol in symbols_by_url.get(brute_force.to_text_url(row["url"]), [])
    ]
    expected = [
        {"cik": cik, "symbol": symbol, "n_filings": len(grouped(rows, "id"))}
        | {
            "first_seen": min(grouped(rows, "at")),
            "last_seen": max(grouped(rows, "at")),
        }
        for (cik, symbol), rows in grouped(mentions, "cik", "symbol").items()
    ]
    assert_same_rows(
        collect_rows(filings.fund_ticker_backfill(spark, tables.folder)), expected
    )


def test_cleaning_presets_remove_matching_text(spark, tables):
    expected = [
        pick_fields(element, *ELEMENT_KEY)
        | {
            preset: brute_force.clean_text(element["text"], preset)
            for preset in brute_force.CLEANING_PATTERNS
        }
        for element in brute_force.deduplicate_elements(tables)
    ]
    assert_same_rows(
        collect_rows(filings.clean_documents(spark, tables.folder)), expected
    )


def _flatten_json(value, path=()):
    if not isinstance(value, dict):
        yield "_".join(path), value
    else:
        for key, child in value.items():
            yield from _flatten_json(child, (*path, key))


def test_metadata_is_flattened_at_any_depth(spark, tables):
    def to_typed_columns(value) -> dict:
        value_type = {
            str: "string",
            bool: "boolean",
            list: "list",
            type(None): "null",
        }.get(type(value), "number")
        compact_json = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        text = {"string": value, "boolean": compact_json, "list": compact_json}.get(
            value_type
        )
        return {
            "value_type": value_type,
            "text_value": text,
            "number_value": value if value_type == "number" else None,
        }

    expected = [
        pick_fields(element, *ELEMENT_KEY) | {"flat_key": key} | to_typed_columns(value)
        for element in brute_force.deduplicate_elements(tables)
        for key, value in dict(
            _flatten_json(brute_force.parse_json_object(element["meta"]))
        ).items()
    ]
    assert_same_rows(collect_rows(filings.flatten_meta(spark, tables.folder)), expected)


def _get_element_meta(element: dict) -> dict:
    meta = brute_force.parse_json_object(element["meta"]) | pick_fields(
        element, "source_url"
    )
    return {name: value for name, value in meta.items() if name != "orig_elements"}


def test_merge_meta_gives_precedence_to_later_layers(spark, tables):
    events_by_url = {
        row["url"]: row["event"]
        for row in brute_force.get_valid_events(tables, "filing_lines")
    }
    expected = []
    for element in brute_force.deduplicate_elements(tables):
        event = events_by_url.get(element["source_url"], {})
        layers = {
            "event": {
                name: event[name]
                for name in ("title", "form_type", "symbol", "url")
                if name in event
            },
            "embedder": {"model": "offline"},
            "element": _get_element_meta(element),
        }
        merged_meta = {
            name: (layer, value)
            for layer, fields in layers.items()
            for name, value in fields.items()
        }
        for name, (layer, value) in merged_meta.items():
            value_columns = {
                "text_value": value if isinstance(value, str) else None,
                "value_json": value,
            }
            expected.append(
                pick_fields(element, *ELEMENT_KEY)
                | {"meta_key": name, "layer": layer}
                | value_columns
            )
    actual = collect_rows(filings.merge_meta(spark, tables.folder))
    assert_same_rows(
        [row | {"value_json": json.loads(row["value_json"])} for row in actual],
        expected,
    )


def test_first_chunk_embeds_first_element_with_text_per_source(spark, tables):
    first_elements = [
        elements[0]
        for elements in grouped(
            brute_force.get_indexable_elements(tables), "source_url"
        ).values()
    ]
    expected = [
        pick_fields(element, *ELEMENT_KEY, "symbol")
        | {"content": brute_force.clean_text(element["text"], "alnum")}
        for element in first_elements
    ]
    rows = collect_rows(filings.first_chunk(spark, tables.folder))
    assert_same_rows(rows, expected, ignore=["vector"])
    assert_embedded(rows)


def test_parsed_elements_are_indexed_as_documents(spark, tables):
    expected = []
    for element in brute_force.get_indexable_elements(tables):
        meta = _get_element_meta(element) | (
            pick_fields(element, "symbol") if element["symbol"] else {}
        )
        page_number = (
            meta.get("page_number") if type(meta.get("page_number")) is int else None
        )
        document = {
            "content": brute_force.clean_text(element["text"], "markup"),
            "meta": meta,
            "page_number": page_number,
        }
        expected.append(pick_fields(element, *ELEMENT_KEY, "symbol") | document)
    assert_store(
        collect_rows(filings.indexed_parsed_filings(spark, tables.folder), ["meta"]),
        expected,
    )


def _get_expected_records(web: brute_force.ReferenceWebClient, url: str) -> list[dict]:
    pages = web.pages(brute_force.to_text_url(url))
    symbol = ",".join(brute_force.extract_share_class_symbols(pages)) or None
    return [
        {
            "url": url,
            "element_index": index,
            "content": brute_force.clean_text(page, "alnum"),
            "symbol": symbol,
        }
        for index, page in enumerate(pages)
        if brute_force.has_text(page)
    ]


def test_filings_are_indexed_page_by_page(spark, tables):
    web = brute_force.ReferenceWebClient(tables)
    latest_by_url = {
        row["url"]: row
        for row in brute_force.get_valid_events(tables, "filing_lines")
        if row["url"] is not None
    }
    expected = [
        record
        | pick_fields(row["event"], "title", "form_type")
        | {
            "ticker": row["envelope_key"],
            "symbol": record["symbol"] or row["event"].get("symbol"),
        }
        for url, row in latest_by_url.items()
        for record in _get_expected_records(web, url)
    ]
    rows = collect_rows(filings.indexed_filings(spark, tables.folder), ["meta"])
    assert_store(rows, expected, ignore=["meta"])
    for row in rows:
        assert not any(isinstance(value, dict | list) for value in row["meta"].values())
        meta_fields = ("title", "form_type", "ticker", "symbol", "url")
        assert pick_fields(row["meta"], *meta_fields) == pick_fields(row, *meta_fields)


def test_archive_and_index_are_reconciled(spark, tables):
    web = brute_force.ReferenceWebClient(tables)
    expected = []
    for filing in brute_force.get_archived_filings(tables):
        records = _get_expected_records(web, filing["link"])
        counts = {
            "n_records": len(records),
            "n_chars": sum(len(record["content"]) for record in records),
        }
        expected.append(
            pick_fields(filing, "id", "ticker", "form_type")
            | counts
            | pick_fields((records or [{}])[0], "symbol")
        )
    assert_same_rows(
        collect_rows(filings.feed_to_index(spark, tables.folder)), expected
    )
