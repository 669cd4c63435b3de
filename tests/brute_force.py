"""Brute-force Python reference implementations used to verify the Spark results."""

import html
import json
import math
import re
from collections.abc import Iterator
from datetime import datetime
from html.entities import html5
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np

from tests.support import Tables, grouped

ARCHIVE_URL = "https://filings.example/Archives/registry/data/"
FILING_FIELDS = ("id", "title", "link", "cik", "form_type")
CLEANING_PATTERNS = {
    "plain": r"(?!)",
    "loading": r"(?i)\bloading\s*\.*\s*|(\s*--\s*-\s*)+",
    "markup": r"<.*?>|\t|\n+|&nbsp;",
    "alnum": r"<.*?>|\t|\n+|&nbsp;|[^a-zA-Z0-9\s]",
}
INVALID = object()


def loads(text: str | bytes | None):
    """Parse strict JSON, returning ``INVALID`` for malformed input, including NaN and Infinity."""
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID


def parse_json_object(text: str | bytes | None) -> dict:
    value = loads(text)
    return value if isinstance(value, dict) else {}


def decode(line: str) -> dict:
    value, key, reject_reason = loads(line), None, None
    if value is INVALID:
        reject_reason = "bad_json"
    elif isinstance(value, list):
        if (
            len(value) == 2
            and isinstance(value[0], str | None)
            and isinstance(value[1], dict)
        ):
            key, value = value
        else:
            reject_reason = "bad_list"
    elif not isinstance(value, dict):
        reject_reason = "bad_type"
    if not reject_reason and not {"url", "link"} & value.keys():
        reject_reason = "missing_url"
    if reject_reason:
        return {
            "envelope_key": None,
            "url": None,
            "reject_reason": reject_reason,
            "event": None,
        }
    url = value.get("link", value.get("url"))
    event = {
        name: field_value for name, field_value in value.items() if name != "link"
    } | {"url": url}
    return {"envelope_key": key, "url": url, "reject_reason": None, "event": event}


def get_valid_events(tables: Tables, table_name: str) -> list[dict]:
    decoded_rows = [row | decode(row["raw_line"]) for row in tables.rows(table_name)]
    return [row for row in decoded_rows if not row["reject_reason"]]


def parse_event_time(text: str | None) -> datetime | None:
    normalized = re.sub(":*Z", "", (text or "").replace("T", " "))
    match = re.fullmatch(
        r"(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d?):(\d\d?)", normalized, re.ASCII
    )
    try:
        return match and datetime(*map(int, match.groups()))
    except ValueError:
        return None


def get_valid_versions(rows: list[dict]) -> list[dict]:
    parsed = [
        row
        | {
            name: parse_event_time(row.get(name))
            for name in ("created_at", "updated_at")
        }
        for row in rows
    ]
    return [
        row
        for row in parsed
        if row.get("id") is not None and row["created_at"] and row["updated_at"]
    ]


def get_version_histories(tables: Tables) -> dict[int, list[dict]]:
    return grouped(
        sorted(
            get_valid_versions(tables.rows("news_versions")),
            key=lambda row: row["updated_at"],
        ),
        "id",
    )


def _delete_elements(text: str, *extra_tags: str) -> str:
    text = re.sub(r"(?s)<!--.*?-->", "", text)
    for tag in ("script", "style", *extra_tags):
        text = re.sub(rf"(?is)<{tag}\b[^>]*>.*?</{tag}\s*>", "", text)
    return text


def plain_text(text: str | None) -> str | None:
    def decode_entity(match: re.Match) -> str:
        return (
            html.unescape(match[0])
            if match[0][1] == "#"
            else html5.get(match[0][1:], match[0])
        )

    if text is None:
        return None
    stripped_text = re.sub(r"<[A-Za-z/!][^>]*>", "", _delete_elements(text))
    return " ".join(
        re.sub(r"&(#\d+|#[xX][0-9a-fA-F]+|\w+);", decode_entity, stripped_text).split()
    )


def extract_article_passages(text: str | None) -> list[str]:
    return list(
        filter(
            None, map(plain_text, re.split("(?i)</p>", _delete_elements(text or "")))
        )
    )


def extract_page_passages(body: bytes) -> list[str]:
    text = _delete_elements(body.decode(errors="replace"), "head", "nav", "footer")
    return list(
        filter(
            None,
            map(
                plain_text, re.split(r"(?i)</?(?:p|div|br|li|tr|h[1-6])\b[^>]*>", text)
            ),
        )
    )


def build_chunks(passages: list[str], size: int, separator: str = "\n\n") -> list[dict]:
    starts = range(0, len(passages), size)
    return [
        {
            "chunk_index": start // size,
            "content": separator.join(passages[start : start + size]),
        }
        for start in starts
    ]


def clean_text(text: str | None, preset: str) -> str | None:
    return (
        text
        and re.sub(
            CLEANING_PATTERNS[preset], "", re.sub(r"\s\s+", " ", text).strip()
        ).strip()
    )


def has_text(text: str | None) -> bool:
    return bool(re.sub(r"<.*?>|\t|\n+|&nbsp;|[^a-zA-Z0-9\s-]", "", text or ""))


def extract_share_class_symbols(texts: list[str | None]) -> list[str]:
    return sorted(
        {
            symbol
            for text in texts
            for symbol in re.findall(r"<CLASS-CONTRACT-TICKER-SYMBOL>(\S+)", text or "")
        }
    )


def to_text_url(url: str) -> str:
    return re.sub(r"-index\.html?\Z", ".txt", url)


class ReferenceWebClient:
    def __init__(self, tables: Tables):
        self.attempts = grouped(tables.rows("web_responses"), "url")

    def with_retries(self, url: str) -> dict | None:
        for attempt in self.attempts.get(url, [])[:3]:
            if (
                attempt["status"] == 200
                and attempt["body"] is not None
                and attempt["elapsed_ms"] <= 10_000
            ):
                return attempt
        return None

    def text(self, url: str) -> str | None:
        first_attempt = self.attempts.get(url, [{"status": None}])[0]
        return (
            (first_attempt["body"] or b"").decode(errors="replace")
            if first_attempt["status"] == 200
            else None
        )

    def pages(self, url: str) -> list[str]:
        text = self.text(url)
        return text.replace("<PAGE>", "\f").split("\f") if text else []

    def page_chunks(self, url: str) -> list[dict]:
        response = self.with_retries(to_text_url(url))
        cleaned = (
            [
                clean_text(passage, "loading")
                for passage in extract_page_passages(response["body"])
            ]
            if response
            else []
        )
        return build_chunks(list(filter(None, cleaned)), 200)


def _find_children(node, tag: str) -> list:
    return [child for child in node.childNodes if child.localName == tag]


def _parse_entry(node) -> dict:
    def get_child_text(tag: str) -> str:
        return "".join(
            text_node.data
            for child in _find_children(node, tag)[:1]
            for text_node in child.childNodes
        )

    links = [
        link.getAttribute("href")
        for link in _find_children(node, "link")
        if link.getAttribute("type") == "text/html"
    ]
    terms = [
        category.getAttribute("term") for category in _find_children(node, "category")
    ]
    return {
        "id": get_child_text("id").rpartition("=")[2].replace("-", ""),
        "title": get_child_text("title"),
        "link": (links or [""])[0],
        "cik": (
            re.findall(r"\(([0-9]+)\)", get_child_text("title")) or ["No CIK found"]
        )[0],
        "form_type": (terms or [""])[0],
    }


def parse_feed_entries(tables: Tables) -> Iterator[dict]:
    for poll in tables.rows("filing_polls"):
        try:
            root = minidom.parseString(poll["body"] or "").documentElement
        except ExpatError:
            continue
        for entry_index, filing in enumerate(
            map(_parse_entry, _find_children(root, "entry"))
        ):
            if poll["status"] == 200 and all(filing.values()):
                yield {"poll_id": poll["poll_id"], "entry_index": entry_index} | filing


def get_filing_outcomes(tables: Tables) -> list[dict]:
    client = ReferenceWebClient(tables)
    reversed_rows = reversed(tables.rows("company_tickers"))
    ticker_by_cik = {
        row["cik_str"]: row["ticker"]
        for row in reversed_rows
        if row["ticker"] is not None
    }

    def resolve_ticker(filing: dict) -> tuple[str, str | None]:
        if not filing["cik"].isdigit():
            return "no_cik", None
        if int(filing["cik"]) in ticker_by_cik:
            return "directory", ticker_by_cik[int(filing["cik"])]
        if filing["form_type"] not in ("3", "4", "5"):
            return "no_ticker", "no_ticker"
        segments = filing["link"].split("/")
        text = client.text(
            ARCHIVE_URL
            + "/".join(segments[6:8] + segments[-1:]).replace("-index.htm", ".txt")
        )
        if len(segments) < 8 or text is None:
            return "fetch_failed", None
        symbol, closing_tag, _ = text.partition("<issuerTradingSymbol>")[2].partition(
            "</issuerTradingSymbol>"
        )
        return ("document", symbol) if closing_tag else ("no_symbol", None)

    unique_filings = [
        entries[0] for entries in grouped(parse_feed_entries(tables), "id").values()
    ]
    return [
        filing | dict(zip(("outcome", "ticker"), resolve_ticker(filing)))
        for filing in unique_filings
    ]


def get_archived_filings(tables: Tables) -> list[dict]:
    return [
        row
        for row in get_filing_outcomes(tables)
        if row["outcome"] in ("directory", "no_ticker", "document")
    ]


def parse_frame_articles(tables: Tables) -> Iterator[dict]:
    for frame in tables.rows("news_frames"):
        items = loads(frame["raw_frame"])
        for item_index, item in enumerate(items if isinstance(items, list) else []):
            if isinstance(item, dict) and type(item.get("id")) is int:
                route_key = (item.get("symbols") or [None])[0]
                yield {
                    "frame_id": frame["frame_id"],
                    "item_index": item_index,
                    "route_key": route_key,
                    "line": item,
                }


def deduplicate_elements(tables: Tables) -> list[dict]:
    rows_by_key = grouped(tables.rows("filing_elements"), "source_url", "element_index")
    return [rows_by_key[key][0] for key in sorted(rows_by_key)]


def get_indexable_elements(tables: Tables) -> Iterator[dict]:
    for source_elements in grouped(deduplicate_elements(tables), "source_url").values():
        symbol = (
            ",".join(
                extract_share_class_symbols(
                    [element["text"] for element in source_elements]
                )
            )
            or None
        )
        yield from (
            element | {"symbol": symbol}
            for element in source_elements
            if has_text(element["text"])
        )


def is_valid(vector: list | None) -> bool:
    return (
        len(vector or []) == 1536
        and None not in vector
        and all(map(math.isfinite, vector))
    )


def direction(vector) -> np.ndarray:
    return np.array(vector, np.float64) / np.linalg.norm(np.array(vector, np.float64))


def index(tables: Tables) -> dict[str, dict]:
    return {
        row["id"]: row
        for row in tables.rows("index_records")
        if row["id"] and is_valid(row["vector"])
    }


def get_record_unit_vectors(tables: Tables) -> dict[str, np.ndarray]:
    return {
        record_id: direction(row["vector"])
        for record_id, row in index(tables).items()
        if any(row["vector"])
    }


def get_question_unit_vectors(tables: Tables) -> dict[int, np.ndarray]:
    valid_rows = [
        row
        for row in tables.rows("questions")
        if is_valid(row["vector"]) and any(row["vector"])
    ]
    return {row["query_id"]: direction(row["vector"]) for row in valid_rows}


def rank_records(
    question_vectors: dict, record_vectors: dict
) -> Iterator[tuple[object, dict]]:
    """Yield each question's ID with the similarity scores of all records, in descending order."""
    record_ids = sorted(record_vectors)
    matrix = np.array([record_vectors[record_id] for record_id in record_ids])
    for query_id, vector in question_vectors.items():
        scores = np.round(matrix @ vector, 6).tolist()
        yield query_id, dict(sorted(zip(record_ids, scores), key=lambda pair: -pair[1]))


def get_exact_top_k(tables: Tables, k: int = 3) -> dict[int, list[str]]:
    return {
        query_id: list(scores)[:k]
        for query_id, scores in rank_records(
            get_question_unit_vectors(tables), get_record_unit_vectors(tables)
        )
    }
