"""Tests that each distinct text is embedded once and each distinct request is answered once, using fake models."""

import hashlib
import json
import uuid
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_embedded, assert_same_rows, grouped, collect_rows
from tickerloom.jobs import news_index
from tickerloom.models.embedding import HashingEmbedder
from tickerloom.plans import documents, retrieval, retrieval_sql
from tickerloom.streaming.runner import StreamOptions


def _make_call_recorder(log_dir: Path):
    """Return two functions: one records model inputs from Spark tasks, the other reads all inputs recorded so far."""
    log_dir.mkdir()

    def record_call(texts: list[str]) -> None:
        (log_dir / uuid.uuid4().hex).write_text(json.dumps(texts))

    return record_call, lambda: sorted(
        text for path in log_dir.iterdir() for text in json.loads(path.read_text())
    )


def test_all_versions_are_chunked_and_duplicate_chunks_reuse_embeddings(spark, tables):
    expected, first_key_by_content = [], {}
    for line in brute_force.get_valid_events(tables, "news_lines"):
        passages = brute_force.extract_article_passages(line["event"].get("content"))
        for chunk in (
            brute_force.build_chunks(passages, 5)
            if line["event"].get("id") is not None
            else ()
        ):
            chunk_key = line["line_id"], chunk["chunk_index"]
            first_key = first_key_by_content.setdefault(chunk["content"], chunk_key)
            digest = hashlib.sha256(chunk["content"].encode())
            cache_fields = {
                "digest": digest.hexdigest(),
                "first_line_id": first_key[0],
                "reused": first_key != chunk_key,
            }
            expected.append(
                {"line_id": line["line_id"], "article_id": str(line["event"]["id"])}
                | chunk
                | cache_fields
            )
    rows = collect_rows(documents.embed_versions_with_cache(spark, tables.folder))
    assert_same_rows(rows, expected, ignore=["vector"])
    assert_embedded(rows)


def test_revision_embeds_only_changed_chunks_and_new_model_embeds_all(spark, tmp_path):
    record_call, get_embedded_texts = _make_call_recorder(tmp_path / "calls")

    class RecordingEmbedder(HashingEmbedder):
        def __call__(self, texts):
            record_call(texts)
            return HashingEmbedder()(texts)

    def run_index_job(output_name: str, **settings) -> list[dict]:
        settings |= {"chunk_size": 1, "options": StreamOptions(line_format="text")}
        return collect_rows(
            news_index.index_news(
                spark, f"{tmp_path}/in", f"{tmp_path}/{output_name}", **settings
            )
        )

    def ingest_articles(file_name: str, bodies: dict[int, str]) -> list[dict]:
        events = [
            json.dumps({"id": key, "url": "u", "content": "</p>".join(body)})
            for key, body in bodies.items()
        ]
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / file_name).write_text("\n".join(events))
        return run_index_job(
            "out", embedder=RecordingEmbedder(), vectors=f"{tmp_path}/vectors"
        )

    ingest_articles("1", {1: "abc", 2: "aa", 3: "e"})
    assert get_embedded_texts() == list("abce")
    assert_same_rows(
        ingest_articles("2", {1: "abd", 3: ""}),
        run_index_job("plain"),
        ignore=["line_id"],
    )
    assert get_embedded_texts() == list("abcde")
    run_index_job(
        "other",
        embedder=RecordingEmbedder("other/model"),
        vectors=f"{tmp_path}/vectors",
    )
    assert get_embedded_texts() == list("aabbcdde")


def test_logged_questions_use_point_in_time_context_and_reuse_answers(spark, tables):
    rows = collect_rows(retrieval.point_in_time_answers(spark, tables.folder))
    assert_same_rows(
        rows, tables.sql(retrieval_sql.POINT_IN_TIME_CONTEXTS), ignore=["answer"]
    )
    assert all(
        len(grouped(group, "answer")) == 1 and group[0]["answer"]
        for group in grouped(rows, "reply_id").values()
    )
