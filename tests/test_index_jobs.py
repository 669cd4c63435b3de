"""Tests for index update, merge, migration and sync jobs against a Python reference. Models and services are fakes."""

import json
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from tests import brute_force
from tests.odd_tables import START_TIME
from tests.support import (
    Tables,
    assert_same_rows,
    assert_store,
    grouped,
    pick_fields,
    collect_rows,
    write_rows,
)
from tickerloom.jobs import answers, cell_index, feed_index, news_index, search_index
from tickerloom.models.embedding import OFFLINE_EMBEDDER, HashingEmbedder
from tickerloom.operators.retrieval import nearest_in_cells
from tickerloom.plans import documents, index, retrieval
from tickerloom.plans.feeds import recorded_web


def _make_axis_vector(axis: int, length: float = 1.0) -> list[float]:
    return (np.eye(1536)[axis] * length).tolist()


def _get_latest_seqs(uploads: list[dict]) -> dict[str, int]:
    latest_by_id = {
        row["id"]: row
        for row in uploads
        if row["id"] and brute_force.is_valid(row["vector"])
    }
    return {key: row["seq"] for key, row in latest_by_id.items() if any(row["vector"])}


def test_incremental_uploads_are_assigned_to_nearest_initial_cell(spark, tables):
    uploads = tables.rows("index_records")
    initial_seqs = _get_latest_seqs(
        [row for row in uploads if row["uploaded_at"] < datetime(2024, 5, 29)]
    )
    final_seqs = _get_latest_seqs(uploads)
    vectors = {row["seq"]: row["vector"] for row in uploads}
    rows = collect_rows(retrieval.incremental_cell_index(spark, tables.folder))
    expected = [
        {"id": key, "start_seq": initial_seqs.get(key), "seq": final_seqs.get(key)}
        for key in initial_seqs | final_seqs
    ]
    assert_same_rows(rows, expected, ignore=["start_cell", "cell", "score"])

    cells = grouped([row for row in rows if row["id"] in initial_seqs], "start_cell")
    vector_sums = {
        cell: sum(brute_force.direction(vectors[row["start_seq"]]) for row in group)
        for cell, group in cells.items()
    }
    for row in rows:
        if row["seq"] is None or not initial_seqs:
            assert (row["cell"], row["score"]) == (
                None if row["seq"] is None else 0,
                None,
            )
            continue
        unit_vector = brute_force.direction(vectors[row["seq"]])
        scores = {
            cell: brute_force.direction(total) @ unit_vector
            for cell, total in vector_sums.items()
        }
        assert row["score"] == pytest.approx(scores[row["cell"]], abs=1e-4)
        assert row["cell"] == (
            row["start_cell"]
            if row["seq"] == row["start_seq"]
            else max(scores, key=scores.get)
        )


def test_search_reflects_upserts_and_deletes_immediately(spark, tmp_path):
    def write_uploads(name: str, *rows: tuple) -> str:
        records = [
            dict(zip(("seq", "id", "vector"), row), uploaded_at=START_TIME)
            for row in rows
        ]
        return write_rows(tmp_path / name, "index_records", records)

    def search_ids(updated_index: cell_index.CellIndex) -> list[str]:
        question_df = spark.createDataFrame(
            [(1, _make_axis_vector(2))], "query_id bigint, vector array<float>"
        )
        hits_df = nearest_in_cells(
            question_df,
            updated_index.records.select("id", "cell", "vector"),
            updated_index.centres,
        )
        return [hit.id for hit in hits_df.orderBy("hit_rank").collect()]

    initial_path = write_uploads(
        "first",
        (1, "a", _make_axis_vector(0)),
        (2, "b", _make_axis_vector(1)),
        (9, "zero", _make_axis_vector(0, 0)),
    )
    cell_index.build_cell_index(spark, initial_path, f"{tmp_path}/cells")
    write_uploads(
        "later/1",
        (3, "new", _make_axis_vector(2)),
        (4, "zero", _make_axis_vector(2)),
        (5, "b", [1.0]),
    )
    assert search_ids(
        cell_index.grow_cell_index(spark, f"{tmp_path}/later", f"{tmp_path}/cells")
    ) == ["new", "a", "b"]
    write_uploads(
        "later/2", (6, "new", _make_axis_vector(0, 0)), (7, "b", _make_axis_vector(2))
    )
    assert search_ids(
        cell_index.grow_cell_index(spark, f"{tmp_path}/later", f"{tmp_path}/cells")
    ) == ["b", "a"]
    rejects = spark.read.parquet(f"{tmp_path}/cells/growth/build=0/rejects").collect()
    assert [(row.position, row.reject_reason) for row in rejects] == [
        (5, "bad_dimension")
    ]


def _get_expected_feed_chunks(
    tables: Tables,
    news_settings: feed_index.FeedSettings,
    filing_settings: feed_index.FeedSettings,
):
    def build_common_fields(
        feed: str, source: str, line: dict, settings: feed_index.FeedSettings
    ) -> tuple[dict, dict]:
        meta = {
            name: line["event"][name]
            for name in settings.meta_fields
            if name in line["event"]
        }
        return {
            "feed": feed,
            "source": source,
            "line_id": line["line_id"],
            "meta_keys": ",".join(meta),
        }, meta

    events = brute_force.get_valid_events(tables, "news_lines")
    for key, line in {
        str(row["event"]["id"]): row
        for row in events
        if row["event"].get("id") is not None
    }.items():
        row, meta = build_common_fields("news", key, line, news_settings)
        meta |= {
            name: brute_force.plain_text(meta[name])
            for name in meta.keys() & {"headline", "summary"}
        }
        passages = brute_force.extract_article_passages(line["event"].get("content"))
        cleaned = list(
            filter(
                None,
                (
                    brute_force.clean_text(passage, news_settings.cleaning)
                    for passage in passages
                ),
            )
        )
        for chunk in brute_force.build_chunks(cleaned, news_settings.chunk_size):
            yield row | chunk | {"meta": meta | {"model": "offline"}}

    web = brute_force.ReferenceWebClient(tables)
    for url, line in {
        row["url"]: row
        for row in brute_force.get_valid_events(tables, "filing_lines")
        if row["url"]
    }.items():
        (row, meta), pages = build_common_fields(
            "filings", url, line, filing_settings
        ), web.pages(brute_force.to_text_url(url))
        symbol_meta = {
            "ticker": line["envelope_key"],
            "symbol": ",".join(brute_force.extract_share_class_symbols(pages)) or None,
        }
        meta |= {
            name: value for name, value in symbol_meta.items() if value is not None
        }
        meta |= {"model": "offline", "source_url": brute_force.to_text_url(url)}
        for chunk in brute_force.build_chunks(pages, filing_settings.chunk_size, "\f"):
            if brute_force.has_text(chunk["content"]):
                page_meta = {
                    "meta": meta
                    | {
                        "page_number": chunk["chunk_index"] * filing_settings.chunk_size
                        + 1
                    }
                }
                yield row | chunk | page_meta | {
                    "content": brute_force.clean_text(
                        chunk["content"], filing_settings.cleaning
                    )
                }


def test_combined_index_contains_chunks_from_both_feeds(spark, tables):
    rows = collect_rows(documents.indexed_feeds(spark, tables.folder), ["meta"])
    assert_store(
        rows,
        _get_expected_feed_chunks(
            tables, feed_index.NEWS_SETTINGS, feed_index.FILINGS_SETTINGS
        ),
    )


def test_each_feed_has_its_own_settings_and_rejects(spark, handmade, tmp_path):
    news_settings = feed_index.FeedSettings(2, "alnum", ["url", "id"])
    filing_settings = feed_index.FeedSettings(3, "plain", ["cik"])
    input_paths = map(handmade.path, ["news_lines", "filing_lines"])
    web = recorded_web(spark, handmade.folder)
    feed_settings = {"news_settings": news_settings, "filing_settings": filing_settings}
    chunks_df = feed_index.index_all_feeds(
        spark, *input_paths, str(tmp_path), web=web, **feed_settings
    )
    assert_store(
        collect_rows(chunks_df, ["meta"]),
        _get_expected_feed_chunks(handmade, news_settings, filing_settings),
    )
    rejects = {
        (row.source, row.reject_reason)
        for row in spark.read.parquet(f"{tmp_path}/rejects").collect()
    }
    assert rejects >= {
        ("news", "bad_json"),
        ("news", "no_id"),
        ("filings", "no_url"),
        ("filings", "fetch_failed"),
    }


def test_retrieval_uses_new_embeddings_after_model_switch(spark, tables):
    def embed_with_new_model(texts: dict) -> dict:
        embeddable = {
            key: text
            for key, text in texts.items()
            if any(map(str.isalnum, text or ""))
        }
        vectors = OFFLINE_EMBEDDER(list(embeddable.values()))
        return dict(
            zip(
                embeddable,
                map(brute_force.direction, vectors[:, :768] + vectors[:, 768:]),
            )
        )

    questions = {
        row["query_id"]: row["question"]
        for row in tables.rows("questions")
        if (row["question"] or "").strip()
    }
    contents = {
        row["id"]: row["content"] for row in tables.rows("index_records") if row["id"]
    }
    new_rankings = dict(
        brute_force.rank_records(
            embed_with_new_model(questions), embed_with_new_model(contents)
        )
    )
    old_hits = brute_force.get_exact_top_k(tables)
    expected = [
        {
            "query_id": key,
            "question": text,
            "n_dims": 768,
            "old_hit_ids": old_hits.get(key, []),
        }
        | {
            "hit_ids": list(new_rankings.get(key, {}))[:3],
            "scores": list(new_rankings.get(key, {}).values())[:3],
        }
        for key, text in questions.items()
    ]
    rows = collect_rows(retrieval.answers_after_model_switch(spark, tables.folder))
    assert_same_rows(rows, expected, ignore=["answer"])
    assert all(row["answer"] for row in rows)


def test_custom_embedder_supports_text_questions_and_model_mismatch_raises(
    spark, handmade, tmp_path
):
    small_embedder = HashingEmbedder("small", 768)
    other_embedder = HashingEmbedder("other", 768)
    news_index.index_news(
        spark,
        handmade.path("news_lines"),
        f"{tmp_path}/news",
        embedder=small_embedder,
        chunk_size=1,
    )
    store_path = f"{tmp_path}/news/store"
    texts_path = f"{tmp_path}/texts"
    output_path = f"{tmp_path}/out"
    spark.createDataFrame(
        [(1, "Did Acme rise?")], "query_id bigint, question string"
    ).write.parquet(texts_path)
    answers.embed_questions(spark, texts_path, output_path, embedder=small_embedder)

    assert (
        len(
            answers.answer_chat(
                spark, store_path, f"{output_path}/questions", output_path
            )
            .first()
            .hit_ids
        )
        == 3
    )
    assert (
        answers.answer_with_sources(
            spark,
            store_path,
            texts_path,
            f"{tmp_path}/sourced",
            embedder=small_embedder,
        )
        .first()
        .n_hits
        == 3
    )
    for mismatched_call in (
        lambda: answers.answer_chat(
            spark, store_path, texts_path, output_path, embedder=other_embedder
        ),
        lambda: answers.answer_chat(
            spark, store_path, handmade.path("questions"), output_path
        ),
        lambda: answers.answer_chat(
            spark,
            handmade.path("index_records"),
            f"{output_path}/questions",
            output_path,
        ),
        lambda: answers.answer_with_sources(
            spark,
            f"{tmp_path}/sourced/cells",
            texts_path,
            output_path,
            embedder=other_embedder,
        ),
        lambda: news_index.index_news(
            spark, handmade.path("news_lines"), f"{tmp_path}/news"
        ),
    ):
        with pytest.raises(ValueError, match="768"):
            mismatched_call()


def test_sync_sends_only_new_or_changed_records(spark, tables):
    reject_reasons = {
        row["seq"]: row["reject_reason"]
        for row in collect_rows(index.index_conform(spark, tables.folder))
    }
    synced_by_id = {}
    expected = []
    compared_fields = ("content", "meta", "vector")
    for upload in tables.rows("index_records"):
        is_unchanged = pick_fields(
            synced_by_id.get(upload["id"], {}), *compared_fields
        ) == pick_fields(upload, *compared_fields)
        response = "content missing" if upload["content"] is None else "success"
        if (
            status := reject_reasons[upload["seq"]]
            or ("unchanged" if is_unchanged else response)
        ) == "success":
            synced_by_id[upload["id"]] = upload
        synced_seq = synced_by_id.get(upload["id"], {}).get("seq")
        expected.append(
            pick_fields(upload, "seq", "id")
            | {"status": status, "held_seq": synced_seq}
        )
    rows = collect_rows(index.synced_service(spark, tables.folder))
    assert_same_rows(rows, expected, ignore=["request_id"])
    assert all(
        (row["request_id"] is not None)
        == (row["status"] in ("success", "content missing"))
        for row in rows
    )
    for request_id, group in grouped(rows, "request_id").items():
        assert request_id is None or len(grouped(group, "id")) == len(group) <= 100


def test_sync_preserves_order_per_id_and_does_not_resend_on_restart(spark, tmp_path):
    log_path = tmp_path / "received"

    def transport(request: bytes) -> list[dict]:
        (record,) = json.loads(request)["value"]
        with log_path.open("a") as log_file:
            log_file.write(record["content"])
        return [
            {
                "id": record["id"],
                "code": 400 if record["content"] == "x" else 200,
                "text": "refused",
            }
        ]

    def sync(first_seq: int, contents: str) -> list[tuple]:
        # Every other vector contains -0.0, which must compare equal to 0.0.
        numbered = enumerate(contents, first_seq)
        rows = [
            {
                "seq": n,
                "id": "k",
                "content": text,
                "vector": _make_axis_vector(0, 0.0 * (-1) ** n),
            }
            for n, text in numbered
        ]
        write_rows(
            tmp_path / "in" / f"{first_seq}.parquet", "index_records", rows[::-1]
        )
        statuses_df = search_index.sync_search_service(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", transport=transport
        )
        return [
            (row.status, row.held_seq) for row in statuses_df.orderBy("seq").collect()
        ][first_seq:]

    assert sync(0, "aaxab") == [
        ("success", 0),
        ("unchanged", 0),
        ("refused", 0),
        ("unchanged", 0),
        ("success", 4),
    ]
    assert sync(5, "ba") == [("unchanged", 4), ("success", 6)]
    assert log_path.read_text() == "axba"


def test_record_hit_counts_include_every_logged_question(spark, tables):
    question_log = [
        row
        for row in tables.rows("question_log")
        if brute_force.is_valid(row["vector"]) and any(row["vector"])
    ]
    unit_vectors = {
        row["query_id"]: brute_force.direction(row["vector"]) for row in question_log
    }
    rankings = dict(
        brute_force.rank_records(
            unit_vectors, brute_force.get_record_unit_vectors(tables)
        )
    )
    hits = [
        {"id": key, "at": row["asked_at"]}
        for row in question_log
        for key in list(rankings[row["query_id"]])[:3]
    ]
    top_hit_counts = Counter(next(iter(scores)) for scores in rankings.values())
    expected = [
        {
            "id": key,
            "n_questions": len(group),
            "n_first": top_hit_counts[key],
            "last_asked_at": max(grouped(group, "at")),
        }
        for key, group in grouped(hits, "id").items()
    ]
    assert_same_rows(
        collect_rows(retrieval.record_hit_counts(spark, tables.folder)), expected
    )
