"""Tests for queries that call an embedder, a language model or a search service, using the offline defaults."""

import json

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_embedded,
    assert_same_rows,
    grouped,
    pick_fields,
    collect_rows,
)
from tickerloom.models.reranking import phrase_overlap
from tickerloom.plans import documents, index, retrieval


def _get_non_blank_questions(tables) -> dict[int, str]:
    return {
        row["query_id"]: row["question"]
        for row in tables.rows("questions")
        if (row["question"] or "").strip()
    }


def _assert_in_order(text: str, parts: list[str | None]) -> None:
    offset = 0
    for part in filter(None, parts):
        offset = text.index(part, offset) + len(part)


def _get_expected_prompt_parts(record: dict, *meta_fields: str) -> list[str | None]:
    """Return a record's content followed by the given metadata fields, with list values flattened."""
    values = [
        brute_force.parse_json_object(record["meta"]).get(name) for name in meta_fields
    ]
    return [
        record["content"],
        *[
            part
            for value in values
            for part in (value if isinstance(value, list) else [value])
        ],
    ]


def test_latest_chunk_per_id_is_reembedded(spark, tables):
    latest_by_id = {
        row["id"]: pick_fields(row, "id", "seq", "content")
        for row in tables.rows("index_records")
        if row["id"]
    }
    rows = collect_rows(index.embed_documents(spark, tables.folder))
    assert_same_rows(
        rows,
        [row | {"n_dims": 1536} for row in latest_by_id.values()],
        ignore=["vector"],
    )
    assert_embedded(rows)


def test_questions_are_embedded_like_documents(spark, tables):
    rows = collect_rows(retrieval.embed_queries(spark, tables.folder))
    expected = [
        pick_fields(row, "query_id", "question") | {"n_dims": 1536}
        for row in tables.rows("questions")
    ]
    assert_same_rows(rows, expected, ignore=["vector"])
    assert_embedded(rows, "question")


def test_every_record_is_uploaded_once(spark, tables):
    expected = [
        {"id": key, "status": "content missing", "n_chars": None, "n_dims": 1536}
        | (
            {}
            if row["content"] is None
            else {"status": "success", "n_chars": len(row["content"])}
        )
        for key, row in brute_force.index(tables).items()
    ]
    rows = collect_rows(index.index_upload_requests(spark, tables.folder))
    assert_same_rows(rows, expected, ignore=["request_id"])
    assert max(map(len, grouped(rows, "request_id").values())) <= 100


def test_answers_list_the_sources_of_their_hits(spark, tables):
    records = brute_force.index(tables)
    question_vectors = brute_force.get_question_unit_vectors(tables)
    rows = collect_rows(retrieval.sourced_answers(spark, tables.folder))
    assert sorted((row["query_id"], row["question"]) for row in rows) == sorted(
        _get_non_blank_questions(tables).items()
    )
    for row in rows:
        hits = [records[key] for key in row["hit_ids"]]
        assert (
            row["n_hits"]
            == len(set(row["hit_ids"]))
            == (3 if row["query_id"] in question_vectors else 0)
        )
        assert row["urls"] == [
            url
            for url in dict.fromkeys(
                _get_expected_prompt_parts(hit, "url")[1] for hit in hits
            )
            if url is not None
        ]
        assert row["symbols"] == sorted(
            {
                symbol
                for hit in hits
                for symbol in _get_expected_prompt_parts(hit, "symbols")[1:]
            }
            - {None}
        )
        parts = [
            part
            for hit in hits
            for part in _get_expected_prompt_parts(
                hit, "headline", "summary", "symbols", "url"
            )
        ]
        _assert_in_order(row["prompt"], [*parts, row["question"]])
        assert row["answer"]

    rankings = dict(
        brute_force.rank_records(
            question_vectors, brute_force.get_record_unit_vectors(tables)
        )
    )
    in_exact_top_k = []
    for row in rows:
        scores = [rankings[row["query_id"]][key] for key in row["hit_ids"]]
        assert scores == sorted(scores, reverse=True)
        in_exact_top_k += [
            score >= list(rankings[row["query_id"]].values())[2] for score in scores
        ]
    assert np.mean(in_exact_top_k) >= 0.9


def test_all_prompt_formats_contain_hits_and_question(spark, tables):
    records = brute_force.index(tables)
    hits = brute_force.get_exact_top_k(tables)
    questions = _get_non_blank_questions(tables)
    rows = collect_rows(retrieval.build_prompts(spark, tables.folder), ["messages"])
    assert sorted(row["query_id"] for row in rows) == sorted(questions)
    for row in rows:
        question = questions[row["query_id"]]
        contents = [records[key]["content"] for key in hits.get(row["query_id"], [])]
        _assert_in_order(row["report_prompt"], ["report", *contents, question])
        _assert_in_order(row["summary_prompt"], ["summary", *contents, question])
        _assert_in_order(row["messages"][1]["content"], [question, *contents])


def test_reports_use_the_nearest_chunks_of_the_page_store(spark, tables):
    stored_chunks = collect_rows(documents.indexed_page_batch(spark, tables.folder))
    store = {(row["url"], row["chunk_index"]): row for row in stored_chunks}
    questions = {
        row["query_id"]: row
        for row in collect_rows(retrieval.embed_queries(spark, tables.folder))
    }
    question_vectors, chunk_vectors = (
        {
            key: brute_force.direction(row["vector"])
            for key, row in rows.items()
            if any(row["vector"])
        }
        for rows in (questions, store)
    )
    expected = [
        pick_fields(questions[key], "query_id", "question")
        | {"hit_rank": rank, "url": url, "chunk_index": chunk_index, "score": score}
        for key, scores in brute_force.rank_records(question_vectors, chunk_vectors)
        for rank, ((url, chunk_index), score) in zip((1, 2, 3), scores.items())
    ]
    rows = collect_rows(retrieval.batch_reports(spark, tables.folder))
    assert_same_rows(rows, expected, ignore=["prompt", "answer"])
    for hits in grouped(
        sorted(rows, key=lambda row: row["hit_rank"]), "query_id"
    ).values():
        ((prompt, answer),) = grouped(hits, "prompt", "answer")
        parts = [
            part
            for hit in hits
            for part in _get_expected_prompt_parts(
                store[hit["url"], hit["chunk_index"]], "symbols"
            )
        ]
        _assert_in_order(prompt, [*parts, hits[0]["question"]])
        assert answer


def test_reranking_selects_most_relevant_of_top_50_candidates(spark, tables):
    records = brute_force.index(tables)
    questions = grouped(tables.rows("questions"), "query_id")
    reranked = grouped(
        collect_rows(
            retrieval.semantic_rerank(spark, tables.folder).orderBy("hit_rank")
        ),
        "query_id",
    )
    candidates = brute_force.get_exact_top_k(tables, 50)
    assert reranked.keys() == candidates.keys()
    for key, candidate_ids in candidates.items():
        texts = [
            _get_expected_prompt_parts(records[hit], "headline", "title")
            for hit in candidate_ids
        ]
        question = questions[key][0]["question"] or ""
        triples = [
            (question, headline or title or "", text or "")
            for text, headline, title in texts
        ]
        relevance = np.array(phrase_overlap(triples))
        top_indices = np.argsort(-relevance, kind="stable")[:3]
        assert [(hit["id"], hit["vector_rank"]) for hit in reranked[key]] == [
            (candidate_ids[i], i + 1) for i in top_indices
        ]
        assert [hit["relevance"] for hit in reranked[key]] == pytest.approx(
            relevance[top_indices]
        )
