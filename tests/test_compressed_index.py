"""Tests that quantization preserves vector direction and compressed search reaches 90% recall with exact scores."""

import numpy as np
import pytest

from tests import brute_force
from tests.support import Tables, validate_hits, grouped, collect_rows
from tickerloom.jobs import compressed_index
from tickerloom.operators import codes
from tickerloom.operators.similarity import normalize_rows
from tickerloom.plans import retrieval
from tickerloom.sources.store import read_output


def test_compressed_index_meets_fidelity_and_recall_targets(spark, tables, tmp_path):
    input_paths = map(tables.path, ["index_records", "questions"])
    rows = collect_rows(
        compressed_index.compress_index(spark, *input_paths, str(tmp_path))
    )
    unit_vectors = brute_force.get_record_unit_vectors(tables)
    index = brute_force.index(tables)
    assert sorted((row["id"], row["seq"]) for row in rows) == sorted(
        (key, index[key]["seq"]) for key in unit_vectors
    )
    decoded = {row["id"]: brute_force.direction(row["restored"]) for row in rows}
    assert all(
        row["fidelity"]
        == pytest.approx(decoded[row["id"]] @ unit_vectors[row["id"]], abs=1e-4)
        for row in rows
    )
    assert np.mean([row["fidelity"] for row in rows]) >= 0.75 and {
        len(row["code"]) for row in rows
    } == {128}
    by_vector = grouped(
        [row | {"vector": tuple(index[row["id"]]["vector"])} for row in rows], "vector"
    )
    assert all(
        len({(row["code"], tuple(row["restored"])) for row in group}) == 1
        for group in by_vector.values()
    )

    rankings = dict(
        brute_force.rank_records(brute_force.get_question_unit_vectors(tables), decoded)
    )
    hits = [
        hit in list(rankings[key])[:50]
        for key, top_k in brute_force.get_exact_top_k(tables).items()
        for hit in top_k
    ]
    (report,) = collect_rows(read_output(spark, f"{tmp_path}/report"))
    assert (
        np.mean(hits) >= 0.9
        and report["recall"] >= 0.9
        and report["n_true_hits"] == len(hits)
    )
    assert (
        report["code_bytes"] == 128 * len(rows)
        and 0 < report["codebook_bytes"] < 15_000_000
    )


def test_knn_compressed_reaches_90_percent_recall_with_exact_scores(spark, tables):
    hits = grouped(
        collect_rows(retrieval.knn_compressed(spark, tables.folder)), "query_id"
    )
    valid_rows = [
        row
        for row in tables.rows("question_log")
        if brute_force.is_valid(row["vector"]) and any(row["vector"])
    ]
    questions = {
        row["query_id"]: brute_force.direction(row["vector"]) for row in valid_rows
    }
    assert hits.keys() == questions.keys()
    rankings = brute_force.rank_records(
        questions, brute_force.get_record_unit_vectors(tables)
    )
    assert (
        np.mean(
            [
                correct
                for key, scores in rankings
                for correct in validate_hits(hits[key], "id", scores)
            ]
        )
        >= 0.9
    )


def test_codebook_encodes_held_out_vectors_accurately_regardless_of_batching():
    rng = np.random.default_rng(0)
    vectors = normalize_rows(
        rng.normal(size=(40, 96))[rng.integers(40, size=3000)]
        + rng.normal(size=(3000, 96))
    )
    codebook = codes.Codebook.fit(vectors[:2000], 16, 20)
    encoded = codebook.choose(held_out := vectors[2000:])
    assert np.einsum("ij,ij->i", held_out, codebook.restore(encoded)).mean() > 0.85
    assert all(
        (codebook.choose(held_out[i : i + 1]) == encoded[i]).all() for i in range(100)
    )


def test_empty_index_returns_no_codes_or_hits(spark, handmade, tmp_path):
    question_tables = {
        name: handmade.rows(name) for name in ("questions", "question_log")
    }
    data_dir = Tables.write(tmp_path, question_tables).folder
    assert (
        retrieval.compressed_records(spark, data_dir).isEmpty()
        and retrieval.knn_compressed(spark, data_dir).isEmpty()
    )
