"""Broadcast and tiled vector search return the same hits, and cell clustering handles degenerate input."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import Tables, assert_same_rows, grouped, collect_rows
from tickerloom.operators import cells, similarity
from tickerloom.operators.retrieval import (
    nearest,
    nearest_in_cells,
    find_related_records,
)
from tickerloom.plans import retrieval, retrieval_sql
from tickerloom.session import cached


def _create_records_df(spark, vectors, urls=()):
    metadata = [f'{{"url": "{url}"}}' for url in urls] or [None] * len(vectors)
    rows = [
        (f"r{i:04}", metadata[i], [float(value) for value in vector])
        for i, vector in enumerate(vectors)
    ]
    return spark.createDataFrame(rows, "id string, meta string, vector array<float>")


def _cluster_records(df, n_cells=None):
    with cached(df):
        fitted_cells = cells.fit_cells(df, n_cells)
    return cells.assign_cells(df, fitted_cells).drop("score"), cells.cells_to_dataframe(
        df.sparkSession, fitted_cells
    )


@pytest.mark.parametrize(
    "query, sql",
    [
        (retrieval.knn_exact, retrieval_sql.NEAREST_RECORDS),
        (retrieval.knn_by_symbol, retrieval_sql.NEAREST_BY_SYMBOL),
        (retrieval.knn_distinct_sources, retrieval_sql.NEAREST_SOURCES),
        (retrieval.standing_question_alerts, retrieval_sql.ALERTS),
        (retrieval.keyword_search, retrieval_sql.KEYWORD_HITS),
    ],
    ids=["exact", "by symbol", "by source", "by threshold", "by keyword"],
)
def test_tiled_search_matches_reference_sql(spark, handmade, monkeypatch, query, sql):
    monkeypatch.setattr(similarity, "MOST_BROADCAST_ITEMS", 0)
    monkeypatch.setattr(similarity, "TILE_ROWS", 4)
    assert_same_rows(collect_rows(query(spark, handmade.folder)), handmade.sql(sql))


def test_nearest_ranks_negative_scores_and_allows_k_above_index_size(spark):
    queries_df = spark.createDataFrame(
        [(1, [1.0, 0.0])], "query_id bigint, vector array<float>"
    )
    hits_df = nearest(
        queries_df, _create_records_df(spark, [[-1, 0], [-3, 4], [-6, 8]]), k=5
    ).orderBy("hit_rank")
    assert [(hit.id, hit.score) for hit in hits_df.collect()] == [
        ("r0001", -0.6),
        ("r0002", -0.6),
        ("r0000", -1.0),
    ]


def test_probing_all_cells_matches_exact_search(spark):
    vectors = np.random.default_rng(0).normal(size=(60, 8))
    assigned_df, centroids_df = _cluster_records(_create_records_df(spark, vectors))
    queries_df = spark.createDataFrame(
        enumerate((-vectors[:9]).tolist()), "query_id bigint, vector array<float>"
    )
    hits_df = nearest_in_cells(queries_df, assigned_df, centroids_df, n_probes=8)
    assert_same_rows(
        collect_rows(hits_df),
        collect_rows(nearest(queries_df, assigned_df.drop("cell"))),
    )


def test_cell_assignment_is_independent_of_partitioning_and_vector_norm(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(80, 6))
    variants = [
        _create_records_df(spark, vectors).coalesce(1),
        _create_records_df(spark, vectors * 2.0 ** rng.integers(9, size=(80, 1))),
    ]
    assert_same_rows(
        *[collect_rows(_cluster_records(df)[0].select("id", "cell")) for df in variants]
    )


@pytest.mark.parametrize("n_directions, n_expected", [(1, 1), (3, 3), (7, 5)])
def test_scaled_duplicates_produce_no_empty_cells(spark, n_directions, n_expected):
    vectors = [np.eye(8)[0] * scale for scale in range(1, 60)] + list(
        np.eye(8)[1:n_directions]
    )
    assigned_df, centroids_df = _cluster_records(_create_records_df(spark, vectors), 5)
    sizes = {
        cell: len(members)
        for cell, members in grouped(collect_rows(assigned_df), "cell").items()
    }
    assert sorted(sizes) == list(range(n_expected))
    assert sizes == {row["cell"]: row["size"] for row in collect_rows(centroids_df)}


def test_duplicating_all_records_preserves_centroids(spark):
    unique_df = _create_records_df(
        spark, np.random.default_rng(2).normal(size=(100, 3))
    )
    duplicated_df = unique_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(400)))
    ).drop("copy")
    centroids = [
        collect_rows(_cluster_records(df, 3)[1]) for df in (unique_df, duplicated_df)
    ]
    assert_same_rows(
        centroids[1], [row | {"size": 400 * row["size"]} for row in centroids[0]]
    )


def test_fit_cells_raises_when_size_or_iteration_limit_is_exceeded(spark, monkeypatch):
    records_df = _create_records_df(
        spark, np.random.default_rng(2).normal(size=(30, 4))
    )
    monkeypatch.setattr(cells, "MOST_CENTRE_BYTES", 4 * 4 * 5)
    with pytest.raises(ValueError, match="fewer cells"):
        cells.fit_cells(records_df, 6)
    monkeypatch.setattr(cells, "_MOST_PASSES", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        cells.fit_cells(records_df, 5)


def test_task_emits_at_most_k_hits_per_query(spark, settings, monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(60, 8))
    queries_df = spark.createDataFrame(
        enumerate(vectors[:9].tolist()), "query_id bigint, vector array<float>"
    )
    expected = collect_rows(nearest(queries_df, _create_records_df(spark, vectors)))
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    monkeypatch.setattr(similarity, "_HITS_BETWEEN_MERGES", 10)
    monkeypatch.setattr(similarity, "top", lambda hits, *_: hits)
    assert_same_rows(
        collect_rows(
            nearest(queries_df, _create_records_df(spark, vectors).coalesce(1))
        ),
        expected,
        ignore=["hit_rank"],
    )


def test_dominant_source_records_get_three_neighbours_from_other_sources(spark):
    rng = np.random.default_rng(3)
    vectors = (
        [[1, 0, 0, 0]] * 40
        + list(rng.normal([9, 0, 0, 0], size=(100, 4)))
        + list(rng.normal(-9, size=(3, 4)))
    )
    assigned_df, centroids_df = _cluster_records(
        _create_records_df(spark, vectors, ["live"] * 140 + ["a", "b", "b"])
    )
    related = grouped(
        collect_rows(find_related_records(assigned_df, centroids_df, n_probes=3)), "id"
    )
    assert len(related) == 143 and all(len(hits) == 3 for hits in related.values())
    assert {hit["related_id"] for i in range(140) for hit in related[f"r{i:04}"]} == {
        "r0140",
        "r0141",
        "r0142",
    }


def test_empty_index_returns_no_hits_and_null_recall(spark, handmade, tmp_path):
    data_dir = Tables.write(tmp_path, {"questions": handmade.rows("questions")}).folder
    assert retrieval.knn_approx(spark, data_dir).isEmpty()
    assert retrieval.hybrid_search(spark, data_dir).isEmpty()
    report = collect_rows(retrieval.knn_recall_report(spark, data_dir))
    assert [
        (row["n_questions"], row["recall"], row["scanned_share"]) for row in report
    ] == [(15, None, None)] * 5
