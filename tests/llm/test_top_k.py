"""Tests that the dual-tree top-k search matches brute-force scoring of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows
from tickerloom.llm import queries, queries_sql
from tickerloom.llm.cover_tree import NO_LOWER_BOUND, CoverTree, TopKSearch
from tickerloom.llm.top_k import quantise, top_inner_products

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(
    query_vectors: dict[int, list], data_vectors: dict[int, list], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in sorted(query_vectors.items()):
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in data_vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], start=1)
        ]
    return rows


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    return (
        rng.normal(0, 300, (30, 4))[rng.integers(0, 30, count)]
        + rng.normal(0, 9, (count, 4))
    ).astype(int)


def test_search_prunes_most_pairs_for_clustered_vectors():
    points = generate_clustered_vectors(20_000)
    ids = np.arange(20_000)
    data_tree = CoverTree.build(ids, points)
    query_tree = CoverTree.build(ids[:1500], points[:1500])
    for node, radius in enumerate(data_tree.radii):
        assert (
            np.linalg.norm(
                data_tree.points[data_tree.rows(node)] - data_tree.centres(node), axis=1
            ).max()
            <= radius + 1e-9
        )
    search = TopKSearch(
        query_tree,
        CoverTree.from_bytes(data_tree.to_bytes()),
        1,
        np.full(1500, NO_LOWER_BOUND),
    )
    query_ids, vec_ids, _ = search.hits()
    scores = points[:1500].astype(float) @ points.T
    np.fill_diagonal(scores, -np.inf)
    assert (vec_ids[query_ids.argsort()] == scores.argmax(axis=1)).all()
    assert search.scored_pairs < 0.1 * scores.size


@pytest.mark.parametrize("block_values", [4 * 12, 4 * 150])
def test_matches_brute_force_across_blocks_with_ties_and_skew(spark, block_values):
    points = generate_clustered_vectors(600) // 40
    points[::3] = points[1]
    data_vectors = dict(enumerate(points.tolist(), start=-50))
    query_vectors = {
        vec_id: vector for vec_id, vector in data_vectors.items() if vec_id % 14 == 0
    } | {5000: [0, 0, 0, 0], 5001: [-900, 5, 0, 1]}
    dfs = (
        spark.createDataFrame(vectors.items(), VECTORS_SCHEMA)
        for vectors in (query_vectors, data_vectors)
    )
    assert sorted(
        map(tuple, top_inner_products(*dfs, 5, block_values).collect())
    ) == brute_force_top_k(query_vectors, data_vectors, 5)


def test_handles_edge_case_vectors(spark):
    valid_vectors = {
        1: [2**31 + 1, 1],
        2: [2**31 + 1, 2],
        3: [2**31 + 1, 3],
        4: [-5],
        5: [],
    }
    invalid_rows = [(6, None), (7, [1, None]), (None, [1, 1]), (4, [-5]), (4, [-6])]
    df = spark.createDataFrame(
        [*valid_vectors.items(), *invalid_rows], VECTORS_SCHEMA
    ).withColumn("score", F.lit("extra"))
    assert sorted(
        map(tuple, top_inner_products(df, df, 5).collect())
    ) == brute_force_top_k(valid_vectors, valid_vectors, 5)
    assert top_inner_products(df, df.limit(0), 5).isEmpty()
    assert top_inner_products(df.limit(0), df, 5).isEmpty()


def test_large_vectors_raise_only_when_top_k_score_overflows_long(spark):
    query_vectors = {0: [256, 0], 9: [2**40, 2**40]}
    data_vectors = {
        1: [256 * 20_000_000, -256 * 20_000_000],
        2: [3, 0],
        3: [2**50, 1 - 2**50],
        4: [-(2**63), 0],
        5: [1, 1],
    }
    dfs = [
        spark.createDataFrame(vectors.items(), VECTORS_SCHEMA)
        for vectors in (query_vectors, data_vectors)
    ]
    assert sorted(
        map(tuple, top_inner_products(*dfs, 4).collect())
    ) == brute_force_top_k(query_vectors, data_vectors, 4)
    with pytest.raises(Exception, match="score of 4 for . does not fit a long"):
        top_inner_products(*dfs, 5).collect()


def test_quantise_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.001, 2e7],),
        *(([1e30, x],) for x in (float("nan"), float("-inf"), None)),
    ]
    df = spark.createDataFrame(rows, "x array<float>")
    assert [row[0] for row in df.select(quantise(F.col("x"), 256)).collect()] == [
        [128, -1, 512e7],
        *[None] * 3,
    ]
    with pytest.raises(Exception, match="does not fit a long"):
        df.select(quantise(F.slice("x", 1, 1), 256)).collect()


def test_nearest_embeddings_query_matches_sql(spark, corpus):
    actual = collect_rows(queries.nearest_embeddings(spark, corpus.folder))
    assert_same_rows(actual, corpus.sql(queries_sql.NEAREST_EMBEDDINGS))
