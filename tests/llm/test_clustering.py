"""Tests that clustering with a vantage-point tree matches brute-force k-means."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows
from tickerloom.llm import queries
from tickerloom.llm.clustering import cluster_vectors
from tickerloom.llm.vantage_tree import VantageTree

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _find_nearest_centroid(
    vector: list[int], centroids: list[list[int]]
) -> tuple[int, int]:
    return min(
        (sum((x - c) ** 2 for x, c in zip(vector, centroid)), i)
        for i, centroid in enumerate(centroids)
    )


def _compute_expected_clusters(rows: list[tuple], k: int, seed: int) -> list[dict]:
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, _digest(f"{seed}:{row[0]}"), row[1])
    )
    centroids = [vector for _, vector in sorted_rows[:k]]
    for _ in range(10):
        labels = [_find_nearest_centroid(vector, centroids)[1] for _, vector in rows]
        for cluster in set(labels):
            members = [
                vector for (_, vector), label in zip(rows, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    assignments = [_find_nearest_centroid(vector, centroids) for _, vector in rows]
    inertias = [
        sum(distance for distance, label in assignments if label == cluster)
        for cluster in range(k)
    ]
    return [
        {
            "vec_id": vec_id,
            "cluster": cluster,
            "distance": distance,
            "cluster_inertia": inertias[cluster],
            "inertia": sum(inertias),
            "centroid_sha256": _digest(",".join(map(str, centroids[cluster]))),
        }
        for (vec_id, _), (distance, cluster) in zip(rows, assignments)
    ]


@pytest.mark.parametrize(
    "k, dimensions, reach",
    [(1, 3, 9), (40, 2, 3), (33, 1, 20), (64, 16, 1000), (20, 3, 2**62)],
)
def test_tree_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    k, dimensions, reach
):
    centroids, vectors = (
        np.random.default_rng(n).integers(-reach, reach, (n, dimensions))
        for n in (k, 500)
    )
    labels, distances, _ = VantageTree.build(centroids).search(vectors)
    assert list(zip(distances.tolist(), labels.tolist())) == [
        _find_nearest_centroid(v, centroids.tolist()) for v in vectors.tolist()
    ]


def test_tree_prunes_most_centroids_for_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-10_000, 10_000, (1024, 8))
    labels, _, n_distances = VantageTree.build(centroids).search(
        centroids + rng.integers(-50, 50, centroids.shape)
    )
    assert labels.tolist() == list(range(1024)) and n_distances < 0.03 * 1024**2


def test_embedding_clusters_match_brute_force(spark, corpus):
    rows = [
        (row["vec_id"], [math.floor(1024 * x) for x in row["embedding"]])
        for row in corpus.rows("embeddings")
    ]
    assert_same_rows(
        collect_rows(queries.embedding_clusters(spark, corpus.folder)),
        _compute_expected_clusters(rows, 8, 3),
    )


def test_excludes_invalid_embeddings(spark, tmp_path):
    invalid = [
        None,
        [],
        [1e30] * 63,
        [0.5] * 65,
        *([1e30] * 63 + [x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    df = spark.createDataFrame(
        enumerate([[-0.001] * 64, *invalid]), "vec_id long, embedding array<float>"
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_same_rows(
        collect_rows(queries.embedding_clusters(spark, str(tmp_path))),
        _compute_expected_clusters([(0, [-2] * 64)], 8, 3),
    )


def test_handles_ties_duplicates_null_ids_empty_clusters_and_column_collisions(spark):
    rows = [(index, [index % 3 - 2, -(index % 2)]) for index in range(40)] + [
        (7, [9, 9]),
        (7, [9, 9]),
        (None, [-5, 4]),
    ]
    df = spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(
        dict.fromkeys(["cluster", "distance"], F.lit("extra"))
    )
    assert_same_rows(
        collect_rows(cluster_vectors(df.repartition(5), 9, 2)),
        _compute_expected_clusters(rows, 9, 0),
    )


def test_large_components_are_exact_and_long_overflow_raises(spark):
    rows = [(index, [(-1) ** index * (2**62 + index)]) for index in range(12)]
    df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    assert_same_rows(
        collect_rows(cluster_vectors(df, 8, 1)), _compute_expected_clusters(rows, 8, 0)
    )
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(df, 1, 1)


def test_handles_empty_input(spark):
    clusters_df = cluster_vectors(spark.createDataFrame([], VECTORS_SCHEMA), 8, 64)
    assert clusters_df.isEmpty() and clusters_df.columns == list(
        _compute_expected_clusters([(1, [0])], 1, 0)[0]
    )
