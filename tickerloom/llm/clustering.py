"""Lloyd's k-means with exact integer arithmetic, so results are deterministic regardless of partitioning.

Each iteration builds a vantage-point tree over the centroids and broadcasts it. Tasks find each vector's nearest
centroid and pre-aggregate by cluster, so only partial sums are shuffled, however skewed the cluster sizes are.

Rows are dropped if their vector is null, contains a null or has the wrong dimension. Ties go to the lowest cluster id.
Duplicate rows are each counted and get identical results. Rows with a null id are clustered, but are picked last as
initial centroids. With fewer rows than clusters, every row becomes an initial centroid. Empty input produces empty
output. A distance or inertia that overflows a long raises an error. Other columns are ignored.
"""

import hashlib
from collections.abc import Iterator
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.llm.steps import stored
from tickerloom.llm.vantage_tree import VantageTree, to_overflow_safe_dtype

# Limit on the total number of centroid components, since centroids are collected to the driver and broadcast.
MAX_CENTROID_VALUES = 1 << 22

_CHUNK_ROWS = 2048
_TOTALS_SCHEMA = "cluster int, place int, total decimal(38, 0)"
_ASSIGNMENTS_SCHEMA = "vec_id long, cluster int, distance long"

_Batches = Iterator[pa.RecordBatch]


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _pieces(batches: _Batches) -> _Batches:
    return (
        batch[start : start + _CHUNK_ROWS]
        for batch in batches
        for start in range(0, len(batch), _CHUNK_ROWS)
    )


def _broadcast_tree(spark: SparkSession, centroids: np.ndarray) -> Broadcast:
    """Broadcast the centroid tree as plain arrays so that executors can unpickle it without this library."""
    return spark.sparkContext.broadcast(tuple(VantageTree.build(centroids)))


def _sum_by_cluster(tree: Broadcast, batches: _Batches) -> _Batches:
    """Yield a partition's component-wise sums per cluster, with the vector count as an extra final component."""
    totals = {}
    for chunk in _pieces(batches):
        (points,) = to_overflow_safe_dtype(_to_matrix(chunk["vector"]))
        labels = VantageTree(*tree.value).search(points)[0]
        order = np.argsort(labels)
        clusters, starts, sizes = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        chunk_sums = np.column_stack(
            [np.add.reduceat(points[order], starts), sizes]
        ).astype(object)
        totals |= {
            cluster: totals.get(cluster, 0) + sums
            for cluster, sums in zip(clusters.tolist(), chunk_sums)
        }
    for cluster, sums in totals.items():
        indices = np.arange(len(sums), dtype=np.int32)
        values = pa.array(map(Decimal, sums), pa.decimal128(38, 0))
        yield pa.record_batch(
            {
                "cluster": np.full_like(indices, cluster),
                "place": indices,
                "total": values,
            }
        )


def _update_centroids(vectors_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the mean of its vectors, rounded down. Empty clusters keep their centroid."""
    tree = _broadcast_tree(vectors_df.sparkSession, centroids)
    partial_sums_df = vectors_df.select("vector").mapInArrow(
        partial(_sum_by_cluster, tree), _TOTALS_SCHEMA
    )
    sums = (
        partial_sums_df.groupBy("cluster", "place")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    tree.destroy()
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    totals[sums["cluster"].to_numpy(), sums["place"].to_numpy()] = list(
        map(int, sums["total"].to_pylist())
    )
    new_centroids = centroids.copy()
    non_empty = totals[:, -1] > 0
    new_centroids[non_empty] = totals[non_empty, :-1] // totals[non_empty, -1:]
    return new_centroids


def select_valid_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    """Select ``vec_id`` and the integer ``vector`` of valid rows, materialized for reuse across iterations."""
    vectors_df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return stored(
        vectors_df.filter(
            (F.size("vector") == dimensions)
            & F.forall("vector", lambda x: x.isNotNull())
        )
    )


def fit_centroids(
    vectors_df: DataFrame, k: int, passes: int = 10, seed: int = 0
) -> np.ndarray:
    """Fit centroids to the output of ``select_valid_vectors`` in at most ``passes`` iterations.

    The initial centroids are the ``k`` vectors with the lowest SHA-256 of ``<seed>:<vec_id>``.
    """
    if (size_row := vectors_df.select(F.size("vector")).first()) is None:
        return np.empty((0, 0), np.int64)
    if not 0 < k * size_row[0] <= MAX_CENTROID_VALUES:
        raise ValueError(
            f"The centroids must have 1 to {MAX_CENTROID_VALUES:,} components, not {k * size_row[0]:,}."
        )
    sort_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    ).asc_nulls_last()
    centroids = np.array(
        [row.vector for row in vectors_df.orderBy(sort_key, "vector").take(k)], np.int64
    )
    for _ in range(passes):
        centroids, prev_centroids = _update_centroids(vectors_df, centroids), centroids
        if np.array_equal(centroids, prev_centroids):
            break
    return centroids


def _assign_batches(tree: Broadcast, batches: _Batches) -> _Batches:
    for chunk in _pieces(batches):
        labels, distances, _ = VantageTree(*tree.value).search(
            _to_matrix(chunk["vector"])
        )
        assignments = {
            "cluster": labels.astype(np.int32),
            "distance": distances.astype(np.int64),
        }
        yield pa.record_batch({"vec_id": chunk["vec_id"]} | assignments)


def assign_clusters(vectors_df: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return ``vec_id``, the nearest ``cluster`` and the squared ``distance`` for each ``select_valid_vectors`` row.

    ``cluster_inertia`` sums the squared distances within the row's cluster, and ``inertia`` sums them over all rows.
    ``centroid_sha256`` identifies the centroid by the digest of its comma-separated components.
    """
    spark = vectors_df.sparkSession
    summary_schema = "cluster_inertia long, inertia long, centroid_sha256 string"
    if not len(centroids):
        return spark.createDataFrame([], f"{_ASSIGNMENTS_SCHEMA}, {summary_schema}")
    assignments_df = stored(
        vectors_df.mapInArrow(
            partial(_assign_batches, _broadcast_tree(spark, centroids)),
            _ASSIGNMENTS_SCHEMA,
        )
    )
    sums = dict(
        assignments_df.groupBy("cluster")
        .agg(F.sum(F.col("distance").cast("decimal(38, 0)")))
        .collect()
    )
    inertias = [int(sums.get(cluster, 0)) for cluster in range(len(centroids))]
    columns = {
        "cluster": np.arange(len(centroids), dtype=np.int32),
        "cluster_inertia": np.array(inertias, np.int64),
        "inertia": np.array([sum(inertias)] * len(centroids), np.int64),
        "centroid_sha256": [
            hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
            for centroid in centroids.tolist()
        ],
    }
    summary_df = spark.createDataFrame(
        pa.table(columns), f"cluster int, {summary_schema}"
    )
    return assignments_df.join(F.broadcast(summary_df), "cluster").select(
        *assignments_df.columns, *summary_df.columns[1:]
    )


def cluster_vectors(
    df: DataFrame, k: int, dimensions: int, passes: int = 10, seed: int = 0
) -> DataFrame:
    """Fit k-means on a full DataFrame of ``vec_id`` and integer ``vector`` and return the ``assign_clusters`` result."""
    vectors_df = select_valid_vectors(df, dimensions)
    return assign_clusters(vectors_df, fit_centroids(vectors_df, k, passes, seed))
