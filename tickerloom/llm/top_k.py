"""Exact top-k maximum inner product search, with cover trees over both the queries and the data.

Queries and data are partitioned into the same spatial cells, and cells into blocks of bounded size, each with its own
tree. A query block first searches one data block in its own cell, which gives each query a lower bound on its k-th
score. It then searches only those other blocks whose bounding ball could reach its smallest lower bound. Each block
pair is searched by dual-tree traversal with the same pruning rule and yields at most k rows per query. Uniformly
distributed high-dimensional vectors allow little pruning, so their cost is that of blocked matrix multiplication.

Rows with a null id, vector or component are dropped. Scores are exact however large the components are, and a top-k
score that overflows a long raises an error. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
greatest vector. The result is empty if either input is empty. Other columns are ignored.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.cover_tree import (
    OVERFLOW_SENTINELS,
    NO_LOWER_BOUND,
    CoverTree,
    TopKSearch,
    score_upper_bounds,
    lengths,
)
from tickerloom.llm.steps import stored
from tickerloom.operators.rows import top
from tickerloom.operators.similarity import as_matrix
from tickerloom.session import checkpoint

# Approximate number of vector components per block, and across all cell centres combined.
BLOCK_VALUES = 1 << 21
_MAX_BLOCK_ROWS = 4096
# Number of vectors, or block bounding balls, compared in one matrix multiplication.
_CHUNK_ROWS = 1024
_BLOCK_PAIR_KEYS = ["query_block", "data_block"]


def quantise(vector: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Return null unless all are finite; raise on long overflow."""

    def quantise_component(x: Column) -> Column:
        scaled = scale * x.cast("double")
        overflow_error = F.raise_error(
            F.format_string(f"The component %s times {scale} does not fit a long.", x)
        )
        return F.when(
            (scaled >= -(2.0**63)) & (scaled < 2.0**63), F.floor(scaled)
        ).otherwise(overflow_error)

    return F.when(
        F.forall(vector, lambda x: F.abs(x) < float("inf")),
        F.transform(vector, quantise_component),
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    valid = df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return stored(valid.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _pad_vectors(vectors: pa.Array, n_dims: int) -> np.ndarray:
    points = np.zeros((len(vectors), n_dims), np.int64)
    points[np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return points


def _build_block_trees(
    df: DataFrame, centres: np.ndarray, block_rows: int
) -> DataFrame:
    """Return one row per ``block`` (a partition of a cell) with its ``tree``, ``centre``, ``radius`` and ``size``."""
    n_dims = centres.shape[1]

    @F.arrow_udf("long")
    def find_nearest_centre(vectors: pa.Array) -> pa.Array:
        chunks = (
            _pad_vectors(vectors[i : i + _CHUNK_ROWS], n_dims)
            for i in range(0, len(vectors), _CHUNK_ROWS)
        )
        sq_norms = np.square(lengths(centres))
        return pa.array(
            np.concatenate(
                [
                    (sq_norms - 2 * points @ centres.T).argmin(axis=1)
                    for points in chunks
                ]
            )
        )

    def build_tree(block: pa.Table) -> pa.Table:
        tree = CoverTree.build(
            block["vec_id"].to_numpy(),
            _pad_vectors(block["vector"].combine_chunks(), n_dims),
        )
        bounding_ball = {
            "centre": [tree.centres(0)],
            "radius": tree.radii[:1],
            "size": tree.sizes[:1],
        }
        return pa.table(
            {"block": block["block"][:1], **bounding_ball, "tree": [tree.to_bytes()]}
        )

    assigned = stored(df.withColumn("cell", find_nearest_centre("vector")))
    block_counts = assigned.groupBy("cell").agg(
        F.ceil(F.count("*") / block_rows).alias("parts")
    )
    block_id = F.shiftleft("cell", 32) + F.pmod(F.xxhash64("vec_id"), "parts")
    blocks = (
        assigned.join(F.broadcast(block_counts), "cell")
        .select(block_id.alias("block"), "vec_id", "vector")
        .groupBy("block")
    )
    schema = "block long, centre array<double>, radius double, size long, tree binary"
    return checkpoint(blocks.applyInArrow(build_tree, schema))


def _hits(
    block_pairs: DataFrame, query_trees: DataFrame, data_trees: DataFrame, k: int
) -> DataFrame:
    """Return up to ``k`` best hits per query for each (``query_block``, ``data_block``) pair."""

    def search_pair(query_side: pa.Table, data_side: pa.Table) -> pa.Table:
        query_tree, data_tree = (
            CoverTree.from_bytes(side["tree"][0].as_py())
            for side in (query_side, data_side)
        )
        bounds_by_id = dict(query_side["floors"][0].as_py() or ())
        lower_bounds = np.array(
            [
                bounds_by_id.get(query_id, NO_LOWER_BOUND)
                for query_id in query_tree.ids.tolist()
            ]
        )
        query_ids, vec_ids, scores = TopKSearch(
            query_tree, data_tree, k, lower_bounds
        ).hits()
        block_ids = pa.repeat(query_side["query_block"][0], len(scores))
        return pa.table(
            {
                "block": block_ids,
                "query_id": query_ids,
                "vec_id": vec_ids,
                "score": scores,
            }
        )

    def group_by_pair(trees: DataFrame, join_key: str):
        # Re-alias the columns to avoid ambiguous references, since both cogroup sides derive from this DataFrame.
        pairs = block_pairs.toDF(*block_pairs.columns)
        return pairs.join(trees.withColumnRenamed("block", join_key), join_key).groupBy(
            *_BLOCK_PAIR_KEYS
        )

    cogrouped = group_by_pair(query_trees, "query_block").cogroup(
        group_by_pair(data_trees, "data_block")
    )
    return cogrouped.applyInArrow(
        search_pair, "block long, query_id long, vec_id long, score long"
    )


def _initial_block_pairs(query_trees: DataFrame, data_trees: DataFrame) -> DataFrame:
    """Pair each query block with one data block in its cell, round-robin if the cell has several."""
    cell = F.shiftright("block", 32).alias("cell")
    block_idx = F.col("block") % (1 << 32)
    block_counts = data_trees.groupBy(cell).agg(F.count("*").alias("parts"))
    data_block = F.shiftleft("cell", 32) + block_idx % F.col("parts")
    pairs = (
        query_trees.select("block", cell)
        .join(F.broadcast(block_counts), "cell")
        .select("block", data_block)
    )
    return pairs.toDF(*_BLOCK_PAIR_KEYS).join(
        data_trees.select(F.col("block").alias("data_block")), "data_block"
    )


def _candidate_block_pairs(
    query_trees: DataFrame, data_trees: DataFrame, group_rows: int
) -> DataFrame:
    """Return the block pairs whose score upper bound reaches ``worst``, the query block's smallest lower bound.

    Bounding balls are compared one pair of groups at a time.
    """

    def find_candidates(query_side: pa.Table, data_side: pa.Table) -> pa.Table:
        query_idx = data_idx = np.empty(0, np.int64)
        if len(query_side) and len(data_side):
            query_balls, data_balls = (
                (as_matrix(side["centre"]), side["radius"].to_numpy())
                for side in (query_side, data_side)
            )
            query_idx, data_idx = np.nonzero(
                score_upper_bounds(*query_balls, *data_balls)
                >= query_side["worst"].to_numpy()[:, None]
            )
        return pa.table(
            [query_side["block"].take(query_idx), data_side["block"].take(data_idx)],
            _BLOCK_PAIR_KEYS,
        )

    n_groups = {
        "row": query_trees.count() // group_rows + 1,
        "column": data_trees.count() // group_rows + 1,
    }

    def replicate_and_group(trees: DataFrame, hash_col: str, replica_col: str):
        balls = trees.drop("tree", "floors").withColumn(
            hash_col, F.pmod(F.hash("block"), n_groups[hash_col])
        )
        return balls.withColumn(
            replica_col,
            F.explode(F.sequence(F.lit(0), F.lit(n_groups[replica_col] - 1))),
        ).groupBy(*n_groups)

    cogrouped = replicate_and_group(query_trees, "row", "column").cogroup(
        replicate_and_group(data_trees, "column", "row")
    )
    return cogrouped.applyInArrow(find_candidates, "query_block long, data_block long")


def _rank_hits(hits: DataFrame, k: int) -> DataFrame:
    return top(hits, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` highest-scoring rows per query.

    Both inputs need ``vec_id`` and an integer ``vector``. Ties go to the smaller id, and no query matches its own id.
    """
    queries = _select_valid_vectors(queries)
    data = _select_valid_vectors(data)
    n_dims = queries.union(data).agg(F.max(F.size("vector"))).first()[0] or 1
    block_rows = min(max(block_values // n_dims, 1), _MAX_BLOCK_ROWS)
    # Limit cells to about the number of full query blocks, since each query block may need its own copy of the data.
    n_cells = min(queries.count() // block_rows + 1, block_rows)
    seeds = (
        data.orderBy(F.xxhash64("vec_id"))
        .limit(n_cells)
        .toArrow()["vector"]
        .combine_chunks()
    )
    centres = (
        _pad_vectors(seeds, n_dims).astype(float)
        if len(seeds)
        else np.zeros((1, n_dims))
    )
    query_trees = _build_block_trees(queries, centres, block_rows)
    data_trees = _build_block_trees(data, centres, block_rows)

    initial_pairs = stored(_initial_block_pairs(query_trees, data_trees))
    trees_without_bounds = query_trees.withColumn(
        "floors", F.lit(None).cast("map<bigint, bigint>")
    )
    initial_hits = stored(_hits(initial_pairs, trees_without_bounds, data_trees, k))

    kth_hits = _rank_hits(initial_hits, k).filter(F.col("rank") == k).groupBy("block")
    lower_bounds = kth_hits.agg(
        F.map_from_entries(F.collect_list(F.struct("query_id", "score"))).alias(
            "floors"
        )
    )
    min_bound = F.when(
        F.size("floors") == F.col("size"), F.array_min(F.map_values("floors"))
    ).otherwise(NO_LOWER_BOUND)
    query_trees = checkpoint(
        query_trees.join(lower_bounds, "block", "left").withColumn("worst", min_bound)
    )
    candidate_pairs = _candidate_block_pairs(
        query_trees, data_trees, min(block_rows, _CHUNK_ROWS)
    )
    remaining_pairs = stored(
        candidate_pairs.join(initial_pairs, _BLOCK_PAIR_KEYS, "left_anti")
    )
    hits = initial_hits.union(_hits(remaining_pairs, query_trees, data_trees, k))
    overflow_error = F.raise_error(
        F.format_string(
            "The score of %s for %s does not fit a long.", "vec_id", "query_id"
        )
    )
    score = (
        F.when(F.col("score").isin(*OVERFLOW_SENTINELS), overflow_error)
        .otherwise(F.col("score"))
        .alias("score")
    )
    return _rank_hits(hits, k).select("query_id", "rank", "vec_id", score)
