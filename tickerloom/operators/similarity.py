"""Similarity search between a query table (``questions``) and a record table, using blocked matrix multiplication.

The full set of pairs is never materialized as Spark rows. Each task scores a query block against a record block and
emits only the top hits, which Spark then merges. Small query sets are broadcast, so records are scanned once without
a shuffle. Otherwise, both sides are written once as blocks, and each task streams a partition of record blocks against
one query block. Only grouped searches are shuffled into tiles, since they compare each query with few records.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from tickerloom.operators.blocks import (
    deserialize_block,
    pack_vector,
    write_blocks,
    unpacked_vector,
)
from tickerloom.operators.rows import top
from tickerloom.operators.skew import join_numeric_lookup
from tickerloom.session import checkpoint, materialize

# Maximum array elements (one or two numbers each) to broadcast: about 10,000 queries, or 64 MB of vectors.
MOST_BROADCAST_ITEMS = 16_000_000
# With 1,536 dimensions, each side of a tile is about 25 MB.
TILE_ROWS = 4096

_TILE_KEY = ["group", "question_band", "record_band"]
_BLOCK_BYTES = 24 << 20
_QUERY_BLOCK_SIZE = 1024
_RECORD_BLOCK_SIZE = 2048
_HITS_BETWEEN_MERGES = 100_000
_PAIR_BATCH_SIZE = 64
# Approximate cost of scoring a pair individually, relative to scoring it within a matrix product.
_PAIR_COST_FACTOR = 128
# Range of vector norms within which float32 products neither overflow nor underflow.
_SHORTEST, _LONGEST = 1e-12, 1e12
# Scores are compared after rounding to six decimals.
_SCORE_SCALE = 1e6

# Query row indices, record row indices and scores.
_ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Zero rows stay zero."""
    norms = _row_norms(matrix)
    return matrix / np.where(norms > 0, norms, 1.0)[:, None]


def cosines(questions: pa.ChunkedArray, records: pa.ChunkedArray) -> np.ndarray:
    """Return the pairwise cosine similarity matrix of query and record vectors."""
    left = as_matrix(questions)
    right = as_matrix(records)
    return left @ right.T / np.outer(_row_norms(left), _row_norms(right))


@dataclass(frozen=True)
class SearchSpec:
    """Configuration for a similarity search.

    k: number of hits to keep per query, or None for all that reach ``min_score``.
    min_score: the lowest score that counts as a hit.
    key: the column that identifies a query.
    ties: the columns that identify a record, used in ascending order to break score ties.
    one_per: a record column to deduplicate each query's hits on, keeping the best hit per value.
    grouped: compare a query only with records whose ``group`` is in its ``groups`` array.
    narrow: records are much smaller than queries, so a grouped top-k search uses a cross join instead of tiling.
    allowed: maps a query block and a record block to a boolean mask of eligible pairs.
    on: the array column to compare, present on both sides.
    score: maps the ``on`` columns of two blocks to a score matrix, with NaN for pairs that do not match.
    """

    k: int | None = 3
    min_score: float = -1.0
    key: str = "query_id"
    ties: Sequence[str] = ("id",)
    one_per: str | None = None
    grouped: bool = False
    allowed: Callable[[pa.Table, pa.Table], np.ndarray] | None = None
    on: str = "vector"
    score: Callable[[pa.ChunkedArray, pa.ChunkedArray], np.ndarray] = cosines
    narrow: bool = False


def _max_per_group(rank_keys: np.ndarray, values: pa.ChunkedArray) -> np.ndarray:
    codes = np.asarray(pc.rank(values, tiebreaker="dense"), dtype=np.int64)
    sort_order = np.argsort(codes)
    group_starts = np.flatnonzero(np.diff(codes[sort_order], prepend=0))
    return np.maximum.reduceat(rank_keys[:, sort_order], group_starts, axis=1)


def _tie_break_order(search: SearchSpec, records: pa.Table) -> np.ndarray:
    return np.asarray(
        pc.sort_indices(records, [(name, "descending") for name in search.ties])
    )


def _encode_rank_keys(
    search: SearchSpec,
    questions: pa.Table,
    records: pa.Table,
    tie_ranks: np.ndarray,
    count: int,
) -> np.ndarray:
    """Encode each pair's score and tie-break rank among ``count`` records as one integer-valued key. Higher is better."""
    scaled_scores = np.rint(
        search.score(questions[search.on], records[search.on]) * _SCORE_SCALE
    )
    is_hit = scaled_scores / _SCORE_SCALE >= search.min_score
    if search.allowed:
        is_hit &= search.allowed(questions, records)
    return np.where(is_hit, scaled_scores * count + tie_ranks, -np.inf)


def _decode_rank_keys(rank_keys: np.ndarray, tie_order: np.ndarray) -> _ScoredPairs:
    query_idx, col_idx = np.nonzero(rank_keys > -np.inf)
    scaled_scores, tie_ranks = np.divmod(
        rank_keys[query_idx, col_idx].astype(np.int64), len(tie_order)
    )
    return query_idx, tie_order[tie_ranks], scaled_scores / _SCORE_SCALE


def _hit_columns(
    search: SearchSpec, questions: pa.Table, records: pa.Table, pairs: _ScoredPairs
) -> list:
    query_idx, record_idx, scores = pairs
    hit_queries = questions.drop_columns(search.on).take(query_idx)
    hit_records = records.drop_columns(search.on).take(record_idx)
    return [*hit_queries.columns, *hit_records.columns, scores]


def _find_candidate_pairs(
    search: SearchSpec, questions: pa.Table, records: pa.Table
) -> _ScoredPairs | None:
    """Prefilter pairs with a float32 matrix product, then compute the candidates' cosine similarities in float64.

    The margin covers the worst-case rounding error, so no hit is lost. Returns None if unsafe or not worth the cost.
    """
    matrices = [
        np.asarray(pc.list_flatten(side[search.on])).reshape(len(side), -1)
        for side in (questions, records)
    ]
    norms = [
        np.sqrt(np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64))
        for matrix in matrices
    ]
    if not all(
        ((_SHORTEST < side_norms) & (side_norms < _LONGEST)).all()
        for side_norms in norms
    ):
        return None
    (left, right), (left_norms, right_norms), eligible_idx = (
        matrices,
        norms,
        slice(None),
    )
    if search.allowed:
        is_allowed = search.allowed(questions, records)
        if not len(eligible_idx := np.flatnonzero(is_allowed.any(axis=0))):
            return eligible_idx, eligible_idx, np.empty(0)
    approx_scores = np.matmul(left, right[eligible_idx].T, dtype=np.float32)
    approx_scores /= right_norms[eligible_idx].astype(np.float32)
    if search.allowed:
        np.putmask(approx_scores, ~is_allowed.take(eligible_idx, axis=1), -np.inf)
    kth = -min(search.k, approx_scores.shape[1])
    margin = (left.shape[1] + 8) * np.finfo(np.float32).eps + 2 / _SCORE_SCALE
    thresholds = (
        np.maximum(np.partition(approx_scores, kth, axis=1)[:, kth], -2 * left_norms)
        - margin * left_norms
    )
    query_idx, record_idx = np.divmod(
        np.flatnonzero(approx_scores >= thresholds.astype(np.float32)[:, None]),
        approx_scores.shape[1],
    )
    if _PAIR_COST_FACTOR * len(query_idx) > len(left) * len(right):
        return None
    record_idx = np.arange(len(right))[eligible_idx][record_idx]
    batches = zip(
        _split_batches(query_idx, _PAIR_BATCH_SIZE),
        _split_batches(record_idx, _PAIR_BATCH_SIZE),
    )
    dots = np.concatenate(
        [np.einsum("ij,ij->i", left[i], right[j], dtype=np.float64) for i, j in batches]
    )
    scores = (
        np.rint(
            dots / (left_norms[query_idx] * right_norms[record_idx]) * _SCORE_SCALE
        ).astype(np.int64)
        / _SCORE_SCALE
    )
    is_hit = scores >= search.min_score
    return query_idx[is_hit], record_idx[is_hit], scores[is_hit]


def _search_block(search: SearchSpec, questions: pa.Table, records: pa.Table) -> list:
    """Return the output columns for the top pairs of two blocks. May include a few pairs just outside the top k."""
    should_prefilter = (
        search.k
        and not search.one_per
        and _PAIR_COST_FACTOR * search.k < records.num_rows
    )
    if (
        should_prefilter
        and search.score is cosines
        and (pairs := _find_candidate_pairs(search, questions, records))
    ):
        return _hit_columns(search, questions, records, pairs)
    tie_order = _tie_break_order(search, records)
    rank_keys = _encode_rank_keys(
        search, questions, records, np.argsort(tie_order), records.num_rows
    )
    if search.one_per:
        rank_keys = _max_per_group(rank_keys, records[search.one_per])
    if search.k and search.k < rank_keys.shape[1]:
        rank_keys = np.partition(rank_keys, -search.k, axis=1)[:, -search.k :]
    return _hit_columns(
        search, questions, records, _decode_rank_keys(rank_keys, tie_order)
    )


def _split_batches(rows: pa.Table | np.ndarray, size: int) -> list:
    return [rows[start : start + size] for start in range(0, len(rows), size)]


def _hits(
    search: SearchSpec, questions: pa.Table, records: pa.Table, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for record_block in _split_batches(records, _RECORD_BLOCK_SIZE):
        for query_block in _split_batches(questions, _QUERY_BLOCK_SIZE):
            yield from pa.table(
                _search_block(search, query_block, record_block), schema=schema
            ).to_batches()


def _top_k_hits(search: SearchSpec, hits: pa.Table) -> pa.Table:
    """Reduce the hits from multiple blocks to the top ``k`` per query."""
    ties = [(name, "ascending") for name in search.ties]
    hits = hits.sort_by([(search.key, "ascending"), ("score", "descending"), *ties])
    query_codes = pc.rank(hits[search.key], tiebreaker="dense").to_numpy()
    if search.one_per:
        dedup_codes = pc.rank(hits[search.one_per], tiebreaker="dense").to_numpy()
        first_idx = np.sort(
            np.unique(query_codes * (len(hits) + 1) + dedup_codes, return_index=True)[1]
        )
        hits = hits.take(first_idx)
        query_codes = query_codes[first_idx]
    return hits.filter(
        np.arange(len(query_codes)) - np.searchsorted(query_codes, query_codes)
        < search.k
    )


def _running_top_k(
    search: SearchSpec, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer and merge a task's hits so it emits at most ``k`` per query, however many records it reads."""
    if not search.k:
        yield from batches
        return
    buffer, n_merged, n_new = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        n_new += batch.num_rows
        if n_new > n_merged + _HITS_BETWEEN_MERGES:
            merged = _top_k_hits(search, pa.Table.from_batches(buffer))
            buffer = merged.to_batches()
            n_merged = merged.num_rows
            n_new = 0
    if buffer:
        yield from _top_k_hits(search, pa.Table.from_batches(buffer)).to_batches()


def _group_rows(groups: pa.ChunkedArray, rows: Sequence[int]) -> dict:
    rows_by_group = {}
    for group, row in zip(groups.to_pylist(), rows):
        rows_by_group.setdefault(group, []).append(row)
    return rows_by_group


def _search_block_by_group(
    search: SearchSpec, questions: pa.Table, records: pa.Table, schema: pa.Schema
) -> list[pa.RecordBatch]:
    """Return each query's top ``k`` records in a block across its ``groups``, without materializing other pairs as rows."""
    groups = questions["groups"]
    records_by_group = _group_rows(records["group"], range(records.num_rows))
    queries_by_group = _group_rows(
        pc.list_flatten(groups), pc.list_parent_indices(groups).to_numpy().tolist()
    )
    questions = questions.drop_columns("groups")
    records = records.drop_columns("group")
    tie_ranks = np.argsort(tie_order := _tie_break_order(search, records))
    top_keys = np.full((questions.num_rows, search.k), -np.inf)
    for group in records_by_group.keys() & queries_by_group.keys():
        for record_idx in _split_batches(
            np.array(records_by_group[group]), _RECORD_BLOCK_SIZE
        ):
            for query_idx in _split_batches(
                np.array(queries_by_group[group]), _QUERY_BLOCK_SIZE
            ):
                rank_keys = _encode_rank_keys(
                    search,
                    questions.take(query_idx),
                    records.take(record_idx),
                    tie_ranks[record_idx],
                    records.num_rows,
                )
                top_keys[query_idx] = np.partition(
                    np.hstack([top_keys[query_idx], rank_keys]), -search.k, axis=1
                )[:, -search.k :]
    return pa.table(
        _hit_columns(
            search, questions, records, _decode_rank_keys(top_keys, tie_order)
        ),
        schema=schema,
    ).to_batches()


def _broadcast_search(
    questions: DataFrame, records: DataFrame, search: SearchSpec, schema: StructType
) -> DataFrame:
    broadcast_queries = questions.sparkSession.sparkContext.broadcast(
        questions.toArrow().combine_chunks()
    )
    arrow_schema = to_arrow_schema(schema)

    def search_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _hits(
                search, broadcast_queries.value, pa.table(batch), arrow_schema
            )

    def search_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = broadcast_queries.value["groups"]
        query_table = broadcast_queries.value.drop_columns("groups")
        queries_by_group = _group_rows(
            pc.list_flatten(groups), pc.list_parent_indices(groups).to_pylist()
        )
        for batch in batches:
            record_block = pa.table(batch).drop_columns("group")
            for group, record_idx in _group_rows(
                batch["group"], range(batch.num_rows)
            ).items():
                if group in queries_by_group:
                    yield from _hits(
                        search,
                        query_table.take(queries_by_group[group]),
                        record_block.take(record_idx),
                        arrow_schema,
                    )

    if not search.grouped:
        return records.mapInArrow(
            lambda batches: _running_top_k(search, search_all(batches)), schema
        )
    # A literal filter on the queried groups enables partition pruning on a stored index.
    queried_groups = pc.unique(
        pc.list_flatten(broadcast_queries.value["groups"])
    ).to_pylist()
    filtered_records = records.where(F.col("group").isin(queried_groups))
    return filtered_records.mapInArrow(
        lambda batches: _running_top_k(search, search_groups(batches)), schema
    )


def _cross_join_search(
    questions: DataFrame, records: DataFrame, search: SearchSpec, schema: StructType
) -> DataFrame:
    """Search every query block against every record block, rereading record blocks instead of replicating them."""
    n_bands = questions.count() // TILE_ROWS + 1
    arrow_schema = to_arrow_schema(schema)
    # Each query emits k hits per record partition, so use only enough partitions to keep all cores busy.
    n_record_partitions = max(
        math.ceil(3 * questions.sparkSession.sparkContext.defaultParallelism / n_bands),
        2,
    )
    order, search_blocks = [search.key], _hits
    if search.grouped:
        # Queries with the same first group tend to share their other groups too.
        order, search_blocks = [F.get("groups", 0), search.key], _search_block_by_group
        records = records.repartitionByRange(
            n_record_partitions, "group", *search.ties
        ).sortWithinPartitions("group")

    def search_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (
            pair for batch in batches for pair in zip(batch["asking"], batch["held"])
        ):
            yield from search_blocks(
                search,
                *(deserialize_block(side.as_buffer()) for side in pair),
                arrow_schema,
            )

    query_blocks = write_blocks(
        questions.repartitionByRange(n_bands, *order), "asking", 2 * _BLOCK_BYTES
    )
    record_blocks = write_blocks(records, "held", _BLOCK_BYTES).coalesce(
        n_record_partitions
    )
    # A Cartesian product buffers a partition of its right side and streams its left side.
    pairs = record_blocks.crossJoin(query_blocks.hint("shuffle_replicate_nl"))
    return pairs.mapInArrow(
        lambda batches: _running_top_k(search, search_pairs(batches)), schema
    )


def _compute_tile_grids(questions: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the number of query and record bands for each group hash present on both sides."""
    sides = questions.select("group", F.lit(1).alias("question_band")).unionByName(
        records.select("group", F.lit(1).alias("record_band")), allowMissingColumns=True
    )
    band_counts = [
        F.ceil(F.sum(name) / TILE_ROWS).cast("int").alias(name)
        for name in ("question_band", "record_band")
    ]
    return sides.groupBy(F.xxhash64("group").alias("grid")).agg(*band_counts).dropna()


def _group_by_tile(
    rows: DataFrame, grids: DataFrame, identity: Sequence[str], own: str, other: str
) -> GroupedData:
    """Hash each row into a band on its own side, replicate it across the other side's bands, and group by tile."""
    with_band_counts = join_numeric_lookup(
        rows.withColumn("grid", F.xxhash64("group")), grids, ["grid"]
    ).drop("grid")
    bucketed = with_band_counts.withColumn(
        own, F.pmod(F.xxhash64(*identity), F.col(own)).cast("int")
    )
    replicated = bucketed.withColumn(
        other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))
    )
    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    return replicated.toDF(*replicated.columns).groupBy(*_TILE_KEY)


def _tiled_search(
    questions: DataFrame, records: DataFrame, search: SearchSpec, schema: StructType
) -> DataFrame:
    # Pack each vector once before replicating it across tiles, and keep it packed through the sort.
    is_packed = all(
        dict(side.dtypes)[search.on] == "array<float>" for side in (questions, records)
    )
    if is_packed:
        questions, records = (
            side.withColumn(search.on, pack_vector(search.on))
            for side in (questions, records)
        )
    questions = questions.withColumn("group", F.explode("groups")).drop("groups")
    arrow_schema = to_arrow_schema(schema)

    def unpack_block(block: pa.Table) -> pa.Table:
        vectors = (
            pa.array(list(map(unpacked_vector, block[search.on])))
            if is_packed
            else block[search.on]
        )
        return block.drop_columns([*_TILE_KEY, search.on]).append_column(
            search.on, vectors
        )

    def search_tile(query_block: pa.Table, record_block: pa.Table) -> pa.Table:
        hits = _hits(
            search, unpack_block(query_block), unpack_block(record_block), arrow_schema
        )
        return pa.Table.from_batches(_running_top_k(search, hits), arrow_schema)

    grids = checkpoint(_compute_tile_grids(questions, records))
    left = _group_by_tile(
        questions,
        grids,
        questions.drop(search.on).columns,
        "question_band",
        "record_band",
    )
    right = _group_by_tile(
        records, grids, records.drop(search.on).columns, "record_band", "question_band"
    )
    return left.cogroup(right).applyInArrow(search_tile, schema)


def _can_broadcast(questions: DataFrame, on: str) -> bool:
    return (
        questions.select(F.zeroifnull(F.sum(F.size(on)))).first()[0]
        <= MOST_BROADCAST_ITEMS
    )


def hit_sort_order(ties: Sequence[str] = ("id",)) -> list[Column | str]:
    """Return the sort order for hits: score descending, then tie-break columns ascending."""
    return [F.desc("score"), *ties]


def find_hits(
    questions: DataFrame,
    records: DataFrame,
    search: SearchSpec,
    *,
    always_tile: bool = False,
) -> DataFrame:
    """Return each query's hits with both inputs' remaining columns, ``score`` and, if k is set, ``hit_rank``.

    The inputs must not share column names other than ``search.on``. Drop large text columns and join them back later.
    """
    fields = [
        *questions.drop(search.on, "groups").schema,
        *records.drop(search.on, "group").schema,
    ]
    schema = StructType([*fields, StructField("score", DoubleType())]).toNullable()
    use_broadcast = not always_tile and _can_broadcast(questions, search.on)
    use_cross_join = not search.grouped or (
        search.narrow and search.k and not search.one_per
    )
    block_search = _cross_join_search if use_cross_join else _tiled_search
    hits = (_broadcast_search if use_broadcast else block_search)(
        questions, records, search, schema
    )
    if search.one_per:
        hits = top(
            hits,
            [search.key, search.one_per],
            hit_sort_order(search.ties),
            1,
            "hit_rank",
        ).drop("hit_rank")
    return (
        top(hits, [search.key], hit_sort_order(search.ties), search.k, "hit_rank")
        if search.k
        else hits
    )


def _band_cosines(
    kind: pa.DataType, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each record's cosine similarity with the queries listed in its ``askers`` column.

    A band's queries must come first, so records can be streamed without buffering.
    """
    query_vectors = {}
    for batch in batches:
        scores = []
        for key, query_ids, packed in zip(
            batch["query_id"].to_pylist(), batch["askers"].to_pylist(), batch["vector"]
        ):
            vector = unpacked_vector(packed).astype(np.float64)
            sq_norm = vector @ vector
            if query_ids is None:
                query_vectors.setdefault(key, []).append((vector, sq_norm))
            matches = (
                (query_id, *query)
                for query_id in query_ids or ()
                for query in query_vectors.get(query_id, ())
            )
            scores.append(
                [
                    (
                        query_id,
                        query_vector @ vector / math.sqrt(query_sq_norm * sq_norm),
                    )
                    for query_id, query_vector, query_sq_norm in matches
                ]
            )
        yield pa.record_batch(
            {"record": batch["record"], "cosines": pa.array(scores, kind)}
        )


def rescore_candidates(
    shortlist: DataFrame,
    questions: DataFrame,
    records: DataFrame,
    k: int,
    near: str = "id",
) -> DataFrame:
    """Rerank each ``query_id``'s shortlisted ``id`` values by exact cosine and return the top ``k`` with record columns.

    Queries are range-partitioned into bands by the mode of the shortlist's ``near`` column. Each query vector is sent to
    its band, and each record vector once to every band that shortlists it, however many of that band's queries do.
    """
    query_modes = materialize(
        shortlist.groupBy("query_id").agg(F.mode(near).alias("home"))
    )
    n_bands = max(
        query_modes.count() // TILE_ROWS + 1,
        questions.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = query_modes.repartitionByRange(n_bands, "home", "query_id")
    bands = materialize(
        partitioned.select("query_id", F.spark_partition_id().alias("band"))
    )
    candidates = shortlist.select("query_id", "id").join(bands, "query_id")
    queries_by_record = candidates.groupBy("band", "id").agg(
        F.collect_list("query_id").alias("askers")
    )

    # Force sort-merge joins, since the vectors' on-disk size could otherwise trigger a broadcast.
    vector = pack_vector("vector").alias("vector")
    record = F.struct(*records.drop("vector").columns).alias("record")
    query_rows = (
        questions.select("query_id", vector).hint("merge").join(bands, "query_id")
    )
    record_rows = (
        records.select("id", record, vector)
        .hint("merge")
        .join(queries_by_record, "id")
        .drop("id")
    )
    combined = query_rows.unionByName(
        record_rows, allowMissingColumns=True
    ).repartitionById(n_bands, "band")

    schema = combined.selectExpr(
        "record", "array(struct(query_id, 0D AS score)) AS cosines"
    ).schema.toNullable()
    cosines_type = to_arrow_schema(schema).field("cosines").type
    similarities = combined.sortWithinPartitions(F.isnotnull("askers")).mapInArrow(
        lambda rows: _band_cosines(cosines_type, rows), schema
    )
    score = F.rint(F.col("score") * _SCORE_SCALE) / _SCORE_SCALE
    scored = similarities.select("record", F.inline("cosines")).select(
        "query_id", "record.*", score.alias("score")
    )
    return top(scored, ["query_id"], hit_sort_order(), k, "hit_rank")
