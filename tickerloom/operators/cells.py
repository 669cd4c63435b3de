"""Cluster vectors into cells with spherical k-means (Dhillon and Modha, 2001).

The cells form an inverted file (IVF) index (Jégou et al., 2011), so a query only probes nearby cells. Unlike
MLlib's k-means, this implementation is independent of partitioning, produces no empty cells, and tests convergence
on the fraction of records that would be reassigned.

Centres are initialised on a bounded sample and then refined on the full dataset, which usually converges in a few
iterations. Each iteration only reads the vectors and emits one partial aggregate per task and cell.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.similarity import as_matrix, normalize_rows
from tickerloom.operators.skew import join_numeric_lookup
from tickerloom.session import checkpoint, estimate_input_bytes

# Centres are collected and broadcast. This limit allows 87,000 cells of 1,536 dimensions; exceeding it is an error.
MOST_CENTRE_BYTES = 512 << 20
# Maximum number of distinct vectors sampled for initialisation, unless there are more cells than this to seed.
SAMPLE_ROWS = 8192

# Training converges once at most this fraction of records would gain more than this cosine similarity by reassignment.
_TOLERATED_SHARE, _TOLERATED_GAIN = 0.08, 0.001
# Each unconverged iteration raises the mean cosine similarity, so training terminates. Hitting this limit is an error.
_MOST_PASSES = 1_000
_SAMPLE_PASSES, _SAMPLE_PER_CELL = 5, 24
_SAME_DIRECTION_COSINE = 1 - 1e-6
_ROWS_PER_PRODUCT = 512
# Unit vectors are summed as fixed-point integers so the result does not depend on summation order.
_FIXED_POINT_SCALE = 2.0**26

# Partial sums are packed as binary because Spark copies bytes in bulk but converts arrays element by element.
_TOTALS_SCHEMA = "cell int, size bigint, unsettled bigint, total binary"
CENTRES_SCHEMA = "cell int, size bigint, vector array<float>"

_CellTotal = tuple[int, int, int, np.ndarray]
_Rows = TypeVar("_Rows", pa.Array, pa.RecordBatch, np.ndarray)


@dataclass(frozen=True)
class Cells:
    """A clustering. Each record is assigned to its nearest row of ``anchors``; ``centres`` are the cell means."""

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray


EMPTY_CELLS = Cells(
    np.empty((0, 0), np.float32), np.empty((0, 0), np.float32), np.empty(0, np.int64)
)


def default_cell_count(n_records: int) -> int:
    """Return the cell count that balances the cost of selecting cells against the cost of scanning them."""
    return math.ceil(math.sqrt(n_records))


def _check_size(n_values: int) -> None:
    if 4 * n_values > MOST_CENTRE_BYTES:
        raise ValueError(
            f"The centres would take {4 * n_values:,} bytes, over {MOST_CENTRE_BYTES:,}. Use fewer cells."
        )


def _pieces(rows: _Rows) -> list[_Rows]:
    return [
        rows[start : start + _ROWS_PER_PRODUCT]
        for start in range(0, len(rows), _ROWS_PER_PRODUCT)
    ]


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return normalize_rows(as_matrix(vectors))


def _cosine_similarities(unit_vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    # Round off floating-point noise, which varies with the block shape.
    return np.round(
        np.hstack(
            [unit_vectors @ block.astype(np.float64).T for block in _pieces(centres)]
        ),
        9,
    )


def _placement(spark: SparkSession, anchors: np.ndarray, centres: np.ndarray) -> Column:
    """Return a struct of each vector's assigned ``cell`` and its cosine similarity (``score``) to the cell centre."""
    cells_bc = spark.sparkContext.broadcast((anchors, centres))

    def assign_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cell_anchors, cell_centres = cells_bc.value
        for vectors in batches:
            for unit_vectors in map(_to_unit_vectors, _pieces(vectors)):
                cell = _cosine_similarities(unit_vectors, cell_anchors).argmax(axis=1)
                score = np.round(
                    np.einsum("ij,ij->i", unit_vectors, cell_centres[cell]), 6
                )
                yield pa.StructArray.from_arrays(
                    [cell.astype(np.int32), score], ["cell", "score"]
                )

    return F.arrow_udf(assign_batches, "cell int, score double")("vector")


def _accumulate_totals(totals: dict[int, list], partials: Iterable[_CellTotal]) -> None:
    for cell, *increments in partials:
        totals[cell] = [
            acc + x for acc, x in zip(totals.get(cell, (0, 0, 0)), increments)
        ]


def _sum_by_cell(
    anchors: np.ndarray,
    prev_anchors: np.ndarray | None,
    batches: Iterator[pa.RecordBatch],
):
    totals = {}
    for unit_vectors in (
        _to_unit_vectors(block)
        for batch in batches
        for block in _pieces(batch["vector"])
    ):
        cosines = _cosine_similarities(unit_vectors, anchors)
        labels = cosines.argmax(axis=1)
        prev_labels = (
            labels
            if prev_anchors is None
            else _cosine_similarities(unit_vectors, prev_anchors).argmax(axis=1)
        )
        is_reassigned = (
            cosines.max(axis=1) - cosines[np.arange(len(prev_labels)), prev_labels]
            > _TOLERATED_GAIN
        )
        fixed_point = np.rint(unit_vectors * _FIXED_POINT_SCALE).astype(np.int64)
        masks = ((cell, labels == cell) for cell in np.unique(labels).tolist())
        _accumulate_totals(
            totals,
            (
                (
                    cell,
                    mask.sum(),
                    is_reassigned[mask].sum(),
                    fixed_point[mask].sum(axis=0),
                )
                for cell, mask in masks
            ),
        )
    if totals:
        sizes, n_reassigned, sums = zip(*totals.values())
        packed = [vector_sum.tobytes() for vector_sum in sums]
        yield pa.record_batch(
            dict(
                cell=np.int32(list(totals)),
                size=sizes,
                unsettled=n_reassigned,
                total=packed,
            )
        )


def _centres_from_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    _accumulate_totals(
        totals, ((*counts, np.frombuffer(total, np.int64)) for *counts, total in rows)
    )
    if totals:
        sizes, n_reassigned, sums = zip(*totals.values())
        centres = list(normalize_rows(np.array(sums, np.float64)).astype(np.float32))
        yield pa.record_batch(
            dict(
                cell=np.int32(list(totals)),
                size=sizes,
                vector=centres,
                unsettled=n_reassigned,
            )
        )


def _reassign(
    records: DataFrame, anchors: np.ndarray, prev_anchors: np.ndarray | None
) -> tuple[Cells, int]:
    """Run one iteration. Return the non-empty cells and how many records improved on their previous assignment."""
    sc = records.sparkSession.sparkContext
    anchors_bc = sc.broadcast((anchors, prev_anchors))
    # Coalesce to a few large partitions, because each task emits a partial aggregate for every cell.
    vectors = records.select("vector").coalesce(4 * sc.defaultParallelism)
    partials = vectors.mapInArrow(
        lambda batches: _sum_by_cell(*anchors_bc.value, batches), _TOTALS_SCHEMA
    ).repartition("cell")
    stats = (
        partials.mapInArrow(_centres_from_totals, f"{CENTRES_SCHEMA}, unsettled bigint")
        .toArrow()
        .sort_by("cell")
    )
    anchors_bc.destroy()
    cells = Cells(
        anchors[stats["cell"].to_numpy()],
        _to_float32_matrix(stats["vector"]),
        stats["size"].to_numpy(),
    )
    return cells, int(stats["unsettled"].to_numpy().sum())


def _to_float32_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def sample_directions(
    records: DataFrame, priority: Column, count: int
) -> list[np.ndarray]:
    """Return the ``count`` distinct vectors with the lowest priority, normalised. Null priorities are skipped."""
    hashed = records.withColumn("digest", F.xxhash64("vector"))
    ranked = (
        hashed.withColumn("rank", priority)
        .groupBy("digest")
        .agg(F.min("rank").alias("rank"))
    )
    sample_keys = ranked.dropna().orderBy("rank", "digest").limit(count)
    sampled = hashed.join(F.broadcast(sample_keys), "digest").select(
        "digest", "rank", "vector"
    )
    table = (
        sampled.dropDuplicates(["digest"])
        .toArrow()
        .sort_by([("rank", "ascending"), ("digest", "ascending")])
    )
    return (
        list(_to_unit_vectors(table["vector"]).astype(np.float32))
        if table.num_rows
        else []
    )


def _refine_anchors(records: DataFrame, anchors: np.ndarray, n_cells: int) -> Cells:
    """Update the anchors to their cell means until the fraction of reassigned records is within tolerance."""
    candidate = None
    for _ in range(_MOST_PASSES):
        cells, n_reassigned = _reassign(
            records, anchors, candidate and candidate.anchors
        )
        if candidate and n_reassigned <= _TOLERATED_SHARE * cells.sizes.sum():
            return candidate
        # Dropping an empty cell renumbers the rest, so cell IDs can no longer be compared across iterations.
        candidate = cells if len(cells.sizes) == len(anchors) else None
        anchors = cells.centres
        if len(anchors) < n_cells:
            # Reseed missing cells from the lowest-scoring records, skipping those that coincide with a centre.
            score = _placement(records.sparkSession, anchors, anchors)["score"]
            outliers = sample_directions(
                records,
                F.when(score < _SAME_DIRECTION_COSINE, score),
                n_cells - len(anchors),
            )
            if outliers:
                candidate = None
                anchors = np.array([*anchors, *outliers])
    raise RuntimeError(f"The cells have not settled after {_MOST_PASSES} passes.")


def _init_anchors(sample: np.ndarray, n_cells: int) -> np.ndarray:
    """Seed the anchors from the first sample vectors, then refine them with k-means if the sample is large enough."""
    anchors = sample[:n_cells].copy()
    for _ in range(_SAMPLE_PASSES if len(sample) >= 2 * n_cells else 0):
        order = np.argsort(labels := (sample @ anchors.T).argmax(axis=1), kind="stable")
        non_empty, starts = np.unique(labels[order], return_index=True)
        anchors[non_empty] = normalize_rows(
            np.array(
                [group.sum(axis=0) for group in np.split(sample[order], starts[1:])]
            )
        )
    return anchors


def fit_cells(
    records: DataFrame, n_cells: int | None = None, sample_rows: int = SAMPLE_ROWS
) -> Cells:
    """Cluster cached records with an ``id`` and a valid ``vector``. ``n_cells`` defaults to ``default_cell_count``."""
    n_records, dimensions = records.agg(F.count("*"), F.max(F.size("vector"))).first()
    if n_records == 0:
        return EMPTY_CELLS
    n_cells = n_cells or default_cell_count(n_records)
    _check_size(min(n_cells, n_records) * dimensions)
    n_sampled = max(n_cells, min(_SAMPLE_PER_CELL * n_cells, sample_rows))
    sample = np.array(sample_directions(records, F.xxhash64("id"), n_sampled))
    return _refine_anchors(records, _init_anchors(sample, n_cells), n_cells)


def _collect_centres(centres: DataFrame) -> pa.Table:
    # Mean vectors barely compress, so small files can skip the exact size check.
    if 100 * estimate_input_bytes(centres) > MOST_CENTRE_BYTES:
        _check_size(centres.select(F.zeroifnull(F.sum(F.size("vector")))).first()[0])
    return centres.toArrow().sort_by("cell")


def cells_from_centres(centres: DataFrame) -> Cells:
    """Convert a ``CENTRES_SCHEMA`` DataFrame to cells that new records can be assigned to."""
    table = _collect_centres(centres)
    if not table.num_rows:
        return EMPTY_CELLS
    return Cells(
        means := _to_float32_matrix(table["vector"]), means, table["size"].to_numpy()
    )


def assign_cells(records: DataFrame, cells: Cells) -> DataFrame:
    """Add each record's ``cell`` and cosine ``score`` against its centre, or 0 and null if there are no cells."""
    if not len(cells.sizes):
        return records.withColumns(
            {"cell": F.lit(0), "score": F.lit(None).cast("double")}
        )
    assignment = _placement(records.sparkSession, cells.anchors, cells.centres)
    return records.withColumn("_placement", assignment).select(
        *records.columns, "_placement.*"
    )


def cells_to_dataframe(spark: SparkSession, cells: Cells) -> DataFrame:
    """Convert the cells to a DataFrame with ``CENTRES_SCHEMA``."""
    vectors = pa.array(list(cells.centres), pa.list_(pa.float32()))
    table = pa.table(
        {
            "cell": np.arange(len(vectors), dtype=np.int32),
            "size": cells.sizes,
            "vector": vectors,
        }
    )
    return spark.createDataFrame(table, CENTRES_SCHEMA)


def nearest_cells(
    centres: DataFrame, count: int | Callable[[int], int], source: Column | None = None
) -> Column:
    """Return the ``count`` cells nearest to each row's ``vector``, closest first, with ties broken by lowest cell ID.

    ``count`` may be a function of the number of cells.
    If a ``source`` ID is given, cells whose ``only_source`` in ``centres`` matches it are ranked last.
    """
    table = _collect_centres(centres)
    if not table.num_rows:
        return F.array(F.lit(0))
    means = _to_float32_matrix(table["vector"])
    cell_ids = table["cell"].to_numpy()
    count = count(table.num_rows) if callable(count) else count
    cell_sources = None if source is None else table["only_source"].to_numpy()
    centres_bc = centres.sparkSession.sparkContext.broadcast(means)

    def find_nearest(vectors: pa.Array, sources: pa.Array) -> pa.Array:
        nearest_ids = []
        for vector_block, source_block in zip(_pieces(vectors), _pieces(sources)):
            distances = -_cosine_similarities(
                _to_unit_vectors(vector_block), centres_bc.value
            )
            if cell_sources is not None:
                distances[source_block.to_numpy()[:, None] == cell_sources] = np.inf
            nearest_ids.extend(
                cell_ids[np.argsort(distances, axis=1, kind="stable")[:, :count]]
            )
        return pa.array(nearest_ids, pa.list_(pa.int32()))

    return F.arrow_udf(find_nearest, "array<int>")(
        "vector", F.lit(source).cast("bigint")
    )


def assign_themes(records: DataFrame, cells: Cells) -> DataFrame:
    """Return each record's ``theme``, the theme's size, and whether it is the record closest to the theme's centre."""
    members = checkpoint(
        assign_cells(records, cells).select(
            "id", "seq", F.col("cell").alias("theme"), "score"
        )
    )
    theme_stats = members.groupBy("theme").agg(
        F.count("*").alias("theme_size"),
        F.min_by("seq", F.struct(-F.col("score"), "id")).alias("typical_seq"),
    )
    is_typical = (F.col("seq") == F.col("typical_seq")).alias("is_typical")
    return join_numeric_lookup(members, theme_stats, ["theme"]).select(
        "id", "seq", "theme", "theme_size", "score", is_typical
    )
