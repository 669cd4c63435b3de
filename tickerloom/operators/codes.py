"""Compress vectors to codes of at most 128 bytes with two coarse levels and a product quantiser for the residual.

A unit vector is approximated by the sum of a first-level centroid, a second-level centroid and one codeword per
subspace (Jégou, Douze and Schmid, 2011). The two centroids also identify its cell (Babenko and Lempitsky, 2016).
A cell's centre is their sum and is never stored, so 2,048 vectors describe a million cells.

The codebook is trained on a bounded sample. All arithmetic uses integers that doubles represent exactly, so a
vector's code does not depend on the other rows in its batch.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.operators.cells import sample_directions
from tickerloom.operators.similarity import as_matrix, normalize_rows

CODE_BYTES = 128
SAMPLE_ROWS = 16_384
CODEBOOK_SCHEMA = "stage int, entry int, first_component int, vector array<int>"

_LEVELS = 2
_MAX_CENTRES = 1024
_PIECES_PER_SLICE = 256
_QUANTIZATION_SCALE = 1 << 14
_KMEANS_ITERATIONS = 6
_BATCH_ROWS = 256
_CACHE_BLOCK_ROWS = 64


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = np.einsum("ij,ij->i", centroids, centroids) / 2
    blocks = (
        points[start : start + _CACHE_BLOCK_ROWS]
        for start in range(0, len(points), _CACHE_BLOCK_ROWS)
    )
    return np.concatenate(
        [(block @ centroids.T - half_sq_norms).argmax(axis=1) for block in blocks]
    )


def _fit_kmeans(points: np.ndarray, count: int) -> np.ndarray:
    """Fit up to ``count`` centroids with k-means, seeded from the first points."""
    centroids = points[:count].copy()
    for _ in range(_KMEANS_ITERATIONS):
        order = np.argsort(labels := _nearest_centroids(points, centroids))
        non_empty, starts, sizes = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        centroids[non_empty] = np.rint(
            np.add.reduceat(points[order], starts) / sizes[:, None]
        )
    return centroids


@dataclass(frozen=True)
class Codebook:
    """Quantiser stages, each a pair of component offset and centroids. The coarse levels come first."""

    stages: list[tuple[int, np.ndarray]]

    @classmethod
    def fit(
        cls, unit_vectors: np.ndarray, n_centroids: int, code_bytes: int
    ) -> "Codebook":
        """Train on unit vectors, fitting each stage to the residuals of the previous stages."""
        residuals = np.rint(unit_vectors.astype(np.float64) * _QUANTIZATION_SCALE)
        n_dims = unit_vectors.shape[1]
        subspaces = np.array_split(
            np.arange(n_dims), min(code_bytes - 2 * _LEVELS, n_dims)
        )
        specs = [(0, n_dims, n_centroids)] * _LEVELS + [
            (s[0], len(s), _PIECES_PER_SLICE) for s in subspaces
        ]
        stages = []
        for offset, length, count in specs:
            subvectors = residuals[:, offset : offset + length]
            stages.append(
                (
                    int(offset),
                    centroids := _fit_kmeans(np.ascontiguousarray(subvectors), count),
                )
            )
            subvectors -= centroids[_nearest_centroids(subvectors, centroids)]
        return cls(stages)

    @property
    def n_bytes(self) -> int:
        """The stored size of all centroids, in bytes."""
        return sum(4 * centroids.size for _, centroids in self.stages)

    def choose(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Quantise each unit vector to one centroid index per stage."""
        residuals = np.rint(unit_vectors * _QUANTIZATION_SCALE)
        indices = np.empty((len(unit_vectors), len(self.stages)), np.uint16)
        for stage, (offset, centroids) in enumerate(self.stages):
            subvectors = residuals[:, offset : offset + centroids.shape[1]]
            indices[:, stage] = _nearest_centroids(subvectors, centroids)
            subvectors -= centroids[indices[:, stage]]
        return indices

    def restore(self, indices: np.ndarray) -> np.ndarray:
        """Reconstruct unit vectors from their per-stage centroid indices."""
        sums = np.zeros((len(indices), self.stages[0][1].shape[1]))
        for stage, (offset, centroids) in enumerate(self.stages):
            sums[:, offset : offset + centroids.shape[1]] += centroids[
                indices[:, stage]
            ]
        return normalize_rows(sums)

    def cell_scorer(self, cells: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that computes a vector's dot product with the normalised centre of each given cell."""
        (_, coarse), (_, fine), (coarse_ids, fine_ids) = *self.stages[
            :_LEVELS
        ], np.divmod(cells, _MAX_CENTRES)
        sq_norms = (
            np.square(coarse).sum(axis=1)[:, None]
            + np.square(fine).sum(axis=1)
            + 2 * coarse @ fine.T
        )
        norms = np.sqrt(np.maximum(sq_norms[coarse_ids, fine_ids], 1))
        return (
            lambda vector: ((coarse @ vector)[coarse_ids] + (fine @ vector)[fine_ids])
            / norms
        )


def _pack_codes(indices: np.ndarray) -> pa.Array:
    level_bytes = np.ascontiguousarray(indices[:, :_LEVELS], "<u2").view(np.uint8)
    return pa.array(
        [
            row.tobytes()
            for row in np.hstack([level_bytes, indices[:, _LEVELS:].astype(np.uint8)])
        ],
        pa.binary(),
    )


def _unpack_codes(codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)
    return np.hstack(
        [
            np.ascontiguousarray(rows[:, : 2 * _LEVELS]).view("<u2"),
            rows[:, 2 * _LEVELS :],
        ]
    )


def train_codebook(
    records: DataFrame, code_bytes: int = CODE_BYTES, sample_rows: int = SAMPLE_ROWS
) -> Codebook:
    """Train on up to ``sample_rows`` distinct vectors, sampled by ``id`` hash. Empty input gives an empty codebook."""
    if code_bytes <= 2 * _LEVELS:
        raise ValueError(
            f"A code needs more than the {2 * _LEVELS} bytes that name its cell."
        )
    if not (n_records := records.count()):
        return Codebook([])
    n_centroids = min(math.ceil(2 * n_records**0.25), _MAX_CENTRES)
    return Codebook.fit(
        np.array(sample_directions(records, F.xxhash64("id"), sample_rows)),
        n_centroids,
        code_bytes,
    )


def codebook_to_df(spark: SparkSession, codebook: Codebook) -> DataFrame:
    """Convert the codebook to a DataFrame with ``CODEBOOK_SCHEMA``."""
    rows = [
        {"stage": stage, "entry": entry, "first_component": offset, "vector": vector}
        for stage, (offset, centroids) in enumerate(codebook.stages)
        for entry, vector in enumerate(centroids.astype(np.int32))
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows) if rows else [], CODEBOOK_SCHEMA
    )


def read_codebook(rows: DataFrame) -> Codebook:
    """Collect a codebook from the output of ``codebook_to_df``. At 1,536 dimensions it takes at most 14 MB."""
    stages = (
        rows.toArrow()
        .to_pandas()
        .sort_values(["stage", "entry"])
        .groupby(["stage", "first_component"])
    )
    return Codebook(
        [
            (int(offset), np.stack(group["vector"]).astype(np.float64))
            for (_, offset), group in stages
        ]
    )


def _broadcast_codebook(
    spark: SparkSession, codebook: Codebook
) -> Callable[[], Codebook]:
    """Broadcast the codebook and return a getter. Plain arrays let executors unpickle it without this library."""
    stages_bc = spark.sparkContext.broadcast(codebook.stages)
    return lambda: Codebook(stages_bc.value)


def _batched_arrow_udf(
    func: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    def apply_in_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            func(batch[start : start + _BATCH_ROWS])
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
        )

    return F.arrow_udf(apply_in_batches, result_type)


def coarse_centroid_id(cell: Column) -> Column:
    """Return the ID of a cell's first-level centroid."""
    return F.floor(cell / _MAX_CENTRES).cast("int")


def encode(records: DataFrame, codebook: Codebook) -> DataFrame:
    """Add each valid ``vector``'s ``code``, ``cell`` and ``fidelity`` (cosine similarity to its reconstruction)."""
    get_codebook = _broadcast_codebook(records.sparkSession, codebook)

    def encode_batch(vectors: pa.Array) -> pa.Array:
        indices = get_codebook().choose(
            unit_vectors := normalize_rows(as_matrix(vectors))
        )
        cells = indices[:, 0].astype(np.int32) * _MAX_CENTRES + indices[:, 1]
        fidelity = np.round(
            np.einsum("ij,ij->i", unit_vectors, get_codebook().restore(indices)), 6
        )
        return pa.StructArray.from_arrays(
            [_pack_codes(indices), cells, fidelity], ["code", "cell", "fidelity"]
        )

    encoded = _batched_arrow_udf(
        encode_batch, "code binary, cell int, fidelity double"
    )("vector")
    return records.withColumn("_coded", encoded).select(*records.columns, "_coded.*")


def with_reconstructed_vectors(codes: DataFrame, codebook: Codebook) -> DataFrame:
    """Add ``restored``, the unit vector reconstructed from each ``code`` using only the codebook."""
    get_codebook = _broadcast_codebook(codes.sparkSession, codebook)

    def decode_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            list(get_codebook().restore(_unpack_codes(batch)).astype(np.float32))
        )

    return codes.withColumn(
        "restored", _batched_arrow_udf(decode_batch, "array<float>")("code")
    )


def cells_to_probe(
    codebook: Codebook, cell_sizes: DataFrame, scan_budget: Callable[[int], int]
) -> Column:
    """Return the cells nearest to each ``vector``, enough to cover ``scan_budget(total record count)`` records."""
    sizes = cell_sizes.toArrow().sort_by("cell")
    cells = sizes["cell"].to_numpy()
    sizes = sizes["size"].to_numpy()
    spark = cell_sizes.sparkSession
    n_candidates = scan_budget(int(sizes.sum()))
    get_codebook = _broadcast_codebook(spark, codebook)
    cells_bc = spark.sparkContext.broadcast((cells, sizes))

    def find_nearest(vectors: pa.Array) -> pa.Array:
        cell_ids, counts = cells_bc.value
        score = get_codebook().cell_scorer(cell_ids)
        nearest_ids = []
        for vector in as_matrix(vectors):
            order = np.argsort(-score(vector), kind="stable")
            nearest_ids.append(
                cell_ids[
                    order[: np.searchsorted(counts[order].cumsum(), n_candidates) + 1]
                ]
            )
        return pa.array(nearest_ids, pa.list_(pa.int32()))

    return (
        _batched_arrow_udf(find_nearest, "array<int>")("vector")
        if len(cells)
        else F.array().cast("array<int>")
    )


def make_approx_cosine_scorer(
    spark: SparkSession, codebook: Codebook
) -> Callable[..., np.ndarray]:
    """Return a ``Search.score`` function for approximate cosine similarity between query vectors and record codes."""
    get_codebook = _broadcast_codebook(spark, codebook)
    return (
        lambda queries, codes: normalize_rows(as_matrix(queries))
        @ get_codebook().restore(_unpack_codes(codes)).T
    )
