"""A Bloom filter over 64-bit hashes, used by tasks to drop rows that cannot match before a join."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.buckets import (
    PACKED_SCHEMA,
    concat_in_chunks,
    pack_buckets,
    unpack_buckets,
)
from tickerloom.llm.side_files import SideTable, write_side_table

_MAX_BITS = 1 << 28
_CELLS_PER_TASK = 1 << 18

_Batches = Iterator[pa.RecordBatch]


def _partition_by_slice(n_cells: int, batches: _Batches) -> _Batches:
    for hashes in concat_in_chunks(batch.column(0).to_numpy() for batch in batches):
        yield pack_buckets(
            hashes[None], (hashes >> 12 & n_cells - 1) // _CELLS_PER_TASK
        )


def _build_filter_slice(n_cells: int, batches: _Batches) -> _Batches:
    cells = np.zeros(min(n_cells, _CELLS_PER_TASK), np.int64)
    bucket = None
    for batch in batches:
        bucket = batch["bucket"][:1]
        for (hashes,) in unpack_buckets(batch["packed"], 1):
            np.bitwise_or.at(
                cells,
                hashes >> 12 & len(cells) - 1,
                1 << (hashes & 63) | 1 << (hashes >> 6 & 63),
            )
    if bucket is not None:
        yield pa.record_batch({"bucket": bucket, "packed": [cells.tobytes()]})


def build_bloom_filter(hashes_df: DataFrame, bits_per_hash: int) -> SideTable:
    """Build a Bloom filter from a single-column DataFrame of hashes, setting two bits per value.

    The size is capped at 32 MB. Overfilling the filter only raises its false positive rate.
    """
    n_cells = min(
        1 << (hashes_df.count() * bits_per_hash // 64).bit_length(), _MAX_BITS // 64
    )
    bucketed_df = hashes_df.mapInArrow(
        partial(_partition_by_slice, n_cells), PACKED_SCHEMA
    )
    partitioned_df = bucketed_df.repartitionById(
        max(n_cells // _CELLS_PER_TASK, 1), "bucket"
    )
    slices_df = partitioned_df.mapInArrow(
        partial(_build_filter_slice, n_cells), PACKED_SCHEMA
    )
    return write_side_table(slices_df.withColumn("n_cells", F.lit(n_cells)))


def marked_cells(bloom: SideTable) -> np.ndarray:
    """Load a Bloom filter's bit array from within a task."""
    slices = bloom.read()
    n_cells = max(slices["n_cells"].to_pylist(), default=1)
    bit_array = np.zeros(n_cells, np.uint64).reshape(-1, min(n_cells, _CELLS_PER_TASK))
    for bucket, cells in zip(slices["bucket"].to_pylist(), slices["packed"]):
        bit_array[bucket] = np.frombuffer(cells.as_buffer(), np.uint64)
    return bit_array.ravel()


def probe_bloom_filter(bit_array: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of all hashes that are in the filter, plus any false positives."""
    hashes = hashes.view(np.uint64)
    cells = bit_array.take((hashes >> 12).view(np.int64) & len(bit_array) - 1)
    return np.flatnonzero(
        (cells >> (hashes & 63) & cells >> (hashes >> 6 & 63) & 1) != 0
    )
