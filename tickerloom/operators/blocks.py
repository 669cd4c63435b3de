"""Serialise wide rows as compressed binary, which Spark copies in bulk, avoiding per-element array conversion."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.session import checkpoint

_CODEC = "zstd"


def compressed(value: bytes) -> bytes:
    """Compress the value losslessly, prefixing it with its uncompressed length."""
    return len(value).to_bytes(4) + pa.compress(value, _CODEC, asbytes=True)


def decompress(value: bytes) -> bytes:
    """Decompress a value produced by ``compressed``."""
    return pa.decompress(value[4:], int.from_bytes(value[:4]), _CODEC, asbytes=True)


def pack_vector(column_name: str) -> Column:
    """Encode each vector in the column as compressed float32 bytes. All vectors must be valid."""

    def pack(vectors: pa.Array) -> pa.Array:
        buffers = (
            vector.values.to_numpy().astype(np.float32).tobytes() for vector in vectors
        )
        return pa.array(map(compressed, buffers), pa.binary())

    return F.arrow_udf(pack, "binary")(column_name)


def unpacked_vector(packed: pa.Scalar) -> np.ndarray:
    """Decode a ``pack_vector`` value into a NumPy array within a task."""
    return np.frombuffer(decompress(packed.as_py()), np.float32)


def serialize_block(table: pa.Table) -> bytes:
    """Serialise a table as a compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=_CODEC, use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


def deserialize_block(block: bytes | pa.Buffer) -> pa.Table:
    """Read a table from a block produced by ``serialize_block``."""
    return pa.ipc.open_stream(
        block, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    buffered, n_bytes = [], 0
    for batch in filter(len, batches):
        rows_per_slice = max(len(batch) * target_bytes // (8 * batch.nbytes), 1)
        for start in range(0, len(batch), rows_per_slice):
            buffered.append(batch.slice(start, rows_per_slice))
            if (n_bytes := n_bytes + buffered[-1].nbytes) >= target_bytes:
                yield pa.Table.from_batches(buffered)
                buffered, n_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def write_blocks(df: DataFrame, column_name: str, target_bytes: int) -> DataFrame:
    """Pack each partition into blocks of about ``target_bytes`` uncompressed and checkpoint them to shared storage."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({column_name: [serialize_block(table)]})
            for table in _coalesce_batches(batches, target_bytes)
        )

    return checkpoint(df.mapInArrow(pack, f"{column_name} binary"))
