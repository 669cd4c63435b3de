"""Pack entries of a few 64-bit integers by bucket, since shuffling one row per entry costs more than processing it.

Entries are stored in a matrix with one column per entry and one row per field.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tickerloom.llm.words import lengths_to_offsets

PACKED_SCHEMA = "bucket int, packed binary"

_GATHER_CHUNK_SIZE = 1 << 20


def concat_in_chunks(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate arrays into chunks of about a million elements, without splitting any input array."""
    buffer, buffered_size = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_size += array.size
        if buffered_size >= _GATHER_CHUNK_SIZE:
            yield np.concatenate(buffer, axis=-1)
            buffer, buffered_size = [], 0
    if buffer:
        yield np.concatenate(buffer, axis=-1)


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast to the smallest signed integer type (1, 2, 4 or 8 bytes) that fits all values."""
    n_bits = int(max(values.max(initial=0), ~values.min(initial=0))).bit_length()
    return values.astype(f"i{1 << (n_bits // 8).bit_length()}", copy=False)


def _decode_entries(payload: bytes, n_fields: int) -> np.ndarray:
    widths, offset = payload[:n_fields], n_fields
    n_entries = (len(payload) - n_fields) // sum(widths)
    entries = np.empty((n_fields, n_entries), np.int64)
    for field, width in enumerate(widths):
        entries[field] = np.frombuffer(payload, f"i{width}", n_entries, offset)
        offset += width * n_entries
    return entries


def pack_buckets(entries: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize entries into one row per non-empty bucket: a header of field byte widths followed by the values.

    Values use a columnar layout so that they compress well.
    """
    sizes = np.bincount(bucket_ids)
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(len(sizes))), kind="stable")
    non_empty = np.flatnonzero(sizes)
    offsets = lengths_to_offsets(sizes)
    fields = [_downcast(values).take(order) for values in entries]
    widths = bytes(values.itemsize for values in fields)
    spans = map(slice, offsets[non_empty], offsets[non_empty + 1])
    payloads = [
        b"".join([widths, *(values[span].tobytes() for values in fields)])
        for span in spans
    ]
    return pa.record_batch(
        {
            "bucket": pa.array(non_empty, pa.int32()),
            "packed": pa.array(payloads, pa.binary()),
        }
    )


def unpack_buckets(payloads: pa.Array, n_fields: int) -> Iterator[np.ndarray]:
    """Deserialize each packed payload into a matrix of entries."""
    return (_decode_entries(payload.as_py(), n_fields) for payload in payloads)
