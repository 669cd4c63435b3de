"""Detect near duplicates with SimHash (Charikar, 2002), using covering LSH (Pagh, 2016) to avoid false negatives.

For a Hamming radius ``r`` there are ``2^(r+1) - 1`` bit masks, built so that any ``r`` bits are excluded by at least
one mask. Two fingerprints within the radius therefore match under some mask and share a bucket, where their distance is
verified. Identical fingerprints are hashed only once. An oversized bucket skips comparison and is bucketed again on the
bits outside its mask. This loses no pairs and terminates quickly, because few free bits allow few distinct fingerprints.

Texts are split on ASCII whitespace, with A to Z lower-cased, and are never truncated. Null texts and texts without
words have fingerprint zero, which is matched like any other. A tied vote leaves the bit unset. Each row is
fingerprinted from its own text, so duplicate rows get identical results. Empty input produces empty output. Other
columns are ignored.
"""

from collections.abc import Iterator
from functools import cache, partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.llm.steps import stored, sanitized_text
from tickerloom.operators.components import find_component_roots
from tickerloom.operators.skew import salted_join

BUCKET_ROWS = 128
SEED = 42

_BITS = 64
_CHUNK_SHINGLES = 1 << 15

_Batches = Iterator[pa.RecordBatch]


def _fingerprint(text: bytes, width: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(min(width, len(words))))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    votes = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while chunk := b"".join(islice(hashes, _CHUNK_SHINGLES)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, _BITS)
        votes += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return np.packbits(2 * votes > n_shingles).tobytes()


def fingerprint(text: Column, words: int = 5) -> Column:
    """Compute the 64-bit SimHash of a non-null text.

    A bit is set if it is set in the XXH64 of over half the shingles. A text shorter than ``words`` is a single shingle.
    """

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _fingerprint(value.as_py(), words)
            for value in texts.cast(pa.large_binary())
        )
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return fingerprint_udf(text)


def covering_masks(radius: int, fixed: int = 0) -> tuple[int, ...]:
    """Return signed 64-bit masks extending ``fixed``, such that any ``radius`` free bits are excluded by some mask.

    Each free bit is assigned a non-zero vector of ``radius + 1`` bits, and the mask for ``v`` selects the bits whose
    vector has an odd dot product with ``v``. For any ``radius`` vectors, some non-zero ``v`` is orthogonal to them all.
    """
    # Unit vectors come first so that every mask adds a bit whenever more than ``radius`` bits are free.
    vectors = sorted(range(1, 2 << radius), key=int.bit_count)
    free_bits = [bit for bit in range(_BITS) if not fixed >> bit & 1]
    bit_codes = [
        (1 << bit if bit < _BITS - 1 else -(1 << bit), vectors[i % len(vectors)])
        for i, bit in enumerate(free_bits)
    ]
    return tuple(
        fixed | sum(value for value, code in bit_codes if (code & v).bit_count() % 2)
        for v in vectors
    )


def _bucket_fingerprints(radius: int, batches: _Batches) -> _Batches:
    """Emit each fingerprint once per covering mask over the bits outside its current ``mask``."""
    get_masks = cache(partial(covering_masks, radius))
    for batch in filter(len, batches):
        current_masks, mask_indices = np.unique(
            batch["mask"].to_numpy(), return_inverse=True
        )
        masks = np.array([get_masks(mask) for mask in current_masks.tolist()])[
            mask_indices
        ]
        fingerprints = np.repeat(batch["fingerprint"].to_numpy(), masks.shape[1])
        yield pa.record_batch(
            {
                "fingerprint": fingerprints,
                "mask": masks.ravel(),
                "key": fingerprints & masks.ravel(),
            }
        )


def _find_close_pairs(radius: int, batches: _Batches) -> _Batches:
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        buckets = batch["members"].value_parent_indices().to_numpy()
        indices = np.arange(len(members))
        bucket_ends = np.searchsorted(buckets, buckets, "right")
        offset = 1
        while len(indices := indices[indices + offset < bucket_ends[indices]]):
            lower = members[indices]
            higher = members[indices + offset]
            within_radius = np.bitwise_count((lower ^ higher).view(np.uint64)) <= radius
            yield pa.record_batch(
                {"node": higher[within_radius], "lower": lower[within_radius]}
            )
            offset += 1


def fingerprint_links(
    fingerprints: DataFrame, radius: int = 2, max_bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return all ``fingerprint`` pairs within the radius as ``node`` and ``lower``. Input values must be distinct.

    ``max_bucket_rows`` limits the bucket size for pairwise comparison and does not affect the result.
    """
    bucket_keys = ["mask", "key"]
    is_oversized = F.col("count") > max(max_bucket_rows, 1 << radius)
    final_buckets = []
    pending = fingerprints.selectExpr("fingerprint", "0L AS mask")
    while pending is not None:
        entries = pending.mapInArrow(
            partial(_bucket_fingerprints, radius),
            "fingerprint long, mask long, key long",
        )
        sizes = stored(entries.groupBy(bucket_keys).count().filter("count > 1"))
        members = stored(salted_join(entries, sizes, bucket_keys))
        final_buckets.append(members.filter(~is_oversized))
        pending = (
            members.filter(is_oversized).select("fingerprint", "mask")
            if sizes.filter(is_oversized).count()
            else None
        )
    buckets = reduce(DataFrame.union, final_buckets).groupBy(bucket_keys)
    member_lists = buckets.agg(
        F.sort_array(F.collect_set("fingerprint")).alias("members")
    ).select("members")
    return member_lists.mapInArrow(
        partial(_find_close_pairs, radius), "node long, lower long"
    ).distinct()


def simhash_components(
    docs: DataFrame, words: int = 5, radius: int = 2, max_bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Rows with a null id still connect other rows. ``component_id`` is null if every id in the component is null.
    """
    hashed_docs = stored(
        docs.select(
            F.col("doc_id").cast("bigint"),
            fingerprint(sanitized_text(), words).alias("fingerprint"),
        )
    )
    fingerprints = stored(
        hashed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = find_component_roots(
        fingerprint_links(fingerprints, radius, max_bucket_rows)
    ).toDF("fingerprint", "root")
    with_roots = stored(
        fingerprints.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )
    component_ids = stored(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    component_lookup = stored(
        salted_join(with_roots, component_ids, ["root"]).select(
            "fingerprint", "component_id"
        )
    )
    return salted_join(hashed_docs, component_lookup, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )
