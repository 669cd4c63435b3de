"""Tests that bucket packing round-trips losslessly and stores small integers compactly."""

import numpy as np

from tickerloom.llm.buckets import pack_buckets, unpack_buckets


def test_packing_round_trips_at_integer_width_boundaries():
    boundary_values = [
        limit + offset
        for bits in (7, 15, 31)
        for limit in (2**bits, -(2**bits))
        for offset in (-1, 0)
    ]
    entries = np.array(
        [[0, value, 1] for value in [*boundary_values, 2**63 - 1, -(2**63)]]
    )
    rows = pack_buckets(entries, np.array([3, 0, 3]))
    assert rows["bucket"].to_pylist() == [0, 3]
    unpacked = [
        bucket.tolist() for bucket in unpack_buckets(rows["packed"], len(entries))
    ]
    assert unpacked == [entries[:, [1]].tolist(), entries[:, [0, 2]].tolist()]
    assert len(pack_buckets(entries[:, :0], np.empty(0, np.int64))) == 0


def test_small_counts_add_one_byte_per_key():
    entries = np.stack([np.arange(1000) << 50, np.ones(1000, np.int64)])
    (packed,) = pack_buckets(entries, np.zeros(1000, np.int64))["packed"].to_pylist()
    assert len(packed) < 9100
