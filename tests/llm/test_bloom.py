"""Tests that the Bloom filter has no false negatives and a low false positive rate."""

import numpy as np
import pyarrow as pa
import pytest

from tickerloom.llm import side_files
from tickerloom.llm.bloom import build_bloom_filter, marked_cells, probe_bloom_filter
from tickerloom.llm.words import mix64


@pytest.mark.parametrize(
    "bits_per_hash, mounted", [(8, "file:"), (8192, "file:"), (8192, "nothing:")]
)
def test_no_false_negatives_across_filter_sizes_and_access_modes(
    spark, monkeypatch, bits_per_hash, mounted
):
    monkeypatch.setattr(side_files, "_MOUNTED", mounted)
    members, non_members = (
        mix64(np.arange(20_000, dtype=np.uint64)).view(np.int64).reshape(2, -1)
    )
    bloom = build_bloom_filter(
        spark.createDataFrame(pa.table({"key": members})), bits_per_hash
    )

    def count_matches(hashes: np.ndarray) -> int:
        df = spark.createDataFrame(pa.table({"key": hashes}))
        return df.mapInArrow(
            lambda batches: map(filter_batch, batches), df.schema
        ).count()

    def filter_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.take(
            probe_bloom_filter(marked_cells(bloom), batch["key"].to_numpy())
        )

    assert (
        count_matches(members) == len(members)
        and count_matches(non_members) < len(non_members) / 10
    )
