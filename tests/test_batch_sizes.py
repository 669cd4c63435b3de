"""Tests that per-task memory usage stays bounded regardless of row width."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.support import collect_rows, get_shuffle_write_bytes, write_rows
from tickerloom import schemas
from tickerloom.jobs import search_index
from tickerloom.operators import feeds
from tickerloom.plans import filings
from tickerloom.streaming.runner import DRAIN, run_stream, stream_table

MAX_BATCH_BYTES = 9 << 20


@pytest.fixture
def plain(spark):
    """Return a fresh Spark session that no job has run in."""
    return spark.newSession()


def _get_max_batch_size(df: DataFrame) -> int:
    sizes_df = df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    return max(size for (size,) in sizes_df.collect())


def _write_large_polls(path) -> str:
    # The snapshots are synthetic.
    polls = [
        {
            "poll_id": n,
            "feed_url": "feed",
            "status": 200,
            "body": f"<feed>{n:500000}</feed>",
        }
        for n in range(120)
    ]
    return write_rows(path, "filing_polls", polls)


def test_stream_limits_arrow_batch_size_for_large_snapshots(plain, tmp_path):
    sizes = []
    polls_df = stream_table(
        plain, _write_large_polls(tmp_path / "polls"), schemas.POLLS_SCHEMA
    )
    run_stream(
        polls_df,
        lambda batch_df, _: sizes.append(_get_max_batch_size(batch_df)),
        f"{tmp_path}/out",
        DRAIN,
    )
    assert max(sizes) < MAX_BATCH_BYTES


def test_read_index_limits_arrow_batch_size_for_vectors(plain, tmp_path):
    uploads = [
        {"seq": n, "id": str(n), "vector": np.ones(schemas.DIMENSIONS, np.float32)}
        for n in range(2000)
    ]
    records_df = search_index.read_index(
        plain, write_rows(tmp_path / "uploads", "index_records", uploads), ["vector"]
    )
    assert _get_max_batch_size(records_df.coalesce(1)) < MAX_BATCH_BYTES


def test_parse_snapshots_does_not_materialize_all_entries_in_python():
    # The snapshots are synthetic.
    bodies = pa.array(
        [f"<feed>{'<entry><id>first</id><title>news</title></entry>' * 40}</feed>"]
        * 500
    )
    tracemalloc.start()
    entries = feeds._parse_snapshots(bodies)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        entries.value_lengths().to_pylist() == [40] * 500 and peak_bytes < bodies.nbytes
    )


def test_feed_gap_detection_parses_snapshots_in_small_batches(
    plain, tmp_path, monkeypatch
):
    def fake_parse_snapshots(bodies: pa.Array) -> pa.Array:
        entry = dict.fromkeys(
            ["id", "title", "link", "form_type"], "accession-number=1"
        )
        assert bodies.nbytes < MAX_BATCH_BYTES
        return pa.array([[entry]] * len(bodies))

    monkeypatch.setattr(feeds, "_parse_snapshots", fake_parse_snapshots)
    _write_large_polls(tmp_path / "filing_polls.parquet")
    assert filings.feed_gaps(plain, str(tmp_path)).count() == 120


def test_pending_uploads_for_hot_key_are_compressed_in_shuffle(spark, tmp_path):
    vectors = (
        np.random.default_rng(0)
        .normal(size=(60, schemas.DIMENSIONS))
        .astype(np.float32)
    )
    rows = [
        {"seq": n, "id": "busy", "content": "text", "vector": vector}
        for n, vector in enumerate(vectors)
    ]
    uploads_path = write_rows(tmp_path / "uploads", "index_records", rows)
    bytes_before = get_shuffle_write_bytes(spark)
    statuses = collect_rows(
        search_index.sync_search_service(spark, uploads_path, f"{tmp_path}/out")
    )
    assert sorted((row["held_seq"], row["status"]) for row in statuses) == [
        (n, "success") for n in range(60)
    ]
    assert get_shuffle_write_bytes(spark) - bytes_before < 1.6 * vectors.nbytes
