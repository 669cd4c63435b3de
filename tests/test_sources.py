"""Tailed files and recorded feeds are each read from their own offset. All input lines are synthetic."""

import random
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import START_TIME
from tests.support import crash_after_first_commit, grouped, collect_rows, write_rows
from tickerloom.jobs import lines, polling
from tickerloom.sources import tail
from tickerloom.sources.files import list_files


def _append(path: Path, data: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("ab") as file:
        file.write(data)


def test_cut_takes_max_complete_lines_within_limits_and_at_least_one(monkeypatch):
    monkeypatch.setattr(tail, "_BYTES_PER_PROBE", 7)
    rng = random.Random(1)
    for _ in range(500):
        full_lines = [
            b"x" * rng.choice([0, 1, 5, 40]) + b"\n" for _ in range(rng.randrange(8))
        ]
        data, offsets = b"".join(full_lines) + b"y" * rng.randrange(30), [
            0,
            *accumulate(map(len, full_lines)),
        ]
        start, max_bytes, max_lines = (
            rng.choice(offsets),
            rng.randint(1, 60),
            rng.choice([None, 1, 3]),
        )
        candidate_ends = [end for end in offsets if end > start][:max_lines]
        expected = max(
            [
                start,
                *candidate_ends[:1],
                *(end for end in candidate_ends if end - start <= max_bytes),
            ]
        )
        assert (
            tail.cut(pa.BufferReader(data), start, len(data), max_bytes, max_lines)
            == expected
        )


def test_tail_reader_partitions_large_ranges_and_raises_on_truncation(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(tail, "_BYTES_PER_TASK", 20)
    expected = [b"%d" % 7**n for n in range(30)]
    _append(tmp_path / "a", b"\n".join([*expected, b"half"]))
    reader = tail._TailReader({"news": f"file:{tmp_path}"}, {}, 1000, None)
    partitions = reader.partitions({}, reader.latestOffset())
    assert len(partitions) > 15
    assert [
        line
        for part in partitions
        for batch in reader.read(part)
        for line in batch["line"].to_pylist()
    ] == expected
    (tmp_path / "a").write_bytes(b"new\n")
    with pytest.raises(OSError, match="may only grow"):
        reader.latestOffset()


def test_appended_lines_are_ingested_exactly_once_across_restarts_and_crash(
    spark, tmp_path, monkeypatch
):
    def run_tail(run_no: int) -> list[dict]:
        dirs = [f"{tmp_path}/{name}" for name in ("news", "filings", "out")]
        limits = {"lines_per_file": 2}
        ingested_df = lines.tail_archives(
            spark, *dirs, bytes_per_file=8, run_no=run_no, **limits
        )
        return collect_rows(ingested_df.orderBy("feed", "file_name", "byte_offset"))

    _append(tmp_path / "news" / "a", b"1\n\n1\nlonger than a batch\ncaf\xc3")
    _append(tmp_path / "filings" / "day 1" / "b", b"no line feed yet")
    _append(tmp_path / "filings" / "_unfinished", b"hidden\n")
    first_run = run_tail(1)
    assert [
        [row["line"] for row in batch_rows]
        for batch_rows in grouped(first_run, "batch_no").values()
    ] == [
        ["1", ""],
        ["1"],
        ["longer than a batch"],
    ]
    _append(tmp_path / "news" / "a", b"\xa9\n2\n3\n")
    _append(tmp_path / "filings" / "day 1" / "b", b"\n")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        crash_after_first_commit(patch)
        run_tail(2)
    new_rows = [
        (row["file_name"], row["byte_offset"], row["line"])
        for row in run_tail(2)
        if row not in first_run
    ]
    assert new_rows == [
        ("day 1/b", 0, "no line feed yet"),
        ("a", 25, "café"),
        ("a", 31, "2"),
        ("a", 33, "3"),
    ]


def test_lagging_feed_has_no_lost_or_duplicate_polls(spark, tmp_path):
    def ingest_polls(file_name: str, *polls: tuple) -> list[tuple]:
        rows = [
            {
                "feed_url": feed,
                "poll_id": n,
                "polled_at": START_TIME,
                "status": 200,
                "body": "",
            }
            for feed, n in polls
        ]
        write_rows(tmp_path / "polls" / file_name, "filing_polls", rows)
        feeds = polling.RecordedFeeds(f"{tmp_path}/polls")
        ingested_df = polling.poll_feeds(spark, feeds, f"{tmp_path}/out", interval=None)
        return sorted((row.feed_url, row.poll_id) for row in ingested_df.collect())

    assert ingest_polls("1", ("a", 1), ("a", 8), ("b", -2)) == [
        ("a", 1),
        ("a", 8),
        ("b", -2),
    ]
    assert ingest_polls("2", ("a", 8), ("b", 3), ("c", 0)) == [
        ("a", 1),
        ("a", 8),
        ("b", -2),
        ("b", 3),
        ("c", 0),
    ]


def test_list_files_includes_hidden_files_and_handles_empty_directories(
    spark, tmp_path
):
    paths = ["a", ".b", "x/_y/c d%20", *(f"many/{n}/file" for n in range(20))]
    for path in paths:
        _append(tmp_path / path, path.encode())
    (tmp_path / "x" / "empty").mkdir()
    file_sizes = {
        row.file_path: row.n_bytes for row in list_files(spark, str(tmp_path)).collect()
    }
    assert file_sizes == {path: len(path) for path in paths}
    assert list_files(spark, f"{tmp_path}/x/empty").isEmpty()
