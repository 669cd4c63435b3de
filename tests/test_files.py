"""Integration tests for jobs that read text files from disk. All news, filings and malformed lines are synthetic."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.odd_tables import ARCHIVE_URL
from tests.support import assert_same_rows, collect_rows, write_rows
from tickerloom.jobs.filings import ingest_filings
from tickerloom.jobs.lines import land_lines
from tickerloom.jobs.news import ingest_news
from tickerloom.jobs.news_index import index_news
from tickerloom.jobs.page_index import index_folder, index_pages_stream
from tickerloom.jobs.revisions import find_revisions
from tickerloom.operators.windows import REVISION_WINDOWS, TimeWindowSpec
from tickerloom.plans.feeds import recorded_web
from tickerloom.sources.files import jsonl_from_blobs, jsonl_from_paths, scan_folder
from tickerloom.streaming.runner import StreamOptions

TEXT_OPTIONS = StreamOptions(line_format="text")


def _write_lines(path: Path, lines: list[str], mtime: int = 1) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\n".join(lines).encode())
    os.utime(path, (mtime, mtime))


def _read_archived_records(output_dir: Path) -> list:
    paths = output_dir.glob("archive/batch=*/part-*")
    return [
        json.loads(line) for path in paths for line in path.read_bytes().splitlines()
    ]


def test_jsonl_path_and_blob_readers_match_across_file_splits(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "300"})
    _write_lines(
        tmp_path / "a b+c.jsonl",
        [f'{{"n": {n}}}\r' if n % 7 else "" for n in range(200)] + ["{cut\rhere"],
    )
    from_paths = collect_rows(jsonl_from_paths(spark, str(tmp_path)))
    assert_same_rows(
        from_paths,
        collect_rows(jsonl_from_blobs(scan_folder(spark, str(tmp_path)))),
        ignore=["file_path"],
    )
    assert {row["file_path"].rpartition("/")[2] for row in from_paths} == {
        "a b+c.jsonl"
    }


def test_no_lines_are_lost_when_parallelism_changes(spark, settings, tmp_path):
    for file_no in range(16):
        _write_lines(
            tmp_path / f"{file_no}.jsonl", [f"[{file_no}, {n}]" for n in range(1, 501)]
        )
    settings({"spark.sql.leafNodeDefaultParallelism": "4"})
    lines_df = jsonl_from_paths(spark, str(tmp_path))
    settings({"spark.sql.leafNodeDefaultParallelism": "8"})
    actual = sorted((*json.loads(row.line), row.line_no) for row in lines_df.collect())
    assert actual == [(file_no, n, n) for file_no in range(16) for n in range(1, 501)]


def test_chunk_ids_of_text_input_do_not_depend_on_batch_sizes(
    spark, handmade, tmp_path
):
    for name in "ab":
        _write_lines(
            tmp_path / "in" / name,
            [json.dumps({"url": "https://Wire.example/2", "author": name})] * 2,
            ord(name),
        )
    kwargs = {
        "web": recorded_web(spark, handmade.folder),
        "meta_fields": ["author"],
        "chunk_size": 2,
    }
    single_batch_df, multi_batch_df = (
        index_pages_stream(
            spark,
            f"{tmp_path}/in",
            f"{tmp_path}/{n}",
            options=StreamOptions(None, n, "text"),
            **kwargs,
        )
        for n in (2, 1)
    )
    assert_same_rows(
        chunks := collect_rows(single_batch_df, ["meta"]),
        collect_rows(multi_batch_df, ["meta"]),
        ignore=["line_id"],
    )
    assert len({chunk["id"] for chunk in chunks}) == len(chunks) == 4 * 3
    assert {tuple(chunk["meta"].values()) for chunk in chunks} == {
        ("a", "offline"),
        ("b", "offline"),
    }


def test_new_files_are_ingested_exactly_once_in_order_regardless_of_age(
    spark, tmp_path
):
    def run_job(run_no: int) -> list[tuple]:
        options = StreamOptions(max_files=2)
        landed_df = land_lines(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", run_no=run_no, options=options
        )
        return [
            (row.raw_line, row.run_no) for row in landed_df.orderBy("line_id").collect()
        ]

    for mtime_offset, (name, lines) in enumerate(
        {"z": ["1", "", "1"], "day/y": ["{2"], "x": ["3"]}.items(), 1
    ):
        _write_lines(tmp_path / "in" / name, lines, 10**9 + mtime_offset)
    first_run_rows = [(line, 1) for line in ("1", "", "1", "{2", "3")]
    assert run_job(1) == first_run_rows
    _write_lines(tmp_path / "in" / "a", ["4"], 9)
    assert run_job(2) == run_job(3) == [*first_run_rows, ("4", 2)]


def test_archives_are_plain_json_lines(spark, handmade, tmp_path):
    articles_df = ingest_news(
        spark,
        handmade.path("news_frames"),
        f"{tmp_path}/news",
        tickers=["BOLT", "NONE"],
    )
    archived = _read_archived_records(tmp_path / "news")
    assert_same_rows(
        archived, [row["line"] for row in collect_rows(articles_df, ["line"])]
    )
    assert all("BOLT" in article["symbols"] for article in archived)

    input_paths = [handmade.path("filing_polls"), handmade.path("company_tickers")]
    web = recorded_web(spark, handmade.folder)
    filings_df = ingest_filings(
        spark, *input_paths, f"{tmp_path}/filings", web=web, archive_url=ARCHIVE_URL
    )
    archived = [
        filing | {"ticker": ticker}
        for ticker, filing in _read_archived_records(tmp_path / "filings")
    ]
    assert_same_rows(archived, collect_rows(filings_df))

    def get_distinct_values(table: str, column: str) -> set:
        return {
            row[column] for row in spark.read.parquet(f"{tmp_path}/{table}").collect()
        }

    assert get_distinct_values("news/rejects", "reject_reason") == {
        "bad_frame",
        "no_article",
    }
    assert get_distinct_values("filings/rejects", "reject_reason") == {
        "bad_xml",
        "incomplete_entry",
    }
    assert get_distinct_values("filings/outcomes", "outcome") >= {
        "no_cik",
        "fetch_failed",
        "no_symbol",
    }
    assert get_distinct_values("filings/fetched", "url") == {
        f"{ARCHIVE_URL}{n}/{n}/{n}.txt" for n in range(9)
    }


def test_duplicate_json_keys_do_not_drop_articles_in_new_session(spark, tmp_path):
    frame = {"frame_id": 1, "raw_frame": '[{"id":1,"headline":"ok"},{"T":"n","T":"m"}]'}
    frames_path = write_rows(tmp_path / "frames", "news_frames", [frame])
    new_session = spark.newSession()
    assert new_session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    assert [
        row.headline
        for row in ingest_news(new_session, frames_path, f"{tmp_path}/out").collect()
    ] == ["ok"]


def test_index_news_deletes_stale_chunks_of_shortened_or_emptied_articles(
    spark, tmp_path
):
    def index_batch(name: str, bodies: dict[int, str]) -> list[tuple]:
        events = [
            {"id": key, "url": "u", "author": "A &amp; B", "content": body}
            for key, body in bodies.items()
        ]
        _write_lines(tmp_path / "in" / name, [*map(json.dumps, events), "{cut"])
        rows = collect_rows(
            index_news(
                spark, f"{tmp_path}/in", f"{tmp_path}/out", options=TEXT_OPTIONS
            ),
            ["meta"],
        )
        assert {row["meta"]["author"] for row in rows} == {"A & B"}
        return sorted((row["article_id"], row["chunk_index"]) for row in rows)

    assert index_batch("first", {1: "<p>x</p>" * 6, 2: "y", 3: "z"}) == [
        ("1", 0),
        ("1", 1),
        ("2", 0),
        ("3", 0),
    ]
    assert index_batch("second", {1: "x", 2: "<p></p>"}) == [("1", 0), ("3", 0)]
    rejects = spark.read.parquet(f"{tmp_path}/out/rejects").collect()
    assert [(row.reject_reason, row.payload) for row in rejects] == [
        ("bad_json", "{cut")
    ] * 2


def test_revision_detection_depends_on_window_length_and_alignment(spark, tmp_path):
    update_times = {
        1: ("13:56:06", "13:56:32"),
        2: ("14:44:22", "14:44:35"),
        3: ("15:18:50", "15:19:06"),
    }
    update_times[4] = ("12:09:22", "12:09:22")
    timestamps = [
        (key, f"2024-05-29T{time}Z")
        for key, times in update_times.items()
        for time in times
    ]
    events = [
        {"id": key, "url": "u", "created_at": ts, "updated_at": ts}
        for key, ts in timestamps
    ]
    _write_lines(tmp_path / "news", [json.dumps(event) for event in events])

    def get_window_starts(windows: TimeWindowSpec) -> dict[str, str]:
        output_dir = f"{tmp_path}/{windows.seconds}"
        revisions_df = find_revisions(
            spark, f"{tmp_path}/news", output_dir, windows=windows, options=TEXT_OPTIONS
        )
        return {
            row["id"]: f"{row['window_start']:%H:%M:%S}"
            for row in collect_rows(revisions_df)
        }

    assert get_window_starts(REVISION_WINDOWS) == {
        "2": "14:44:17",
        "3": "15:18:48",
        "4": "12:09:07",
    }
    minute_windows = TimeWindowSpec(60, 60, REVISION_WINDOWS.align_to)
    assert get_window_starts(minute_windows) == {
        "1": "13:56:00",
        "2": "14:44:00",
        "4": "12:09:00",
    }


def test_reindexing_folder_overwrites_chunks_of_changed_files(spark, tmp_path):
    def run_job() -> list[tuple]:
        store_df = index_folder(spark, f"{tmp_path}/notes", f"{tmp_path}/out")
        return sorted(
            (row.file_path, row.content)
            for row in store_df.select("file_path", "content").collect()
        )

    nested = "a b/old.md/x.md"
    unchanged = [
        (name, "kept") for name in (".b.md", "_drafts/c %.md", "_index.md", "_x=1.md")
    ]
    for name, body in [
        (nested, "1 2 3 4 5 6"),
        ("w.md", "also"),
        ("z.MD", "no"),
        ("_old.md/no", "no"),
        *unchanged,
    ]:
        _write_lines(tmp_path / "notes" / name, [body])
    assert run_job() == [
        *unchanged,
        (nested, "1 2 3 4 5 "),
        (nested, "6"),
        ("w.md", "also"),
    ]
    _write_lines(tmp_path / "notes" / nested, ["short"])
    _write_lines(tmp_path / "notes" / "w.md", [])
    assert run_job() == [*unchanged, (nested, "short")]


def test_missing_input_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no-such-folder"):
        land_lines(spark, f"{tmp_path}/no-such-folder", f"{tmp_path}/out")


def test_job_with_trigger_interval_keeps_ingesting_new_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    options = StreamOptions(interval="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            land_lines, spark, f"{tmp_path}/in", f"{tmp_path}/out", options=options
        )
        try:
            for batch_id in range(2):
                _write_lines(tmp_path / "next", [f"line {batch_id}"])
                (tmp_path / "next").rename(tmp_path / "in" / f"file-{batch_id}")
                deadline = time.monotonic() + 120
                while not (tmp_path / f"out/checkpoint/commits/{batch_id}").exists():
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert [row.raw_line for row in future.result().orderBy("line_id").collect()] == [
        "line 0",
        "line 1",
    ]
