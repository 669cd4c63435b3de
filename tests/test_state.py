"""Tests for user-defined stateful processing backed by Spark's state store, including timers on idle keys."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from copy import deepcopy
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.odd_tables import ARCHIVE_URL, START_TIME
from tests.support import Tables, assert_same_rows, collect_rows, write_rows
from tickerloom.jobs import attention, filings, quiet_windows, revisions
from tickerloom.jobs.news import stream_news
from tickerloom.operators.windows import TimeWindowSpec
from tickerloom.plans import revisions as plans
from tickerloom.plans import revisions_sql
from tickerloom.plans.feeds import recorded_web
from tickerloom.sources.store import read_output
from tickerloom.streaming import state
from tickerloom.streaming.quiet_windows import RunningClock
from tickerloom.streaming.runner import DRAIN, StreamOptions, run_step
from tickerloom.streaming.state import StatefulStep


def _read_checkpoint_state(spark, output_dir) -> dict:
    rows = spark.read.format("statestore").load(f"{output_dir}/checkpoint").collect()
    return {row.key.key: row.value.groupState for row in rows}


def test_attention_equals_decayed_sum_of_preceding_rows(spark, tables):
    actual = {
        row["seq"]: row
        for row in collect_rows(plans.ticker_attention(spark, tables.folder))
    }
    expected = tables.sql(revisions_sql.TICKER_ATTENTION)
    assert len(actual) == len(expected) > 0 and all(
        actual[row["seq"]] == pytest.approx(row) for row in expected
    )


@pytest.mark.parametrize(
    "changes", [{"block": 40}, {"combine": None}], ids=["in small blocks", "key by key"]
)
def test_hot_key_scores_match_with_and_without_block_splitting(
    spark, handmade, tmp_path, changes
):
    news_df = stream_news(spark, handmade.path("news_versions"), DRAIN, "*")
    keyed_df = news_df.selectExpr(
        "seq", "received_at", "nullif(get(symbols, 0), '') AS symbol"
    )
    step = replace(attention.ExponentialDecayScore(3600).step(), **changes)
    actual = {
        row["seq"]: row
        for row in collect_rows(
            run_step(keyed_df, "symbol", ["seq"], step, str(tmp_path))
        )
    }
    assert all(
        actual.pop(row["seq"]) == pytest.approx(row)
        for row in handmade.sql(revisions_sql.TICKER_ATTENTION)
    )
    assert {(row["symbol"], row["n_seen"]) for row in actual.values()} == {(None, 1)}


def test_block_width_adapts_to_sequence_number_gaps(spark):
    seq_df = spark.range(100_000).selectExpr(
        "if(id < 50000, id * 1000, id * 7000000) AS seq"
    )
    width = state.block_width(seq_df, "seq", rows_per_block=2000)
    assert (
        1500
        < seq_df.groupBy(F.expr(f"seq DIV {width}"))
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 2000
    )
    assert state.block_width(seq_df.limit(0), "seq") == state.ROWS_PER_BLOCK


def test_stateful_step_supports_custom_key_schemas_and_state_removal(spark, tmp_path):
    def pair_rows(key_state: dict | None, row: dict) -> tuple:
        if key_state is None:
            return {"first": {"id": row["id"], "at": row["received_at"]}}, []
        seconds = (row["received_at"] - key_state["first"]["at"]).total_seconds()
        return None, [
            {
                "url": row["url"],
                "ids": [key_state["first"]["id"], row["id"]],
                "seconds": seconds,
            }
        ]

    def run_batch(file_name: str, *rows: tuple) -> list[tuple]:
        news = [
            {
                "seq": n,
                "url": url,
                "id": key,
                "received_at": START_TIME + timedelta(seconds=n),
            }
            for n, url, key in rows
        ]
        write_rows(tmp_path / "news" / file_name, "news_versions", reversed(news))
        step = StatefulStep(
            pair_rows,
            "first struct<id: bigint, at: timestamp>",
            "url string, ids array<bigint>, seconds double",
        )
        stream_df = stream_news(spark, f"{tmp_path}/news", DRAIN, "*")
        return sorted(
            map(
                tuple,
                run_step(stream_df, "url", ["seq"], step, f"{tmp_path}/out").collect(),
            )
        )

    large_id = 2**62 + 1
    assert run_batch(
        "1", (1, "a", large_id), (2, "b", large_id), (3, "a", None), (4, None, 4)
    ) == [("a", [large_id, None], 2.0)]
    assert _read_checkpoint_state(spark, tmp_path / "out").keys() == {"b"}
    assert run_batch("2", (5, None, 5), (9, "b", 9))[1:] == [("b", [large_id, 9], 7.0)]
    assert _read_checkpoint_state(spark, tmp_path / "out") == {}


@pytest.mark.parametrize(
    "keep, of_hot_key",
    [("first", [1]), ("last", [9997]), ("all", list(range(1, 9998)))],
)
def test_hot_key_rows_are_serialized_into_one_value_per_task(keep, of_hot_key):
    rows = pa.StructArray.from_arrays([pa.array(range(9999, -1, -1))], ["seq"])
    batch = pa.record_batch({"key": [None, None, *["hot"] * 9997, "cold"], "row": rows})
    (serialized,) = state._serialize_rows_by_key(["seq"], keep, [batch])
    seqs_by_key = {
        row["key"]: [seq for (seq,) in state._deserialize_rows(row["run"])]
        for row in serialized.to_pylist()
    }
    assert seqs_by_key == {None: [9998, 9999], "hot": of_hot_key, "cold": [0]}


def test_state_store_holds_seen_filings_and_article_timestamps_but_not_rejects(
    spark, handmade, tmp_path
):
    inputs = map(handmade.path, ["filing_polls", "company_tickers"])
    web = recorded_web(spark, handmade.folder)
    filings.ingest_filings(
        spark, *inputs, f"{tmp_path}/filings", web=web, archive_url=ARCHIVE_URL
    )
    emitted_ids = {
        row.id for row in read_output(spark, f"{tmp_path}/filings/outcomes").collect()
    }
    assert {
        key: tuple(value)
        for key, value in _read_checkpoint_state(spark, tmp_path / "filings").items()
    } == {key: (True,) for key in emitted_ids}
    revisions.set_aside_late_versions(
        spark, handmade.path("news_versions"), f"{tmp_path}/late"
    )
    timestamps = {
        key: value.updated_at.timestamp()
        for key, value in _read_checkpoint_state(spark, tmp_path / "late").items()
    }
    latest_rows = handmade.sql(revisions_sql.LATEST_ARTICLES)
    assert timestamps == {
        row["id"]: row["updated_at"].replace(tzinfo=timezone.utc).timestamp()
        for row in latest_rows
    }


def _make_version(
    seq: int, article_id: int | None, updated_secs: int, received_secs: float
) -> dict:
    origin = datetime(2024, 5, 29, 1, tzinfo=timezone.utc)
    ts = f"{origin + timedelta(seconds=updated_secs):%Y-%m-%dT%H:%M:%SZ}"
    return dict(
        seq=seq,
        id=article_id,
        created_at=ts,
        updated_at=ts,
        received_at=origin + timedelta(seconds=received_secs),
    )


@pytest.mark.parametrize("slide", [10, 4])
def test_combining_partial_states_matches_sequential_processing(slide):
    rng = random.Random(slide)
    clock = RunningClock(length=10, slide=slide, origin=3, wait=2)

    def apply_versions(state: dict | None, versions: list[dict]) -> dict:
        for version in versions:
            state = clock.advance(deepcopy(state), version)[0]
        return state

    def normalize_state(state: dict) -> dict:
        windows = {
            window["start"]: [version["seq"] for version in window["versions"]]
            for window in state["windows"]
        }
        return state | {"windows": windows}

    for _ in range(2000):
        times = [
            {"updated_at": n + rng.randint(-4, 4), "arrival": n + rng.randint(-2, 2)}
            for n in range(9)
        ]
        versions, split = [
            row | dict(id=1, seq=seq, headline="") for seq, row in enumerate(times)
        ], rng.randint(1, 8)
        combined = clock.combine(
            apply_versions(None, versions[:split]),
            apply_versions(None, versions[split:]),
        )
        assert normalize_state(combined) == normalize_state(
            apply_versions(None, versions)
        )


def test_small_blocks_close_the_same_windows(spark, handmade, monkeypatch):
    monkeypatch.setattr(quiet_windows, "block_width", lambda *_: 30)
    closed = collect_rows(plans.windows_closed_by_the_clock(spark, handmade.folder))
    assert_same_rows(closed, handmade.sql(revisions_sql.WINDOWS_CLOSED_BY_TIMEOUT))


def test_idle_window_closes_once_and_is_evicted_across_restarts(spark, tmp_path):
    def run_batch(*versions: dict, input_ends: bool = False) -> list[tuple]:
        write_rows(
            tmp_path / "news" / str(versions[0]["seq"]), "news_versions", versions
        )
        job_kwargs = {"arrival_time": "received_at", "input_ends": input_ends}
        closed = collect_rows(
            quiet_windows.close_quiet_windows(
                spark, f"{tmp_path}/news", f"{tmp_path}/out", **job_kwargs
            )
        )
        return sorted(
            (row["id"], row["seqs"], f"{row['closed_at']:%M:%S.%f}") for row in closed
        )

    def count_open_windows() -> dict[int, int]:
        return {
            key: len(value.windows)
            for key, value in _read_checkpoint_state(spark, tmp_path / "out").items()
        }

    assert (
        run_batch(
            _make_version(1, 1, 2, 2.25),
            _make_version(2, 1, 4, 4.5),
            _make_version(3, None, 4, 5),
        )
        == []
    )
    assert count_open_windows() == {1: 1}
    first_window = (1, [1, 2], "00:20.250000")
    assert run_batch(_make_version(4, 2, 21, 21)) == [first_window]
    assert count_open_windows() == {1: 0, 2: 1}
    assert run_batch(_make_version(5, 1, 18, 22), input_ends=True) == [
        first_window,
        (2, [4], "00:39.000000"),
    ]
    assert count_open_windows() == {1: 0, 2: 0}

    late_df, rejects_df, reports_df = (
        read_output(spark, f"{tmp_path}/out/{name}")
        for name in ("late", "rejects", "reports")
    )
    assert (
        [row.seq for row in late_df.collect()],
        [row.position for row in rejects_df.collect()],
    ) == ([5], [3])
    assert reports_df.agg(
        F.sum("n_read"), F.sum("n_late"), F.max_by("n_open", "batch_id")
    ).first() == (5, 1, 0)


@pytest.mark.parametrize("interval", [None, "300 milliseconds"])
def test_processing_time_timeout_closes_window_without_new_input(
    spark, tmp_path, interval
):
    news_path = write_rows(
        tmp_path / "news",
        "news_versions",
        [_make_version(1, 1, 0, 0), _make_version(2, 1, 0, 0)],
    )
    job_kwargs = {
        "windows": TimeWindowSpec(2, 2, START_TIME),
        "options": StreamOptions(interval),
    }
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            quiet_windows.close_quiet_windows,
            spark,
            news_path,
            f"{tmp_path}/out",
            **job_kwargs,
        )
        deadline = time.monotonic() + 120
        reports_dir = tmp_path / "out" / "reports"
        while not future.done() and time.monotonic() < deadline:
            if interval and any(
                ": 0" in path.read_text()
                for path in reports_dir.glob("batch=*/_metrics.json")
            ):
                break
            time.sleep(0.2)
        assert future.done() == (interval is None)
        for query in spark.streams.active:
            query.stop()
    (window,) = future.result().collect()
    last_arrival = (
        read_output(spark, str(reports_dir)).agg(F.max("last_arrival")).first()[0]
    )
    assert (window.seqs, window.closed_at - last_arrival) == (
        [1, 2],
        timedelta(seconds=3),
    )


def test_stateful_streams_handle_empty_tables(spark, tmp_path):
    data_dir = Tables.write(tmp_path, {}).folder
    for query in (
        plans.ticker_attention,
        plans.windows_closed_by_the_clock,
        plans.news_revisions,
    ):
        assert query(spark, data_dir).isEmpty()
