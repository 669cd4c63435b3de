"""Tests that per-host rate limits are enforced and hosts do not block each other. All sites are synthetic."""

import re
import time
from itertools import pairwise

from tests.support import assert_same_rows, grouped, pick_fields, collect_rows
from tickerloom.jobs import lines
from tickerloom.plans import feeds, feeds_sql
from tickerloom.sources.budget import (
    Budget,
    BudgetedWeb,
    StandInClock,
    SystemClock,
    run_rate_limited_attempts,
)
from tickerloom.sources.store import read_output
from tickerloom.sources.web import WITH_RETRIES, LiveWeb


def _assert_rate_limited(attempts: list[dict], requests_per_second: int) -> None:
    for group in grouped(attempts, "host").values():
        start_times = sorted(row["start_ms"] for row in group)
        assert all(
            later - earlier >= 1000
            for earlier, later in zip(start_times, start_times[requests_per_second:])
        )
    for group in grouped(attempts, "url").values():
        for failed, retry in pairwise(sorted(group, key=lambda row: row["attempt_no"])):
            assert retry["start_ms"] >= failed["start_ms"] + failed["duration_ms"]


def test_backlog_fetch_respects_rate_limit_and_sustains_throughput(spark, tables):
    attempts = collect_rows(feeds.rate_limited_fetches(spark, tables.folder))
    responses_by_url = grouped(tables.rows("web_responses"), "url")
    expected = [
        pick_fields(response, "url", "response_id")
        | {
            "attempt_no": attempt_no,
            "succeeded": response["response_id"] == outcome["response_id"],
        }
        | {"host": re.search("://([^/?#]*)", response["url"])[1].lower()}
        | {"duration_ms": min(max(response["elapsed_ms"], 0), 10_000)}
        for outcome in tables.sql(feeds_sql.FETCH_OUTCOMES)
        for attempt_no, response in enumerate(
            responses_by_url.get(outcome["url"], [])[: outcome["n_attempts"]], 1
        )
    ]
    assert_same_rows(attempts, expected, ignore=["start_ms"])
    _assert_rate_limited(attempts, 10)
    for host_attempts in grouped(attempts, "host").values():
        assert all(
            0 <= row["start_ms"] <= 200 * len(host_attempts) + 30_000
            for row in host_attempts
        )


def test_skewed_host_is_split_across_tasks_within_shared_rate_limit(spark):
    def fake_get(url, *_):
        return (503, None, None) if url.endswith("7") else (200, None, url.encode())

    urls_df = spark.range(3000).selectExpr(
        "concat('https://', if(id < 30, hex(id % 3), 'big'), '.example/', id) AS url"
    )
    fetcher = BudgetedWeb(
        LiveWeb(get=fake_get),
        Budget(requests_per_second=20, urls_per_lane=400),
        StandInClock,
    )
    attempts = collect_rows(
        fetcher.attempts(urls_df, WITH_RETRIES).selectExpr(
            "*", "spark_partition_id() AS task"
        )
    )
    _assert_rate_limited(attempts, 20)
    attempts_by_host = grouped(attempts, "host")
    assert (
        len(attempts) == 3600
        and len(grouped(attempts_by_host["big.example"], "task")) > 1
    )
    assert (
        max(row["start_ms"] for row in attempts_by_host.pop("big.example"))
        < 1.3 * 3600 * 1000 / 20
    )
    assert all(
        row["start_ms"] < 5000
        for host_attempts in attempts_by_host.values()
        for row in host_attempts
    )
    assert all(
        row["body"] == (row["url"].encode() if row["succeeded"] else None)
        for row in attempts
    )


def test_slow_host_does_not_block_other_hosts_with_system_clock():
    def fake_fetch(request: dict) -> dict:
        time.sleep(0.5 if request["host"] == "slow" else 0)
        return {"succeeded": True, "duration_ms": 0}

    base_request = {"lane": 0, "n_lanes": 1, "most_attempts": 1}
    requests = [
        base_request | {"url": str(n), "host": "slow" if n < 16 else "fast"}
        for n in range(46)
    ]
    attempts = list(
        run_rate_limited_attempts(
            requests, fake_fetch, SystemClock(), Budget(20, connections=2, threads=4)
        )
    )
    _assert_rate_limited(attempts, 20)
    last_start_ms = {
        host: max(row["start_ms"] for row in host_attempts)
        for host, host_attempts in grouped(attempts, "host").items()
    }
    assert len(attempts) == 46 and last_start_ms["fast"] < last_start_ms["slow"] - 500


def test_bodies_are_persisted_and_rerun_skips_fetched_urls(spark, handmade, tmp_path):
    recorded_fetcher = feeds.recorded_web(spark, handmade.folder)
    limited_fetcher = BudgetedWeb(recorded_fetcher, clock=StandInClock)
    input_paths = [*map(handmade.path, ["news_lines", "filing_lines"])]
    first_run_attempts, all_attempts = (
        collect_rows(
            lines.fetch_within_budget(
                spark, *input_paths, str(tmp_path), web=limited_fetcher
            )
        )
        for _ in range(2)
    )
    outcomes = collect_rows(
        lines.fetch_linked(
            spark, *input_paths, f"{tmp_path}/unpaced", web=recorded_fetcher
        )
    )
    fetched_bodies = {row["url"]: row["body"] for row in outcomes if row["fetched"]}
    assert {
        row.url: row.body for row in read_output(spark, f"{tmp_path}/bodies").collect()
    } == fetched_bodies
    assert (
        len(all_attempts) - len(first_run_attempts)
        == sum(row["url"] not in fetched_bodies for row in first_run_attempts)
        > 0
    )
    assert_same_rows(
        collect_rows(
            lines.fetch_linked(
                spark, *input_paths, f"{tmp_path}/paced", web=limited_fetcher
            )
        ),
        outcomes,
    )
