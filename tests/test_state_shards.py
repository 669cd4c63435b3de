"""Sharding keys into shared state store entries does not change results, even across restarts."""

from collections.abc import Callable

import pytest

from tests.odd_tables import ARCHIVE_URL
from tests.support import assert_same_rows, collect_rows, write_rows
from tickerloom.jobs import filings, news, quiet_windows, revisions
from tickerloom.plans import revisions_sql
from tickerloom.plans.feeds import recorded_web
from tickerloom.streaming.inspection import read_progress
from tickerloom.streaming.runner import STATE_SHARDS_CONF, resolve_state_shards


@pytest.fixture
def in_two_runs(spark, handmade, settings, tmp_path) -> Callable:
    """Provide a helper that runs a job on each half of a table with two state shards and returns the final result."""

    def run(table: str, job: Callable) -> list[dict]:
        rows = handmade.rows(table)
        for is_last, half in enumerate(
            [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
        ):
            settings({STATE_SHARDS_CONF: "50" if is_last else "2"})
            write_rows(tmp_path / "in" / str(is_last), table, half)
            result_df = job(f"{tmp_path}/in", f"{tmp_path}/out", bool(is_last))
        assert (
            max(
                batch.n_state_rows
                for batch in read_progress(spark, f"{tmp_path}/out").collect()
            )
            == 2
        )
        return collect_rows(result_df)

    return run


def test_backlog_enables_sharding_unless_checkpoint_started_unsharded(spark, tmp_path):
    (tmp_path / "in").write_text("x")
    assert resolve_state_shards(spark, f"{tmp_path}/in", f"{tmp_path}/small") == 0
    (tmp_path / "in").write_text("x" * 1_000_000)
    (tmp_path / "begun" / "checkpoint" / "offsets").mkdir(parents=True)
    shard_counts = [
        resolve_state_shards(spark, f"{tmp_path}/in", f"{tmp_path}/{name}")
        for name in ("small", "begun", "new")
    ]
    assert shard_counts == [0, 0, 1024]


def test_sharding_preserves_closed_windows(spark, handmade, in_two_runs):
    def job(source: str, output: str, is_last: bool):
        return quiet_windows.close_quiet_windows(
            spark, source, output, arrival_time="received_at", input_ends=is_last
        )

    assert_same_rows(
        in_two_runs("news_versions", job),
        handmade.sql(revisions_sql.WINDOWS_CLOSED_BY_TIMEOUT),
    )


def test_sharding_preserves_ingested_filings(spark, handmade, in_two_runs, tmp_path):
    def job(source: str, output: str, _: bool):
        tickers_path = handmade.path("company_tickers")
        web = recorded_web(spark, handmade.folder)
        return filings.ingest_filings(
            spark, source, tickers_path, output, web=web, archive_url=ARCHIVE_URL
        )

    unsharded_rows = collect_rows(
        job(handmade.path("filing_polls"), f"{tmp_path}/plain", True)
    )
    assert_same_rows(in_two_runs("filing_polls", job), unsharded_rows)


def test_sharding_preserves_first_seen_stories(spark, handmade, in_two_runs):
    stories = in_two_runs(
        "news_versions",
        lambda source, output, _: news.announce_stories(spark, source, output),
    )
    assert_same_rows(stories, handmade.sql(revisions_sql.FIRST_SEEN))


def test_sharding_preserves_late_version_detection(spark, handmade, in_two_runs):
    late = in_two_runs(
        "news_versions",
        lambda source, out, _: revisions.set_aside_late_versions(spark, source, out),
    )
    assert_same_rows(late, handmade.sql(revisions_sql.LATE_VERSIONS))
