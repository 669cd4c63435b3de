"""Tests that the CLI forwards its arguments to jobs."""

import pytest

from tests.odd_tables import ARCHIVE_URL
from tickerloom import cli
from tickerloom.plans.revisions_sql import WINDOWS_CLOSED_BY_TIMEOUT
from tickerloom.sources.topics import KafkaBroker
from tickerloom.streaming.inspection import read_progress


def _run_cli(spark, *argv: str) -> None:
    cli.run(spark, cli.build_parser().parse_args(argv))


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_ingested_filings_are_indexed_and_uploaded_from_archive(
    spark, handmade, tmp_path
):
    web_args = ["--recorded-web", handmade.path("web_responses")]
    input_paths = [handmade.path("filing_polls"), handmade.path("company_tickers")]
    embedder_args = ["--embedder", "tickerloom.models.embedding:OFFLINE_EMBEDDER"]
    _run_cli(
        spark,
        "ingest-filings",
        *input_paths,
        f"{tmp_path}/a",
        "--archive-url",
        ARCHIVE_URL,
        *web_args,
    )
    _run_cli(
        spark,
        "index-filings",
        f"{tmp_path}/a/archive",
        f"{tmp_path}/b",
        "--line-format",
        "text",
        *embedder_args,
        *web_args,
    )
    _run_cli(spark, "compact-table", f"{tmp_path}/b/index")
    _run_cli(spark, "upload-index", f"{tmp_path}/b/index", f"{tmp_path}/c")
    assert {
        row.status for row in spark.read.parquet(f"{tmp_path}/c/statuses").collect()
    } == {"success"}


def test_query_command_writes_output(spark, handmade, tmp_path):
    _run_cli(
        spark,
        "query",
        "revisions.revision_window_sweep",
        handmade.folder,
        "--output",
        f"{tmp_path}/sweep",
    )
    assert sorted(
        row.window_seconds for row in spark.read.parquet(f"{tmp_path}/sweep").collect()
    ) == [19, 20, 60]


def test_kafka_url_selects_kafka_broker():
    args = cli.build_parser().parse_args(
        ["consume-topics", "out", "--broker", "kafka://queue.example:9092"]
    )
    assert args.broker == KafkaBroker("queue.example:9092")


def test_flags_and_inspected_steps_are_forwarded_to_job(spark, handmade, tmp_path):
    replay_args = [
        "--arrival-time",
        "received_at",
        "--input-ends",
        "--inspect",
        "windows",
        "late",
    ]
    _run_cli(
        spark,
        "close-quiet-windows",
        handmade.path("news_versions"),
        str(tmp_path),
        *replay_args,
    )
    steps_by_batch = [
        row.steps for row in read_progress(spark, str(tmp_path)).collect()
    ]
    assert all(steps.keys() == {"windows", "late"} for steps in steps_by_batch)
    assert sum(steps["windows"].n_rows for steps in steps_by_batch) == len(
        handmade.sql(WINDOWS_CLOSED_BY_TIMEOUT)
    )
