"""Command-line interface. Each job is a subcommand whose arguments are derived from the job's signature."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from tickerloom import schemas
from tickerloom.jobs import (
    answers,
    attention,
    cell_index,
    compressed_index,
    feed_index,
    filing_index,
    filings,
    lines,
    live_answers,
    maintenance,
    news,
    news_index,
    page_index,
    polling,
    quiet_windows,
    revisions,
    search_index,
    symbols,
    topics,
)
from tickerloom.session import build_session
from tickerloom.sources.budget import Budget, BudgetedWeb, StandInClock
from tickerloom.sources.tables import read_table
from tickerloom.sources.topics import Broker, FolderBroker, KafkaBroker
from tickerloom.sources.web import LiveWeb, RecordedWeb
from tickerloom.streaming.runner import StreamOptions


def query(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> None:
    """Run a predefined query, such as retrieval.knn_exact, and preview the result or write it to Parquet."""
    result_df = pkgutil.resolve_name(f"tickerloom.plans.{name}")(spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


COMMANDS = (
    polling.poll_live_feeds,
    lines.land_lines,
    lines.tail_archives,
    lines.split_rejects,
    lines.merge_sources,
    lines.fetch_linked,
    lines.fetch_within_budget,
    filings.parse_snapshots,
    filings.find_tickers,
    filings.ingest_filings,
    filings.drop_recent_repeats,
    news.ingest_news,
    news.deliver_subscriptions,
    news.announce_stories,
    news.keep_latest_articles,
    topics.publish_topics,
    topics.consume_topics,
    revisions.find_revisions,
    revisions.set_aside_late_versions,
    revisions.track_windows,
    revisions.close_windows,
    quiet_windows.close_quiet_windows,
    revisions.track_sessions,
    revisions.write_revision_history,
    news_index.index_news,
    news_index.embed_versions,
    news_index.index_windowed,
    page_index.index_pages_stream,
    page_index.index_pages_batch,
    page_index.index_folder,
    filing_index.index_filings,
    filing_index.index_parsed_filings,
    feed_index.index_all_feeds,
    search_index.validate_uploads,
    search_index.load_index,
    search_index.load_index_strictly,
    search_index.upload_index,
    search_index.sync_search_service,
    search_index.compact_index,
    search_index.expire_index,
    search_index.embed_anew,
    cell_index.build_cell_index,
    cell_index.grow_cell_index,
    compressed_index.compress_index,
    compressed_index.search_compressed,
    answers.embed_questions,
    answers.answer_chat,
    answers.answer_with_sources,
    answers.switch_model,
    answers.write_reports,
    answers.alert_standing_questions,
    live_answers.answer_live,
    attention.track_attention,
    symbols.track_symbol_activity,
    symbols.track_filing_coverage,
    symbols.suggest_symbols,
    maintenance.compact_table,
    maintenance.compact_output,
    query,
)

_ARGUMENT_TYPES = {str: str, str | None: str, int: int, int | None: int, float: float}


def _broker(address: str) -> Broker:
    scheme, _, servers = address.partition("://")
    return KafkaBroker(servers) if scheme == "kafka" else FolderBroker(address)


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(command).parameters.items()
        if name != "spark"
    ]


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    common_kwargs = (
        {"required": True} if default is parameter.empty else {"default": default}
    )
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name)
    elif parameter.name == "web":
        parser.add_argument(
            "--recorded-web",
            metavar="LOCATION",
            help="replay these responses instead of fetching",
        )
        parser.add_argument("--user-agent", default=LiveWeb.user_agent)
        parser.add_argument(
            "--requests-per-second",
            type=float,
            default=Budget.requests_per_second,
            help="per host",
        )
    elif parameter.name == "options":
        parser.add_argument(
            "--interval",
            help="keep running, with a batch this often, such as '10 seconds'",
        )
        parser.add_argument(
            "--max-files",
            type=int,
            default=default.max_files,
            help="the most files per batch",
        )
        parser.add_argument(
            "--line-format", choices=["parquet", "text"], default=default.line_format
        )
        parser.add_argument(
            "--max-bytes",
            type=int,
            default=default.max_bytes,
            help="the most bytes per batch",
        )
        parser.add_argument(
            "--inspect",
            nargs="+",
            default=(),
            metavar="STEP",
            help="count and sample steps, or '*'",
        )
        parser.set_defaults(on_progress=default.on_progress)
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.name == "broker":
        parser.add_argument(
            flag, type=_broker, help="kafka://host:port, or a folder", **common_kwargs
        )
    elif parameter.annotation == Sequence[str]:
        parser.add_argument(flag, nargs="+", **common_kwargs)
    elif parameter.annotation in _ARGUMENT_TYPES:
        parser.add_argument(
            flag, type=_ARGUMENT_TYPES[parameter.annotation], **common_kwargs
        )
    else:
        parser.add_argument(
            flag, type=pkgutil.resolve_name, metavar="MODULE:NAME", **common_kwargs
        )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with a subcommand for each entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="tickerloom", description="Ingest, index and search news and filings."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        description = inspect.getdoc(command).replace("``", "")
        name = command.__name__.replace("_", "-")
        summary = description.splitlines()[0]
        subparser = subcommands.add_parser(name, help=summary, description=description)
        subparser.set_defaults(command=command)
        for parameter in _get_command_parameters(command):
            _add_parameter(subparser, parameter)
    return parser


def _create_web_client(spark: SparkSession, args: argparse.Namespace) -> BudgetedWeb:
    rate_limit = Budget(args.requests_per_second)
    if not args.recorded_web:
        return BudgetedWeb(LiveWeb(args.user_agent), rate_limit)
    return BudgetedWeb(
        RecordedWeb(read_table(spark, args.recorded_web, schemas.RESPONSES_SCHEMA)),
        rate_limit,
        StandInClock,
    )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command."""
    values = dict(vars(args))
    if "recorded_web" in values:
        values["web"] = _create_web_client(spark, args)
    if "max_files" in values:
        values["options"] = StreamOptions(
            **{field.name: values[field.name] for field in fields(StreamOptions)}
        )
    args.command(
        spark,
        **{
            parameter.name: values[parameter.name]
            for parameter in _get_command_parameters(args.command)
        },
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, start a Spark session and run the command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tickerloom").setLevel(logging.INFO)
    run(build_session(), args)
