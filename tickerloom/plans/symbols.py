"""Queries for news and filings by ticker."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs import symbols as jobs
from tickerloom.operators import symbols
from tickerloom.session import work_folder
from tickerloom.sources.tables import load, get_table_locations


def symbol_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count versions, articles and filings per ticker and hour."""
    input_paths = get_table_locations(data_dir, "news_versions", "filing_lines")
    return jobs.track_symbol_activity(
        spark, *input_paths, work_folder(spark, "activity")
    )


def news_around_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the news for each filing's ticker in the hour before and after the filing."""
    input_paths = get_table_locations(data_dir, "filing_lines", "news_versions")
    return jobs.track_filing_coverage(
        spark, *input_paths, work_folder(spark, "coverage")
    )


def symbol_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of articles that mention each ticker."""
    return symbols.estimate_symbol_reach(load(spark, data_dir, "news_versions"))


def suggest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a ticker for each untagged or held-out article."""
    return jobs.suggest_symbols(
        spark,
        *get_table_locations(data_dir, "news_versions"),
        work_folder(spark, "tagging")
    )
