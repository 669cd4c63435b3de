"""Ticker resolution for filings, using the ticker directory, ownership forms or fund share classes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerloom.functions.filings import (
    NO_CIK,
    NO_TICKER,
    build_archive_url,
    issuer_symbol,
    share_class_symbols,
    text_address,
)
from tickerloom.functions.json import quoted
from tickerloom.functions.text import decode_utf8
from tickerloom.operators.events import field
from tickerloom.operators.feeds import FILING_FIELDS
from tickerloom.operators.skew import join_lookup, salted_join

# Ownership forms, whose text contains the issuer's ticker.
INSIDER_FORMS = ("3", "4", "5")


def get_first_tickers(directory: DataFrame) -> DataFrame:
    """Return the first ticker listed in the directory for each CIK."""
    valid_entries = directory.dropna(subset=["cik_str", "ticker"])
    return valid_entries.groupBy("cik_str").agg(
        F.min_by("ticker", "row_no").alias("ticker")
    )


def look_up_tickers(
    filings: DataFrame, directory: DataFrame, archive_url: str
) -> DataFrame:
    """Add each filing's ``ticker`` and an ``outcome`` giving its source or the reason it is missing.

    Ownership forms whose CIK is not in the directory get a null outcome and the ``url`` of the text to fetch.
    """
    with_cik = filings.withColumn("cik_str", F.col("cik").try_cast("bigint"))
    joined = join_lookup(with_cik, get_first_tickers(directory), ["cik_str"], "left")
    outcome = (
        F.when(F.col("cik") == NO_CIK, "no_cik")
        .when(F.col("ticker").isNotNull(), "directory")
        .when(~F.col("form_type").isin(*INSIDER_FORMS), NO_TICKER)
    )
    return joined.select(
        *filings.columns,
        outcome.alias("outcome"),
        F.when(outcome == NO_TICKER, NO_TICKER)
        .otherwise(F.col("ticker"))
        .alias("ticker"),
        F.when(outcome.isNull(), build_archive_url(F.col("link"), archive_url)).alias(
            "url"
        ),
    )


def resolve_issuer_tickers(
    lookup_results: DataFrame, fetch_results: DataFrame
) -> DataFrame:
    """Use the fetched filing texts to resolve the tickers that ``look_up_tickers`` left unresolved."""
    issuer_symbols = fetch_results.select(
        "url", "last_status", issuer_symbol(decode_utf8(F.col("body"))).alias("named")
    )
    outcome = (
        F.when(~F.col("last_status").eqNullSafe(200), "fetch_failed")
        .when(F.col("named").isNull(), "no_symbol")
        .otherwise("document")
    )
    is_unresolved = F.col("outcome").isNull()
    joined = salted_join(
        lookup_results.filter(is_unresolved), issuer_symbols, ["url"], "left"
    )
    resolved = joined.withColumns(
        {"outcome": outcome, "ticker": F.col("named")}
    ).select(lookup_results.columns)
    return lookup_results.filter(~is_unresolved).union(resolved).drop("url")


def filing_json() -> Column:
    """Serialize a filing's five fields as a JSON object."""
    return F.to_json(F.struct(*FILING_FIELDS))


def archive_line() -> Column:
    """Serialize a filing in the archive format: ``[ticker, filing]``."""
    return F.concat(
        F.lit("["), quoted(F.col("ticker")), F.lit(","), filing_json(), F.lit("]")
    )


def extract_fund_tickers(events: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract share class symbols from the filing texts of filers archived without a ticker."""
    untagged = events.filter(F.col("envelope_key") == NO_TICKER).select(
        text_address(F.col("url")).alias("source_url"),
        field("cik"),
        field("id"),
        "written_at",
    )
    filings = (
        untagged.dropna()
        .groupBy("source_url", "cik", "id")
        .agg(
            F.min("written_at").alias("first_seen"),
            F.max("written_at").alias("last_seen"),
        )
    )
    symbols = texts.select(
        "source_url", F.explode(share_class_symbols(F.col("text"))).alias("symbol")
    )
    return (
        salted_join(filings, symbols.distinct(), ["source_url"])
        .groupBy("cik", "symbol")
        .agg(
            F.count_distinct("id").alias("n_filings"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
