"""Extract identifiers, URLs and ticker symbols from company filings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that the filing archive uses for a missing CIK and a missing ticker.
NO_CIK = "No CIK found"
NO_TICKER = "no_ticker"

# Match the CIK in a feed title, the issuer ticker in an ownership form and share-class tickers in a fund form.
_CIK_PATTERN = r"\(([0-9]+)\)"
_ISSUER_SYMBOL_PATTERN = (
    r"(?s)\A(?>.*?<issuerTradingSymbol>)(.*?)</issuerTradingSymbol>"
)
_SHARE_CLASS_SYMBOL_PATTERN = r"(?U)<CLASS-CONTRACT-TICKER-SYMBOL>(\S+)"


def _extract_first_match(text: Column, pattern: str) -> Column:
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def accession_id(entry_id: Column) -> Column:
    """Extract the accession number from the end of a feed entry ID and remove its dashes."""
    return F.replace(F.substring_index(entry_id, "=", -1), F.lit("-"))


def filer_cik(title: Column) -> Column:
    """Extract the filer's CIK (the first parenthesised number) from a title, defaulting to ``NO_CIK``."""
    return F.coalesce(_extract_first_match(title, _CIK_PATTERN), F.lit(NO_CIK))


def text_address(url: Column) -> Column:
    """Convert a filing's index page URL to its full-text URL. Other URLs are unchanged."""
    return F.regexp_replace(url, r"-index\.html?\z", ".txt")


def build_archive_url(link: Column, archive_url: str) -> Column:
    """Build a filing's full-text URL under ``archive_url`` from a link to any mirror.

    Returns null if the link has too few path segments.
    """
    segments = F.split(link, "/")
    file_name = F.replace(
        F.substring_index(link, "/", -1), F.lit("-index.htm"), F.lit(".txt")
    )
    slash = F.lit("/")
    return F.concat(
        F.lit(archive_url),
        F.get(segments, 6),
        slash,
        F.get(segments, 7),
        slash,
        file_name,
    )


def issuer_symbol(text: Column) -> Column:
    """Extract the issuer ticker verbatim from an ownership form, even if empty. Returns null if the tag is missing."""
    return _extract_first_match(text, _ISSUER_SYMBOL_PATTERN)


def share_class_symbols(text: Column) -> Column:
    """Extract all share-class tickers, preserving order and duplicates."""
    return F.regexp_extract_all(text, F.lit(_SHARE_CLASS_SYMBOL_PATTERN), 1)


def join_distinct_symbols(symbols: Column) -> Column:
    """Return the distinct symbols as a sorted, comma-separated string, or null if there are none."""
    return F.nullif(
        F.array_join(F.sort_array(F.array_distinct(symbols)), ","), F.lit("")
    )
