"""DuckDB SQL equivalents of the ``filings`` queries."""

from tickerloom.plans.common_sql import FEED_EVENTS_CTE, WHITESPACE

PASSED_AFTER_QUIET_HOUR = f"""
WITH {FEED_EVENTS_CTE}
SELECT line_id, written_at, id, envelope_key AS ticker FROM feed_events WHERE feed = 'filings' AND id IS NOT NULL
QUALIFY coalesce(written_at > lag(written_at) OVER (PARTITION BY id ORDER BY line_id) + INTERVAL 1 HOUR, true)
"""

SOURCE_SYMBOLS = f"""
SELECT source_url, string_agg(DISTINCT symbol, ',' ORDER BY symbol) AS symbol FROM (
    SELECT source_url,
        unnest(regexp_extract_all(text, '<CLASS-CONTRACT-TICKER-SYMBOL>([^{WHITESPACE}]+)', 1)) AS symbol
    FROM filing_elements
) GROUP BY source_url
"""

ELEMENTS_WITH_SYMBOLS = rf"""
SELECT DISTINCT source_url, element_index, text, symbol
FROM filing_elements LEFT JOIN ({SOURCE_SYMBOLS}) USING (source_url)
WHERE regexp_replace(text, '<.*?>|\t|\n+|&nbsp;|[^a-zA-Z0-9{WHITESPACE}\-]', '', 'g') <> ''
"""
