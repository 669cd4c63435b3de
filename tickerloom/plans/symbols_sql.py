"""DuckDB SQL equivalents of the ``symbols`` queries."""

from tickerloom.plans.common_sql import FEED_EVENTS_CTE, to_utc

_MENTIONS_CTE = f"""mentions AS (
    SELECT seq, id, headline, {to_utc("received_at")} AS received_at, unnest(list_distinct(symbols)) AS symbol
    FROM news_versions
)"""

SYMBOL_ACTIVITY = f"""
WITH {FEED_EVENTS_CTE}, {_MENTIONS_CTE}, sightings AS (
    SELECT symbol, received_at AS seen_at, id AS article, NULL AS filing FROM mentions WHERE id IS NOT NULL
    UNION ALL SELECT envelope_key, written_at, NULL, id FROM feed_events WHERE feed = 'filings' AND id IS NOT NULL
)
SELECT symbol, date_trunc('hour', seen_at) AS hour_start, count(article) AS n_versions,
    count(DISTINCT article) AS n_articles, count(DISTINCT filing) AS n_filings
FROM sightings WHERE symbol NOT IN ('', 'no_ticker') GROUP BY 1, 2
"""

FILING_COVERAGE = f"""
WITH {FEED_EVENTS_CTE}, {_MENTIONS_CTE}, filings AS (
    SELECT id, envelope_key AS ticker, written_at AS filed_at FROM feed_events
    WHERE feed = 'filings' AND id IS NOT NULL QUALIFY line_id = min(line_id) OVER (PARTITION BY id)
)
SELECT filings.id, ticker, filed_at,
    count(*) FILTER (received_at < filed_at) AS n_before, count(*) FILTER (received_at >= filed_at) AS n_after,
    first(seq ORDER BY received_at, seq) FILTER (received_at >= filed_at) AS next_seq,
    first(headline ORDER BY received_at, seq) FILTER (received_at >= filed_at) AS next_headline
FROM filings LEFT JOIN mentions
    ON symbol = ticker AND received_at >= filed_at - INTERVAL 1 HOUR AND received_at < filed_at + INTERVAL 1 HOUR
WHERE ticker <> 'no_ticker' GROUP BY 1, 2, 3
"""
