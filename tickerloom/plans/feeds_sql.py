"""DuckDB SQL equivalents of the ``feeds`` queries."""

from tickerloom.plans.common_sql import (
    FEED_EVENTS_CTE,
    PARSED_LINES_CTE,
    to_fetch_url,
    to_utc,
)

REJECTS_BY_MODE = f"""
WITH {PARSED_LINES_CTE}
SELECT * FROM (
    SELECT decode_mode, feed, line_id,
        CASE WHEN decode_mode = 'pair' AND regexp_full_match(raw_line, '\\s*') THEN NULL
            WHEN value IS NULL THEN 'bad_json'
            WHEN shape <> 'OBJECT' AND (shape <> 'ARRAY' OR decode_mode = 'object') THEN 'bad_type'
            WHEN shape = 'ARRAY' AND NOT if(decode_mode = 'pair', is_pair, is_envelope) THEN 'bad_list'
            WHEN decode_mode <> 'pair' AND NOT has_url THEN 'missing_url' END AS reject_reason,
        raw_line
    FROM (SELECT *, unnest(['envelope', 'object', 'pair']) AS decode_mode FROM parsed_lines)
) WHERE reject_reason IS NOT NULL
"""

MERGED_SOURCES = f"""
WITH {FEED_EVENTS_CTE}
SELECT feed, line_id, written_at, envelope_key, id, url,
    json_extract_string(event, if(feed = 'news', '$.headline', '$.title')) AS title,
    json_extract_string(event, '$.form_type') AS form_type,
    TRY_CAST(json_extract(event, '$.symbols') AS VARCHAR[]) AS symbols
FROM feed_events
"""

LANDED_SNAPSHOTS = f"""
WITH polls AS (SELECT *, row_number() OVER (PARTITION BY feed_url ORDER BY poll_id) AS tick FROM filing_polls)
SELECT poll_id, feed_url, {to_utc("polled_at")} AS polled_at, strlen(body) AS n_bytes,
    tick - lag(tick, 1, 0) OVER (PARTITION BY feed_url ORDER BY poll_id) - 1 AS n_missed
FROM polls WHERE status = 200 AND body IS NOT NULL
"""

_IS_OK = "coalesce(status = 200 AND body IS NOT NULL AND elapsed_ms <= 10000, false)"

FETCH_OUTCOMES = f"""
WITH {FEED_EVENTS_CTE},
urls AS (SELECT DISTINCT {to_fetch_url("url")} AS url FROM feed_events WHERE url IS NOT NULL),
attempts AS (
    SELECT *, {_IS_OK} AS ok, row_number() OVER (PARTITION BY url ORDER BY response_id) AS attempt
    FROM web_responses QUALIFY attempt <= 3
), last_attempts AS (
    SELECT * FROM attempts
    QUALIFY attempt = coalesce(min(attempt) FILTER (ok) OVER (PARTITION BY url), max(attempt) OVER (PARTITION BY url))
)
SELECT url, coalesce(ok, false) AS fetched, coalesce(attempt, 0)::INT AS n_attempts, status AS last_status,
    if(ok, response_id, NULL) AS response_id, if(ok, octet_length(body), NULL) AS n_bytes
FROM urls LEFT JOIN last_attempts USING (url)
"""

FETCH_HEALTH = f"""
SELECT lower(regexp_extract(url, '://([^/?#]*)', 1)) AS host, {to_utc("requested_at")}::DATE AS fetch_date,
    count(*) AS n_attempts, count(DISTINCT url) AS n_urls, count(*) FILTER ({_IS_OK}) AS n_ok,
    count(*) FILTER (status IN (403, 429)) AS n_refused, count(*) FILTER (status IS NULL) AS n_unanswered,
    count(*) FILTER (elapsed_ms > 10000) AS n_slow, sum(elapsed_ms)::DOUBLE / count(*) AS mean_ms
FROM web_responses GROUP BY 1, 2
"""

FRAME_ARTICLES = """
WITH frames AS (
    SELECT frame_id, json_extract(CASE WHEN json_valid(raw_frame) THEN raw_frame END, '$[*]') AS items
    FROM news_frames
), items AS (SELECT frame_id, generate_subscripts(items, 1) - 1 AS item_index, unnest(items) AS item FROM frames)
SELECT frame_id, item_index::INT AS item_index, TRY_CAST(json_extract(item, '$.id') AS BIGINT) AS id,
    json_extract_string(item, '$.headline') AS headline,
    TRY_CAST(json_extract(item, '$.symbols') AS VARCHAR[]) AS symbols
FROM items WHERE json_type(item, '$.id') IN ('BIGINT', 'UBIGINT')
"""

WATCHLIST_MATCHES = """
WITH lists AS (SELECT list_id, list_distinct(list(ticker)) AS tickers FROM watchlists GROUP BY list_id)
SELECT list_id, seq, id, headline,
    len(list_filter(tickers, lambda ticker: ticker <> '*' AND list_contains(symbols, ticker)))::INT AS n_matched
FROM news_versions JOIN lists ON list_contains(tickers, '*') OR list_has_any(tickers, symbols)
"""
