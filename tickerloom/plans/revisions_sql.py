"""DuckDB SQL equivalents of the ``revisions`` queries."""

from tickerloom.plans.common_sql import (
    FEED_EVENTS_CTE,
    VERSIONS_CTE,
    parse_event_time,
    to_utc,
    window_start,
)

_ORDER_BY_VERSION = "ORDER BY updated_at, seq"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_TUMBLING_CTE = f"{VERSIONS_CTE}, windowed AS (SELECT *, {window_start('updated_at', 19)} AS window_start FROM versions)"
_SLIDING_CTE = f"""{VERSIONS_CTE}, windowed AS (
    SELECT *, {window_start("updated_at", 5, "2024-05-29 00:00:00")} - to_seconds(unnest([0, 5])) AS window_start
    FROM versions
)"""
_SUMMARY_COLUMNS = f"""id, window_start, count(*) AS n_versions, first(seq {_ORDER_BY_VERSION}) AS first_seq,
    last(seq {_ORDER_BY_VERSION}) AS last_seq, last(headline {_ORDER_BY_VERSION}) AS last_headline"""

EVENT_TIMES = f"""
SELECT *, CASE WHEN created_at IS NULL THEN 'bad_created_at' WHEN updated_at IS NULL THEN 'bad_updated_at' END
    AS reject_reason
FROM (
    SELECT seq, id, {parse_event_time("created_at")} AS created_at, {parse_event_time("updated_at")} AS updated_at
    FROM news_versions
)
"""

FIRST_SEEN = f"""
SELECT id, seq, {to_utc("received_at")} AS received_at, headline, url FROM news_versions
WHERE id IS NOT NULL QUALIFY seq = min(seq) OVER (PARTITION BY id)
"""

LATEST_ARTICLES = f"""
WITH {VERSIONS_CTE}
SELECT id, seq, updated_at, headline, content, url, symbols, count(*) OVER (PARTITION BY id) AS n_versions
FROM versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, seq DESC) = 1
"""

LATE_VERSIONS = f"""
WITH {VERSIONS_CTE}, clocked AS (
    SELECT seq, id, updated_at, max(updated_at) OVER (PARTITION BY id ORDER BY seq {_PRECEDING_FRAME}) AS clock_at
    FROM versions
)
SELECT *, date_diff('second', updated_at, clock_at) AS late_seconds FROM clocked WHERE late_seconds > 1
"""

TUMBLING_WINDOWS = f"""
WITH {_TUMBLING_CTE}
SELECT id, window_start, window_start + INTERVAL 19 SECOND AS window_end, count(*) AS n_versions,
    list(seq {_ORDER_BY_VERSION}) AS seqs, first(headline {_ORDER_BY_VERSION}) AS first_headline,
    last(headline {_ORDER_BY_VERSION}) AS last_headline
FROM windowed GROUP BY id, window_start
"""

REVISED_VERSIONS = f"""
WITH {_TUMBLING_CTE}
SELECT seq, id, window_start, (row_number() OVER (PARTITION BY id, window_start {_ORDER_BY_VERSION}))::INT AS version_no,
    count(*) OVER (PARTITION BY id, window_start) AS n_versions, headline
FROM windowed QUALIFY n_versions > 1
"""

CLOSED_WINDOWS = f"""
WITH {_TUMBLING_CTE}
SELECT {_SUMMARY_COLUMNS} FROM windowed
WHERE window_start + INTERVAL 19 SECOND <= (SELECT max(updated_at) FROM versions) - INTERVAL 1 SECOND
GROUP BY id, window_start
"""

SLIDING_WINDOWS = f"WITH {_SLIDING_CTE} SELECT {_SUMMARY_COLUMNS} FROM windowed GROUP BY id, window_start"

FIRST_IN_WINDOW = f"""
WITH {_SLIDING_CTE}
SELECT id, window_start, seq, updated_at, headline FROM windowed
QUALIFY row_number() OVER (PARTITION BY id, window_start {_ORDER_BY_VERSION}) = 1
"""

SESSIONS = f"""
WITH {VERSIONS_CTE}, gaps AS (
    SELECT *, date_diff('second', lag(updated_at) OVER (PARTITION BY id {_ORDER_BY_VERSION}), updated_at) AS gap
    FROM versions
), sessions AS (SELECT *, count(*) FILTER (gap > 60) OVER (PARTITION BY id {_ORDER_BY_VERSION}) AS session_no FROM gaps)
SELECT id, min(updated_at) AS first_at, max(updated_at) AS last_at, count(*) AS n_versions,
    last(seq {_ORDER_BY_VERSION}) AS last_seq, last(headline {_ORDER_BY_VERSION}) AS last_headline
FROM sessions GROUP BY id, session_no
"""

WINDOW_SWEEP = f"""
WITH {VERSIONS_CTE}, pairs AS (
    SELECT *, unnest([19, 20, 60]) AS window_seconds
    FROM (SELECT id, updated_at, lag(updated_at) OVER (PARTITION BY id {_ORDER_BY_VERSION}) AS earlier_at FROM versions)
), windowed AS (
    SELECT *, {window_start("updated_at", "window_seconds")} AS window_start FROM pairs
), sized AS (
    SELECT window_seconds, id, count(*) AS size, count(*) FILTER (earlier_at >= window_start) AS caught,
        count(*) FILTER (earlier_at < window_start AND date_diff('second', earlier_at, updated_at) < window_seconds)
            AS split
    FROM windowed GROUP BY window_seconds, id, window_start
)
SELECT window_seconds, count(size) AS n_groups, count(*) FILTER (size > 1) AS n_revised_groups,
    count(DISTINCT id) FILTER (size > 1) AS n_revised_articles,
    coalesce(sum(caught), 0)::BIGINT AS n_pairs_caught, coalesce(sum(split), 0)::BIGINT AS n_pairs_split
FROM (SELECT unnest([19, 20, 60]) AS window_seconds) LEFT JOIN sized USING (window_seconds) GROUP BY window_seconds
"""

REVISION_HISTORY = f"""
WITH {VERSIONS_CTE}, compared AS (
    SELECT id, seq, updated_at, headline, row_number() OVER article = 1 AS is_first,
        NOT is_first AND headline IS DISTINCT FROM lag(headline) OVER article AS headline_changed,
        NOT is_first AND content IS DISTINCT FROM lag(content) OVER article AS content_changed,
        NOT is_first AND symbols IS DISTINCT FROM lag(symbols) OVER article AS symbols_changed
    FROM versions WINDOW article AS (PARTITION BY id {_ORDER_BY_VERSION})
)
SELECT id, (row_number() OVER article)::INT AS revision_no, seq, updated_at AS valid_from,
    lead(updated_at) OVER article AS valid_to, headline, headline_changed, content_changed, symbols_changed
FROM compared WHERE is_first OR headline_changed OR content_changed OR symbols_changed
WINDOW article AS (PARTITION BY id {_ORDER_BY_VERSION})
"""

_REVISION_STAGES_CTE = f"""{FEED_EVENTS_CTE}, decoded AS (
    SELECT line_id, id, {parse_event_time("json_extract_string(event, '$.created_at')")} AS created_at,
        {parse_event_time("json_extract_string(event, '$.updated_at')")} AS updated_at,
        json_extract_string(event, '$.headline') AS headline, json_extract_string(event, '$.content') AS content
    FROM feed_events WHERE feed = 'news' AND shape = 'OBJECT'
), timed AS (
    SELECT * FROM decoded WHERE id IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL
), on_time AS (
    SELECT *, {window_start("updated_at", 19)} AS window_start FROM timed
    QUALIFY updated_at >= max(updated_at) OVER (PARTITION BY id ORDER BY line_id) - INTERVAL 1 SECOND
), revised AS (
    SELECT line_id, id, window_start,
        (row_number() OVER (PARTITION BY id, window_start ORDER BY updated_at, line_id))::INT AS version_no,
        count(*) OVER (PARTITION BY id, window_start) AS n_versions, created_at, updated_at, headline, content
    FROM on_time QUALIFY n_versions > 1
)"""

NEWS_REVISIONS = f"WITH {_REVISION_STAGES_CTE} SELECT * FROM revised"

REVISION_STAGE_COUNTS = f"""
WITH {_REVISION_STAGES_CTE}, counts AS (
    SELECT 1 AS stage_no, 'read' AS stage, count(*) AS n_out FROM news_lines
    UNION ALL SELECT 2, 'decoded', count(*) FROM decoded
    UNION ALL SELECT 3, 'timed', count(*) FROM timed
    UNION ALL SELECT 4, 'on_time', count(*) FROM on_time
    UNION ALL SELECT 5, 'revised', count(*) FROM revised
)
SELECT *, coalesce(lag(n_out) OVER (ORDER BY stage_no) - n_out, 0) AS n_dropped FROM counts
"""

WINDOWS_CLOSED_BY_TIMEOUT = f"""
WITH {_TUMBLING_CTE}, clocked AS (
    SELECT *, epoch_us(received_at) AS arrival,
        max(epoch_us(updated_at) - epoch_us(received_at)) OVER (PARTITION BY id ORDER BY seq) - 1000000 AS ahead
    FROM windowed
), collected AS (
    SELECT id, window_start, count(*) AS n_versions, list(seq {_ORDER_BY_VERSION}) AS seqs,
        last(headline {_ORDER_BY_VERSION}) AS last_headline
    FROM clocked WHERE epoch_us(updated_at) >= arrival + ahead GROUP BY id, window_start
), settings AS (
    SELECT id, ahead, min(arrival) AS since FROM clocked GROUP BY ALL
)
SELECT collected.*, make_timestamp(min(greatest(since, epoch_us(window_start) + 19000000 - ahead))) AS closed_at
FROM collected JOIN settings USING (id) GROUP BY ALL
"""

TICKER_ATTENTION = """
WITH keyed AS (
    SELECT seq, symbols[1] AS symbol,
        greatest(epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY symbol ORDER BY seq), 0) AS gap
    FROM news_versions WHERE symbol <> ''
), timed AS (
    SELECT seq, symbol, sum(gap) OVER (PARTITION BY symbol ORDER BY seq) AS elapsed FROM keyed
)
SELECT own.seq, symbol, count(*) AS n_seen, sum(pow(0.5, (own.elapsed - earlier.elapsed) / 3600e6)) AS score
FROM timed own JOIN timed earlier USING (symbol) WHERE earlier.seq <= own.seq GROUP BY ALL
"""
