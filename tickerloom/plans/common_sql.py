"""Shared DuckDB SQL fragments. Each input table is available as a view with the same name."""

WHITESPACE = r"\s\x0b\x85\p{Z}"


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to UTC without a time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def parse_event_time(text: str) -> str:
    """Return SQL that parses a feed's timestamp string, yielding null if it is invalid."""
    normalized = f"regexp_replace(replace({text}, 'T', ' '), ':*Z', '', 'g')"
    return rf"""CASE WHEN regexp_full_match({normalized}, '\d{{4}}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
        AND {normalized} NOT LIKE '0000%' THEN try_strptime({normalized}, '%Y-%m-%d %H:%M:%S') END"""


def window_start(
    timestamp: str, seconds: int | str, align_to: str = "2024-05-29 01:00:00"
) -> str:
    """Return SQL for the start of the tumbling window containing the timestamp."""
    origin = f"TIMESTAMP '{align_to}'"
    return f"{origin} + to_seconds(floor(date_diff('second', {origin}, {timestamp}) / {seconds}) * {seconds})"


def to_fetch_url(url: str) -> str:
    """Return SQL that rewrites a filing index URL to the ``.txt`` URL to fetch, leaving other URLs unchanged."""
    return rf"regexp_replace({url}, '-index\.html?$', '.txt')"


VERSIONS_CTE = f"""versions AS (
    SELECT * FROM (
        SELECT * REPLACE ({parse_event_time("created_at")} AS created_at, {parse_event_time("updated_at")} AS updated_at)
        FROM news_versions
    ) WHERE id IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL
)"""

PARSED_LINES_CTE = """parsed_lines AS (
    SELECT *, json_type(value) AS shape,
        coalesce(json_array_length(value) = 2 AND json_type(value, '$[1]') = 'OBJECT', false) AS is_pair,
        is_pair AND json_type(value, '$[0]') IN ('VARCHAR', 'NULL') AS is_envelope,
        CASE WHEN shape = 'OBJECT' THEN value WHEN is_pair THEN json_extract(value, '$[1]') END AS event,
        list_has_any(json_keys(event), ['url', 'link']) AS has_url
    FROM (
        SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line END AS value
        FROM (SELECT 'news' AS feed, * FROM news_lines UNION ALL SELECT 'filings', * FROM filing_lines)
    )
)"""

FEED_EVENTS_CTE = f"""{PARSED_LINES_CTE}, feed_events AS (
    SELECT feed, line_id, file_name, {to_utc("written_at")} AS written_at, shape, event,
        CASE WHEN is_envelope THEN json_extract_string(value, '$[0]') END AS envelope_key,
        json_extract_string(event, '$.id') AS id,
        CASE WHEN list_contains(json_keys(event), 'link') THEN json_extract_string(event, '$.link')
            ELSE json_extract_string(event, '$.url') END AS url
    FROM parsed_lines WHERE (shape = 'OBJECT' OR is_envelope) AND has_url
)"""

IS_VALID_VECTOR = (
    "len(vector) = 1536 AND len(list_filter(vector, lambda x: isfinite(x))) = 1536"
)

CURRENT_INDEX_CTE = f"""valid_uploads AS MATERIALIZED (
    SELECT * REPLACE ({to_utc("uploaded_at")} AS uploaded_at), CASE WHEN json_valid(meta) THEN meta END AS members
    FROM index_records WHERE id <> '' AND {IS_VALID_VECTOR}
), current_index AS (
    SELECT * FROM valid_uploads WHERE seq IN (SELECT max(seq) FROM valid_uploads GROUP BY id)
)"""
