"""Explicit schemas for the input tables. Avoiding schema inference preserves leading zeros in IDs."""

DIMENSIONS = 1536

NEWS_VERSIONS_SCHEMA = (
    "seq bigint, received_at timestamp, id bigint, headline string, summary string, content string,"
    " url string, symbols array<string>, created_at string, updated_at string"
)
NEWS_FRAMES_SCHEMA = "frame_id bigint, received_at timestamp, raw_frame string"
LINES_SCHEMA = "line_id bigint, file_name string, written_at timestamp, raw_line string"
POLLS_SCHEMA = (
    "poll_id bigint, feed_url string, polled_at timestamp, status int, body string"
)
ELEMENTS_SCHEMA = "source_url string, element_index int, text string, meta string"
RESPONSES_SCHEMA = (
    "response_id bigint, url string, requested_at timestamp, status int, elapsed_ms int,"
    " content_type string, body binary, error_text string"
)
UPLOADS_SCHEMA = "seq bigint, uploaded_at timestamp, id string, content string, meta string, vector array<float>"
FILES_SCHEMA = "file_path string, modified_at timestamp, body binary"
QUESTIONS_SCHEMA = "query_id bigint, asked_at timestamp, question string, symbol string, vector array<float>"
DIRECTORY_SCHEMA = "row_no bigint, cik_str bigint, ticker string, title string"
WATCHLISTS_SCHEMA = "list_id bigint, ticker string"
TEXTS_SCHEMA = "doc_id bigint, text string"

TABLE_SCHEMAS = {
    "news_versions": NEWS_VERSIONS_SCHEMA,
    "news_frames": NEWS_FRAMES_SCHEMA,
    "news_lines": LINES_SCHEMA,
    "filing_polls": POLLS_SCHEMA,
    "filing_lines": LINES_SCHEMA,
    "filing_elements": ELEMENTS_SCHEMA,
    "web_responses": RESPONSES_SCHEMA,
    "file_responses": RESPONSES_SCHEMA,
    "index_records": UPLOADS_SCHEMA,
    "corpus_files": FILES_SCHEMA,
    "questions": QUESTIONS_SCHEMA,
    "question_log": QUESTIONS_SCHEMA,
    "company_tickers": DIRECTORY_SCHEMA,
    "watchlists": WATCHLISTS_SCHEMA,
    "documents": TEXTS_SCHEMA,
}
