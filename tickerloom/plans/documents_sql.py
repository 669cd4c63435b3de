"""DuckDB SQL equivalents of the ``documents`` queries."""

from tickerloom.plans.common_sql import to_utc

NOTE_FILES = f"""
SELECT file_path, {to_utc("modified_at")} AS modified_at, octet_length(body) AS n_bytes, sha256(body) AS sha256
FROM corpus_files WHERE ends_with(file_path, '.md')
"""

WORD_CHUNKS = """
WITH texts AS (SELECT doc_id, regexp_extract_all(text, '[^ ]* |[^ ]+') AS units FROM documents),
units AS (SELECT doc_id, generate_subscripts(units, 1) - 1 AS place, unnest(units) AS unit FROM texts),
chunks AS (
    SELECT doc_id, (place // 5)::INT AS chunk_index, string_agg(unit, '' ORDER BY place) AS content
    FROM units GROUP BY 1, 2
)
SELECT doc_id, chunk_index,
    (sum(length(content)) OVER (PARTITION BY doc_id ORDER BY chunk_index) - length(content))::INT AS char_start,
    content
FROM chunks
"""
