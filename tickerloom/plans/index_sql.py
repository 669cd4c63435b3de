"""DuckDB SQL equivalents of the ``index`` queries."""

from tickerloom.plans.common_sql import (
    CURRENT_INDEX_CTE,
    IS_VALID_VECTOR,
    parse_event_time,
)
from tickerloom.plans.revisions_sql import LATEST_ARTICLES

_VERSION_AT = parse_event_time("json_extract_string(members, '$.updated_at')")

LOADED_INDEX = f"WITH {CURRENT_INDEX_CTE} SELECT id, seq, uploaded_at, content, meta, vector FROM current_index"

FIRST_UPLOADS = f"""
WITH {CURRENT_INDEX_CTE} SELECT id, seq, content, meta FROM valid_uploads QUALIFY seq = min(seq) OVER (PARTITION BY id)
"""

DUPLICATE_IDS = f"""
WITH {CURRENT_INDEX_CTE}
SELECT id, count(*) AS n_uploads, min(seq) AS first_seq, list(seq ORDER BY seq)[2] AS conflict_seq,
    count(DISTINCT [content]) AS n_contents
FROM valid_uploads GROUP BY id HAVING count(*) > 1
"""

UPLOAD_VALIDATION = f"""
SELECT seq, id, len(vector)::INT AS n_dims,
    CASE WHEN coalesce(id, '') = '' THEN 'no_id' WHEN vector IS NULL THEN 'no_vector'
        WHEN len(vector) <> 1536 THEN 'bad_dimension' WHEN NOT ({IS_VALID_VECTOR}) THEN 'not_finite' END
        AS reject_reason
FROM index_records
"""

COMPACTED_INDEX = f"""
WITH {CURRENT_INDEX_CTE}, dated AS (
    SELECT id, seq, json_extract_string(members, '$.url') AS url, {_VERSION_AT} AS version_at, content
    FROM current_index
)
SELECT * FROM dated
WHERE NOT EXISTS (SELECT 1 FROM dated later WHERE later.url = dated.url AND later.version_at > dated.version_at)
"""

EXPIRY_STATUS = f"""
WITH {CURRENT_INDEX_CTE}, dated AS (
    SELECT id, coalesce({_VERSION_AT}, uploaded_at) AS dated_at, max(uploaded_at) OVER () AS last_upload
    FROM current_index
)
SELECT id, dated_at, dated_at < last_upload - INTERVAL 48 HOUR AS expired FROM dated
"""

BACKFILL_TASKS = f"""
WITH {CURRENT_INDEX_CTE}, indexed AS (
    SELECT TRY_CAST(json_extract(members, '$.id') AS BIGINT) AS id, max({_VERSION_AT}) AS indexed_at,
        count(*) AS n_records
    FROM current_index WHERE json_type(members, '$.id') IN ('BIGINT', 'UBIGINT') GROUP BY 1
)
SELECT * FROM (
    SELECT id,
        CASE WHEN coalesce(content, '') = '' THEN if(n_records > 0, 'delete', NULL)
            WHEN n_records IS NULL THEN 'add'
            WHEN indexed_at IS NULL OR indexed_at < updated_at THEN 'refresh' END AS task,
        updated_at AS latest_at, indexed_at, coalesce(n_records, 0) AS n_records
    FROM ({LATEST_ARTICLES}) FULL JOIN indexed USING (id)
) WHERE task IS NOT NULL
"""
