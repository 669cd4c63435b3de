"""DuckDB SQL equivalents of the ``retrieval`` queries. Brute-force scoring makes them suitable only for small tables."""

from tickerloom.plans.common_sql import (
    CURRENT_INDEX_CTE,
    IS_VALID_VECTOR,
    WHITESPACE,
    to_utc,
)


def _top_k_sql(from_clause: str, k: int, *extra_columns: str) -> str:
    return f"""SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, id))::INT AS hit_rank,
        {", ".join(["id", "score", *extra_columns])}
    FROM {from_clause} QUALIFY hit_rank <= {k}"""


_SCORED_CTE = f"""{CURRENT_INDEX_CTE}, asked AS MATERIALIZED (
    SELECT query_id, {to_utc("asked_at")} AS asked_at, symbol, vector::DOUBLE[] AS question_vector,
        sqrt(list_dot_product(question_vector, question_vector)) AS question_length
    FROM questions WHERE {IS_VALID_VECTOR}
), measured AS MATERIALIZED (
    SELECT * EXCLUDE (vector), vector::DOUBLE[] AS record_vector,
        sqrt(list_dot_product(record_vector, record_vector)) AS record_length
    FROM valid_uploads
), scored_uploads AS (
    SELECT * EXCLUDE (question_vector, record_vector),
        round(list_dot_product(question_vector, record_vector) / (question_length * record_length), 6) AS score
    FROM asked JOIN measured ON question_length * record_length > 0
), scored AS (SELECT * FROM scored_uploads WHERE seq IN (SELECT seq FROM current_index))"""


def _tokens(text_expr: str) -> str:
    return rf"list_transform(regexp_extract_all({text_expr}, '[\p{{L}}\p{{Nd}}]+'), lambda word: lower(word))"


_KEYWORD_SCORED_CTE = f"""texts AS (
    SELECT id, {_tokens("content")} AS tokens, len(tokens) AS size FROM current_index WHERE len(tokens) > 0
), postings AS (
    SELECT id, size, token, count(*)::DOUBLE AS f, count(*) OVER (PARTITION BY token) AS holders
    FROM (SELECT id, size, unnest(tokens) AS token FROM texts) GROUP BY id, size, token
), keyword_scored AS (
    SELECT query_id, id, round(sum(
        ln(1 + ((SELECT count(*) FROM texts) - holders + 0.5) / (holders + 0.5))
        * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / (SELECT avg(size) FROM texts)))
    ), 6) AS score
    FROM (SELECT query_id, unnest(list_distinct({_tokens("question")})) AS token FROM questions)
    JOIN postings USING (token) GROUP BY query_id, id
)"""

NEAREST_RECORDS = f"WITH {_SCORED_CTE} {_top_k_sql('scored', 3, 'content', 'meta')}"

NEAREST_BY_SYMBOL = f"""
WITH {_SCORED_CTE}, on_symbol AS (
    SELECT * FROM scored WHERE list_contains(json_extract_string(members, '$.symbols[*]'), symbol)
        OR list_contains(string_split(json_extract_string(members, '$.symbol'), ','), symbol)
) {_top_k_sql("on_symbol", 3)}
"""

NEAREST_SOURCES = f"""
WITH {_SCORED_CTE}, sources AS (
    SELECT *, json_extract_string(members, '$.url') AS url FROM scored WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY query_id, url ORDER BY score DESC, id) = 1
) {_top_k_sql("sources", 3, "url")}
"""

NEAREST_RECENT_AS_OF = f"""
WITH {_SCORED_CTE}, in_force AS (
    SELECT query_id, max(seq) AS seq FROM asked JOIN valid_uploads ON uploaded_at <= asked_at GROUP BY query_id, id
), fresh AS (
    SELECT * FROM scored_uploads JOIN in_force USING (query_id, seq) WHERE uploaded_at >= asked_at - INTERVAL 24 HOUR
) {_top_k_sql("fresh", 3, "seq")}
"""

KEYWORD_HITS = (
    f"WITH {CURRENT_INDEX_CTE}, {_KEYWORD_SCORED_CTE} {_top_k_sql('keyword_scored', 3)}"
)

FUSED_HITS = f"""
WITH {_SCORED_CTE}, {_KEYWORD_SCORED_CTE},
by_vector AS ({_top_k_sql("scored", 50)}), by_keyword AS ({_top_k_sql("keyword_scored", 50)}), fused AS (
    SELECT query_id, id, by_vector.hit_rank AS vector_rank, by_keyword.hit_rank AS keyword_rank,
        round(coalesce(1 / (60 + vector_rank), 0) + coalesce(1 / (60 + keyword_rank), 0), 9) AS score
    FROM by_vector FULL JOIN by_keyword USING (query_id, id)
) {_top_k_sql("fused", 3, "vector_rank", "keyword_rank")}
"""

CONTEXTS = f"""
WITH {_SCORED_CTE}, blocks AS (
    SELECT query_id, hit_rank, concat(
        content, chr(10), json_extract_string(members, '$.headline'), chr(10),
        json_extract_string(members, '$.summary'), chr(10),
        list_aggregate(json_extract_string(members, '$.symbols[*]'), 'string_agg', ','), chr(10),
        json_extract_string(members, '$.url')
    ) AS block FROM ({_top_k_sql("scored", 3, "content", "members")})
)
SELECT query_id, count(block)::INT AS n_hits,
    coalesce(string_agg(block, chr(10) || chr(10) ORDER BY hit_rank), '') AS context
FROM questions LEFT JOIN blocks USING (query_id) GROUP BY query_id
"""

ALERTS = f"""
WITH {_SCORED_CTE}
SELECT query_id, id, seq, uploaded_at, score FROM scored_uploads WHERE uploaded_at > asked_at AND score >= 0.6
QUALIFY seq = min(seq) OVER (PARTITION BY query_id, id)
"""

POINT_IN_TIME_CONTEXTS = rf"""
WITH {_SCORED_CTE.replace("FROM questions", "FROM question_log")}, in_force AS (
    SELECT query_id, max(seq) AS seq FROM asked JOIN valid_uploads ON uploaded_at <= asked_at GROUP BY query_id, id
), hits AS (
    {_top_k_sql("scored_uploads JOIN in_force USING (query_id, seq)", 3, "seq", "content")}
), grounded AS (
    SELECT query_id, question,
        coalesce(list(id ORDER BY hit_rank) FILTER (hit_rank > 0), []) AS hit_ids,
        coalesce(list(seq ORDER BY hit_rank) FILTER (hit_rank > 0), []) AS hit_seqs,
        string_agg(coalesce(content, ''), E'\n\n' ORDER BY hit_rank) AS context
    FROM question_log LEFT JOIN hits USING (query_id) WHERE regexp_matches(question, '[^{WHITESPACE}]') GROUP BY ALL
)
SELECT *, min(query_id) OVER (PARTITION BY question, context) AS reply_id FROM grounded
"""
