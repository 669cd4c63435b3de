"""Brute-force DuckDB versions of the corpus queries that can be fully expressed in SQL."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 90 * (a.n + b.n - shared.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = one
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality = 1 AS good, toxic = 1 AS is_toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * list_unique(words) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 2 * length(whole), 'C', ''),
        if(regexp_matches(whole, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')
    ) AS fails
    FROM worded LEFT JOIN labels USING (doc_id)
), kinds AS (
    SELECT part, good, is_toxic, fails, count(*) AS n FROM judged GROUP BY ALL
), orders(filter_order) AS (
    SELECT ''
    UNION ALL SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)
), applied AS (
    SELECT *, contains(fails, filter_order[step]) AS fails_here,
        translate(fails, filter_order[:step - 1], '') <> fails AS is_gone
    FROM kinds, orders, range(1, 6) steps(step) WHERE length(filter_order) = 5
), counted AS (
    SELECT part, filter_order, step::INT AS step,
        sum(if(NOT is_gone AND NOT fails_here, n, 0))::BIGINT AS kept,
        sum(if(NOT is_gone AND fails_here, n, 0))::BIGINT AS removed,
        sum(if(is_gone AND fails_here, n, 0))::BIGINT AS redundant,
        sum(if(fails = filter_order[step], n, 0))::BIGINT AS unique_fails,
        sum(if(NOT is_gone AND fails_here AND good, n, 0))::BIGINT AS good_lost,
        sum(if(NOT is_gone AND fails_here AND is_toxic, n, 0))::BIGINT AS toxic_lost
    FROM applied GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counted
"""
