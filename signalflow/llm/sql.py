"""Independent DuckDB reference queries for cross-checking the exact parts of the corpus reports."""

from string import ascii_lowercase, ascii_uppercase

_WORDS = rf"""
SELECT *, regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+'
) AS words FROM documents"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 2, 2)),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3]))) AS shingle
    FROM ({_WORDS}) WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM common, sizes AS a, sizes AS b
    WHERE a.doc_id = one AND b.doc_id = other AND 100 * shared >= 85 * (a.n + b.n - shared)
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT other, origin FROM reached JOIN links ON one = doc_id
)
SELECT doc_id, n AS n_shingles, min(origin) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL"""
