"""Reference DuckDB SQL for the grouping queries over `documents`, written for clarity rather than scale."""

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER copies AS kept,
       sha256(text) AS text_sha256
FROM normalized
WINDOW copies AS (PARTITION BY text)
"""

JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT row_no,
           concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM (SELECT row_no, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
    WINDOW w AS (PARTITION BY row_no ORDER BY place)
    QUALIFY place <= greatest(n - 4, 0)
), sets AS (
    SELECT row_no, doc_id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (row_no) GROUP BY ALL
), links AS (
    SELECT a, b
    FROM (
        SELECT x.row_no AS a, y.row_no AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ) JOIN sets x ON x.row_no = a JOIN sets y ON y.row_no = b
    WHERE 100 * shared >= 85 * (x.size + y.size - shared)
), reached (row_no, reached_id) AS (
    SELECT row_no, doc_id FROM sets
    UNION
    SELECT b, reached_id FROM reached JOIN links ON a = row_no
)
SELECT doc_id, size AS n_shingles, min(reached_id) AS component_id
FROM sets JOIN reached USING (row_no)
GROUP BY row_no, doc_id, size
"""
