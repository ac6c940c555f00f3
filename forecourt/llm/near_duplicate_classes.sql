WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), positioned AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM worded
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
    FROM positioned
    WINDOW w AS (PARTITION BY doc_id ORDER BY position)
    QUALIFY position <= greatest(n_words - 3, 1)
), sets AS MATERIALIZED (
    SELECT doc_id, count(*) AS size, list(shingle ORDER BY shingle) AS members FROM shingles GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sets x ON a = x.doc_id JOIN sets y ON b = y.doc_id
    WHERE 100 * common >= 85 * (x.size + y.size - common)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
), represented AS (
    SELECT doc_id, size, min(doc_id) OVER (PARTITION BY members) AS first_id FROM sets
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id, coalesce(first_id, doc_id) AS representative_id
FROM reached LEFT JOIN represented USING (doc_id)
GROUP BY ALL
