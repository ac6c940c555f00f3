WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), positioned AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM worded
), runs AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM positioned
), judged AS (
    SELECT doc_id, word, position,
        len(run) = 13 AND min(doc_id) OVER (PARTITION BY array_to_string(run, ' ')) < doc_id AS starts_repeat
    FROM runs
), covered AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY position ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
