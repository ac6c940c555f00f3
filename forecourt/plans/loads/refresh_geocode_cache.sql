-- Each address with its latest good lookup.
WITH lookups AS (
    SELECT *, CASE WHEN status < 400 AND json_valid(body) THEN body END AS hits FROM geocode_responses
), good AS (
    SELECT address, lookup_id,
           TRY_CAST(hits ->> '$[0].lat' AS DOUBLE) AS latitude, TRY_CAST(hits ->> '$[0].lon' AS DOUBLE) AS longitude
    FROM lookups WHERE isfinite(latitude) AND isfinite(longitude)
    QUALIFY row_number() OVER (PARTITION BY address ORDER BY fetched_at DESC, lookup_id DESC) = 1
), tried AS (
    SELECT address, bool_or(json_type(hits) = 'ARRAY') AS answered, max(fetched_at) AS last_tried_at
    FROM lookups GROUP BY address
)
SELECT address, CASE WHEN lookup_id IS NOT NULL THEN 'found' WHEN answered THEN 'not_found' ELSE 'retry' END AS outcome,
       latitude, longitude, lookup_id, last_tried_at
FROM tried LEFT JOIN good USING (address)
