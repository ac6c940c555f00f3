-- The number of hits and the first hit of every lookup.
SELECT lookup_id, address, coalesce(json_array_length(hits), 0)::INT AS hit_count, hit_count > 0 AS has_hits,
       TRY_CAST(hits ->> '$[0].lat' AS DOUBLE) AS latitude, TRY_CAST(hits ->> '$[0].lon' AS DOUBLE) AS longitude,
       hits ->> '$[0].type' AS hit_type
FROM (SELECT *, CASE WHEN status < 400 AND json_valid(body) THEN body END AS hits FROM geocode_responses)
